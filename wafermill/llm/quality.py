"""Scores the quality of texts by the labels of their nearest labelled neighbours.

A text is described by how often letters, capitals, digits, marks and breaks
follow one another, three characters at a time, whatever the language. These
counts are weighted by rarity and reduced to latent dimensions learned from a
bounded sample of labelled texts. The sample's vectors are broadcast; every
document is compared with all of them in blocks, and the closest ones vote
with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.llm.shingles import word_hashes
from wafermill.llm.tokens import slices

MAX_LABELLED = 6000  # labelled texts that the model is fitted on and keeps as neighbours
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 512

_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "|", "#$%&*@^~=+<>/\\_`", "'\"()[]{}-")
_KIND = np.zeros(256, np.int32)  # small letters and everything beyond ASCII
for _i, _chars in enumerate(_GROUPS, 1):
    _KIND[list(_chars.encode())] = _i
_N = len(_GROUPS) + 1
TERMS = _N**3 + 1  # the last one: words that repeat the word before them
USUAL_REPEATS = 0.05  # a share of such words up to this says nothing


def _counts(texts: pa.Array) -> np.ndarray:
    """How often each triple of character kinds occurs in each text, and how much it repeats words at once."""
    out = np.zeros((len(texts), TERMS), np.float32)
    words, bounds = word_hashes(texts)
    again = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
    n = np.diff(bounds)
    long = np.flatnonzero(n > 4)
    share = (again[bounds[1:][long]] - again[bounds[:-1][long] + 1]) / n[long]
    for i, text in enumerate(pc.fill_null(texts, "").cast(pa.large_binary())):
        kind = _KIND[np.frombuffer(text.as_buffer(), np.uint8)]
        if len(kind) > 2:
            out[i] = np.bincount(kind[:-2] * _N * _N + kind[1:-1] * _N + kind[2:], minlength=TERMS)
    out[long, -1] = np.maximum(share - USUAL_REPEATS, 0) * 1e5
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Rarity weights, latent directions, and the labelled texts' vectors and labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.directions).astype(np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = np.empty(len(texts))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), BLOCK):
            near = self.latent(_counts(texts.slice(at, BLOCK))) @ self.vectors.T
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, top, 1), 0).astype(np.float64) + 1e-9
            out[at : at + BLOCK] = (weight * self.labels[top]).sum(1) / weight.sum(1)
        # a text without any triple is like none of them
        empty = np.flatnonzero(pc.less(pc.binary_length(pc.fill_null(texts, "").cast(pa.large_binary())), 3))
        out[empty] = self.labels.mean()
        return np.clip(out, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts they belong to.

    At most ``max_labelled`` labels are used, picked by a hash of their
    ``doc_id``; labels without a value or a document are left out. Without any
    label every text scores 0.5.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int")).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def describe(batches):
        for whole in batches:
            for batch in slices(whole, 2):
                counts = _counts(batch.column(2)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), batch.column(1), pa.array([c.tobytes() for c in counts], pa.binary())],
                    names=["doc_id", "quality", "counts"])

    got = rows.mapInArrow(describe, "doc_id bigint, quality int, counts binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")])
    counts = np.frombuffer(b"".join(got["counts"].to_pylist()), np.uint32).reshape(-1, TERMS).astype(np.float32)
    target = got["quality"].to_numpy().astype(np.float64)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    shaped = _unit(np.log1p(counts) * weights)
    _, directions = np.linalg.eigh((shaped.T @ shaped).astype(np.float64))
    model = QualityModel(weights, directions[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.empty((0, DIMENSIONS), np.float32), target)
    model.vectors = model.latent(counts)
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add ``column``, 0 to 1 and higher for better texts, to every row of ``docs``.

    Only ``text`` is looked at. Null and empty texts get the mean label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")
    schema = docs.limit(0).withColumn(column, F.lit(0.0)).schema
    return docs.mapInArrow(_score(shared, at, column), schema)


def _score(model, at: int, column: str) -> Callable:
    def run(batches):
        for whole in batches:
            for batch in slices(whole, at):
                scores = pa.array(model.value.score(batch.column(at)), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])
    return run
