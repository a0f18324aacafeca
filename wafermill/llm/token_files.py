"""Writes a corpus as compact token files and reads them back.

File format: Parquet files whose rows are runs of documents in ascending
``doc_id`` order. Token ids are replaced by their frequency rank, so common
tokens become small numbers. Ranks are stored in one to four bytes each
(``data``, little-endian); the byte counts stand apart, two bits per rank and
four ranks per control byte (``control``). A control byte names the lengths of
its four ranks, so a table of 256 rows tells where each number starts and
numpy decodes whole runs at once. ``ranks`` holds the ids in rank order.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafermill.llm.tokens import WordEncoder, default_tokenizer, slices, with_end
from wafermill.llm.work import Work, partitions

RUN_TOKENS = 1 << 20
RUNS = "part int, run int, doc_ids array<bigint>, sizes array<bigint>, ids binary"
CODED = "part int, run int, doc_ids array<bigint>, sizes array<bigint>, control binary, data binary"
READ = "doc_id bigint, part int, run int, before bigint, n_tokens bigint, ids_crc32 bigint"

_BYTES = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.int64)
_TOTAL = _BYTES.sum(1)
_STARTS = np.cumsum(_BYTES, 1) - _BYTES


def encode_ranks(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned numbers below 2**32."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    size = 1 + (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    lanes = (size - 1).reshape(-1, 4)
    control = lanes[:, 0] | lanes[:, 1] << 2 | lanes[:, 2] << 4 | lanes[:, 3] << 6
    used = np.arange(4) < size[:, None]
    return control.astype(np.uint8).tobytes(), padded.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` numbers of an encoded run."""
    codes = np.frombuffer(control, np.uint8)
    total = _TOTAL[codes]
    starts = ((np.cumsum(total) - total)[:, None] + _STARTS[codes]).ravel()[:n]
    sizes = _BYTES[codes].ravel()[:n]
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(sizes > k)
        out[more] |= raw[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


class TokenFiles:
    """A written corpus: the folder of its runs and its ids in rank order."""

    def __init__(self, runs: DataFrame, ranks: np.ndarray):
        self.runs, self.ranks = runs, ranks

    def documents(self) -> DataFrame:
        """Decode the files: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, start counting all ids before it."""
        n = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
        runs = self.runs.select("part", "run", n.alias("n"))
        within = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        parts = runs.groupBy("part").agg(F.sum("n").alias("n"))  # one row per file
        order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("_files"))
        starts = runs.withColumn("_runs", F.coalesce(F.sum("n").over(within), F.lit(0))).join(parts, "part")
        starts = starts.select("part", "run", (F.col("_files") + F.col("_runs")).alias("_start"))
        read = self.runs.mapInArrow(_read(self.ranks), READ)
        return read.join(starts, ["part", "run"]).select(
            "doc_id", (F.col("before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32")


def write_token_files(docs: DataFrame, tokenizer: str | None = None) -> TokenFiles:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and store it as token files.

    Each document's ids end with id 1; a null or empty text has that id
    alone. Documents without an id come first, and rows that repeat a
    ``doc_id`` follow each other. An empty table makes files without runs.
    """
    spark = docs.sparkSession
    work = Work(spark, "token-files")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = partitions(spark)
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    encoded = docs.mapInArrow(_encode(tokenizer or default_tokenizer(), bounds), "part int, doc_id bigint, ids binary")
    sorted_docs = encoded.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id", "ids")
    staged = work.keep(sorted_docs.mapInArrow(_gather, RUNS), "ids")
    counts = staged.select("ids").mapInArrow(_count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    ranks = np.array([r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()], np.uint32)  # one row per vocabulary id
    coded = work.keep(staged.mapInArrow(_code(ranks), CODED), "runs")
    work.drop("ids")
    return TokenFiles(coded, ranks)


def _encode(tokenizer: str, bounds: list[int]) -> Callable:
    edges = np.array(bounds, np.int64)

    def run(batches):
        encode = WordEncoder(tokenizer)
        for whole in batches:
            for batch in slices(whole, 1):
                ids, at = with_end(*encode(batch.column(1)))
                narrow = ids.astype("<u2" if len(ids) == 0 or ids.max() < 1 << 16 else "<u4")
                data, width = memoryview(narrow).cast("B"), narrow.itemsize
                doc = batch.column(0)
                known = np.asarray(doc.is_valid())
                part = np.where(known, np.searchsorted(edges, doc.fill_null(0).to_numpy(), side="left"), 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), doc,
                     pa.array([bytes([width]) + data[a * width : b * width] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary())],
                    names=["part", "doc_id", "ids"])
    return run


def _ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def _gather(batches):
    """Join consecutive documents of one part into runs of about ``RUN_TOKENS`` ids."""
    part, number, docs, texts, size = None, 0, [], [], 0

    def done():
        ids = np.concatenate(texts)
        narrow = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
             pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([bytes([narrow.itemsize]) + narrow.tobytes()], pa.binary())],
            names=["part", "run", "doc_ids", "sizes", "ids"])

    for batch in batches:
        for p, doc, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if docs and (p != part or size >= RUN_TOKENS):
                yield done()
                number, docs, texts, size = number + 1, [], [], 0
            part = p
            docs.append(doc)
            texts.append(_ids(data))
            size += len(texts[-1])
    if docs:
        yield done()


def _count(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for data in batch.column(0):
            n = np.bincount(_ids(data.as_py()))
            total, n = (total, n) if len(total) >= len(n) else (n, total)
            total[: len(n)] += n
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], names=["id", "n"])


def _code(ranks: np.ndarray) -> Callable:
    rank = np.zeros(int(ranks.max(initial=0)) + 1, np.uint32)
    rank[ranks] = np.arange(len(ranks))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                control, data = encode_ranks(rank[_ids(batch.column(4)[i].as_py())])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, 1) for c in batch.columns[:4]), pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                    names=["part", "run", "doc_ids", "sizes", "control", "data"])
    return run


def _read(ranks: np.ndarray) -> Callable:
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part, number, docs, sizes, control, data = (c[i].as_py() for c in batch.columns)
                ends = np.cumsum(sizes)
                ids = memoryview(ranks[decode_ranks(control, data, int(ends[-1]))].astype("<u4")).cast("B")
                before = (ends - sizes).tolist()
                crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(before, ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array([part] * len(docs), pa.int32()), pa.array([number] * len(docs), pa.int32()),
                     pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "part", "run", "before", "n_tokens", "ids_crc32"])
    return run
