"""Rejects texts whose characters and words are spread unlike those of their language.

A language's reference says how often each class of characters and each of its
common words occurs in all texts of that language. A text is held against
every reference by Jensen-Shannon distance (0: spread alike, 1: nothing in
common). Plain counts of symbols, repeated lines and repeated passages come
with the verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.llm.tokens import slices

COMMON = 0.005  # share of a language's words from which a word is common: 200 words at most
MAX_LANGUAGES = 1000  # languages that get a reference, those with the most words first
FARTHEST = 0.2  # distance up to which a very long text counts as spread like its language
CHANCE = 2  # short texts may be farther off, by this many times what chance alone gives
MIN_WORDS = 20  # shorter texts fail
MIN_COMPARED = 40  # words from which the choice of words is compared too
WINDOW = 8  # words of a passage that counts as repeated
SLICE_BYTES = 4 << 20  # text judged at once
MAX_REPEATED = 30  # percent of words in repeated passages beyond which a text fails

_WHITE = b" \t\n\v\f\r"
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "'\"()[]-")
_MARKS, _LETTERS, _INNER = len(_CLASSES), len(_CLASSES) + 1, len(_CLASSES) + 2
_CLASS = np.full(256, _MARKS)  # what is in no other class
for _i, _chars in enumerate(_CLASSES):
    _CLASS[list(_chars.encode())] = _i
_CLASS[0xC0:] = _LETTERS  # first bytes of characters beyond ASCII
_CLASS[0x80:0xC0] = _INNER  # their other bytes, which aren't counted
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), list(_WHITE))

FOUND = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, char_distance double, word_distance double, kept boolean"""


@dataclass
class Reference:
    """How the characters and the common words of one language are spread; the last word share is that of all other words."""

    language: str
    chars: np.ndarray
    words: list[str]
    shares: np.ndarray


def char_classes(text: bytes) -> np.ndarray:
    """Number of characters of each class."""
    return np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=_INNER + 1)[:_INNER]


def distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from the reference; 1 for rows without any."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = np.broadcast_to(reference / reference.sum(), p.shape)
    middle = np.maximum((p + q) / 2, 1e-300)

    def part(a: np.ndarray) -> np.ndarray:
        return (a * np.log2(np.maximum(a, 1e-300) / middle)).sum(1)

    return np.where(p.sum(1) > 0, np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1)), 1.0)


def farthest(n_words: np.ndarray, bins: int) -> np.ndarray:
    """The distance that a text of so many words may have over so many bins.

    n draws from the reference itself are about sqrt((bins - 1) / (8 n ln 2))
    away from it, so short texts are given more room.
    """
    return np.sqrt(FARTHEST**2 + CHANCE * (bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1)))


def fit_references(docs: DataFrame, language: str = "lang") -> list[Reference]:
    """References of the languages that the column ``language`` names, from all texts of each.

    Null languages and texts are left out. The driver gets one row per
    language, for the ``MAX_LANGUAGES`` with the most words, and their common words.
    """
    texts = docs.select(F.col(language).cast("string").alias("language"), F.col("text").cast("string").alias("text")).dropna()
    sums = texts.mapInArrow(_sum_classes, "language string, at int, n bigint").groupBy("language")
    sums = sums.pivot("at", list(range(_INNER + 1))).sum("n").where(f"`{_INNER}` > 0")
    spoken = sums.orderBy(F.desc(str(_INNER)), "language").limit(MAX_LANGUAGES).collect()
    if not spoken:
        return []
    least = texts.sparkSession.createDataFrame(
        [(r["language"], COMMON * r[str(_INNER)]) for r in spoken], "language string, least double")
    words = texts.select("language", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    words = words.groupBy("language", "word").agg(F.count("*").alias("n"))
    common: dict[str, list[tuple[str, int]]] = {r["language"]: [] for r in spoken}
    for r in words.join(F.broadcast(least), "language").where("n >= least").orderBy("language", F.desc("n"), "word").collect():
        common[r["language"]].append((r["word"], r["n"]))
    out = []
    for r in spoken:
        own = common[r["language"]]
        others = r[str(_INNER)] - sum(n for _, n in own)
        chars = np.array([r[str(i)] for i in range(_INNER)], float)
        out.append(Reference(r["language"], chars, [w for w, _ in own], np.array([*(n for _, n in own), others], float)))
    return out


def _sum_classes(batches):
    """Per language of a batch, characters of each class and, last, the number of words."""
    for batch in batches:
        sums: dict[str, np.ndarray] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            own = text.as_py()
            sums[language] = sums.get(language, 0) + np.append(char_classes(own), len(own.split()))
        for language, total in sums.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * n, pa.string()), pa.array(range(n), pa.int32()), pa.array(total, pa.int64())],
                names=["language", "at", "n"])


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's text and its place in the list of distinct words, which comes last."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    coded = split.flatten().dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary
    real = pc.not_equal(names, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    return owner[real], codes[real].astype(np.int64), names


def repeated_words(owner: np.ndarray, codes: np.ndarray, n_texts: int, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a passage of ``window`` words (a power of two) found twice or more in it."""
    last = len(codes) - window + 1
    if last <= 0:
        return np.zeros(n_texts, np.int64)
    # equal numbers stand for equal passages of 2, 4, ... words, and at last for those of the same text
    passage, width = codes, 1
    while width < window:
        passage = pd.factorize(passage[:-width] << 32 | passage[width:])[0].astype(np.int64)
        width *= 2
    inside = np.flatnonzero(owner[:last] == owner[window - 1 :])
    same = pd.factorize(owner[inside] << 32 | passage[inside])[0]
    again = inside[np.bincount(same)[same] > 1] if len(same) else inside
    edges = np.bincount(again, minlength=len(codes) + 1) - np.bincount(again + window, minlength=len(codes) + 1)
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=n_texts)


def judge(texts: pa.Array, references: list[Reference]) -> dict[str, np.ndarray]:
    """The columns of ``FOUND`` for each text."""
    texts = pc.fill_null(texts, "")
    n = len(texts)
    owner, codes, names = _split(texts)
    out = {k: np.zeros(n, np.int64) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    out["n_words"] = np.bincount(owner, minlength=n)
    out["n_repeat_words"] = repeated_words(owner, codes, n)
    chars = np.zeros((n, _INNER))
    for i, text in enumerate(texts.cast(pa.binary())):
        raw = text.as_py()
        data = np.frombuffer(raw, np.uint8)
        chars[i] = char_classes(raw)
        out["word_chars"][i] = chars[i].sum() - np.count_nonzero(_SPACE[data])
        out["n_symbols"][i] = np.count_nonzero(_SYMBOL[data])
        lines = [line for line in raw.split(b"\n") if line.strip(_WHITE)]
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED * out["n_words"])

    nearest = np.full((n, 3), np.inf)  # both distances from the nearest reference, and their sum
    passed = np.full(n, not references)
    compared = out["n_words"] >= MIN_COMPARED
    for ref in references:
        bins = len(ref.shares)
        column = pc.fill_null(pc.index_in(names, value_set=pa.array(ref.words, names.type)), bins - 1).to_numpy()
        counts = np.bincount(owner * bins + column[codes], minlength=n * bins).reshape(n, bins)
        by_char, by_word = distances(chars, ref.chars), distances(counts, ref.shares)
        total = by_char + np.where(compared, by_word, 0)
        fits = (by_char <= farthest(out["n_words"], _INNER)) & (~compared | (by_word <= farthest(out["n_words"], bins)))
        closer = total < nearest[:, 2]
        nearest[closer] = np.stack([by_char, by_word, total], 1)[closer]
        passed[closer] = fits[closer]
    known = np.isfinite(nearest[:, 2])
    out["char_distance"], out["word_distance"] = (np.where(known, nearest[:, i], np.nan) for i in (0, 1))
    out["kept"] = passed & ~out["base_failed"]
    return out


def check_spread(docs: DataFrame, references: list[Reference]) -> DataFrame:
    """Judge every whole ``text`` of ``docs``; one row each with ``doc_id`` and the columns of ``FOUND``.

    Words are runs without white space. ``n_symbols`` counts ``#*$%&|<>``,
    ``n_dup_lines`` lines that equal an earlier one of the text, and
    ``n_repeat_words`` words in eight-word passages found twice or more in it.
    ``base_failed`` marks texts of fewer than 20 words and those with over 30 %
    of their words in such passages. Others are kept if they are near enough to
    the reference that they are nearest to; below 40 words only their characters
    count. Null and empty texts have no words and fail. Without any reference
    the distances are NaN and decide nothing. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_judge(shared), f"doc_id bigint, {FOUND}")


def _judge(shared) -> Callable:
    names = [column.split()[0] for column in FOUND.split(",")]

    def run(batches):
        for whole in batches:
            for batch in slices(whole, 1, SLICE_BYTES):
                found = judge(batch.column(1), shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[c]) for c in names)], names=["doc_id", *names])

    return run
