"""Aligns the tokens that two tokenizers make of the same texts.

One tokenizer is a byte-level BPE of the ``tokenizers`` library (side A), the
other a sentencepiece model (side B). Both see a text with one space put
before it. Where a token of A and a token of B end at the same byte, the text
is cut, so that each group holds the fewest tokens of both sides that spell
the same bytes. Tokens of a group whose bytes overlap are linked. How often
two ids are linked in the whole corpus tells which ids correspond.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafermill.llm.tokens import slices
from wafermill.llm.work import Work

BLOCK_BYTES = 4 << 20  # text whose links are counted together before they are shuffled
MAX_WORDS = 400_000  # words whose alignment a worker remembers; results don't depend on it
# a single space between other characters: no token of either side reaches across it from the left
_GAP = re.compile(r"(?<=\S) (?=\S)")

BLOCKS = """block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    words binary, pairs array<bigint>, counts array<bigint>, links binary, bounds binary"""
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def default_tokenizers() -> tuple[str, str]:
    """Paths of both tokenizers in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before every offset at which tokens of both sides end."""
    a_index, b_index = (dict(zip(ends.tolist(), range(1, len(ends) + 1), strict=True)) for ends in (a_ends, b_ends))
    common = sorted(a_index.keys() & b_index.keys())
    return tuple(np.fromiter(map(index.__getitem__, common), np.int64, len(common)) for index in (a_index, b_index))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens of both sides, and where each overlap ends.

    Between two neighbouring ends of either side lies one token of each.
    """
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), ends


def _byte_level(token: str, byte_of: dict[str, int]) -> bytes:
    return bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()


def _byte_table() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


class Aligner:
    """Aligns texts word by word and remembers the words it has seen."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings are plain text
        self.b = SentencePieceProcessor(model_file=piece_path)
        table = _byte_table()
        size = self.a.get_vocab_size()
        self.a_bytes = [_byte_level(self.a.id_to_token(i) or "", table) for i in range(size)]
        self.b_bytes = [_piece(self.b, i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(part) for part in own]) for own in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.names, self.last_names, self.closing_names = (np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;")
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and of B, groups, links; all -1 where bytes got lost
        self.pairs = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)

    def _spelled(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Which words' tokens spell exactly a space and the word on both sides."""
        whole = (" " + " ".join(words)).encode()
        if all(b"".join([table[i] for own in ids for i in own]) == whole for ids, table in ((a, self.a_bytes), (b, self.b_bytes))):
            return np.ones(len(words), bool)
        return np.array([
            b"".join([self.a_bytes[i] for i in own_a]) == b"".join([self.b_bytes[i] for i in own_b]) == b" " + word.encode()
            for word, own_a, own_b in zip(words, a, b, strict=True)])

    def _learn(self, words: list[str]) -> None:
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        good = self._spelled(words, a, b)
        sizes = np.full((len(words), 4), -1, np.int64)
        a, b = (np.array([i for own, ok in zip(ids, good, strict=True) if ok for i in own], np.int64) for ids in (a, b))
        word_ends = np.cumsum([len(w.encode()) + 1 for w, ok in zip(words, good, strict=True) if ok])
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_cuts, b_cuts = common_cuts(a_ends, b_ends)
        a_at, b_at, ends = overlaps(a_ends, b_ends)
        before = [np.searchsorted(e, word_ends, side="right") for e in (a_ends, b_ends, a_ends[a_cuts - 1], ends)]
        sizes[good] = np.diff(np.stack(before, 1), axis=0, prepend=0)

        # every group's ids of A, then those of B, each with the mark that follows it
        text, b_before = np.empty(len(a) + len(b), object), np.append(0, b_cuts)[:-1]
        text[np.arange(len(a)) + np.repeat(b_before, np.diff(a_cuts, prepend=0))] = self.names[a]
        text[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = self.names[b]
        text[a_cuts + b_before - 1] = self.last_names[a[a_cuts - 1]]
        text[a_cuts + b_cuts - 1] = self.closing_names[b[b_cuts - 1]]
        text, at = text.tolist(), 0
        for word, n in zip(words, (sizes[:, 0] + sizes[:, 1]).tolist(), strict=True):
            self.slots[word] = len(self.groups)
            self.groups.append("".join(text[at : at + max(n, 0)]))
            at += max(n, 0)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pairs = np.concatenate([self.pairs, a[a_at] << 32 | b[b_at]])
        self.bounds = np.concatenate([[0], np.cumsum(np.maximum(self.sizes[:, 3], 0))])

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The slots of each text's words in ``groups``, ``sizes`` and ``bounds``; none where bytes got lost."""
        if len(self.slots) > MAX_WORDS:
            self._forget()
        words = [_GAP.split(t) if t else [] for t in texts]
        new = list(dict.fromkeys(w for own in words for w in own if w not in self.slots))
        if new:
            self._learn(new)
        out = [np.fromiter(map(self.slots.__getitem__, own), np.int64, len(own)) for own in words]
        return [own if (self.sizes[own] >= 0).all() else own[:0] for own in out]


@cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(byte_path, piece_path)


def align_tokens(docs: DataFrame, tokenizers: tuple[str, str] | None = None, digest: bool = False) -> DataFrame:
    """Align both tokenizers' tokens in every whole ``text`` of ``docs``.

    Returns per row ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (overlapping tokens), ``groups`` and two sums over its links:
    ``count_sum`` adds up how many links of the corpus join the same two ids;
    ``n_best`` counts the links whose ids are joined as often as the B id is
    joined with any. ``groups`` reads ``a1,a2|b1;a3|b2,b3``, or is its SHA-256
    in hexadecimal with ``digest``.

    Null and empty texts, and texts that a tokenizer doesn't keep byte for
    byte, have no tokens: zeros and an empty ``groups``, never hashed. Repeated
    rows are aligned and counted each; other columns are ignored. ``tokenizers``
    are the paths of the byte-level and of the sentencepiece file.
    """
    work = Work(docs.sparkSession, "alignment")
    paths = tokenizers or default_tokenizers()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = work.keep(rows.mapInArrow(_blocks(paths, digest), BLOCKS), "blocks")

    pairs = blocks.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("n"))
    # one row per id of A at most for each id of B
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    counts = counts.select("pair", "n", (F.col("n") == F.max("n").over(same_b)).alias("best"))
    known = pairs.drop("n").join(counts, "pair").select(F.col("block").alias("of_block"), "at", "n", "best")
    own = blocks.drop("pairs", "counts")
    return own.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_sum_links, ALIGNED)


def _blocks(paths: tuple[str, str], digest: bool) -> Callable:
    """Per block of texts, one row for each text and one with the links of the block's words."""
    def run(batches):
        from pyspark import TaskContext

        align, block = _aligner(*paths), TaskContext.get().partitionId() << 32
        finish = (lambda text: hashlib.sha256(text.encode()).hexdigest()) if digest else str
        for whole in batches:
            for batch in slices(whole, 1, BLOCK_BYTES):
                found = align(batch.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, found)])
                used, local = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_inverse=True)
                sizes = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(align.sizes[used][local], 0)])
                sizes = sizes[ends[1:]] - sizes[ends[:-1]]
                groups = [finish("".join(map(align.groups.__getitem__, own.tolist()))[:-1]) if len(own) else "" for own in found]
                local = local.astype("<u4")
                n = batch.num_rows
                rows = [pa.array([block] * n, pa.int64()), batch.column(0), *(pa.array(c) for c in sizes.T),
                        pa.array(groups, pa.string()),
                        pa.array([local[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())]
                yield _batch(rows)
                if len(used):
                    yield _batch(_block_links(align, used, local, block))
                block += 1

    return run


def _batch(columns: list[pa.Array]) -> pa.RecordBatch:
    fields = [f.strip().split(" ")[0] for f in BLOCKS.split(",")]
    kinds = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    n = len(columns[0])
    columns = columns + [pa.nulls(n, k) for k in kinds[len(columns):]]
    return pa.RecordBatch.from_arrays(columns, names=fields)


def _block_links(align: Aligner, used: np.ndarray, local: np.ndarray, block: int) -> list[pa.Array]:
    """The block's distinct pairs of ids with their number of links, and which pairs each distinct word links."""
    sizes = align.sizes[used, 3]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    where = np.arange(bounds[-1]) + np.repeat(align.bounds[used] - bounds[:-1], sizes)
    pairs, links = np.unique(align.pairs[where], return_inverse=True)
    times = np.repeat(np.bincount(local, minlength=len(used)), sizes)
    counts = np.bincount(links, times, len(pairs)).astype(np.int64)
    one = [pa.array([block], pa.int64()), *(pa.nulls(1, pa.int64()) for _ in range(5)), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary())]
    return [*one, pa.array([pairs], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
            pa.array([links.astype("<u4").tobytes()], pa.binary()), pa.array([bounds.astype("<u4").tobytes()], pa.binary())]


def _sum_links(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts over each text's links."""
    header = docs.filter(pc.is_valid(docs["bounds"]))
    docs = docs.filter(pc.is_valid(docs["words"]))
    out = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    sums = np.zeros((docs.num_rows, 2), np.int64)
    if header.num_rows:
        known = known.sort_by("at")
        values = np.stack([known["best"].to_numpy().astype(np.int64), known["n"].to_numpy()], 1)
        links, bounds = (np.frombuffer(header[c][0].as_py(), "<u4") for c in ("links", "bounds"))
        totals = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(values[links], 0)])
        per_word = totals[bounds[1:]] - totals[bounds[:-1]]
        for i, words in enumerate(docs["words"]):
            sums[i] = per_word[np.frombuffer(words.as_py(), "<u4")].sum(0)
    out = out.append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))
    return out.append_column("groups", docs["groups"])
