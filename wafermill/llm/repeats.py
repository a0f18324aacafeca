"""Removes long byte strings that a corpus holds more than once.

Every position of every text starts a suffix. Two suffixes that agree on
their first ``length`` bytes are repeats, and the bytes they share go.
Ordering all suffixes at once would move the whole corpus many times, so the
order is built blockwise, one bucket of suffixes at a time:

1. A difference cover picks a twelfth of all positions such that any two
   suffixes meet it at the same small distance. Strings starting at the
   picked positions are ranked bucket by bucket; most of them are unique.
2. A suffix can be a repeat only where a picked position just after it has a
   rank held twice. Only those suffixes are sorted to full depth, again one
   bucket at a time.

Suffixes travel as 64-bit fingerprints of their first bytes, packed in sorted
runs per block of documents. A string repeated inside a block is sent once,
so no bucket grows with the number of copies of one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.llm.rolling import WindowHash
from wafermill.llm.work import Work, partitions

# Perfect difference sets: every distance modulo the period occurs between two members.
COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
BLOCK_BYTES = 3 << 20
BUCKET_BYTES = 24 << 20
_ZSTD = pa.Codec("zstd", 1)

BLOCKS = "block string, doc_ids array<bigint>, sizes array<bigint>, data binary"
KEYS = "bucket int, block string, n bigint, keys binary"
MARKS = "block string, bucket int, n bigint, marks binary"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame, length: int = 200, with_text: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Strings
    never cross documents and are judged on the input. Returns one row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` of the remaining bytes and, on request,
    those bytes as ``kept``. A null text counts as empty; texts shorter than
    ``length`` lose nothing; repeated rows are copies of each other and lose
    everything from ``length`` bytes on.
    """
    spark = docs.sparkSession
    work = Work(spark, "repeats")
    plan = _Plan(length)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    blocks = work.keep(texts.mapInArrow(_pack, BLOCKS), "blocks")
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    share = len(plan.cover) / plan.period

    def ranked(keys: DataFrame) -> DataFrame:
        return keys.groupBy("bucket").applyInArrow(_rank, MARKS)

    n = max(partitions(spark), int(total * share * 8 / BUCKET_BYTES) + 1)
    first = work.keep(_by_block(ranked(blocks.mapInArrow(plan.sample_keys(n), KEYS))), "ranks")
    n = max(partitions(spark), int(total * 8 / BUCKET_BYTES / 4) + 1)
    second = work.keep(
        _by_block(ranked(_with(blocks, first).mapInArrow(plan.suffix_keys(n), KEYS))), "suffixes")
    done = work.keep(_with(blocks, second).mapInArrow(plan.cut(with_text), RESULT), "result")
    work.drop("blocks", "ranks", "suffixes")
    return done if with_text else done.drop("kept")


def _with(blocks: DataFrame, marks: DataFrame) -> DataFrame:
    return blocks.join(marks, "block", "left")


def _by_block(marks: DataFrame) -> DataFrame:
    return marks.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "marks"))).alias("answers"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather whole texts into compressed blocks of about ``BLOCK_BYTES``."""
    import uuid

    ids, parts, size = [], [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"block": uuid.uuid4().hex, "doc_ids": ids, "sizes": [len(p) for p in parts],
              "data": _squeeze(b"".join(parts))}],
            schema=pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                              ("sizes", pa.list_(pa.int64())), ("data", pa.binary())]))

    for batch in batches:
        for doc_id, data in zip(batch.column(0), batch.column(1), strict=True):
            data = data.as_py()
            if size and size + len(data) > BLOCK_BYTES:
                yield block()
                ids, parts, size = [], [], 0
            ids.append(doc_id.as_py())
            parts.append(data)
            size += len(data)
    if ids:
        yield block()


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def _expand(data: bytes) -> bytes:
    return _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed gaps, byte planes apart."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    return _squeeze(gaps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_expand(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _rank(table: pa.Table) -> pa.Table:
    """Sort one bucket's keys and tell each block which of its own are held by another block, and which it holds first.

    Keys are distinct within a block. Rows of bucket below 0 are notes that a
    block left for itself; they pass through.
    """
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    if rows and rows[0]["bucket"] < 0:
        return _marks([(r["block"], r["bucket"], r["n"], r["keys"]) for r in rows])
    runs = [_unpack_keys(r["keys"]) for r in rows]
    keys = np.concatenate(runs) if runs else np.empty(0, np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    shared, first = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    shared[1:] |= same
    shared[:-1] |= same
    first[1:] = ~same
    marks = np.empty(len(keys), np.uint8)
    marks[order] = shared + 2 * first.astype(np.uint8)
    out, at = [], 0
    for r, run in zip(rows, runs, strict=True):
        own = marks[at : at + len(run)]
        at += len(run)
        bits = np.concatenate([np.packbits(own & 1), np.packbits(own >> 1)])
        out.append((r["block"], r["bucket"], len(run), _squeeze(bits.tobytes())))
    return _marks(out)


def _marks(rows: list[tuple]) -> pa.Table:
    kinds = (pa.string(), pa.int32(), pa.int64(), pa.binary())
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                    names=["block", "bucket", "n", "marks"])


class _Block:
    """One block's texts and where each starts."""

    def __init__(self, row: dict):
        self.ids = row["doc_ids"]
        self.data = np.frombuffer(_expand(row["data"]), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)]).astype(np.int64)

    def left(self) -> np.ndarray:
        """Bytes from each position to the end of its text."""
        sizes = np.diff(self.starts)
        return np.repeat(self.starts[1:], sizes) - np.arange(len(self.data))

    def offset(self) -> np.ndarray:
        """Position of each byte in its text."""
        return np.arange(len(self.data)) - np.repeat(self.starts[:-1], np.diff(self.starts))

    def digests(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts that can hold a repeat, and a key of each whole text."""
        long = np.flatnonzero(np.diff(self.starts) >= length)
        view = memoryview(self.data)
        keys = [int.from_bytes(hashlib.blake2b(view[self.starts[i] : self.starts[i + 1]], digest_size=8).digest(), "little")
                for i in long]
        return long, np.array(keys, np.uint64)


class _Plan:
    def __init__(self, length: int):
        self.length = length
        self.period = max((v for v in COVERS if v <= 0.7 * length), default=None)
        if self.period is None:
            raise ValueError("length must be at least 10")
        self.cover = COVERS[self.period]
        self.depth = length - self.period + 1  # what two equal suffixes still share at the picked position

    def _samples(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Picked positions and the keys of the strings that start there."""
        picked = np.zeros(self.period, bool)
        picked[list(self.cover)] = True
        hashes = WindowHash(self.depth)(block.data)
        at = np.flatnonzero(picked[block.offset() % self.period] & (block.left() >= self.depth))
        return at, hashes[at]

    def sample_keys(self, buckets: int) -> Callable:
        def run(batches):
            for row in _rows(batches):
                block = _Block(row)
                _, samples = self._samples(block)
                _, texts = block.digests(self.length)
                yield _deal(row["block"], np.concatenate([samples, texts]), buckets)
        return run

    def _open(self, block: _Block, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes to sort to full depth, and texts that another text equals.

        Equal texts are repeats from end to end; only the first of them
        speaks for its suffixes.
        """
        at, samples = self._samples(block)
        long, texts = block.digests(self.length)
        shared, first = _answer(np.concatenate([samples, texts]), answers)
        n = len(samples)
        once = np.zeros(len(texts), bool)  # the first of equal texts in this block
        once[np.unique(texts, return_index=True)[1]] = True
        equal, spoken_for = long[shared[n:]], long[~(first[n:] & once)]
        hits = np.zeros(len(block.data) + self.period + 1, np.int32)
        hits[at[shared[:n]] + 1] = 1
        sums = np.cumsum(hits)
        near = sums[self.period : self.period + len(block.data)] > sums[: len(block.data)]
        near &= block.left() >= self.length
        for i in spoken_for:
            near[block.starts[i] : block.starts[i + 1]] = False
        return near, equal

    def suffix_keys(self, buckets: int) -> Callable:
        def run(batches):
            for row in _rows(batches):
                block = _Block(row)
                near, equal = self._open(block, row["answers"])
                keys = WindowHash(self.length)(block.data)[near[: max(0, len(near) - self.length + 1)]]
                yield _deal(row["block"], keys, buckets)
                note = np.packbits(near).tobytes()
                yield _keys([(-1 - int(row["block"][:8], 16) % buckets, row["block"], len(equal),
                              _squeeze(np.asarray(equal, np.int64).tobytes() + note))])
        return run

    def cut(self, with_text: bool) -> Callable:
        def run(batches):
            for row in _rows(batches):
                block, (note, *answers) = _Block(row), row["answers"]
                size, told = len(block.data), _expand(note["marks"])
                equal = np.frombuffer(told[: 8 * note["n"]], np.int64)
                near = np.unpackbits(np.frombuffer(told[8 * note["n"] :], np.uint8), count=size).astype(bool)
                at = np.flatnonzero(near)
                shared, _ = _answer(WindowHash(self.length)(block.data)[at] if len(at) else np.empty(0, np.uint64), answers)
                step = np.zeros(size + 1, np.int32)
                step[at[shared]] += 1
                step[at[shared] + self.length] -= 1
                gone = np.cumsum(step[:size]) > 0
                for i in equal:
                    gone[block.starts[i] : block.starts[i + 1]] = True
                yield _cut_rows(block, gone, with_text)
        return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _keys(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.string(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                      names=["bucket", "block", "n", "keys"])


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _deal(name: str, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A block's distinct keys, cut by value into one sorted run per bucket."""
    keys = _distinct(keys)
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    runs = np.split(keys, cuts) if len(keys) else []
    return _keys([(int(((int(r[0]) >> 32) * buckets) >> 32), name, len(r), _pack_keys(r)) for r in runs])


def _answer(keys: np.ndarray, answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its string occurs again anywhere, and whether this block holds it first."""
    own = np.sort(keys)
    if not len(own):
        return np.zeros(0, bool), np.zeros(0, bool)
    new = np.concatenate([[True], own[1:] != own[:-1]])
    distinct = own[new]
    again = np.diff(np.append(np.flatnonzero(new), len(own))) > 1
    shared, first = [], []
    for a in answers:
        bits = np.unpackbits(np.frombuffer(_expand(a["marks"]), np.uint8).reshape(2, -1), axis=1, count=a["n"])
        shared.append(bits[0])
        first.append(bits[1])
    at = np.searchsorted(distinct, keys)
    return (np.concatenate(shared).astype(bool) | again)[at], np.concatenate(first).astype(bool)[at]


def _cut_rows(block: _Block, gone: np.ndarray, with_text: bool) -> pa.RecordBatch:
    edge = np.diff(gone.astype(np.int8), prepend=0) == 1
    edge[block.starts[:-1][np.diff(block.starts) > 0]] |= gone[block.starts[:-1][np.diff(block.starts) > 0]]
    runs = np.concatenate([[0], np.cumsum(edge)])
    removed = np.concatenate([[0], np.cumsum(gone)])
    s, e = block.starts[:-1], block.starts[1:]
    kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(s, e, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(block.ids, pa.int64()), pa.array(e - s), pa.array(removed[e] - removed[s]),
         pa.array(runs[e] - runs[s]), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
         pa.array(kept if with_text else [None] * len(kept), pa.binary())],
        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
