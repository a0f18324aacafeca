"""Packs tokenised documents into training sequences of fixed length, leaving little room unused.

Pieces of equal length are interchangeable, so the packing is planned on the
counts of each length, which never exceed ``capacity`` numbers however many
documents there are. Each bin starts with the longest length left; subset sums
over the other lengths, kept as bits of one integer, give the fullest
combination that fits. It is used as often as the counts allow and then taken
away, so every combination exhausts a length and the plan stays short.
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

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLAN = ["length", "rank", "times", "each", "sequence", "offset"]


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Combinations of lengths that use up ``counts``, as rows of ``PLAN``.

    A row says: from the ``rank``-th piece of ``length`` on, ``times``
    sequences starting at number ``sequence`` take ``each`` pieces, the first
    at ``offset``. Lengths must lie between 1 and ``capacity``.
    """
    left = {size: n for size, n in sorted(counts.items(), reverse=True) if n}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        take = _fullest(left, capacity)
        times = min(left[size] // n for size, n in take)
        offset = 0
        for size, n in take:
            rows.append((size, used[size], times, n, sequence, offset))
            offset += size * n
            used[size] += times * n
            left[size] -= times * n
            if not left[size]:
                del left[size]
        sequence += times
    return np.array(rows, np.int64).reshape(-1, len(PLAN))


def _fullest(left: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """The longest length left, joined by those that fill its bin best."""
    first = next(iter(left))
    room = capacity - first
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for size, n in left.items():
        n -= size == first
        if size > room or n <= 0:
            continue
        n = min(n, room // size)
        taken = 1
        while n and not sums >> room & 1:  # powers of two make up any number up to n
            part = min(taken, n)
            new = (sums | sums << (size * part)) & mask
            if new != sums:
                steps.append((size, part, sums))
                sums = new
            n -= part
            taken *= 2
        if sums >> room & 1:
            break
    total, take = sums.bit_length() - 1, {first: 1}
    for size, part, before in reversed(steps):
        if not before >> total & 1:
            total -= size * part
            take[size] = take.get(size, 0) + part
    return list(take.items())


def cut_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Each document's ids end with id 1. Only documents of more than
    ``capacity`` ids are cut; a null or empty text has the end id alone.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer or default_tokenizer(), capacity), PIECES)


def _cut(tokenizer: str, capacity: int) -> Callable:
    def run(batches):
        encode = WordEncoder(tokenizer)
        for whole in batches:
            for batch in slices(whole, 1):
                ids, bounds = with_end(*encode(batch.column(1)))
                sizes = np.diff(bounds)
                cuts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), cuts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                at = 4 * (bounds[doc] + start)
                crc = [zlib.crc32(data[a : a + 4 * n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, gapless from 0.

    ``pieces`` has ``doc_id`` and ``length`` between 1 and ``capacity``; its
    columns are kept. Rows may repeat. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    work = Work(spark, "packing")
    salts = 4 * partitions(spark)
    # a third of all pieces may have one length, so ranks are counted per slice of a length
    rows = work.keep(pieces.withColumn("_slice", F.pmod(F.xxhash64(*pieces.columns), F.lit(salts)).cast("int")), "pieces")
    counts = rows.groupBy("length", "_slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = work.keep(counts.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))), "offsets")
    lengths = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity``
    place = _place(plan_bins(lengths, capacity))
    inner = Window.partitionBy("length", "_slice").orderBy(*pieces.columns)
    ranked = rows.withColumn("_rank", F.row_number().over(inner) - 1).join(
        offsets.select("length", "_slice", "_before"), ["length", "_slice"])
    schema = pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    out = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_before")).cast("long").alias("_rank")).mapInArrow(place, schema)
    return work.keep(out, "packed")


def _place(plan: np.ndarray) -> Callable:
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    wide = np.int64(1) << 42

    def run(batches):
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            rank = batch.column(batch.num_columns - 1).to_numpy()
            row = plan[np.searchsorted(plan[:, 0] * wide + plan[:, 1], length * wide + rank, side="right") - 1]
            nth = rank - row[:, 1]
            sequence, offset = row[:, 4] + nth // row[:, 3], row[:, 5] + nth % row[:, 3] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    return run
