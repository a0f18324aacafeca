"""Finds documents that share nearly all word shingles.

One-permutation MinHash splits the hash range into bins and keeps the least
shingle of each; an empty bin borrows from a bin picked by its own random
probes, the same for every document. Runs of bins form bands, and documents
that agree on a band meet in a bucket. A bucket proposes a star, one link from
each member to the smallest, so pairs grow with the number of members. Each
proposed link is checked on the full shingle sets.

Members that don't link with their centre may still link with each other. The
shingles in which each of them differs from the centre tell the exact
similarity of any two of them, so these differences are compared in blocks,
and only links that join something come out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.llm.components import connected_components
from wafermill.llm.marks import may_match
from wafermill.llm.shingles import shingle_sets
from wafermill.llm.tokens import slices
from wafermill.llm.work import Work

ROWS, BANDS = 5, 24
BINS = ROWS * BANDS
BLOCK, BLOCK_BYTES = 512, 32 << 20  # members of a star compared at once, and the room that their differences may take
COLUMNS = 4096  # shingles counted at once
SLICE_BYTES = 4 << 20  # text turned into shingles at once
_PROBES = np.random.default_rng(7).integers(0, BINS, (400, BINS))

MARKS = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links, itself included) and ``kept``
    (true for that smallest one). Documents without words link with nothing;
    rows that repeat a ``doc_id`` are one document. Rows without a ``doc_id``
    can't be linked: they have a null component and are kept.
    """
    work = Work(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    marks = work.keep(texts.mapInArrow(_marks(width), MARKS), "marks")
    # equal sets are one class, however many documents have them
    named = marks.where("n_shingles > 0 and doc_id is not null")
    classes = work.keep(named.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands")), "classes")
    members = classes.select("rep", F.posexplode("bands").alias("band", "key"))
    centres = members.groupBy("band", "key").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = work.keep(members.join(centres, ["band", "key"]), "members")
    star = members.where("rep <> centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
    ids = members.select(F.col("rep").alias("doc_id")).distinct()
    asked = may_match(texts, ids, "_asked", "doc_id").where("_asked").drop("_asked")
    sets = work.keep(asked.join(ids, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id bigint, shingles binary")
                     .dropDuplicates(["doc_id"]), "sets")
    stars = work.keep(_compared(star, sets, percent), "stars")
    links = stars.where("linked").select("a", "b").union(_between_members(stars, percent))
    found = connected_components(work, links, "components")
    work.drop("members", "sets", "stars")
    roots = classes.select("digest", "rep").join(found.withColumnRenamed("id", "rep"), "rep", "left")
    roots = roots.select("digest", F.coalesce("component", "rep").alias("component_id"))
    out = marks.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    out = out.join(roots, "digest", "left").withColumn("component_id", F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _marks(width: int) -> Callable:
    def run(batches):
        for whole in batches:
            for batch in slices(whole, 1, SLICE_BYTES):
                sets = shingle_sets(batch.column(1), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([_bands(_bins(s)) for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "bands"])
    return run


def _bins(shingles: np.ndarray) -> np.ndarray:
    """The least shingle of each bin, shortened to 32 bits; empty bins borrow one."""
    out = np.zeros(BINS, np.uint32)
    if not len(shingles):
        return out
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    at = np.searchsorted(bins, np.arange(BINS))
    filled = at < len(bins)
    filled[filled] = bins[at[filled]] == np.flatnonzero(filled)
    out[filled] = (shingles[at[filled]] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    empty = np.flatnonzero(~filled)
    if len(empty):
        hit = filled[_PROBES[:, empty]]
        source = _PROBES[hit.argmax(0), empty]
        source[~hit.any(0)] = np.flatnonzero(filled)[0]
        out[empty] = out[source]
    return out


def _bands(bins: np.ndarray) -> np.ndarray:
    wide = bins.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    key = np.zeros(BANDS, np.uint64)
    for k in range(ROWS):
        key = (key ^ wide[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def _sets(width: int) -> Callable:
    def run(batches):
        for whole in batches:
            for batch in slices(whole, 1, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), width)], pa.binary())],
                    names=["doc_id", "shingles"])
    return run


def _alike(sizes: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with so many members together, and so many in one of them only, are similar enough."""
    return 100 * (sizes - differing) >= percent * (sizes + differing)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair with whether it is a link, the size of the first set, and the shingles that one of both sets lacks."""
    def run(batches):
        for batch in batches:
            sizes, differences, linked = [], [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                differs = np.setxor1d(x, y, assume_unique=True)
                sizes.append(len(x))
                differences.append(differs.tobytes())
                linked.append(bool(_alike(len(x) + len(y), len(differs), percent)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(differences, pa.binary())],
                names=["a", "b", "linked", "size", "differs"])

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    found = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return found.mapInArrow(run, "a bigint, b bigint, linked boolean, size bigint, differs binary")


def _between_members(stars: DataFrame, percent: int) -> DataFrame:
    """Links between members of one star, but for pairs that both link with its centre.

    Members without a link to the centre and those with one are dealt to blocks
    of their own. Every pair of blocks meets in one group, except two of the
    linked kind.
    """
    room = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.length("differs")) / BLOCK_BYTES)).cast("int")
    blocks = stars.groupBy("b", "linked").agg(room.alias("n"))
    blocks = blocks.groupBy("b").agg(F.coalesce(F.max(F.when(~F.col("linked"), F.col("n"))), F.lit(0)).alias("free"),
                                     F.coalesce(F.max(F.when(F.col("linked"), F.col("n"))), F.lit(0)).alias("tied"))
    dealt = stars.join(blocks.where("free > 0"), "b")
    slot = F.xxhash64("a")
    own = F.when(F.col("linked"), F.col("free") + F.pmod(slot, F.col("tied"))).otherwise(F.pmod(slot, F.col("free")))
    last = F.when(F.col("linked"), F.col("free")).otherwise(F.col("free") + F.col("tied")) - 1
    dealt = dealt.withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    dealt = dealt.select("b", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "a", "size", "differs")

    def run(table: pa.Table) -> pa.Table:
        first = np.flatnonzero(table["own"].to_numpy() == table["i"][0].as_py())
        second = np.flatnonzero(table["own"].to_numpy() == table["j"][0].as_py())
        ids, sizes = table["a"].to_numpy(), table["size"].to_numpy()
        own = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["differs"].combine_chunks()]
        lengths = np.array([len(v) for v in own])
        differing = lengths[first][:, None] + lengths[second] - 2 * _common(own, first, second)
        x, y = np.nonzero(_alike(sizes[first][:, None] + sizes[second], differing, percent))
        return _spanning(ids[first[x]], ids[second[y]])

    # dealt anew, or all blocks of one star would stay in the task that counted them
    return dealt.repartition("b", "i", "j").groupBy("b", "i", "j").applyInArrow(run, "a bigint, b bigint")


def _common(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many members each of the first sets shares with each of the second ones."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(first), len(second)), np.int64)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        out += (has[first] @ has[second].T).astype(np.int64)
    return out


def _spanning(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Fewer links that connect the same documents: one from each to the smallest it reaches."""
    ids, ends = np.unique(np.stack([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    least = np.arange(len(ids))
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            break
    own = least != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[own], pa.int64()), "b": pa.array(ids[least[own]], pa.int64())})
