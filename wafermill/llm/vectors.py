"""Links embeddings that point almost the same way, by refining a neighbour graph.

Every vector keeps a short list of its closest neighbours. Lists start from
vectors that fall on the same side of many random planes, and improve by
joining neighbours of neighbours: two vectors close to a third are likely
close to each other. An audit compares a sample of vectors with all others and
asks for more rounds while links are missing. A list that is full of links may
hide more, so it is enlarged by the farthest links known, which lead out of a
dense group. In the end all links within a group are counted in blocks and
never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.llm.components import connected_components
from wafermill.llm.work import Work, partitions

NEIGHBOURS = 10
TABLES = 10  # orders by random planes that start the lists
PLANES = 24
WINDOW = 192  # vectors next to each other in such an order are compared at once
BLOCK = 1024  # members of a group compared at once
AUDITED = 400  # vectors compared with all others
RECALL = 0.995
MAX_ROUNDS = 4

EDGES = "a bigint, b bigint, near double"


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array) and
    ``label``; other columns are ignored. Returns per row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable, itself included) and ``kept`` (true for that one).
    Vectors without a label or an id, null, zero or with missing or infinite
    parts link with nothing, nor do those whose length isn't the most common
    one (the greater of equally common ones). Rows that repeat a ``vec_id`` are one vector.
    """
    spark = vectors.sparkSession
    work = Work(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), F.col("label").cast("long"))
    good = F.expr("vec_id is not null and label is not null and v is not null and size(v) > 0"
                  " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    # equal vectors stand for each other, so only different ones need neighbours
    usable = rows.where(good)
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("v") == (length["length"] if length else 0)).dropDuplicates(["vec_id"])
    classes = work.keep(usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    points = classes.select("id", "label", "v")
    sample = _sample(points)
    graph = work.keep(_best(_starts(points, least), least), "graph0")
    for k in range(1, MAX_ROUNDS + 1):
        new = _refined(points, graph, least)
        if k > 1:
            new = new.union(_starts(points, least, k))
        graph = work.keep(_best(graph.union(new), least), f"graph{k}")
        work.drop(f"graph{k - 1}")
        groups = connected_components(work, graph.where(F.col("near") >= least).select("a", "b"), f"groups{k}")
        if _recall(points, groups, sample, least) >= RECALL:
            break
    counted = work.keep(_counted(classes, groups, least), "links")
    per_class = classes.select("id", "label", "v", "copies").join(counted, "id", "left").join(groups, "id", "left").select(
        "label", "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = _spread(rows.where("vec_id is not null"), usable, per_class)
    return out.union(rows.where("vec_id is null").select("vec_id", F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(True)))


def _spread(rows: DataFrame, usable: DataFrame, per_class: DataFrame) -> DataFrame:
    found = usable.join(per_class, ["label", "v"]).select(F.col("vec_id").alias("id"), "n_links", "component")
    out = rows.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      (component == F.col("vec_id")).alias("kept"))


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if isinstance(column, pa.ChunkedArray) else column.flatten()
    v = flat.to_numpy().reshape(len(column), -1)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _edges(a, b, near) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(near, pa.float64())], names=["a", "b", "near"])


def _best(edges: DataFrame, least: float) -> DataFrame:
    """The closest few neighbours of each vector and, where those are all linked, the farthest linked ones."""
    both = edges.union(edges.select("b", "a", "near"))
    lists = both.distinct().groupBy("a").agg(F.sort_array(F.collect_list(F.struct("near", "b")), False).alias("all"))
    more = F.filter(F.slice("all", NEIGHBOURS + 1, 1 << 30), lambda e: e["near"] >= least)
    farthest = F.slice(more, F.greatest(F.size(more) - NEIGHBOURS + 1, F.lit(1)), F.lit(NEIGHBOURS))
    lists = lists.select("a", F.concat(F.slice("all", 1, NEIGHBOURS), farthest).alias("list"))
    return lists.select("a", F.inline("list")).select("a", "b", "near")


def _starts(points: DataFrame, least: float, seed: int = 0) -> DataFrame:
    """Neighbours among vectors that lie next to each other when ordered by random planes."""
    spark = points.sparkSession

    def codes(batches):
        for batch in batches:
            v = _unit(batch.column(2))
            planes = np.random.default_rng([seed, v.shape[1]]).standard_normal((TABLES, v.shape[1], PLANES))
            for t in range(TABLES):
                code = ((v @ planes[t] > 0) << np.arange(PLANES)).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array([t] * len(v), pa.int32()), batch.column(1), pa.array(code), *[batch.column(i) for i in (0, 2)]],
                                                 names=["t", "label", "code", "id", "v"])

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            at = 0
            while at < len(table):
                part = table.slice(at, WINDOW)
                yield from _closest(part, least)
                if at + WINDOW >= len(table):
                    break
                at += WINDOW // 2
            rest = table.slice(max(0, len(table) - WINDOW // 2)).combine_chunks().to_batches()[0] if len(table) else None

    schema = "t int, label bigint, code bigint, id bigint, v array<double>"
    ordered = points.mapInArrow(codes, schema).repartitionByRange(partitions(spark), "t", "label", "code", "id").sortWithinPartitions("t", "label", "code", "id")
    return ordered.mapInArrow(compare, EDGES)


def _closest(part: pa.Table, least: float):
    ids, label, t = (part[c].to_numpy() for c in ("id", "label", "t"))
    v = _unit(part["v"])
    near = v @ v.T
    near[(label[:, None] != label) | (t[:, None] != t)] = -2
    np.fill_diagonal(near, -2)
    k = min(NEIGHBOURS, len(ids) - 1)
    if k < 1:
        return
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    a, b = np.repeat(np.arange(len(ids)), k), top.ravel()
    good = near[a, b] > -2
    yield _edges(ids[a[good]], ids[b[good]], near[a[good], b[good]])
    full = np.flatnonzero((near >= least).sum(1) > k)
    if len(full):
        linked = np.where(near[full] >= least, near[full], 2)
        b = np.argpartition(linked, k - 1, axis=1)[:, :k]
        a = np.repeat(full, k)
        yield _edges(ids[a], ids[b.ravel()], near[a, b.ravel()])


def _refined(points: DataFrame, graph: DataFrame, least: float) -> DataFrame:
    """Pairs among the neighbours of each vector that are closer, or farther but linked, than what one of the two has in its list."""
    lists = F.sort_array(F.collect_list("near"), False)
    worst = graph.groupBy("a").agg(F.get(lists, F.least(F.size(lists), F.lit(NEIGHBOURS)) - 1).alias("worst"), F.min("near").alias("far"))
    known = points.join(worst, points["id"] == worst["a"]).select("id", "v", "worst", "far")
    around = graph.select(F.col("a").alias("via"), F.col("b").alias("id")).join(known, "id")
    lists = around.groupBy("via").agg(F.collect_list(F.struct("id", "v", "worst", "far")).alias("list"))  # at most twice NEIGHBOURS each

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            ends, items = lists.offsets.to_numpy(), lists.values
            ids, worst, far = (items.field(c).to_numpy() for c in ("id", "worst", "far"))
            v = _unit(items.field("v"))
            for s, e in zip(ends[:-1], ends[1:], strict=True):
                near = v[s:e] @ v[s:e].T
                closer = near > np.minimum(worst[s:e, None], worst[s:e])
                farther = (near >= least) & (near < np.maximum(far[s:e, None], far[s:e]))
                x, y = np.nonzero(np.triu(closer | farther, 1))
                if len(x):
                    yield _edges(ids[s + x], ids[s + y], near[x, y])

    return lists.select("list").mapInArrow(run, EDGES)


def _sample(points: DataFrame) -> pa.Table:
    return points.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toArrow()


def _recall(points: DataFrame, groups: DataFrame, sample: pa.Table, least: float) -> float:
    """Share of the sample's linked vectors that share a group with all they link to."""
    if not len(sample):
        return 1.0
    own, ids, labels = _unit(sample["v"]), sample["id"].to_numpy(), sample["label"].to_numpy()

    def run(batches):
        for batch in batches:
            near = _unit(batch.column(2)) @ own.T
            near[batch.column(1).to_numpy()[:, None] != labels] = -2
            x, y = np.nonzero(near >= least)
            other = batch.column(0).to_numpy()[x]
            yield _edges(other, ids[y], near[x, y])

    true = points.mapInArrow(run, EDGES).where("a <> b")
    a = groups.select(F.col("id").alias("a"), F.col("component").alias("ca"))
    b = groups.select(F.col("id").alias("b"), F.col("component").alias("cb"))
    whole = true.join(a, "a", "left").join(b, "b", "left").groupBy("b").agg(F.min(F.coalesce(F.col("ca") == F.col("cb"), F.lit(False))).alias("whole"))
    row = whole.agg(F.count("*"), F.count_if("whole")).first()
    return row[1] / row[0] if row[0] else 1.0


def _counted(classes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """How many others each vector of a group links, from products of blocks."""
    members = groups.select("id", "component").join(classes.select("id", "v", "copies"), "id")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tiles = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # each block of a group meets each other block once, so a large group is spread over many tasks
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "v", "copies")
    return tiles.groupBy("component", "i", "j").applyInArrow(_tile(least), "id bigint, others bigint").groupBy("id").agg(
        F.sum("others").alias("others"))


def _tile(least: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        own, ids, copies = (table[c].to_numpy() for c in ("own", "id", "copies"))
        v = _unit(table["v"])
        out = []
        for x, y in {(i, j), (j, i)}:
            left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
            if not len(left) or not len(right):
                continue
            linked = (v[left] @ v[right].T >= least) & (ids[left][:, None] != ids[right])
            out.append((ids[left], linked @ copies[right]))
        ids, others = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.empty(0, np.int64),) * 2
        return pa.table({"id": pa.array(ids, pa.int64()), "others": pa.array(others, pa.int64())})
    return run
