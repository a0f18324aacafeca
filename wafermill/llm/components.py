"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.llm.work import Work


def connected_components(work: Work, links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest reachable id of every id that has a link.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter. Returns ``id`` and ``component``. Each round
    points every node at the smallest id in its neighbourhood, first for
    larger neighbours, then for smaller ones, until no link changes; a chain
    of n links needs about log n rounds. An empty table gives an empty one.
    """
    edges = work.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}_0",
    )
    stamp, rounds = _stamp(edges), 0
    while True:
        rounds += 1
        larger = _contract(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), True)
        smaller = _contract(larger, False)
        edges, old = work.keep(smaller, f"{name}_{rounds}"), f"{name}_{rounds - 1}"
        work.drop(old)
        now = _stamp(edges)
        if now == stamp:
            break
        stamp = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each neighbour of ``a`` (the larger ones, or all smaller ones and ``a``) to the least id around ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = edges.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # a node's link to its own least neighbour stays, or it would fall out of the graph
        out = out.union(least.where("m < a").select("a", F.col("m").alias("b")))
    else:
        out = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.where("m < a").select("a", F.col("m").alias("b")))
    return out.where("a > b").distinct()


def _stamp(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)
