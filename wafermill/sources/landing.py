"""The landing area: the project registry, one row per submitted file, and the files' lines.

A landing folder holds ``projects``, ``loads`` and the three line tables
``dut_lines``, ``item_lines`` and ``measurement_lines`` as Parquet. Reads
carry explicit schemas, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafermill import schemas
from wafermill.session import join_small


@dataclass(frozen=True)
class Landing:
    """Readers over one landing folder."""

    spark: SparkSession
    root: str

    def _table(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def projects(self) -> DataFrame:
        return self._table("projects", schemas.PROJECTS)

    def loads(self) -> DataFrame:
        return self._table("loads", schemas.LOADS)

    def lines(self, kind: str) -> DataFrame:
        """Raw lines of the files of one loader kind, copies from landing retries included."""
        return self._table(schemas.LINE_TABLE[kind], schemas.LINES)

    def spread_lines(self, kind: str) -> DataFrame:
        """The same lines, dealt out for conversion."""
        return spread(self.lines(kind))


def landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when the scan yields fewer partitions than cores.

    Conversion is the costly per-line step; a landing table written as one
    large row group would otherwise convert in a single task. The hash on
    (load_id, line_no) is also the clustering that collapsing landing-retry
    copies needs, so that later step adds no shuffle. Scans of large tables
    already have enough partitions and are left as they are. ``lines`` must be a
    plain scan: counting the partitions of a join would run it.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores, "load_id", "line_no")


class LoadsView:
    """A landing area restricted to some of its loads (a micro-batch, one project).

    The line tables are narrowed by a semi-join on load_id, so every plan
    built on the view converts only the lines of those loads.
    """

    def __init__(self, land: Landing, loads: DataFrame):
        self._land = land
        self._loads = loads
        self.spark = land.spark
        self.root = land.root

    def projects(self) -> DataFrame:
        return self._land.projects()

    def loads(self) -> DataFrame:
        return self._loads

    def lines(self, kind: str) -> DataFrame:
        return join_small(self._land.lines(kind), self._loads.select("load_id"), "load_id", "left_semi")

    def spread_lines(self, kind: str) -> DataFrame:
        return join_small(self._land.spread_lines(kind), self._loads.select("load_id"), "load_id", "left_semi")


def load_order(loads: DataFrame) -> DataFrame:
    """Loads with their landing order as one sortable struct: (loaded_at, load_id)."""
    return loads.withColumn("load_order", F.struct("loaded_at", "load_id"))
