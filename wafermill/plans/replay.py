"""Replaying every landed file as one set-based plan.

Applying loads one after another in landing order, each replacing rows by
key, ends in the same tables as keeping, per key, the row of the latest
load (and within it the latest line). This module builds those final
tables, the per-load outcomes and the parsed lines as DataFrames, with no
loop over loads, wafers or lots: the number of Spark jobs does not grow
with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill import schemas
from wafermill.operators.loads import STATUS_LOADED, load_status, loaded_loads
from wafermill.operators.parse import PARSERS, data_lines, touched_wafer_cells, with_positions, without_copies
from wafermill.operators.summaries import lot_summary, wafer_summary_from_marked
from wafermill.operators.upsert import latest_per_key
from wafermill.session import join_small
from wafermill.sources.landing import Landing

LATEST = ("load_order", "line_no")

# Columns of the parsed rows kept per kind (beyond load_id, line_no, project_id, load_order).
PARSED_COLUMNS = {
    "duts": ("dut_name", "module", "design_type", "attributes"),
    "test_items": ("item", "measurement", "dut_name", "formula", "unit",
                   "target", "soft_low", "soft_high", "hard_low", "hard_high"),
    "test_data": ("lot", "wafer", "x", "y", "measurement", "value", "yield_type"),
}


class Replay:
    """The results of applying every load of a landing folder in landing order."""

    def __init__(self, landing: Landing):
        self.landing = landing

    @cached_property
    def load_rows(self) -> int:
        """Number of loads: the size bound of every per-load table (counted once)."""
        return self.landing.loads().count()

    @cached_property
    def project_rows(self) -> int:
        return self.landing.projects().count()

    @cached_property
    def status(self) -> DataFrame:
        """One row per load with project id, order, header and status."""
        return load_status(
            self.landing.loads(),
            self.landing.projects(),
            {k: self.landing.lines(k) for k in schemas.KINDS},
            load_rows=self.load_rows,
            project_rows=self.project_rows,
        )

    def data_lines(self, kind: str) -> DataFrame:
        """Data lines of loads of this kind that passed their checks, with header positions."""
        info = with_positions(loaded_loads(self.status, kind), kind)
        return data_lines(self.landing.spread_lines(kind), info, self.load_rows)

    def lines(self, kind: str) -> DataFrame:
        """Every data line of this kind's passing loads, converted or not (copies included)."""
        return PARSERS[kind](self.data_lines(kind))

    def parsed(self, kind: str, distinct_lines: bool = True) -> DataFrame:
        """Accepted rows of this kind: load_id, line_no, project_id, load_order and the fields."""
        rows = self.lines(kind).where("accepted").select(
            "load_id", "line_no", "project_id", "load_order", *PARSED_COLUMNS[kind]
        )
        return without_copies(rows) if distinct_lines else rows

    def final(self, kind: str, near: Sequence[str] | None = None) -> DataFrame:
        """The stored table of this kind after all loads: the latest row per key.

        Few keys repeat, so rows are shuffled first and sorted once, not before
        the shuffle as well. Rows alike in ``near``, some columns of the key,
        then share a task, and grouping by these columns moves no row again.
        """
        key = schemas.KEYS[kind]
        rows = self.parsed(kind, distinct_lines=False).repartition(*(near or key))
        values = [c for c in schemas.SCHEMAS[kind].fieldNames() if c not in key]
        return latest_per_key(rows, key, values, LATEST)

    @property
    def duts(self) -> DataFrame:
        return self.final("duts")

    @property
    def test_items(self) -> DataFrame:
        return self.final("test_items")

    @property
    def test_data(self) -> DataFrame:
        return self.final("test_data")

    @property
    def wafer_items(self) -> DataFrame:
        """``test_data`` with the readings of a measurement on a wafer, at most one per die, in one task."""
        return self.final("test_data", (*schemas.WAFER_KEY, "measurement"))

    def readings_of(self, items: DataFrame, near: Sequence[str], item_rows: int) -> DataFrame:
        """Keys and values of ``test_data`` for some measurements; the readings of others are left out before they move."""
        key = schemas.KEYS["test_data"]
        rows = join_small(self.parsed("test_data", distinct_lines=False), items.select("project_id", "measurement"),
                          ["project_id", "measurement"], "left_semi", rows=item_rows)
        return latest_per_key(rows.repartition(*near), key, ["value"], LATEST)

    @property
    def reading_keys(self) -> DataFrame:
        """The keys of ``test_data`` alone, which need no look at which row is the latest."""
        return self.parsed("test_data", distinct_lines=False).select(*schemas.KEYS["test_data"]).distinct()

    def touched_lines(self) -> DataFrame:
        """(load_id, line_no, project_id, load_order, lot, wafer) of every measurement data line reaching both cells."""
        return touched_wafer_cells(self.data_lines("test_data")).select(
            "load_id", "line_no", "project_id", "load_order", "lot", "wafer"
        )

    @property
    def wafers(self) -> DataFrame:
        """The stored wafers table: every touched wafer, recounted over the final readings.

        Counts need only which keys are stored, not their values, so the
        touched lines reduce to distinct keys (a hash aggregation); lines
        that touch a wafer without converting add a marker key with null
        x, y and measurement, so one scan of the lines feeds the summary.
        """
        lines = self.lines("test_data").where("touched")
        marked = lines.select(
            "project_id", "lot", "wafer",
            *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("x", "y", "measurement")],
        ).distinct()
        return wafer_summary_from_marked(marked)

    @property
    def lots(self) -> DataFrame:
        return lot_summary(self.touched_lines().select(*schemas.WAFER_KEY).distinct())

    def outcomes(self) -> DataFrame:
        """One row per load: status, and for loaded files the data, accepted and dropped line counts."""
        per_load = []
        for kind in schemas.KINDS:
            lines = self.lines(kind).select("load_id", "line_no", "accepted").dropDuplicates(["load_id", "line_no"])
            per_load.append(
                lines.groupBy("load_id").agg(
                    F.count(F.lit(1)).alias("data_lines"),
                    F.count_if("accepted").alias("accepted_lines"),
                )
            )
        counts = per_load[0].unionByName(per_load[1]).unionByName(per_load[2])
        loaded = F.col("status") == STATUS_LOADED
        out = join_small(self.status, counts, "load_id", "left", rows=self.load_rows)
        return out.select(
            "load_id", "kind", "project_name", "status",
            F.when(loaded, F.coalesce("data_lines", F.lit(0))).cast("long").alias("data_lines"),
            F.when(loaded, F.coalesce("accepted_lines", F.lit(0))).cast("long").alias("accepted_lines"),
            F.when(loaded, F.coalesce(F.col("data_lines") - F.col("accepted_lines"), F.lit(0)))
            .cast("long").alias("dropped_lines"),
        )
