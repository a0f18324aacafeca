"""Per-wafer and per-lot counts.

A wafer is touched by every data line that reaches both its lot and wafer
cells, whether or not the line converts, so a wafer whose lines were all
rejected still gets a summary with zero counts. Counts are always taken
over the stored readings, never added up from batches, so a retest that
replaces readings is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.schemas import LOT_KEY, WAFER_KEY


def wafer_counts(readings: DataFrame) -> DataFrame:
    """Per wafer with readings: die_cnt (distinct x, y) and test_cnt (rows).

    Two aggregations, each combined map-side: first per die, then per
    wafer, so no task ever holds a wafer's readings.
    """
    dies = readings.groupBy(*WAFER_KEY, "x", "y").agg(F.count(F.lit(1)).alias("n"))
    return dies.groupBy(*WAFER_KEY).agg(
        F.count(F.lit(1)).alias("die_cnt"), F.sum("n").cast("long").alias("test_cnt")
    )


def wafer_summary(touched: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per touched wafer with counts over its readings (0 when none) and yield_rate 0.0.

    ``touched`` holds distinct (project_id, lot, wafer); the stored
    yield_rate is never computed and stays 0.0.
    """
    counts = wafer_counts(readings)
    return touched.join(counts, list(WAFER_KEY), "left").select(
        *WAFER_KEY,
        F.coalesce("die_cnt", F.lit(0)).cast("long").alias("die_cnt"),
        F.coalesce("test_cnt", F.lit(0)).cast("long").alias("test_cnt"),
        F.lit(0.0).alias("yield_rate"),
    )


def wafer_summary_from_marked(marked: DataFrame) -> DataFrame:
    """Wafer summaries from readings carrying touch markers.

    ``marked`` holds one row per stored reading plus marker rows with null
    x, y and measurement for wafers touched only by rejected lines; both
    come out of the same keyed reduction, so one scan of the lines feeds
    the whole summary.
    """
    dies = marked.groupBy(*WAFER_KEY, "x", "y").agg(F.count("measurement").alias("n"))
    return dies.groupBy(*WAFER_KEY).agg(
        F.count("x").alias("die_cnt"),
        F.sum("n").cast("long").alias("test_cnt"),
        F.lit(0.0).alias("yield_rate"),
    )


def lot_summary(wafers: DataFrame) -> DataFrame:
    """One row per lot among the summarised wafers: wafer_cnt (empty wafers included) and yield_rate 0.0."""
    return wafers.groupBy(*LOT_KEY).agg(
        F.count(F.lit(1)).alias("wafer_cnt"), F.lit(0.0).alias("yield_rate")
    )
