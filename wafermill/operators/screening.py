"""Limit screening: readings against their test item's spec (hard) and control (soft) limits.

A null or NaN limit is no bound; a null or NaN value is not screened.
Screening results roll up from readings to dies, wafers and lots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafermill.functions.cells import is_finite
from wafermill.session import join_small


def _is_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def screen_status(value: Column, low: Column, high: Column) -> Column:
    """'below', 'above', 'within', or null for a value that is null or NaN."""
    return (
        F.when(~_is_number(value), F.lit(None).cast("string"))
        .when(_is_number(low) & (value < low), F.lit("below"))
        .when(_is_number(high) & (value > high), F.lit("above"))
        .otherwise(F.lit("within"))
    )


def limit_screen(test_data: DataFrame, test_items: DataFrame, item_rows: int | None = None) -> DataFrame:
    """Each reading whose project has a test item named like its measurement, with both statuses.

    The catalog side is joined by broadcast when its size is checked to
    be small (catalogs do not grow with readings).
    """
    limits = test_items.select(
        "project_id", F.col("item").alias("measurement"), "hard_low", "hard_high", "soft_low", "soft_high"
    )
    joined = join_small(test_data, limits, ["project_id", "measurement"], rows=item_rows)
    return joined.select(
        "project_id", "lot", "wafer", "x", "y", "measurement", "value",
        "hard_low", "hard_high", "soft_low", "soft_high",
        screen_status(F.col("value"), F.col("hard_low"), F.col("hard_high")).alias("hard_status"),
        screen_status(F.col("value"), F.col("soft_low"), F.col("soft_high")).alias("soft_status"),
    )


def _fail(c: str) -> Column:
    return F.col(c).isin("below", "above")


def die_fail_map(screen: DataFrame) -> DataFrame:
    """Per die: screened readings and those outside hard and soft limits."""
    return screen.groupBy("project_id", "lot", "wafer", "x", "y").agg(
        F.count("hard_status").alias("screened"),
        F.count_if(_fail("hard_status")).alias("hard_fails"),
        F.count_if(_fail("soft_status")).alias("soft_fails"),
    )


def wafer_spec_yield(dies: DataFrame) -> DataFrame:
    """Per wafer: screened dies, dies with no hard failure, and their share."""
    out = dies.where(F.col("screened") > 0).groupBy("project_id", "lot", "wafer").agg(
        F.count(F.lit(1)).alias("dies"), F.count_if(F.col("hard_fails") == 0).alias("good_dies")
    )
    return out.withColumn("spec_yield", F.col("good_dies") / F.col("dies"))


def lot_spec_yield(wafers: DataFrame) -> DataFrame:
    """Per lot: wafers, screened dies, good dies and their share."""
    out = wafers.groupBy("project_id", "lot").agg(
        F.count(F.lit(1)).alias("wafers"),
        F.sum("dies").cast("long").alias("dies"),
        F.sum("good_dies").cast("long").alias("good_dies"),
    )
    return out.withColumn("spec_yield", F.col("good_dies") / F.col("dies"))


def top_failing_items(screen: DataFrame, k: int = 10) -> DataFrame:
    """Per project, the k measurements with the most hard-limit failures.

    The ranking window only sees one row per (project, measurement), after
    a map-side combined aggregation.
    """
    fails = screen.where(_fail("hard_status"))
    per_item = fails.groupBy("project_id", "measurement").agg(
        F.count(F.lit(1)).alias("hard_fails"),
        F.count_distinct("lot", "wafer").alias("wafers"),
    )
    w = Window.partitionBy("project_id").orderBy(F.desc("hard_fails"), F.asc("measurement"))
    ranked = per_item.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("project_id", "rank", "measurement", "hard_fails", "wafers")


def process_capability(readings: DataFrame, test_items: DataFrame, by, item_rows: int | None = None) -> DataFrame:
    """Process capability of each measurement per group against its item's spec (hard) limits.

    Over finite readings: cp = (hard_high - hard_low) / (6 * stddev) when
    both limits are numbers; cpk = min(hard_high - mean, mean - hard_low)
    / (3 * stddev) over the limits that are numbers (one-sided when only
    one is). Both are null when stddev is null or 0 or no limit applies.
    stddev is the sample standard deviation. Moments are combined
    map-side; the catalog joins the small per-group result.
    """
    finite = F.when(is_finite("value"), F.col("value"))
    moments = readings.groupBy(*by, "measurement").agg(
        F.count(finite).alias("n_finite"), F.avg(finite).alias("mean"), F.stddev_samp(finite).alias("stddev")
    )
    limits = test_items.select("project_id", F.col("item").alias("measurement"), "hard_low", "hard_high")
    out = join_small(moments, limits, ["project_id", "measurement"], rows=item_rows)
    lo, hi, m, s = F.col("hard_low"), F.col("hard_high"), F.col("mean"), F.col("stddev")
    ok = s.isNotNull() & (s > 0)
    upper = F.when(_is_number(hi), (hi - m) / (F.lit(3.0) * s))
    lower = F.when(_is_number(lo), (m - lo) / (F.lit(3.0) * s))
    cpk = F.when(ok, F.least(upper, lower))
    cp = F.when(ok & _is_number(lo) & _is_number(hi), (hi - lo) / (F.lit(6.0) * s))
    return out.select(*by, "measurement", "n_finite", "mean", "stddev", "hard_low", "hard_high",
                      cp.alias("cp"), cpk.alias("cpk"))


def limit_position(lots: DataFrame, items: DataFrame, item_rows: int | None = None) -> DataFrame:
    """Each lot's ``mean`` as a position in its item's spec window; items without a finite window are left out."""
    window = items.where(is_finite("hard_low") & is_finite("hard_high") & (F.col("hard_low") < F.col("hard_high"))).select(
        "project_id", F.col("item").alias("measurement"), "hard_low", "hard_high"
    )
    joined = join_small(lots, window, ["project_id", "measurement"], rows=item_rows)
    position = (F.col("mean") - F.col("hard_low")) / (F.col("hard_high") - F.col("hard_low"))
    return joined.select("project_id", "lot", "measurement", "n_finite", "mean", "hard_low", "hard_high", position.alias("position"))
