"""Where a measurement's variation comes from, and how it follows the devices' geometry.

Everything is taken from sums that combine before the shuffle. Readings
enter them as offsets from their group's mean, in units of its range, so
large means with a small spread lose no digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafermill.functions.cells import is_finite, parse_double
from wafermill.session import join_small


def within_spec(test_data: DataFrame, items: DataFrame, item_rows: int | None = None) -> DataFrame:
    """Readings inside their item's finite spec limits, with the other columns of ``items``."""
    items = items.where(is_finite("hard_low") & is_finite("hard_high"))
    return join_small(test_data, items, ["project_id", "measurement"], rows=item_rows).where(
        "not isnan(value) and value between hard_low and hard_high")


def with_offsets(readings: DataFrame, by: Sequence[str], groups: int | None = None) -> DataFrame:
    """Add ``centre`` and ``width`` of each group and the reading's ``offset`` from the centre in widths.

    ``groups`` bounds the number of groups.
    """
    width = F.max("value") - F.min("value")
    span = readings.groupBy(*by).agg(F.avg("value").alias("centre"), F.when(width > 0, width).otherwise(1.0).alias("width"))
    out = join_small(readings, span, list(by), rows=groups)
    return out.withColumn("offset", (F.col("value") - F.col("centre")) / F.col("width"))


def variation_sources(readings: DataFrame, item_rows: int | None = None) -> DataFrame:
    """Shares of each measurement's variation between lots, between wafers of a lot, and within wafers."""
    item = ["project_id", "measurement"]
    n, s = F.col("n"), F.col("s")
    wafers = with_offsets(readings, item, item_rows).groupBy(*item, "lot", "wafer").agg(
        F.count("*").alias("n"), F.sum("offset").alias("s"), F.sum(F.col("offset") ** 2).alias("squares"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    sums = [F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("squares").alias("squares"),
            F.min("low").alias("low"), F.max("high").alias("high")]
    lots = wafers.groupBy(*item, "lot").agg(F.count("*").alias("wafers"), F.sum(s * s / n).alias("by_wafer"), *sums)
    items = lots.groupBy(*item).agg(
        F.count("*").alias("lots"), F.sum("wafers").alias("wafers"), F.sum("by_wafer").alias("by_wafer"),
        F.sum(s * s / n).alias("by_lot"), *sums)
    mean = s * s / n
    total = F.when(F.col("low") < F.col("high"), F.col("squares") - mean)

    def share(part: Column) -> Column:
        return F.least(F.greatest(part / total, F.lit(0.0)), F.lit(1.0))

    return items.select(
        *item, "lots", "wafers", "n",
        F.when(total.isNotNull(), share(F.col("by_lot") - mean)).alias("lot_share"),
        F.when(total.isNotNull(), share(F.col("by_wafer") - F.col("by_lot"))).alias("wafer_share"),
        F.when(total.isNotNull(), share(F.col("squares") - F.col("by_wafer"))).alias("die_share"))


def attribute_trends(readings: DataFrame, duts: DataFrame, item_rows: int | None = None, dut_rows: int | None = None) -> DataFrame:
    """Fit readings against each numeric DUT attribute within a design type and measurement type.

    Readings are summed up per structure first; only those sums meet the
    attributes. An attribute needs two different values in its group.
    """
    kind = ["project_id", "design_type", "measurement_type"]
    per_dut = with_offsets(readings, kind, item_rows).groupBy(*kind, "dut_name", "centre", "width").agg(
        F.count("*").alias("n"), F.sum("offset").alias("s"), F.sum(F.col("offset") ** 2).alias("squares"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    numbers = duts.select("project_id", "dut_name", F.explode("attributes").alias("attribute", "text")).select(
        "project_id", "dut_name", "attribute", parse_double("text").alias("a")).where(is_finite("a"))
    pairs = per_dut.join(numbers, ["project_id", "dut_name"])

    # at most one row per structure of the catalog in each group
    group = Window.partitionBy(*kind, "attribute")
    pairs = pairs.withColumns({"a_low": F.min("a").over(group), "a_high": F.max("a").over(group), "a_mean": F.avg("a").over(group)})
    a = (F.col("a") - F.col("a_mean")) / (F.col("a_high") - F.col("a_low"))
    pairs = pairs.where("a_low < a_high").withColumn("a", a)
    n = F.col("n")
    fits = pairs.groupBy(*kind, "attribute", "centre", "width", "a_mean", (F.col("a_high") - F.col("a_low")).alias("a_width")).agg(
        F.count("*").alias("duts"), F.sum("n").alias("n"), F.sum("s").alias("v"), F.sum("squares").alias("vv"),
        F.sum(n * F.col("a")).alias("a"), F.sum(n * F.col("a") ** 2).alias("aa"), F.sum(F.col("s") * F.col("a")).alias("av"),
        F.min("low").alias("low"), F.max("high").alias("high"))
    aa, av, vv = (F.col(x + y) - F.col(x) * F.col(y) / n for x, y in ("aa", "av", "vv"))
    constant = F.col("low") == F.col("high")
    slope = F.when(constant, 0.0).otherwise(av / aa * F.col("width") / F.col("a_width"))
    middle = F.col("a_mean") + F.col("a") / n * F.col("a_width")
    level = F.col("centre") + F.col("v") / n * F.col("width")
    r = F.when(~constant, F.least(F.greatest(av / F.sqrt(aa * vv), F.lit(-1.0)), F.lit(1.0)))
    return fits.select(
        *kind, "attribute", "duts", "n", slope.alias("slope"),
        F.when(constant, F.col("low")).otherwise(level - slope * middle).alias("intercept"), r.alias("r"))
