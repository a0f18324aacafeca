"""How the stored tables evolved: retests, catalog revisions, duplicate keys and refresh history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafermill import schemas
from wafermill.operators import history
from wafermill.plans.replay import Replay
from wafermill.schemas import LOT_KEY, WAFER_KEY
from wafermill.session import Staging, new_work_folder
from wafermill.sources.landing import landing


def _replay(spark: SparkSession, landing_dir: str) -> Replay:
    return Replay(landing(spark, landing_dir))


def retest_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings supplied by two or more loads, with the first and the stored value."""
    r = _replay(spark, landing_dir)
    key = schemas.KEYS["test_data"]
    per_load = history.latest_within_load(r.parsed("test_data", distinct_lines=False), key, ["value"])
    v = history.versions(per_load, key, ["value"])
    return v.select(
        *key, "versions", "first_load_id", "last_load_id",
        F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value"),
        (~history.same(F.col("_first.value"), F.col("_last.value"))).alias("changed"),
    )


def duplicate_keys_in_file(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reading keys on several lines of one measurement file, the line kept, and whether readings differ."""
    r = _replay(spark, landing_dir)
    return history.duplicate_keys_in_file(r.parsed("test_data"), schemas.KEYS["test_data"])


def item_limit_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Test items given by two or more catalog loads, and whether the stored limits differ from the first."""
    r = _replay(spark, landing_dir)
    key = schemas.KEYS["test_items"]
    limits = ["target", "hard_low", "hard_high", "soft_low", "soft_high"]
    per_load = history.latest_within_load(r.parsed("test_items", distinct_lines=False), key, limits)
    v = history.versions(per_load, key, limits)
    return v.select(
        *key, "versions", "first_load_id", "last_load_id",
        (~history.same(F.col("_first"), F.col("_last"))).alias("limits_changed"),
    )


def dut_revision_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """DUTs given by two or more catalog loads, and whether the stored row differs from the first."""
    r = _replay(spark, landing_dir)
    key = schemas.KEYS["duts"]
    rows = r.parsed("duts", distinct_lines=False).withColumn(
        "attrs", F.array_sort(F.map_entries("attributes"))
    )
    per_load = history.latest_within_load(rows, key, ["module", "design_type", "attrs"])
    v = history.versions(per_load, key, ["module", "design_type", "attrs"])
    return v.select(
        *key, "versions", "first_load_id", "last_load_id",
        (~history.same(F.col("_first"), F.col("_last"))).alias("changed"),
    )


def _touches(r: Replay) -> DataFrame:
    """One row per passing measurement load and wafer it touches."""
    return r.touched_lines().select("load_id", "load_order", *WAFER_KEY).distinct()


def touched_wafer_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per passing measurement load and wafer it touches: die and reading counts right after the load.

    What the running sums need has one row per load and wafer. It is stored
    first, since they read it more than once.
    """
    r = _replay(spark, landing_dir)
    staging = Staging(spark, new_work_folder(spark, "wafer-history"))
    touches = staging.keep(_touches(r), "touches")
    firsts = staging.keep(history.first_counts(r.parsed("test_data", distinct_lines=False), WAFER_KEY), "firsts")
    out = history.refresh_history(touches, firsts, list(WAFER_KEY), {"new_dies": "die_cnt", "new_keys": "test_cnt"})
    return out.select("load_id", *WAFER_KEY, "die_cnt", "test_cnt")


def touched_lot_wafers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per passing measurement load and lot it touches: the lot's summarised wafers right after the load."""
    staging = Staging(spark, new_work_folder(spark, "lot-history"))
    touches = staging.keep(_touches(_replay(spark, landing_dir)), "touches")
    first_touch = touches.groupBy(*WAFER_KEY).agg(F.min("load_order").alias("load_order"))
    firsts = first_touch.groupBy(*LOT_KEY, "load_order").agg(F.count(F.lit(1)).alias("new_wafers"))
    lots = touches.select("load_id", "load_order", *LOT_KEY).distinct()
    out = history.refresh_history(lots, firsts, list(LOT_KEY), {"new_wafers": "wafer_cnt"})
    return out.select("load_id", *LOT_KEY, "wafer_cnt")
