"""Percentiles of lots and projects from stored summaries of their wafers.

A store folder keeps one quantile sketch per wafer and measurement in
``quantiles``. Sketches merge, so percentiles of any set of wafers come from
this small table alone. ``renew_summaries`` looks up which wafers hold
readings of loads that came since its last run and summarises only those
anew; ``quantiles_log`` lists the loads that are in. The log is written last,
so a run that was stopped is done again, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafermill.functions.cells import is_finite
from wafermill.operators.loads import STATUS_LOADED
from wafermill.operators.upsert import read_stored, replace_rows, touched_filter
from wafermill.plans.jobs import PARTITIONS, STORED, Store, apply_landing
from wafermill.schemas import WAFER_KEY
from wafermill.session import Staging, join_small, new_work_folder

# Size of a sketch: wafers with fewer dies keep every value, and merged ranks
# are off by less than 0.5 % of the readings 99 times in 100, by 1 % in about
# one case of a hundred million, however many sketches are merged.
SKETCH_SIZE = 1000
PROBABILITIES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
SUMMARY_KEY = (*WAFER_KEY, "measurement")
SUMMARIES = T.StructType([
    *(T.StructField(c, T.StringType()) for c in SUMMARY_KEY),
    T.StructField("n_finite", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("lot_bucket", T.IntegerType()),
])
LOG = T.StructType([T.StructField("load_id", T.LongType())])


def renew_summaries(spark: SparkSession, store: Store) -> None:
    """Summarise anew the wafers whose stored readings changed since the last run.

    A measurement without a finite reading keeps a summary of none, which
    replaces the one it had before a retest.
    """
    readings = read_stored(spark, store.path("test_data"), STORED["test_data"])
    if readings is None:
        return
    staging = Staging(spark, store.root)
    try:
        loads = store.load_log().where((F.col("kind") == "test_data") & (F.col("status") == STATUS_LOADED))
        done = read_stored(spark, store.path("quantiles_log"), LOG)
        if done is not None:
            loads = loads.join(done, "load_id", "left_anti")
        loads = staging.keep(loads.select("load_id", "project_id"), "loads")
        projects = touched_filter(loads, ("project_id",))
        if projects is None:
            return
        partition = PARTITIONS["test_data"]
        changed = join_small(readings.where(projects), loads.select(F.col("load_id").alias("_load_id")), "_load_id", "left_semi")
        wafers = staging.keep(changed.select(*WAFER_KEY, "lot_bucket").distinct(), "wafers")
        touched = touched_filter(wafers, partition)
        if touched is not None:
            finite = F.when(is_finite("value"), F.col("value"))
            fresh = readings.where(touched).join(wafers, [*WAFER_KEY, "lot_bucket"], "left_semi").groupBy(*SUMMARY_KEY, "lot_bucket").agg(
                F.count(finite).alias("n_finite"), F.kll_sketch_agg_double(finite, SKETCH_SIZE).alias("sketch"))
            fresh = staging.keep(fresh.select(*SUMMARIES.fieldNames()), "fresh")
            replace_rows(spark, store.path("quantiles"), fresh, SUMMARY_KEY, partition, SUMMARIES)
        loads.select("load_id").write.mode("append").parquet(store.path("quantiles_log"))
    finally:
        staging.close()


def read_percentiles(spark: SparkSession, store: Store) -> DataFrame:
    """Percentiles per lot and measurement and per project and measurement, from the stored summaries alone."""
    stored = read_stored(spark, store.path("quantiles"), SUMMARIES)
    if stored is None:
        stored = spark.createDataFrame([], SUMMARIES)
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    lots = stored.where("n_finite > 0").groupBy("project_id", "lot", "measurement").agg(
        F.count("*").alias("wafers"), F.sum("n_finite").alias("n_finite"), merged)
    projects = lots.groupBy("project_id", "measurement").agg(
        F.sum("wafers").alias("wafers"), F.sum("n_finite").alias("n_finite"), merged).withColumn("lot", F.lit(None).cast("string"))
    both = lots.withColumn("level", F.lit("lot")).unionByName(projects.withColumn("level", F.lit("project")))
    return both.select(
        "level", "project_id", "lot", "measurement", "wafers", "n_finite",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PROBABILITIES.items()])


def item_quantile_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the landed measurement files into a new store, summarise its wafers and merge them into percentiles."""
    store = Store(spark, new_work_folder(spark, "percentiles"))
    apply_landing(spark, landing_dir, store.root, kinds=("test_data",))
    renew_summaries(spark, store)
    return read_percentiles(spark, store)
