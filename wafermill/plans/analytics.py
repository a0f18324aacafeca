"""Analyses of the stored readings and catalogs: statistics, screening, coverage and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafermill.functions.cells import is_finite
from wafermill.operators import catalogs, formulas, multivariate, patterns, screening, stats, variation
from wafermill.plans.replay import Replay
from wafermill.schemas import KEYS, WAFER_KEY
from wafermill.session import Staging, join_small, shared_folder
from wafermill.sources.landing import landing


def _replay(spark: SparkSession, landing_dir: str) -> Replay:
    return Replay(landing(spark, landing_dir))


def wafer_item_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer and measurement: counts, mean, sample stddev, min and max of finite readings."""
    return stats.item_stats(_replay(spark, landing_dir).test_data, [*WAFER_KEY, "measurement"])


def lot_item_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per lot and measurement: counts, wafers, mean, sample stddev, min and max of finite readings."""
    return stats.item_stats(_replay(spark, landing_dir).test_data, ["project_id", "lot", "measurement"],
                            count_wafers=True)


def wafer_item_quantiles_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer and measurement: approximate 10th, 50th and 90th percentiles of finite readings."""
    return stats.approx_quantiles(_replay(spark, landing_dir).wafer_items, [*WAFER_KEY, "measurement"])


def robust_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings more than five scaled MADs from their wafer's median for that measurement."""
    out = stats.robust_outliers(_replay(spark, landing_dir).wafer_items, [*WAFER_KEY, "measurement"])
    return out.select(*WAFER_KEY, "x", "y", "measurement", "value", "median", "mad", "score")


def wafer_map_extent(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer: the die coordinate range and the number of dies with readings."""
    data = _replay(spark, landing_dir).test_data
    dies = data.groupBy(*WAFER_KEY, "x", "y").agg(F.count(F.lit(1)).alias("_n"))
    return dies.groupBy(*WAFER_KEY).agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("dies"),
    )


def yield_label_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer: readings per tester yield label, null labels as their own group."""
    data = _replay(spark, landing_dir).test_data
    return data.groupBy(*WAFER_KEY, "yield_type").agg(F.count(F.lit(1)).alias("readings"))


def design_type_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per project: stored DUTs per design type."""
    duts = _replay(spark, landing_dir).duts
    return duts.groupBy("project_id", "design_type").agg(F.count(F.lit(1)).alias("duts"))


def dut_attribute_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored DUT attribute maps, one row per DUT and attribute."""
    duts = _replay(spark, landing_dir).duts
    return duts.select("project_id", "dut_name", F.explode("attributes").alias("name", "value"))


def approx_distinct_per_project(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per project: exact readings and estimated distinct wafers, dies and measurement names.

    HyperLogLog++ sketches (relative error 1%) merge across partitions, so
    no task holds a project's keys.
    """
    data = _replay(spark, landing_dir).reading_keys
    rsd = 0.01
    return data.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.struct("lot", "wafer"), rsd).alias("wafers_approx"),
        F.approx_count_distinct(F.struct("lot", "wafer", "x", "y"), rsd).alias("dies_approx"),
        F.approx_count_distinct("measurement", rsd).alias("items_approx"),
    )


def _item_rows(r: Replay) -> int:
    return r.landing.lines("test_items").count()


def _dut_rows(r: Replay) -> int:
    return r.landing.lines("duts").count()


def _screen(r: Replay) -> DataFrame:
    return screening.limit_screen(r.test_data, r.test_items, _item_rows(r))


def _die_fails(r: Replay) -> DataFrame:
    """Failures per die, from readings that already share a task with the others of their die."""
    readings = r.final("test_data", (*WAFER_KEY, "x", "y"))
    return screening.die_fail_map(screening.limit_screen(readings, r.test_items, _item_rows(r)))


def limit_screen(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every reading screened against its test item's hard and soft limits."""
    return _screen(_replay(spark, landing_dir))


def die_fail_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per die: screened readings and readings outside hard and soft limits."""
    return _die_fails(_replay(spark, landing_dir))


def wafer_spec_yield(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer: the share of screened dies with no hard-limit failure."""
    return screening.wafer_spec_yield(_die_fails(_replay(spark, landing_dir)))


def lot_spec_yield(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per lot: screened dies, good dies and their share."""
    dies = _die_fails(_replay(spark, landing_dir))
    return screening.lot_spec_yield(screening.wafer_spec_yield(dies))


def top_failing_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per project: the ten measurements with the most hard-limit failures."""
    return screening.top_failing_items(_screen(_replay(spark, landing_dir)), 10)


def _with_structure(r: Replay) -> DataFrame:
    return catalogs.readings_with_structure(r.test_data, r.test_items, r.duts, _item_rows(r), _dut_rows(r))


def readings_with_structure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every reading with its item's measurement type and unit and its DUT's design type and module."""
    return _with_structure(_replay(spark, landing_dir))


def design_type_item_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per project, design type and measurement type: wafers and moments of finite readings."""
    rows = _with_structure(_replay(spark, landing_dir)).where(
        F.col("design_type").isNotNull() & F.col("measurement_type").isNotNull()
    )
    finite = F.when(is_finite("value"), F.col("value"))
    return rows.groupBy("project_id", "design_type", "measurement_type").agg(
        F.count_distinct("lot", "wafer").alias("wafers"),
        F.count(finite).alias("n_finite"),
        F.avg(finite).alias("mean"),
        F.stddev_samp(finite).alias("stddev"),
    )


def orphan_test_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored test items whose structure name matches no DUT of the same project."""
    r = _replay(spark, landing_dir)
    return catalogs.orphan_test_items(r.test_items, r.duts, _dut_rows(r))


def orphan_measurements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measurement names in the readings with no test item of the same project."""
    r = _replay(spark, landing_dir)
    return catalogs.orphan_measurements(r.test_data, r.test_items, _item_rows(r))


def item_coverage_per_wafer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer: measurements read, those in the catalog, and the catalog's coverage."""
    r = _replay(spark, landing_dir)
    return catalogs.item_coverage_per_wafer(r.test_data, r.test_items, _item_rows(r))


def project_catalog_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per project: catalog items never measured and measured names not in the catalog."""
    r = _replay(spark, landing_dir)
    return catalogs.project_catalog_coverage(r.test_data, r.test_items, r.landing.projects(), r.project_rows)


def project_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per project: loads, failed loads and the row counts of every stored table."""
    r = _replay(spark, landing_dir)
    projects = r.landing.projects()
    status = r.status.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("status") == "format_error").alias("failed_loads"),
    )
    # The wafers table tells the other two counts: every reading and every lot belongs to a wafer in it.
    measured = r.wafers.groupBy("project_id").agg(
        F.sum("test_cnt").alias("test_data"), F.count(F.lit(1)).alias("wafers"), F.count_distinct("lot").alias("lots")
    )
    out = join_small(projects, status, "project_name", "left", rows=r.load_rows)
    for name, df in (("duts", r.duts), ("test_items", r.test_items)):
        out = out.join(df.groupBy("project_id").agg(F.count(F.lit(1)).alias(name)), "project_id", "left")
    out = out.join(measured, "project_id", "left")
    cols = ["loads", "failed_loads", "duts", "test_items", "test_data", "wafers", "lots"]
    return out.select(
        "project_name", "project_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def sigma_clipped_item_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per lot and measurement: mean and spread after iterative three-sigma clipping."""
    staging = Staging(spark, shared_folder(spark))
    out = stats.sigma_clip(_replay(spark, landing_dir).test_data, ["project_id", "lot", "measurement"], staging)
    # One row per group; the readings and the rounds behind it are no longer needed.
    result = staging.keep(out, "clip_result")
    staging.close(but=1)
    return result


def item_pair_correlation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per lot: the correlation of every pair of measurements over the dies having both."""
    return stats.pair_correlation(_replay(spark, landing_dir).test_data, ["project_id", "lot"], ["wafer", "x", "y"])


def die_parameter_pivot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each die as one row, with its readings as a map from measurement name to value."""
    return stats.die_readings(_replay(spark, landing_dir).test_data, [*WAFER_KEY, "x", "y"])


def lot_item_cpk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per lot and catalogued measurement: Cp and Cpk of the finite readings against the spec limits."""
    r = _replay(spark, landing_dir)
    return screening.process_capability(r.test_data, r.test_items, ["project_id", "lot"], _item_rows(r))


def wafer_radial_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer, measurement and ring around the wafer centre: dies with a finite reading and their mean."""
    readings = _replay(spark, landing_dir).wafer_items.where(is_finite("value"))
    return stats.radial_profile(readings, [*WAFER_KEY, "measurement"])


def lot_limit_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Where each lot's mean lies between the spec limits of its measurement: 0 at the low one, 1 at the high one."""
    r = _replay(spark, landing_dir)
    lots = stats.item_stats(r.test_data, ["project_id", "lot", "measurement"]).where("n_finite >= 1")
    return screening.limit_position(lots, r.test_items, _item_rows(r))


def apply_item_formulas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every catalogued reading converted by its test item's formula."""
    r = _replay(spark, landing_dir)
    return formulas.apply_item_formulas(r.test_data, r.test_items, _item_rows(r))


def _within_spec(r: Replay, readings: DataFrame) -> DataFrame:
    items = r.test_items.select("project_id", F.col("item").alias("measurement"), "hard_low", "hard_high")
    return variation.within_spec(readings, items, _item_rows(r))


def item_variation_sources(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per measurement: shares of the variation between lots, between wafers and within wafers."""
    r = _replay(spark, landing_dir)
    return variation.variation_sources(_within_spec(r, r.test_data), _item_rows(r))


def dut_attribute_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per design type, measurement type and numeric DUT attribute: the line that fits the readings within spec."""
    r = _replay(spark, landing_dir)
    items = r.test_items.select(
        "project_id", F.col("item").alias("measurement"), F.col("measurement").alias("measurement_type"),
        "dut_name", "hard_low", "hard_high")
    items = join_small(items, r.duts.select("project_id", "dut_name", "design_type"), ["project_id", "dut_name"], rows=_dut_rows(r))
    readings = variation.within_spec(r.test_data, items.where("design_type is not null"), _item_rows(r))
    return variation.attribute_trends(readings, r.duts, _item_rows(r), _dut_rows(r))


def wafer_fail_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer: clusters of neighbouring dies with readings outside hard limits."""
    return patterns.fail_clusters(_die_fails(_replay(spark, landing_dir)))


def lot_mean_shifts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per measurement: the levels that its lot means keep to, lots in the order in which they were first loaded.

    The readings are stored first, since their lots' order, their centres and their means each take a look at them.
    """
    r = _replay(spark, landing_dir)
    key = KEYS["test_data"]
    staging = Staging(spark, shared_folder(spark))
    readings = r.parsed("test_data", distinct_lines=False).repartition(*key).groupBy(F.xxhash64(*key), *key).agg(
        F.max_by("value", F.struct("load_order", "line_no")).alias("value"), F.min("load_order").alias("first"))
    readings = staging.keep(readings.select("project_id", "lot", "measurement", "value", "first"), "readings")
    first = readings.select("project_id", "lot", "first").distinct().groupBy("project_id", "lot").agg(F.min("first").alias("first"))
    offsets = variation.with_offsets(_within_spec(r, readings.drop("first")), ["project_id", "measurement"], _item_rows(r))
    means = offsets.groupBy("project_id", "measurement", "lot", "centre", "width").agg(F.avg("offset").alias("offset"))
    means = means.withColumn("mean", F.col("centre") + F.col("width") * F.col("offset"))
    series = staging.keep(means.join(first, ["project_id", "lot"]), "means")
    staging.close(but=1)
    return patterns.mean_levels(series)


def die_multivariate_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per die and device: how far its readings within spec lie from the lot's, taken together."""
    r = _replay(spark, landing_dir)
    items = r.test_items.select("project_id", F.col("item").alias("measurement"), "dut_name", "hard_low", "hard_high")
    items = items.where("dut_name <> ''")
    # The readings of a die share a task, so that putting them together moves none again.
    data = r.readings_of(items, (*WAFER_KEY, "x", "y"), _item_rows(r))
    readings = variation.within_spec(data, items, _item_rows(r))
    return multivariate.die_distances(readings, Staging(spark, shared_folder(spark)))
