"""The project tables after every landed file has been applied, and counts over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafermill.operators.summaries import wafer_counts
from wafermill.plans.replay import Replay
from wafermill.schemas import WAFER_KEY
from wafermill.sources.landing import LoadsView, landing


def _replay(spark: SparkSession, landing_dir: str) -> Replay:
    return Replay(landing(spark, landing_dir))


def load_duts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The duts table after every DUT catalog load, applied in landing order."""
    return _replay(spark, landing_dir).duts


def load_test_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The test_items table after every test-item catalog load, applied in landing order."""
    return _replay(spark, landing_dir).test_items


def load_test_data(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The test_data table after every measurement load, applied in landing order."""
    return _replay(spark, landing_dir).test_data


def wafer_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The wafers table: every wafer a passing measurement load touched, with its die and reading counts."""
    return _replay(spark, landing_dir).wafers


def lot_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The lots table: every touched lot with its number of summarised wafers."""
    return _replay(spark, landing_dir).lots


def lot_wafer_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per lot: the number of summarised wafers, empty ones included."""
    return _replay(spark, landing_dir).lots.select("project_id", "lot", "wafer_cnt")


def wafer_test_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer with readings: the number of stored readings, null values included."""
    data = _replay(spark, landing_dir).test_data
    return data.groupBy(*WAFER_KEY).agg(F.count(F.lit(1)).alias("test_cnt"))


def wafer_die_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per wafer with readings: the number of distinct dies."""
    return wafer_counts(_replay(spark, landing_dir).test_data).select(*WAFER_KEY, "die_cnt")


def keyed_table_scan(spark: SparkSession, landing_dir: str, project_name: str = "n7_core",
                     lot: str = "MON0001.00") -> DataFrame:
    """The stored readings of one lot of one project, selected by key equality.

    Defaults to the monitor lot of the main logic project. Only the loads
    submitted under that exact project name are replayed (the per-load
    side of the broadcast join drops every other load's lines before
    conversion), and the lot filter applies before the keyed reduction.
    """
    land = landing(spark, landing_dir)
    r = Replay(LoadsView(land, land.loads().where(F.col("project_name") == project_name)))
    data = r.test_data.where(F.col("lot") == lot)
    return data.select("wafer", "x", "y", "measurement", "value")
