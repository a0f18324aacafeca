"""How often stored readings move between tasks: once, for the columns that they are grouped by afterwards."""

import re

import pytest
from landing_builder import make_landing
from pyspark.sql import functions as F

from wafermill.operators.patterns import mean_levels
from wafermill.plans import analytics, history, ingest

HEADER = "lot,wafer,x,y,measurement,value"
# Two files with the same dies, made up for the test: one value of the second lies far from the others.
FIRST = [HEADER, *[f"A,1,{x},0,m,{x}" for x in range(9)]]
SECOND = [HEADER, *[f"A,1,{x},0,m,{x if x else 500}" for x in range(9)]]


@pytest.fixture(scope="module")
def root(spark, tmp_folder):
    return make_landing(spark, tmp_folder, [("dev", "test_data", FIRST), ("dev", "test_data", SECOND)])


def moves_of_readings(df) -> int:
    """Shuffles of rows that hold a measurement's name, in the plan before it runs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\([^)]*(?:wafer|measurement)#", plan))


@pytest.mark.parametrize("query", [
    analytics.robust_outliers, analytics.wafer_item_quantiles_approx, analytics.wafer_radial_profile, history.retest_history,
    analytics.readings_with_structure])
def test_readings_move_once(spark, root, query):
    assert moves_of_readings(query(spark, root)) == 1


def test_readings_are_not_sorted_before_they_move(spark, root):
    plan = analytics.readings_with_structure(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[_hash#\S+ ASC NULLS FIRST, project_id#\S+ ASC NULLS FIRST, lot#", plan)) == 1


def test_outliers_and_retests_of_the_second_file(spark, root):
    [far] = analytics.robust_outliers(spark, root).collect()
    assert (far.x, far.value, far.median, far.mad) == (0, 500.0, 5.0, 2.0)
    assert [r.x for r in history.retest_history(spark, root).where("changed").collect()] == [0]


def test_series_of_lots_are_cut_in_several_tasks(spark):
    lots = spark.range(600).select(
        F.lit("p").alias("project_id"), F.concat(F.lit("m"), (F.col("id") % 60).cast("string")).alias("measurement"),
        F.col("id").cast("string").alias("lot"), F.col("id").cast("double").alias("mean"),
        F.struct(F.timestamp_seconds("id").alias("loaded_at"), F.col("id").alias("load_id")).alias("first"))
    tasks = mean_levels(lots).select(F.spark_partition_id().alias("t")).distinct().count()
    assert tasks > 8


def sorts_of_lines(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Sort \[load_id#\S+ ASC NULLS FIRST, line_no#\S+ ASC NULLS FIRST\]", plan))


@pytest.mark.parametrize("query", [ingest.optional_strings, ingest.quarantine_by_header])
def test_lines_are_sorted_once_for_their_copies(spark, root, query):
    assert sorts_of_lines(query(spark, root)) == 3  # one for each kind of file
