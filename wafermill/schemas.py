"""Schemas and keys of the landing tables and of the stored project tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Loader kinds and the line table each one reads.
KINDS = ("duts", "test_items", "test_data")
LINE_TABLE = {"duts": "dut_lines", "test_items": "item_lines", "test_data": "measurement_lines"}

# Columns a header must declare, checked in this order.
REQUIRED_COLUMNS = {
    "duts": ("cellName",),
    "test_items": ("item",),
    "test_data": ("lot", "wafer", "x", "y", "measurement"),
}

PROJECTS = T.StructType([
    T.StructField("project_name", T.StringType()),
    T.StructField("project_id", T.StringType()),
])

LOADS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("tested_at", T.TimestampType()),
])

LINES = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DUTS = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("dut_name", T.StringType()),
    T.StructField("module", T.StringType()),
    T.StructField("design_type", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

TEST_ITEMS = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("dut_name", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("soft_low", T.DoubleType()),
    T.StructField("soft_high", T.DoubleType()),
    T.StructField("hard_low", T.DoubleType()),
    T.StructField("hard_high", T.DoubleType()),
])

TEST_DATA = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("lot", T.StringType()),
    T.StructField("wafer", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("yield_type", T.StringType()),
])

WAFERS = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("lot", T.StringType()),
    T.StructField("wafer", T.StringType()),
    T.StructField("die_cnt", T.LongType()),
    T.StructField("test_cnt", T.LongType()),
    T.StructField("yield_rate", T.DoubleType()),
])

LOTS = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("lot", T.StringType()),
    T.StructField("wafer_cnt", T.LongType()),
    T.StructField("yield_rate", T.DoubleType()),
])

# Keys of the stored tables: a later row with the same key replaces the
# stored one as a whole.
KEYS = {
    "duts": ("project_id", "dut_name"),
    "test_items": ("project_id", "item"),
    "test_data": ("project_id", "lot", "wafer", "x", "y", "measurement"),
    "wafers": ("project_id", "lot", "wafer"),
    "lots": ("project_id", "lot"),
}

SCHEMAS = {
    "duts": DUTS,
    "test_items": TEST_ITEMS,
    "test_data": TEST_DATA,
    "wafers": WAFERS,
    "lots": LOTS,
}

WAFER_KEY = ("project_id", "lot", "wafer")
LOT_KEY = ("project_id", "lot")
