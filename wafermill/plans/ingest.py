"""Views of how landed files are read: lines, headers, cells, conversions and rejections.

Each function takes a session and a landing folder and returns a
DataFrame; nothing is collected. They expose the loaders' intermediate
steps so a data team can see why a line was stored, changed or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafermill import schemas
from wafermill.functions.cells import cell_present, parse_double, parse_int, split_cells, trim_cells
from wafermill.operators.headers import discover_headers, header_lines, missing_required
from wafermill.operators.parse import ITEM_LIMIT_FIELDS, MEASUREMENT_FIELDS, without_copies
from wafermill.operators.projects import project_exists as _project_exists
from wafermill.operators.projects import project_lookup as _project_lookup
from wafermill.plans.replay import Replay
from wafermill.session import join_small
from wafermill.sources.landing import landing


def _replay(spark: SparkSession, landing_dir: str) -> Replay:
    return Replay(landing(spark, landing_dir))


def _lines_of_kind(r: Replay, kind: str) -> DataFrame:
    """Lines of the loads of one kind, from that kind's line table, copies collapsed."""
    loads = r.landing.loads().where(F.col("kind") == kind).select("load_id", "kind")
    lines = join_small(r.landing.lines(kind), loads, "load_id", rows=r.load_rows)
    return without_copies(lines)


def _all_data_lines(r: Replay) -> DataFrame:
    """Data lines of every load of every kind, whatever its project or header: load_id, line_no, kind, line."""
    parts = []
    for kind in schemas.KINDS:
        lines = _lines_of_kind(r, kind)
        heads = header_lines(r.landing.lines(kind))
        joined = join_small(lines, heads, "load_id", rows=r.load_rows)
        parts.append(
            joined.where((F.col("line_no") != 1) & (F.col("line") != F.col("header_line")))
            .select("load_id", "line_no", "kind", "line")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def text_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed file as its ordered lines: one row per (load_id, line_no), with the load's kind."""
    r = _replay(spark, landing_dir)
    parts = [_lines_of_kind(r, k).select("load_id", "line_no", "kind", "line") for k in schemas.KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def header_discovery(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each file's header line and the names it declares."""
    r = _replay(spark, landing_dir)
    return discover_headers(r.landing.loads(), {k: r.landing.lines(k) for k in schemas.KINDS})


def drop_header_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each file's data lines: all lines but line 1 and its exact copies."""
    return _all_data_lines(_replay(spark, landing_dir)).select("load_id", "line_no", "line")


def split_cells_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every data line cut into cells by the loaders' rule."""
    cells = split_cells("line")
    return drop_header_lines(spark, landing_dir).select(
        "load_id", "line_no", cells.alias("cells"), F.size(cells).cast("int").alias("n_cells")
    )


def trim_cells_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every cell of every data line, trimmed by the loaders' rule."""
    return drop_header_lines(spark, landing_dir).select(
        "load_id", "line_no", trim_cells(split_cells("line")).alias("trimmed")
    )


def _measurement_cells(r: Replay) -> DataFrame:
    """Cells of every measurement data line picked by header name (first occurrence), untrimmed."""
    lines = _lines_of_kind(r, "test_data")
    heads = header_lines(r.landing.lines("test_data"))
    names = trim_cells(split_cells("header_line"))
    heads = heads.select(
        "load_id", "header_line",
        *[(F.array_position(names, f) - 1).cast("int").alias(f"p_{f}") for f in MEASUREMENT_FIELDS],
    )
    joined = join_small(lines, heads, "load_id", rows=r.load_rows)
    data = joined.where((F.col("line_no") != 1) & (F.col("line") != F.col("header_line")))
    cells = split_cells("line")
    return data.withColumn("cells", cells).select(
        "load_id", "line_no",
        *[F.get(F.col("cells"), F.col(f"p_{f}")).alias(f) for f in MEASUREMENT_FIELDS],
    )


def cell_by_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each measurement data line's lot, wafer, x, y, measurement, value and yield cells."""
    return _measurement_cells(_replay(spark, landing_dir))


def cell_present_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which fields of each measurement data line are present (reached and not empty)."""
    cells = _measurement_cells(_replay(spark, landing_dir))
    return cells.select(
        "load_id", "line_no", *[cell_present(f).alias(f"{f}_present") for f in MEASUREMENT_FIELDS]
    )


def parse_int_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct x or y cell text with its integer reading (or null)."""
    cells = _measurement_cells(_replay(spark, landing_dir))
    texts = cells.select(F.explode(F.array("x", "y")).alias("cell")).where(F.col("cell").isNotNull()).distinct()
    return texts.select("cell", parse_int("cell").alias("parsed"))


def parse_double_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct measured-value or catalog-limit cell text with its double reading (or null)."""
    r = _replay(spark, landing_dir)
    values = _measurement_cells(r).select(F.col("value").alias("cell")).where(F.col("cell").isNotNull())
    lines = _lines_of_kind(r, "test_items")
    heads = header_lines(r.landing.lines("test_items"))
    names = trim_cells(split_cells("header_line"))
    idx = F.transform(names, lambda n, i: i)
    limit_names = list(ITEM_LIMIT_FIELDS)
    heads = heads.select(
        "load_id", "header_line",
        F.filter(idx, lambda i: F.get(names, i).isin(*limit_names)).alias("limit_pos"),
    )
    joined = join_small(lines, heads, "load_id", rows=r.load_rows)
    data = joined.where((F.col("line_no") != 1) & (F.col("line") != F.col("header_line")))
    limits = data.withColumn("cells", split_cells("line")).select(
        F.explode(F.transform("limit_pos", lambda i: F.get(F.col("cells"), i))).alias("cell")
    ).where(F.col("cell").isNotNull())
    texts = values.unionByName(limits).distinct()
    return texts.select("cell", parse_double("cell").alias("parsed"))


def project_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each load's project id, by exact name match (null when none)."""
    r = _replay(spark, landing_dir)
    return _project_lookup(r.landing.loads(), r.landing.projects(), r.project_rows).select(
        "load_id", "project_name", "project_id"
    )


def project_exists(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loads per submitted project name, and whether the name is a registered project."""
    r = _replay(spark, landing_dir)
    return _project_exists(r.landing.loads(), r.landing.projects(), r.project_rows)


def required_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per load: whether the file is empty and the first required column its header lacks."""
    r = _replay(spark, landing_dir)
    return r.status.select("load_id", "kind", "empty", "missing", "ok")


def header_variants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The distinct header lines each kind of file arrives with, how often, since when, and whether they can load."""
    r = _replay(spark, landing_dir)
    heads = r.status.where(~F.col("empty"))
    return heads.groupBy("kind", "header_line").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.first(missing_required("kind", "names")).alias("missing"),
    )


_PARSED_OUT = {
    "duts": ("load_id", "line_no", "project_id", "dut_name", "module", "design_type", "attributes"),
    "test_items": ("load_id", "line_no", "project_id", "item", "measurement", "dut_name", "formula", "unit",
                   "target", "soft_low", "soft_high", "hard_low", "hard_high"),
    "test_data": ("load_id", "line_no", "project_id", "lot", "wafer", "x", "y", "measurement", "value",
                  "yield_type"),
}


def parse_duts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed DUT rows of every accepted catalog line."""
    return _replay(spark, landing_dir).parsed("duts").select(*_PARSED_OUT["duts"])


def parse_test_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed test items of every accepted catalog line; spec limits are hard, control limits soft."""
    return _replay(spark, landing_dir).parsed("test_items").select(*_PARSED_OUT["test_items"])


def parse_test_data(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed per-die readings of every accepted measurement line."""
    return _replay(spark, landing_dir).parsed("test_data").select(*_PARSED_OUT["test_data"])


def attribute_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The attribute entries of every accepted DUT line, one row per name."""
    duts = _replay(spark, landing_dir).parsed("duts")
    return duts.select(
        "load_id", "line_no", "dut_name", F.explode("attributes").alias("name", "value")
    )


def optional_strings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored text of each optional field of each accepted line, and whether it is the default."""
    r = _replay(spark, landing_dir)

    def fields(kind: str, spec: list[tuple[str, str]]) -> DataFrame:
        rows = without_copies(r.lines(kind).where("accepted"))
        entries = F.array(*[
            F.struct(F.lit(label).alias("field"), F.col(col).alias("stored"),
                     F.col(f"{flag}_defaulted").alias("defaulted"))
            for label, col, flag in spec
        ])
        return rows.select("load_id", "line_no", F.inline(entries))

    duts = fields("duts", [("module", "module", "module"), ("designType", "design_type", "design_type")])
    items = fields("test_items", [
        ("unit", "unit", "unit"), ("measurementType", "measurement", "measurement"),
        ("formula", "formula", "formula"), ("structureName", "dut_name", "dut_name"),
    ])
    data = fields("test_data", [("yield", "yield_type", "yield")])
    return duts.unionByName(items).unionByName(data)


def _rejected(r: Replay) -> DataFrame:
    parts = []
    for kind in schemas.KINDS:
        rows = r.lines(kind).where(~F.col("accepted")).dropDuplicates(["load_id", "line_no"])
        parts.append(rows.select("load_id", "line_no", F.lit(kind).alias("kind"), "line", "reason"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_rejected_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every data line a loader drops, with the first reason it fails."""
    return _rejected(_replay(spark, landing_dir))


def drop_malformed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per loader and reason: how many data lines were dropped, in how many loads."""
    rejected = _rejected(_replay(spark, landing_dir))
    return rejected.groupBy("kind", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("load_id").alias("loads")
    )


def quarantine_by_header(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per header line and reason: rejected lines, loads that have them, and all data lines under that header."""
    r = _replay(spark, landing_dir)
    parts = [
        without_copies(r.lines(kind).select("load_id", "line_no", "reason"))
        .groupBy("load_id", "reason").agg(F.count(F.lit(1)).alias("n"))
        for kind in schemas.KINDS
    ]
    counts = join_small(parts[0].unionByName(parts[1]).unionByName(parts[2]),
                        r.status.select("load_id", "kind", "header_line"), "load_id", rows=r.load_rows)
    by_reason = counts.groupBy("kind", "header_line", "reason").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("loads")
    )
    variant = Window.partitionBy("kind", "header_line")
    return by_reason.withColumn("data_lines", F.sum("lines").over(variant)).where(F.col("reason").isNotNull())


def _wafer_keys(r: Replay) -> DataFrame:
    return without_copies(r.touched_lines())


def wafer_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The (lot, wafer) of every measurement data line that reaches both cells, converted or not."""
    return _wafer_keys(_replay(spark, landing_dir)).select("load_id", "line_no", "lot", "wafer")


def _distinct_wafers(keys: DataFrame) -> DataFrame:
    return keys.groupBy("project_id", "lot", "wafer").agg(
        F.count_distinct("load_id").alias("loads"), F.count(F.lit(1)).alias("lines")
    )


def distinct_wafers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The distinct wafers measurement loads touch, with how many loads and lines touch each."""
    return _distinct_wafers(_wafer_keys(_replay(spark, landing_dir)))


def distinct_lots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The distinct lots measurement loads touch, with their touched wafers and loads."""
    keys = _wafer_keys(_replay(spark, landing_dir))
    per_wafer = keys.groupBy("project_id", "lot", "wafer", "load_id").agg(F.count(F.lit(1)).alias("n"))
    return per_wafer.groupBy("project_id", "lot").agg(
        F.count_distinct("wafer").alias("wafers"), F.count_distinct("load_id").alias("loads")
    )


def late_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measurement files that landed more than seven days after they were tested."""
    loads = landing(spark, landing_dir).loads()
    lag_us = F.unix_micros("loaded_at") - F.unix_micros("tested_at")
    return loads.where(
        (F.col("kind") == "test_data") & F.col("tested_at").isNotNull() & (lag_us > F.lit(7 * 86400 * 1_000_000))
    ).select(
        "load_id", "project_name", "file_path", "tested_at", "loaded_at",
        (lag_us / F.lit(3600.0 * 1_000_000)).alias("lag_hours"),
    )
