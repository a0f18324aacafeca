"""The outcome of each load before any row is converted.

A load fails with ``project_error`` when its project name matches no
project (checked first, even for an empty file), else with
``format_error`` when its file has no lines or its header lacks a required
column, and is ``loaded`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.operators.headers import discover_headers, missing_required
from wafermill.operators.projects import project_lookup
from wafermill.session import join_small

STATUS_LOADED = "loaded"
STATUS_PROJECT_ERROR = "project_error"
STATUS_FORMAT_ERROR = "format_error"


def load_status(
    loads: DataFrame,
    projects: DataFrame,
    lines_by_kind: dict[str, DataFrame],
    load_rows: int | None = None,
    project_rows: int | None = None,
) -> DataFrame:
    """One row per load: its project id, landing order, header and status.

    Columns: load_id, project_name, kind, file_path, loaded_at, tested_at,
    load_order, project_id, header_line, names, empty, missing, ok, status.
    ``load_rows`` and ``project_rows`` bound the table sizes for join planning.
    """
    resolved = project_lookup(loads, projects, project_rows)
    headers = discover_headers(loads, lines_by_kind).drop("kind", "n_names")
    out = join_small(resolved, headers, "load_id", "left", rows=load_rows)
    empty = F.col("header_line").isNull()
    missing = F.when(~empty, missing_required("kind", "names"))
    out = (
        out.withColumn("load_order", F.struct("loaded_at", "load_id"))
        .withColumn("empty", empty)
        .withColumn("missing", missing)
        .withColumn("ok", ~empty & missing.isNull())
    )
    status = (
        F.when(F.col("project_id").isNull(), F.lit(STATUS_PROJECT_ERROR))
        .when(~F.col("ok"), F.lit(STATUS_FORMAT_ERROR))
        .otherwise(F.lit(STATUS_LOADED))
    )
    return out.withColumn("status", status)


def loaded_loads(status: DataFrame, kind: str) -> DataFrame:
    """The loads of one kind that pass their project and header checks, with what parsing needs."""
    return status.where((F.col("kind") == kind) & (F.col("status") == STATUS_LOADED)).select(
        "load_id", "project_id", "load_order", "header_line", "names"
    )
