"""Header discovery and validation, one row per landed file.

A file's header is its line 1. Its names are the line cut into cells and
each cell trimmed; names bind columns exactly and case-sensitively, and
repeated or empty names are kept in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafermill import schemas
from wafermill.functions.cells import split_cells, trim_cells


def header_lines(lines: DataFrame) -> DataFrame:
    """(load_id, header_line) for every load with at least one line.

    Only line 1 is read, so the scan pushes ``line_no = 1`` down; copies
    left by landing retries are identical and collapse here.
    """
    return (
        lines.where(F.col("line_no") == 1)
        .groupBy("load_id")
        .agg(F.max("line").alias("header_line"))
    )


def header_names(header_line: Column | str) -> Column:
    """The names a header line declares, in order."""
    return trim_cells(split_cells(header_line))


def missing_required(kind: Column | str, names: Column | str) -> Column:
    """The first required column of the kind that the names lack, else null."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    names = F.col(names) if isinstance(names, str) else names
    expr = F.lit(None).cast("string")
    for k in reversed(schemas.KINDS):
        first_missing = F.lit(None).cast("string")
        for req in reversed(schemas.REQUIRED_COLUMNS[k]):
            first_missing = F.when(~F.array_contains(names, req), F.lit(req)).otherwise(first_missing)
        expr = F.when(kind == k, first_missing).otherwise(expr)
    return expr


def discover_headers(loads: DataFrame, lines_by_kind: dict[str, DataFrame]) -> DataFrame:
    """One row per load with lines: load_id, kind, header_line, names, n_names."""
    parts = []
    for kind, lines in lines_by_kind.items():
        h = header_lines(lines).join(
            loads.where(F.col("kind") == kind).select("load_id", "kind"), "load_id"
        )
        parts.append(h)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    names = header_names("header_line")
    return out.select(
        "load_id", "kind", "header_line",
        names.alias("names"), F.size(names).cast("int").alias("n_names"),
    )
