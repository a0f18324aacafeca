"""Turning landed lines into typed rows, one loader per kind.

Each loader binds header names to positions once per load (on the small
per-load side), joins those positions to the lines, and converts every
line with column expressions. A line that does not convert is not thrown
away silently: every parser keeps it with the reason, so the same pass
feeds the stored tables, the per-load counts and the quarantine.

Field rules:

* test data: every field uses the first position of its name; lot, wafer,
  x, y and measurement must be present (reached and not empty before
  trimming) and x, y must be integers; value is a double or null; yield
  is the trimmed cell when present, else null.
* test items: the first ``item`` position must be present and the line
  may not have more cells than the header has names; every other field
  takes the last position of its name that the line reaches.
* DUTs: the first ``cellName`` position must be present and is kept
  untrimmed; module and designType take the last reached non-blank cell;
  every other column becomes an attribute, from its last reached position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafermill.functions.cells import cell_present, parse_double, parse_int, split_cells, trim_cell
from wafermill.session import join_small

MEASUREMENT_FIELDS = ("lot", "wafer", "x", "y", "measurement", "value", "yield")
ITEM_TEXT_FIELDS = {"unit": "unit", "measurementType": "measurement", "formula": "formula", "structureName": "dut_name"}
ITEM_LIMIT_FIELDS = {
    "target": "target",
    "specLow": "hard_low",
    "specHigh": "hard_high",
    "controlLow": "soft_low",
    "controlHigh": "soft_high",
}
DUT_RESERVED = ("cellName", "module", "designType")


def _first_pos(name: str) -> Column:
    """0-based first position of a header name, -1 when absent."""
    return (F.array_position("names", name) - 1).cast("int")


def _all_pos(name: str) -> Column:
    """Every 0-based position of a header name, ascending."""
    idx = F.transform("names", lambda n, i: i)
    return F.filter(idx, lambda i: F.get(F.col("names"), i) == name)


def with_positions(info: DataFrame, kind: str) -> DataFrame:
    """Add the header positions a loader of ``kind`` reads, computed once per load."""
    if kind == "test_data":
        cols = {f"p_{f}": _first_pos(f) for f in MEASUREMENT_FIELDS}
    elif kind == "test_items":
        cols = {"p_item": _first_pos("item")}
        for name in (*ITEM_TEXT_FIELDS, *ITEM_LIMIT_FIELDS):
            cols[f"ps_{name}"] = _all_pos(name)
    else:
        idx = F.transform("names", lambda n, i: i)
        cols = {
            "p_cellName": _first_pos("cellName"),
            "ps_module": _all_pos("module"),
            "ps_designType": _all_pos("designType"),
            "ps_attr": F.filter(idx, lambda i: ~F.get(F.col("names"), i).isin(*DUT_RESERVED)),
        }
    return info.withColumns(cols)


def data_lines(lines: DataFrame, info: DataFrame, load_rows: int | None = None) -> DataFrame:
    """Lines of the given loads other than line 1 and exact copies of it, with the load's columns.

    ``info`` has one row per load (load_id, header_line, ...); it is joined
    by a broadcast when its size (at most ``load_rows``) is small, else by
    a shuffle.
    """
    joined = join_small(lines, info, "load_id", rows=load_rows)
    return joined.where((F.col("line_no") != 1) & (F.col("line") != F.col("header_line")))


def without_copies(rows: DataFrame) -> DataFrame:
    """One row per line, without the copies that landing retries leave.

    Copies are few. Rows are shuffled first and sorted once, since sorting them
    before the shuffle as well would shrink nothing and overflow large tasks.
    """
    return rows.repartition("load_id", "line_no").dropDuplicates(["load_id", "line_no"])


def _converted(df: DataFrame, fields: dict[str, Column], drop: tuple[str, ...]) -> DataFrame:
    """Attach the converted fields of each line, computed once per line.

    The fields are produced by a one-row generator over a struct: filters
    on them (accepted lines, rejected lines) then stay above the
    conversion instead of being copied, conversion and all, into the scan
    or join below it.
    """
    keep = [c for c in df.columns if c not in drop and c not in fields]
    one = F.array(F.struct(*[e.alias(n) for n, e in fields.items()]))
    return df.select(*keep, F.inline(one))


def _last_reached(positions: str, n_cells: Column) -> Column:
    return F.array_max(F.filter(F.col(positions), lambda p: p < n_cells))


def parse_measurement_lines(lines: DataFrame) -> DataFrame:
    """Convert measurement data lines (joined with test_data positions).

    Adds: lot, wafer, x, y, measurement, value, yield_type, touched (the
    line reaches both the lot and the wafer positions), accepted, reason,
    yield_defaulted.
    """
    df = lines.withColumn("cells", split_cells("line"))
    raw = {f: F.get(F.col("cells"), F.col(f"p_{f}")) for f in MEASUREMENT_FIELDS}
    present = {f: cell_present(raw[f]) for f in MEASUREMENT_FIELDS}
    missing = F.lit(None).cast("string")
    for f in reversed(("lot", "wafer", "x", "y", "measurement")):
        missing = F.when(~present[f], F.lit(f)).otherwise(missing)
    touched = raw["lot"].isNotNull() & raw["wafer"].isNotNull()
    # In two steps: Java never compiles a method of more than 8,000 bytes, and each step becomes one.
    texts = _converted(df, {
        "lot": F.when(touched, trim_cell(raw["lot"])),
        "wafer": F.when(touched, trim_cell(raw["wafer"])),
        "measurement": trim_cell(raw["measurement"]),
        "yield_type": F.when(present["yield"], trim_cell(raw["yield"])),
        "yield_defaulted": ~present["yield"],
        "touched": touched,
        "_missing": missing,
    }, ())
    rows = _converted(texts, {
        "x": parse_int(raw["x"]),
        "y": parse_int(raw["y"]),
        "value": F.when(present["value"], parse_double(raw["value"])),
    }, ("cells",))
    # The first fault of a line follows from its converted fields, so no cell is converted again for it.
    lacks = F.col("_missing")
    reason = (
        F.when(lacks.isin("lot", "wafer", "x"), F.concat(F.lit("missing "), lacks))
        .when(F.col("x").isNull(), F.lit("bad x"))
        .when(lacks == "y", F.lit("missing y"))
        .when(F.col("y").isNull(), F.lit("bad y"))
        .when(lacks.isNotNull(), F.concat(F.lit("missing "), lacks))
    )
    accepted = lacks.isNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    return rows.withColumns({"reason": reason, "accepted": accepted}).drop("_missing")


def touched_wafer_cells(lines: DataFrame) -> DataFrame:
    """Lot and wafer of the measurement data lines that reach both cells, converted or not.

    The same rows as the touched ones of ``parse_measurement_lines``, without converting any other cell.
    """
    df = lines.withColumn("cells", split_cells("line"))
    lot, wafer = (F.get(F.col("cells"), F.col(f"p_{f}")) for f in ("lot", "wafer"))
    touched = lot.isNotNull() & wafer.isNotNull()
    cells = {"lot": F.when(touched, trim_cell(lot)), "wafer": F.when(touched, trim_cell(wafer))}
    return _converted(df, cells, ("cells",)).where(F.col("lot").isNotNull())


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Convert test-item data lines (joined with test_items positions).

    Adds: item, the text fields, the limits, ``<field>_defaulted`` flags,
    accepted and reason.
    """
    df = lines.withColumn("cells", split_cells("line")).withColumn("n_cells", F.size("cells"))
    n = F.col("n_cells")
    item_cell = F.get(F.col("cells"), F.col("p_item"))
    cols = {"item": trim_cell(item_cell)}
    for name, out in ITEM_TEXT_FIELDS.items():
        pos = _last_reached(f"ps_{name}", n)
        cols[out] = F.coalesce(trim_cell(F.get(F.col("cells"), pos)), F.lit(""))
        cols[f"{out}_defaulted"] = pos.isNull()
    for name, out in ITEM_LIMIT_FIELDS.items():
        pos = _last_reached(f"ps_{name}", n)
        cols[out] = parse_double(F.get(F.col("cells"), pos))
    reason = (
        F.when(~cell_present(item_cell), F.lit("missing item"))
        .when(n > F.size("names"), F.lit("too many cells"))
    )
    cols["reason"] = reason
    cols["accepted"] = reason.isNull()
    return _converted(df, cols, ("cells",))


def parse_dut_lines(lines: DataFrame) -> DataFrame:
    """Convert DUT data lines (joined with duts positions).

    Adds: dut_name (untrimmed), module, design_type, attributes,
    ``<field>_defaulted`` flags, accepted and reason.
    """
    df = lines.withColumn("cells", split_cells("line")).withColumn("n_cells", F.size("cells"))
    n = F.col("n_cells")
    cells = F.col("cells")
    name_cell = F.get(cells, F.col("p_cellName"))

    def last_non_blank(positions: str) -> Column:
        return F.array_max(F.filter(F.col(positions), lambda p: (p < n) & (trim_cell(F.get(cells, p)) != "")))

    reached = F.filter(F.col("ps_attr"), lambda i: i < n)
    names = F.col("names")
    keep = F.filter(
        reached,
        lambda i: ~F.exists(reached, lambda j: (j > i) & (F.get(names, j) == F.get(names, i))),
    )
    mod_pos = last_non_blank("ps_module")
    dt_pos = last_non_blank("ps_designType")
    reason = F.when(~cell_present(name_cell), F.lit("missing cellName"))
    return _converted(df, {
        "dut_name": name_cell,
        "module": F.coalesce(trim_cell(F.get(cells, mod_pos)), F.lit("")),
        "module_defaulted": mod_pos.isNull(),
        "design_type": F.coalesce(trim_cell(F.get(cells, dt_pos)), F.lit("")),
        "design_type_defaulted": dt_pos.isNull(),
        "attributes": F.map_from_arrays(
            F.transform(keep, lambda i: F.get(names, i)),
            F.transform(keep, lambda i: trim_cell(F.get(cells, i))),
        ),
        "reason": reason,
        "accepted": reason.isNull(),
    }, ("cells",))


PARSERS = {
    "duts": parse_dut_lines,
    "test_items": parse_item_lines,
    "test_data": parse_measurement_lines,
}
