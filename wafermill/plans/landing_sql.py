"""SQL statements of the landing-table queries, for checking the Spark plans with an independent engine.

Each constant is one self-contained query over the tables ``projects``,
``loads``, ``dut_lines``, ``item_lines`` and ``measurement_lines``
(DuckDB dialect). They state the same rules as the DataFrame plans:
lines cut at every comma with trailing empty cells dropped, cells trimmed
of U+0000..U+0020, header names bound exactly by first position.
"""

from __future__ import annotations

from wafermill.functions.cells import _DIGITS_FROM, _DIGITS_TO

# Trim of U+0000..U+0020 at both ends, as a regular expression replacement.
_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _trim(expr: str) -> str:
    return _TRIM.format(expr)


def _split(expr: str) -> str:
    return (f"(CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ',') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, ','), ',') END)")


def _parse_int(expr: str) -> str:
    t = f"translate({_trim(expr)}, '{_DIGITS_FROM}', '{_DIGITS_TO}')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


_LINES = f"""
all_lines AS (
    SELECT DISTINCT l.load_id, l.line_no, d.kind, l.line
    FROM (SELECT load_id, line_no, line, 'duts' AS k FROM dut_lines
          UNION ALL SELECT load_id, line_no, line, 'test_items' FROM item_lines
          UNION ALL SELECT load_id, line_no, line, 'test_data' FROM measurement_lines) l
    JOIN loads d ON d.load_id = l.load_id AND d.kind = l.k
),
headers AS (
    SELECT load_id, kind, any_value(line) AS header_line,
           list_transform({_split('any_value(line)')}, lambda c: {_trim('c')}) AS names
    FROM all_lines WHERE line_no = 1 GROUP BY load_id, kind
),
data_lines AS (
    SELECT a.load_id, a.line_no, a.kind, a.line
    FROM all_lines a JOIN headers h USING (load_id)
    WHERE a.line_no <> 1 AND a.line <> h.header_line
),
status AS (
    SELECT d.load_id, d.kind, d.project_name, p.project_id, d.loaded_at, h.header_line, h.names,
           h.load_id IS NULL AS empty,
           CASE WHEN h.load_id IS NULL THEN NULL
                WHEN d.kind = 'duts' AND NOT list_contains(h.names, 'cellName') THEN 'cellName'
                WHEN d.kind = 'test_items' AND NOT list_contains(h.names, 'item') THEN 'item'
                WHEN d.kind = 'test_data' AND NOT list_contains(h.names, 'lot') THEN 'lot'
                WHEN d.kind = 'test_data' AND NOT list_contains(h.names, 'wafer') THEN 'wafer'
                WHEN d.kind = 'test_data' AND NOT list_contains(h.names, 'x') THEN 'x'
                WHEN d.kind = 'test_data' AND NOT list_contains(h.names, 'y') THEN 'y'
                WHEN d.kind = 'test_data' AND NOT list_contains(h.names, 'measurement') THEN 'measurement'
           END AS missing
    FROM loads d LEFT JOIN projects p ON p.project_name = d.project_name
    LEFT JOIN headers h ON h.load_id = d.load_id
),
measurement_cells AS (
    SELECT dl.load_id, dl.line_no, s.project_id, s.loaded_at,
           s.project_id IS NOT NULL AND NOT s.empty AND s.missing IS NULL AS passing,
           {_split('dl.line')} AS cells, s.names
    FROM data_lines dl JOIN status s USING (load_id)
    WHERE dl.kind = 'test_data'
),
picked AS (
    SELECT load_id, line_no, project_id, loaded_at, passing,
           cells[list_position(names, 'lot')] AS lot, cells[list_position(names, 'wafer')] AS wafer,
           cells[list_position(names, 'x')] AS x, cells[list_position(names, 'y')] AS y,
           cells[list_position(names, 'measurement')] AS measurement,
           cells[list_position(names, 'value')] AS value, cells[list_position(names, 'yield')] AS yield
    FROM measurement_cells
),
wafer_keys AS (
    SELECT load_id, line_no, project_id, {_trim('lot')} AS lot, {_trim('wafer')} AS wafer
    FROM picked WHERE passing AND lot IS NOT NULL AND wafer IS NOT NULL
),
accepted_keys AS (
    SELECT DISTINCT project_id, {_trim('lot')} AS lot, {_trim('wafer')} AS wafer,
           {_parse_int('x')} AS x, {_parse_int('y')} AS y, {_trim('measurement')} AS measurement
    FROM picked
    WHERE passing AND coalesce(lot <> '', false) AND coalesce(wafer <> '', false)
      AND coalesce(measurement <> '', false)
      AND {_parse_int('x')} IS NOT NULL AND {_parse_int('y')} IS NOT NULL
),
wafer_counts AS (
    SELECT project_id, lot, wafer, count(DISTINCT (x, y)) AS die_cnt, count(*) AS test_cnt
    FROM accepted_keys GROUP BY ALL
),
wafers AS (
    SELECT k.project_id, k.lot, k.wafer, coalesce(c.die_cnt, 0)::BIGINT AS die_cnt,
           coalesce(c.test_cnt, 0)::BIGINT AS test_cnt, 0.0::DOUBLE AS yield_rate
    FROM (SELECT DISTINCT project_id, lot, wafer FROM wafer_keys) k
    LEFT JOIN wafer_counts c USING (project_id, lot, wafer)
)
"""


def _with(select: str) -> str:
    return f"WITH {_LINES.strip()}\n{select.strip()}\n"


LATE_FILES_SQL = """
SELECT load_id, project_name, file_path, tested_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(tested_at)) / 3600000000.0 AS lag_hours
FROM loads
WHERE kind = 'test_data' AND tested_at IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(tested_at) > 604800000000
"""

PROJECT_LOOKUP_SQL = """
SELECT l.load_id, l.project_name, p.project_id
FROM loads l LEFT JOIN projects p ON p.project_name = l.project_name
"""

PROJECT_EXISTS_SQL = """
SELECT project_name, count(*) AS loads,
       project_name IN (SELECT project_name FROM projects) AS "exists"
FROM loads GROUP BY project_name
"""

TEXT_SCAN_SQL = _with("SELECT load_id, line_no, kind, line FROM all_lines")

HEADER_DISCOVERY_SQL = _with(
    "SELECT load_id, kind, header_line, names, len(names)::INTEGER AS n_names FROM headers"
)

DROP_HEADER_LINES_SQL = _with("SELECT load_id, line_no, line FROM data_lines")

SPLIT_CELLS_SQL = _with(
    f"SELECT load_id, line_no, {_split('line')} AS cells, len({_split('line')})::INTEGER AS n_cells FROM data_lines"
)

TRIM_CELLS_SQL = _with(
    f"SELECT load_id, line_no, list_transform({_split('line')}, lambda c: {_trim('c')}) AS trimmed FROM data_lines"
)

REQUIRED_COLUMNS_SQL = _with(
    "SELECT load_id, kind, empty, missing, NOT empty AND missing IS NULL AS ok FROM status"
)

HEADER_VARIANTS_SQL = _with("""
SELECT kind, header_line, count(*) AS loads, min(loaded_at) AS first_loaded_at, any_value(missing) AS missing
FROM status WHERE NOT empty GROUP BY kind, header_line
""")

CELL_BY_NAME_SQL = _with(
    "SELECT load_id, line_no, lot, wafer, x, y, measurement, value, yield FROM picked"
)

CELL_PRESENT_SQL = _with("""
SELECT load_id, line_no,
       coalesce(lot <> '', false) AS lot_present, coalesce(wafer <> '', false) AS wafer_present,
       coalesce(x <> '', false) AS x_present, coalesce(y <> '', false) AS y_present,
       coalesce(measurement <> '', false) AS measurement_present,
       coalesce(value <> '', false) AS value_present, coalesce(yield <> '', false) AS yield_present
FROM picked
""")

PARSE_INT_SQL = _with(f"""
SELECT cell, {_parse_int('cell')} AS parsed
FROM (SELECT x AS cell FROM picked UNION SELECT y FROM picked) WHERE cell IS NOT NULL
""")

WAFER_KEYS_SQL = _with("SELECT load_id, line_no, lot, wafer FROM wafer_keys")

DISTINCT_WAFERS_SQL = _with("""
SELECT project_id, lot, wafer, count(DISTINCT load_id) AS loads, count(*) AS lines
FROM wafer_keys GROUP BY ALL
""")

DISTINCT_LOTS_SQL = _with("""
SELECT project_id, lot, count(DISTINCT wafer) AS wafers, count(DISTINCT load_id) AS loads
FROM wafer_keys GROUP BY ALL
""")

WAFER_SUMMARY_SQL = _with("SELECT project_id, lot, wafer, die_cnt, test_cnt, yield_rate FROM wafers")

LOT_SUMMARY_SQL = _with("""
SELECT project_id, lot, count(*) AS wafer_cnt, 0.0::DOUBLE AS yield_rate FROM wafers GROUP BY ALL
""")

LOT_WAFER_COUNT_SQL = _with("SELECT project_id, lot, count(*) AS wafer_cnt FROM wafers GROUP BY ALL")

WAFER_TEST_COUNT_SQL = _with(
    "SELECT project_id, lot, wafer, test_cnt FROM wafer_counts"
)

WAFER_DIE_COUNT_SQL = _with(
    "SELECT project_id, lot, wafer, die_cnt FROM wafer_counts"
)

WAFER_MAP_EXTENT_SQL = _with("""
SELECT project_id, lot, wafer, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       count(DISTINCT (x, y)) AS dies
FROM accepted_keys GROUP BY ALL
""")

BY_QUERY = {
    "late_files": LATE_FILES_SQL,
    "project_lookup": PROJECT_LOOKUP_SQL,
    "project_exists": PROJECT_EXISTS_SQL,
    "text_scan": TEXT_SCAN_SQL,
    "header_discovery": HEADER_DISCOVERY_SQL,
    "drop_header_lines": DROP_HEADER_LINES_SQL,
    "split_cells": SPLIT_CELLS_SQL,
    "trim_cells": TRIM_CELLS_SQL,
    "required_columns": REQUIRED_COLUMNS_SQL,
    "header_variants": HEADER_VARIANTS_SQL,
    "cell_by_name": CELL_BY_NAME_SQL,
    "cell_present": CELL_PRESENT_SQL,
    "parse_int": PARSE_INT_SQL,
    "wafer_keys": WAFER_KEYS_SQL,
    "distinct_wafers": DISTINCT_WAFERS_SQL,
    "distinct_lots": DISTINCT_LOTS_SQL,
    "wafer_summary": WAFER_SUMMARY_SQL,
    "lot_summary": LOT_SUMMARY_SQL,
    "lot_wafer_count": LOT_WAFER_COUNT_SQL,
    "wafer_test_count": WAFER_TEST_COUNT_SQL,
    "wafer_die_count": WAFER_DIE_COUNT_SQL,
    "wafer_map_extent": WAFER_MAP_EXTENT_SQL,
}
