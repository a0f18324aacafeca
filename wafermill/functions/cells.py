"""Cell-level rules of the comma-separated landing dialect.

All functions return JVM-side column expressions, so they stay inside
whole-stage code generation and run wherever Spark places the data.

Dialect: a line is cut at every comma (double quotes are ordinary
characters), empty cells at the end of a line are dropped, and cells are
trimmed of the characters U+0000..U+0020 only.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a cell: every code point from
# U+0000 to U+0020 (space, tab and the other control characters).
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit of the Basic Multilingual Plane, and its ASCII value.

    Integer cells accept any Unicode decimal digit (a full-width '１' reads
    as 1), one UTF-16 unit each, so supplementary-plane digits are left out.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()

# Java integer syntax once digits are ASCII: optional sign, one or more digits.
_INT_PATTERN = r"^[+-]?[0-9]+$"

# Java double syntax: optional sign, then NaN, Infinity, a decimal number
# with optional exponent, or a hexadecimal float with binary exponent; the
# numeric forms take an optional f/F/d/D suffix.
_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_cells(line: Column | str) -> Column:
    """Cut a line at every comma and drop the empty cells at its end.

    An empty line gives one empty cell; a line of only commas gives none.
    """
    line = _col(line)
    body = F.rtrim(line, F.lit(","))
    return (
        F.when(~F.endswith(line, F.lit(",")), F.split(line, ",", -1))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, ",", -1))
    )


def trim_cell(cell: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; other white space stays.

    Most cells begin and end with a character after U+0020 and are returned as they are.
    """
    cell = _col(cell)
    clean = (cell >= "!") & (F.substring(cell, -1, 1) >= "!")
    return F.when(clean, cell).otherwise(F.btrim(cell, F.lit(TRIM_CHARS)))


def trim_cells(cells: Column | str) -> Column:
    """Trim every cell of an array of cells."""
    return F.transform(_col(cells), trim_cell)


def cell_present(cell: Column | str) -> Column:
    """A cell counts as present when the line reaches it and it is not empty before trimming."""
    cell = _col(cell)
    return F.coalesce(cell.isNotNull() & (cell != ""), F.lit(False))


def parse_int(cell: Column | str) -> Column:
    """Read a trimmed cell as a signed 32-bit integer, or null.

    An optional sign and one or more decimal digits; leading zeros and any
    Unicode decimal digit are accepted, decimals, exponents and values out
    of the 32-bit range are not. A cell that reads like the number it gives
    needs none of these rules.
    """
    cell = _col(cell)
    plain = cell.try_cast("int")
    text = F.translate(F.btrim(cell, F.lit(TRIM_CHARS)), _DIGITS_FROM, _DIGITS_TO)
    return F.when(plain.cast("string") == cell, plain).when(text.rlike(_INT_PATTERN), text.try_cast("int"))


def parse_double(cell: Column | str) -> Column:
    """Read a trimmed cell with Java double syntax, or null.

    Spelled-out special values are accepted only as 'NaN' and 'Infinity';
    'nan', 'inf', 'n/a' and the like give null. The cast alone decides on a
    cell that begins with a digit or point, signed or not: it differs from
    Java's syntax only in the special values that it takes.
    """
    cell = _col(cell)
    numeric = ((cell >= ".") & (cell < ":")) | ((cell >= "-.") & (cell < "-:"))
    text = F.btrim(cell, F.lit(TRIM_CHARS))
    return F.when(numeric, cell.try_cast("double")).when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """True for a value that is not null, NaN or infinite."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
