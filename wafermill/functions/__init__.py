"""Column expressions shared by the loaders (splitting, trimming, parsing)."""

from wafermill.functions.cells import (
    cell_present,
    is_finite,
    parse_double,
    parse_int,
    split_cells,
    trim_cell,
    trim_cells,
)

__all__ = [
    "cell_present",
    "is_finite",
    "parse_double",
    "parse_int",
    "split_cells",
    "trim_cell",
    "trim_cells",
]
