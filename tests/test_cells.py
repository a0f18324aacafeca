"""Cell rules: splitting, trimming and number syntax."""

import math

import pytest
from pyspark.sql import functions as F

from tests.bruteforce import jdouble, jint, jsplit, jtrim
from wafermill.functions.cells import cell_present, is_finite, parse_double, parse_int, split_cells, trim_cell

LINES = ["a,b,,", ",,,", "", ",a", "x", "a, ,", "\"m,n\",t", "a,,b", " , ", "a\t,b"]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_split_cells_matches_java_split(spark):
    got = _eval(spark, LINES, split_cells)
    assert got == [jsplit(s) for s in LINES]
    assert got[1] == [] and got[2] == [""]


def test_trim_only_control_and_space(spark):
    cells = ["  a ", "\ta\t", "\x00a\x1f", " a ", "　a", " a b "]
    assert _eval(spark, cells, trim_cell) == [jtrim(c) for c in cells]
    assert _eval(spark, [" a"], trim_cell) == [" a"]


INTS = ["+5", "007", "-0", "1.0", "1e1", "", "0x1", "2147483648", "-2147483648", "2147483647",
        " 12 ", "１２", "١٢", "--1", "+", "1_0", "\U0001d7ce"]


def test_parse_int_java_rules(spark):
    got = _eval(spark, INTS, parse_int)
    assert got == [jint(s) for s in INTS]
    assert got[:3] == [5, 7, 0]
    assert got[11] == 12


DOUBLES = ["0.3512", "3.512E-01", "3.512e-001", "1.5d", "0x1p-3", "9.9E+37", "NaN", "nan", "inf",
           "Infinity", "-Infinity", "+NaN", "infinity", "n/a", "", "--", "1_000", ".5", "5.", "1.1f",
           "0X1.8P1", " 2 ", "1e400", "Infinityd", "１", "1e"]


def test_parse_double_java_rules(spark):
    got = _eval(spark, DOUBLES, parse_double)
    want = [jdouble(s) for s in DOUBLES]
    for s, g, w in zip(DOUBLES, got, want):
        if w is None:
            assert g is None, s
        elif math.isnan(w):
            assert math.isnan(g), s
        else:
            assert g == w, s
    assert got[5] == 9.9e37 and got[1] == pytest.approx(0.3512)


def test_cell_present_before_trimming(spark):
    assert _eval(spark, [None, "", " ", "a"], cell_present) == [False, False, True, True]


def test_is_finite(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "v double")
    assert [r[0] for r in df.select(is_finite("v")).collect()] == [True, False, False, False, False]
