"""Item formulas against Python arithmetic; all formulas here are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.bruteforce import replay, same_value
from tests.landing_builder import make_landing
from wafermill.functions.formulas import MAX_DEPTH, formula_column, parse_formula
from wafermill.plans import analytics


def _evaluate(spark, cases):
    """Results of (formula, value) pairs, each through its own column."""
    columns = []
    for text, value in cases:
        f = parse_formula(text)
        numbers = F.array(*[F.lit(n) for n in f.numbers]) if f.numbers else F.expr("cast(array() as array<double>)")
        columns.append(formula_column(f.form, F.lit(float(value)), numbers))
    return list(spark.range(1).select(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).first())


CASES = [
    ("", 3, 3.0), ("$value", -2, -2.0), ("$value*1e6", 2, 2e6), (" $value * 1000.0 ", 2, 2000.0), ("2+3*$value", 4, 14.0),
    ("(2+3)*$value", 4, 20.0), ("10-4-3", 0, 3.0), ("100/10/5", 0, 2.0), ("-$value+1", 4, -3.0), ("2--3", 0, 5.0), ("2*-$value", 3, -6.0),
    ("- - $value", 3, 3.0), ("abs($value-5)", 2, 3.0), ("log10($value)", 1000, 3.0), ("log10($value)", 0, None), ("log10($value)", -1, None),
    ("$value==-1?1:$value", -1, 1.0), ("$value==-1?1:$value", 7, 7.0), ("($value<3)?1:2", 3, 2.0), ("$value<=3?1:2", 3, 1.0),
    ("$value>0?$value>10?3:2:1", 5, 2.0), ("$value>0?$value>10?3:2:1", -5, 1.0), ("$value!=0?1/$value:0", 0, 0.0), ("$value!=0?1/$value:0", 4, 0.25),
    ("1+($value>2?10:20)*2", 3, 21.0), ("1/$value", 0, None), ("1/(1/$value)", 0, None), ("0*(1/$value)", 0, None),
    ("1/($value*1e308*10)", 9, None), ("$value*1e308*10<0?1:2", 9, None), ("$value>=1?2:1/0", 1, 2.0), ("$value>=1?2:1/0", 0, None),
    ("1/1e999", 1, None), ("1e999", 1, None), ("$value>5?1/(1/0):3", 9, None), (".5*$value", 4, 2.0), ("abs($value>0?-1:-2)", 1, 1.0),
    ("((($value)))", 2, 2.0), ("(($value<3))?1:2", 1, 1.0), ("$value+1<3?1:2", 1, 1.0), ("1<2?3:4+100", 0, 3.0),
]


def test_formula_results(spark):
    got = _evaluate(spark, [(text, value) for text, value, _ in CASES])
    assert [(c[0], c[1], g) for c, g in zip(CASES, got, strict=True)] == CASES


@pytest.mark.parametrize("text", [
    "min($value", "$Value", "value", "$value 2", "2$value", "1e", "$value+", "+$value", "*2", "($value", "$value)", "abs $value", "abs()", "ABS($value)",
    "log($value)", "$value<3", "($value<3)", "$value?1:2", "1<2<3?1:2", "$value==1?2", "$value=1?2:3", "1<2?3<4:5", "(1<2)+1", "abs(1<2)", "-(1<2)?1:2", "1,2",
    "$value%2", "$value^2", "٣", "()", "1 < = 2 ? 3 : 4", "$ value", "$value;", "(" * 5000 + "$value" + ")" * 5000, "-" * 5000 + "1",
    "\n$value"])
def test_unsupported_formulas(text):
    assert parse_formula(text) is None


def test_deep_and_long_formulas(spark):
    deep = "(" * (MAX_DEPTH - 1) + "$value" + "+1)" * (MAX_DEPTH - 1)
    assert _evaluate(spark, [(deep, 1), ("$value" + "+1" * 200, 1)]) == [float(MAX_DEPTH), 201.0]


def _random_formula(rnd, depth):
    """A formula and the same as Python text, with every step checked by ``ok``."""
    if depth == 0 or rnd.random() < 0.2:
        return ("$value", "v") if rnd.random() < 0.6 else (lambda n: (n, f"float({n})"))(rnd.choice(["0", "2", "0.5", "1e3", "1e200"]))
    a, b, c, d = (_random_formula(rnd, depth - 1) for _ in range(4))
    kind = rnd.choice(["+", "-", "*", "/", "abs", "log10", "neg", "if"])
    if kind == "if":
        sign = rnd.choice(["==", "!=", "<", "<=", ">", ">="])
        return f"({a[0]}{sign}{b[0]} ? {c[0]} : {d[0]})", f"({c[1]} if {a[1]}{sign}{b[1]} else {d[1]})"
    if kind == "neg":
        return f"(-{a[0]})", f"(-{a[1]})"
    if kind in ("abs", "log10"):
        return f"{kind}({a[0]})", f"ok({kind}({a[1]}))"
    return f"({a[0]} {kind} {b[0]})", f"ok({a[1]}{kind}{b[1]})"


def test_random_formulas(spark):
    def ok(x):
        if not math.isfinite(x):
            raise ValueError
        return x

    rnd, cases, want = random.Random(4), [], []
    for _ in range(150):
        (text, code), v = _random_formula(rnd, 3), rnd.choice([0.0, 1.0, -2.5, 1e150, 3e-9])
        cases.append((text, v))
        try:
            want.append(eval(code, {"v": v, "ok": ok, "log10": math.log10, "abs": abs}))
        except (ValueError, ZeroDivisionError, OverflowError):
            want.append(None)
    for case, g, w in zip(cases, _evaluate(spark, cases), want, strict=True):
        assert (g is None) == (w is None) and (g is None or math.isclose(g, w, rel_tol=1e-12)), (case, g, w)


def test_apply_item_formulas(spark, data_dir, tmp_folder):
    root = f"{data_dir}/odd"
    world = replay(root)
    rules = {"": lambda v: v, "$value": lambda v: v, "$value*1000.0": lambda v: v * 1000.0, "$value*1e6": lambda v: v * 1e6, "abs($value)": abs,
             "$value==-1?1:$value": lambda v: 1.0 if v == -1 else v, "log10($value)": lambda v: math.log10(v) if v > 0 else None}
    got = analytics.apply_item_formulas(spark, root).collect()
    want = {k: world.items[(k[0], k[5])]["formula"] for k in world.data if (k[0], k[5]) in world.items}
    assert len(got) == len(want)
    for r in got:
        key = tuple(r)[:6]
        value, rule = world.data[key]["value"], rules.get(want[key])
        result = rule(value) if rule and value is not None and math.isfinite(value) else None
        result = result if result is not None and math.isfinite(result) else None
        assert same_value(r["value"], value) and r["formula"] == want[key] and r["supported"] == (rule is not None)
        assert (r["result"] is None) == (result is None) and (result is None or math.isclose(r["result"], result, rel_tol=1e-12))
    only_bad = make_landing(spark, tmp_folder, [
        ("dev", "test_items", ["item,formula", "m,min(1"]), ("dev", "test_data", ["lot,wafer,x,y,measurement,value", "A,1,0,0,m,1"])])
    assert [tuple(r)[6:] for r in analytics.apply_item_formulas(spark, only_bad).collect()] == [(1.0, "min(1", False, None)]
