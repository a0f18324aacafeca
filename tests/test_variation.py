"""Variation shares and attribute trends against exact fractions and numpy."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.bruteforce import jdouble, replay
from tests.landing_builder import PROJECT_ID, make_landing
from wafermill.plans import analytics

ITEMS = "item,measurementType,structureName,specLow,specHigh"
READINGS = "lot,wafer,x,y,measurement,value"


def _finite(v):
    return v is not None and math.isfinite(v)


def _within(world):
    for key, row in world.data.items():
        item = world.items.get((key[0], key[5]))
        if item and _finite(item["hard_low"]) and _finite(item["hard_high"]) and _finite(row["value"]):
            if item["hard_low"] <= row["value"] <= item["hard_high"]:
                yield key, item, row["value"]


def _shares(rows):
    """Shares of one measurement's readings (lot, wafer, value) in exact arithmetic."""
    def mean(values):
        return sum(values, Fraction(0)) / len(values)

    lots, wafers = defaultdict(list), defaultdict(list)
    for lot, wafer, v in rows:
        lots[lot].append(Fraction(v))
        wafers[(lot, wafer)].append(Fraction(v))
    everything = [v for own in lots.values() for v in own]
    m, by_lot, by_wafer = mean(everything), {k: mean(v) for k, v in lots.items()}, {k: mean(v) for k, v in wafers.items()}
    total = sum((v - m) ** 2 for v in everything)
    if not total:
        return len(lots), len(wafers), len(everything), None
    parts = (sum(len(v) * (by_lot[k] - m) ** 2 for k, v in lots.items()), sum(len(v) * (by_wafer[k] - by_lot[k[0]]) ** 2 for k, v in wafers.items()),
             sum((v - by_wafer[k]) ** 2 for k, own in wafers.items() for v in own))
    return len(lots), len(wafers), len(everything), [float(p / total) for p in parts]


@pytest.fixture(scope="module")
def hard_case(spark, tmp_folder):
    """Made-up readings: a huge mean with a tiny spread, one far-off reading, a constant, a single lot, faults and open limits."""
    rng = np.random.default_rng(3)
    lines = [READINGS]
    for lot in range(4):
        for wafer in range(3):
            for x in range(5):
                v = 1e9 + 1e-3 * (rng.normal() + lot + wafer / 3)
                lines += [f"L{lot},{wafer},{x},0,big,{v!r}", f"L{lot},{wafer},{x},0,same,0.1", f"L{lot},{wafer},{x},0,open,{v!r}",
                          f"L{lot},{wafer},{x},0,far,{v * 1e-9 if lot + wafer + x else -1e6!r}"]
    lines += ["L0,0,9,0,big,9.9E+37", "L0,0,10,0,big,NaN", "L0,0,11,0,big,", "L7,1,0,0,one,1", "L7,1,1,0,one,2", "L7,2,1,0,one,4", "L7,2,1,0,only,4"]
    items = [ITEMS, *(f"{i},T,d,-2e9,2e9" for i in ("big", "same", "far", "one", "only")), "open,T,d,,2e9"]
    return make_landing(spark, tmp_folder, [("dev", "test_items", items), ("dev", "test_data", lines)])


def test_variation_sources(spark, data_dir, hard_case):
    for root in (f"{data_dir}/odd", hard_case):
        groups = defaultdict(list)
        for key, _, value in _within(replay(root)):
            groups[(key[0], key[5])].append((key[1], key[2], value))
        want = {k: _shares(rows) for k, rows in groups.items()}
        got = {(r[0], r[1]): r for r in analytics.item_variation_sources(spark, root).collect()}
        assert got.keys() == want.keys() and len(got) > 3
        for key, (lots, wafers, n, shares) in want.items():
            assert tuple(got[key])[2:5] == (lots, wafers, n)
            if shares is None:
                assert tuple(got[key])[5:] == (None, None, None)
            else:
                assert np.allclose(tuple(got[key])[5:], shares, rtol=0, atol=1e-9), key
                assert abs(sum(tuple(got[key])[5:]) - 1) <= 1e-9


def _trends(world):
    pairs = defaultdict(list)
    for key, item, value in _within(world):
        dut = world.duts.get((key[0], item["dut_name"]))
        for name, text in (dut["attributes"] if dut else {}).items():
            a = jdouble(text)
            if _finite(a):
                pairs[(key[0], dut["design_type"], item["measurement"], name)].append((a, value, item["dut_name"]))
    return {k: v for k, v in pairs.items() if len({a for a, _, _ in v}) > 1}


def test_attribute_trends(spark, data_dir):
    want = _trends(replay(f"{data_dir}/odd"))
    got = {tuple(r)[:4]: r for r in analytics.dut_attribute_trend(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == want.keys() and len(got) > 20
    for key, rows in want.items():
        a, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        r = got[key]
        assert (r["duts"], r["n"]) == (len({d for _, _, d in rows}), len(rows))
        if len(set(v)) == 1:
            assert (r["slope"], r["intercept"], r["r"]) == (0, v[0], None)
            continue
        da, dv = a - a.mean(), v - v.mean()
        slope = (da @ dv) / (da @ da)
        scale = np.abs(v).max()
        assert math.isclose(r["slope"], slope, rel_tol=1e-7, abs_tol=1e-9 * scale / np.ptp(a))
        assert math.isclose(r["intercept"], v.mean() - slope * a.mean(), rel_tol=1e-7, abs_tol=1e-8 * scale)
        assert math.isclose(r["r"], (da @ dv) / math.sqrt((da @ da) * (dv @ dv)), abs_tol=1e-8)


def test_trend_of_made_up_structures(spark, tmp_folder):
    duts = ["cellName,designType,Lg,kind,nf", "d1,t,1,a,5", "d2,t,2,b,5", "d3,t,4,3,5", "d4,,1,1,1"]
    items = [ITEMS, *(f"m{i},V,d{i},-1e12,1e12" for i in (1, 2, 3, 4)), *(f"c{i},C,d{i},0,9" for i in (1, 2)), "lost,V,nowhere,0,9"]
    lines = [READINGS] + [f"A,1,{x},0,m{i},{1e10 + 3 * a!r}" for x in range(3) for i, a in ((1, 1), (2, 2), (3, 4), (4, 9))]
    lines += ["A,1,0,0,c1,2.5", "A,1,0,0,c2,2.5", "A,1,0,0,lost,1"]
    root = make_landing(spark, tmp_folder, [("dev", "duts", duts), ("dev", "test_items", items), ("dev", "test_data", lines)])
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in analytics.dut_attribute_trend(spark, root).collect() if r[0] == PROJECT_ID}
    assert got.keys() == {("t", "V", "Lg"), ("t", "C", "Lg")}
    assert got[("t", "C", "Lg")] == (2, 2, 0.0, 2.5, None)
    assert np.allclose(got[("t", "V", "Lg")], (3, 9, 3, 1e10, 1), rtol=1e-9)


def _distances(world):
    """Distances from the inverse covariance, per die and device."""
    dies, groups = defaultdict(dict), defaultdict(dict)
    for key, item, value in _within(world):
        if item["dut_name"]:
            dies[(*key[:5], item["dut_name"])][key[5]] = value
    for die, values in dies.items():
        if len(values) > 1:
            groups[(*die[:2], die[5], tuple(sorted(values)))][die] = [values[m] for m in sorted(values)]
    for (*_, names), own in groups.items():
        v, n, m = np.array(list(own.values())), len(own), len(names)
        apart = v - v.mean(0)
        found = [None] * n
        if n > m and np.ptp(v, axis=0).all() and np.linalg.eigvalsh(np.corrcoef(v.T))[0] >= 1e-9:
            unit = apart / v.std(0)
            found = np.sqrt(np.einsum("ij,jk,ik->i", unit, np.linalg.inv(np.cov(unit.T)), unit))
        yield from ((die, (m, n, d)) for die, d in zip(own, found, strict=True))


def _same_distances(rows, want):
    got = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for die, (items, dies, distance) in want.items():
        assert got[die][:2] == (items, dies)
        if distance is None:
            assert got[die][2] is None, die
        else:
            assert math.isclose(got[die][2], distance, rel_tol=1e-6, abs_tol=1e-6), die
    return got


def test_die_distances(spark, data_dir):
    want = dict(_distances(replay(f"{data_dir}/odd")))
    assert len(want) > 100 and {d is None for *_, d in want.values()} == {True, False}
    _same_distances(analytics.die_multivariate_outliers(spark, f"{data_dir}/odd").collect(), want)


def test_distances_of_made_up_dies(spark, tmp_folder):
    """Units that differ by 1e12, one measurement that repeats another, a constant, few dies, and a die that stands out in combination only."""
    rng = np.random.default_rng(5)
    items = [ITEMS] + [f"{i},T,{d},-1e15,1e15" for d, own in (("d", "abc"), ("twice", "ef"), ("still", "gh"), ("few", "ij"), ("single", "k"), ("", "lm")) for i in own]
    lines = [READINGS]
    for i in range(200):
        a = rng.normal()
        at = f"L,{i % 7},{i},0"
        b = a + (0.1 * rng.normal() if i else 1.5)
        lines += [f"{at},a,{5 + a!r}", f"{at},b,{1e12 * b!r}", f"{at},e,{a!r}", f"{at},f,{2 * a!r}", f"{at},g,{a!r}", f"{at},h,3", f"{at},k,1", f"{at},l,1", f"{at},m,2"]
        lines += [f"{at},c,{rng.normal()!r}"] * (i % 3 > 0) + [f"{at},i,{a!r}", f"{at},j,{b!r}"] * (i < 2)
    root = make_landing(spark, tmp_folder, [("dev", "test_items", items), ("dev", "test_data", lines)])
    got = _same_distances(analytics.die_multivariate_outliers(spark, root).collect(), dict(_distances(replay(root))))
    assert {d[5] for d in got} == {"d", "twice", "still", "few"} and all(v[2] is None for d, v in got.items() if d[5] != "d")
    groups = defaultdict(list)
    for die, (m, n, distance) in got.items():
        if die[5] == "d":
            groups[(m, n)].append((distance, die[3]))
    assert {m for m, _ in groups} == {2, 3} and max(groups[(2, 67)])[1] == 0
    for (m, n), own in groups.items():
        assert len(own) == n and math.isclose(sum(d * d for d, _ in own), m * (n - 1), rel_tol=1e-9)


def test_moments_of_neighbouring_dies_merge():
    """Runs that break off between batches, and made-up values whose squares no double holds."""
    import pyarrow as pa

    from wafermill.operators.multivariate import GROUP, group_shape, run_moments

    rng = np.random.default_rng(3)
    values = rng.normal(size=(40, 2)) * [1e200, 1e-200]
    keys = [pa.array(["p"] * 50), pa.array(["L"] * 50), pa.array(["d"] * 40 + ["e"] * 10), pa.array(["i"] * 50)]
    rows = pa.RecordBatch.from_arrays([*keys, pa.array([*values, *rng.normal(size=(10, 3))])], names=[*GROUP, "values"])
    runs = [r for batch in run_moments([rows[:15], rows[15:]]) for r in batch.to_pylist()]
    assert [(r["dut_name"], r["n"]) for r in runs] == [("d", 15), ("d", 25), ("e", 10)]
    n, mean, axes = group_shape(*(np.array([r[c] for r in runs[:2]]) for c in ("n", "mean", "scatter", "low", "high")))
    distances = ((values - mean) @ np.array(axes).T) ** 2
    assert n == 40 and math.isclose(distances.sum(), 2 * 39, rel_tol=1e-9)
