"""History and statistics queries against brute-force computations over the literal replay."""

import math
import statistics
from collections import defaultdict

import pytest

from tests.bruteforce import replay
from wafermill.plans import analytics, history, tables


@pytest.fixture(scope="module")
def world(data_dir):
    return replay(f"{data_dir}/odd")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def _finite(v):
    return v is not None and not math.isnan(v) and not math.isinf(v)


def test_touched_wafer_rows(spark, root, world):
    got = {(r["load_id"], r["project_id"], r["lot"], r["wafer"]): (r["die_cnt"], r["test_cnt"])
           for r in history.touched_wafer_rows(spark, root).collect()}
    assert got == world.wafer_history


def test_wafer_history_converts_the_lines_once(spark, root):
    assert not [f for f in history.touched_wafer_rows(spark, root).inputFiles() if "_lines" in f]


def test_touched_lot_wafers(spark, root, world):
    got = {(r["load_id"], r["project_id"], r["lot"]): r["wafer_cnt"]
           for r in history.touched_lot_wafers(spark, root).collect()}
    assert got == world.lot_history


def test_lot_history_converts_the_lines_once(spark, root):
    assert not [f for f in history.touched_lot_wafers(spark, root).inputFiles() if "_lines" in f]


def test_wafer_item_stats(spark, root, world):
    groups = defaultdict(list)
    for k, row in world.data.items():
        groups[(k[0], k[1], k[2], k[5])].append(row["value"])
    got = {(r["project_id"], r["lot"], r["wafer"], r["measurement"]): r for r in analytics.wafer_item_stats(spark, root).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        fin = [v for v in vals if _finite(v)]
        r = got[k]
        assert (r["n"], r["n_finite"]) == (len(vals), len(fin))
        if fin:
            assert r["mean"] == pytest.approx(statistics.fmean(fin), rel=1e-9, abs=1e-300)
            assert (r["min"], r["max"]) == (min(fin), max(fin))
        else:
            assert r["mean"] is None and r["min"] is None
        if len(fin) >= 2:
            assert r["stddev"] == pytest.approx(statistics.stdev(fin), rel=1e-6, abs=1e-300)
        else:
            assert r["stddev"] is None


def test_robust_outliers(spark, root, world):
    groups = defaultdict(list)
    for k, row in world.data.items():
        if _finite(row["value"]):
            groups[(k[0], k[1], k[2], k[5])].append((k, row["value"]))
    want = {}
    for g, items in groups.items():
        if len(items) < 5:
            continue
        vals = [v for _, v in items]
        med = statistics.median(vals)
        mad = statistics.median([abs(v - med) for v in vals])
        if mad <= 0:
            continue
        for k, v in items:
            score = abs(v - med) / (1.4826 * mad)
            if score > 5:
                want[k] = score
    got = {(r["project_id"], r["lot"], r["wafer"], r["x"], r["y"], r["measurement"]): r["score"]
           for r in analytics.robust_outliers(spark, root).collect()}
    assert set(got) == set(want)
    for k, s in want.items():
        assert got[k] == pytest.approx(s, rel=1e-9)


def test_sigma_clip(spark, root, world):
    groups = defaultdict(list)
    for k, row in world.data.items():
        if _finite(row["value"]):
            groups[(k[0], k[1], k[5])].append(row["value"])
    got = {(r["project_id"], r["lot"], r["measurement"]): r
           for r in analytics.sigma_clipped_item_stats(spark, root).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        kept, rounds = list(vals), 0
        while True:
            m = statistics.fmean(kept)
            s = statistics.pstdev(kept)
            nxt = [v for v in kept if abs(v - m) <= 3 * s]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        r = got[g]
        assert (r["n_finite"], r["n_kept"], r["rounds"]) == (len(vals), len(kept), rounds), g
        assert r["mean"] == pytest.approx(m, rel=1e-9, abs=1e-300)


def test_quantiles_rank_error(spark, root, world):
    groups = defaultdict(list)
    for k, row in world.data.items():
        if _finite(row["value"]):
            groups[(k[0], k[1], k[2], k[5])].append(row["value"])
    for r in analytics.wafer_item_quantiles_approx(spark, root).collect():
        vals = sorted(groups[(r["project_id"], r["lot"], r["wafer"], r["measurement"])])
        n = len(vals)
        assert r["n_finite"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_pair_correlation(spark, root, world):
    dies = defaultdict(dict)
    for k, row in world.data.items():
        if _finite(row["value"]):
            dies[(k[0], k[1])].setdefault((k[2], k[3], k[4]), {})[k[5]] = row["value"]
    want = {}
    for g, per_die in dies.items():
        names = sorted({m for d in per_die.values() for m in d})
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                pairs = [(d[a], d[b]) for d in per_die.values() if a in d and b in d]
                if len(pairs) < 3:
                    continue
                xa, xb = [p[0] for p in pairs], [p[1] for p in pairs]
                if len(set(xa)) == 1 or len(set(xb)) == 1:
                    want[(*g, a, b)] = (len(pairs), None)
                else:
                    want[(*g, a, b)] = (len(pairs), statistics.correlation(xa, xb))
    got = {(r["project_id"], r["lot"], r["item_a"], r["item_b"]): (r["n"], r["r"])
           for r in analytics.item_pair_correlation(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, rv) in want.items():
        assert got[k][0] == n
        if rv is None:
            assert got[k][1] is None, k
        else:
            assert got[k][1] == pytest.approx(rv, abs=1e-6), k


def test_keyed_table_scan(spark, root, world):
    projects = {r["project_name"]: r["project_id"] for r in spark.read.parquet(f"{root}/projects.parquet").collect()}
    pid = projects["n7_core"]
    want = {(k[2], k[3], k[4], k[5]) for k in world.data if k[0] == pid and k[1] == "MON0001.00"}
    got = {(r["wafer"], r["x"], r["y"], r["measurement"]) for r in tables.keyed_table_scan(spark, root).collect()}
    assert got == want and want


def test_refresh_history_of_a_million_loads(spark):
    from pyspark.sql import functions as F

    from wafermill.operators.history import refresh_history

    n = 1_000_000
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 7)
    loads = spark.range(n).select(F.lit("hot").alias("g"), F.col("id").alias("load_id"),
                                  F.struct(at.alias("loaded_at"), F.col("id").alias("load_id")).alias("load_order"))
    firsts = loads.where("load_id % 3 = 0").select("g", "load_order", F.lit(2).cast("long").alias("new"))
    got = refresh_history(loads, firsts, ["g"], {"new": "cnt"})
    assert got.agg(F.count("*"), F.count_if(F.col("cnt") == 2 * (F.floor(F.col("load_id") / 3) + 1))).first() == (n, n)


def test_running_sums_hot_group(spark):
    from pyspark.sql import functions as F

    from wafermill.operators.ordered import running_sums

    rows = [("hot", i, i % 7) for i in range(5000)] + [("small", i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, t int, v long")
    got = {(r["g"], r["t"]): r["cum"] for r in running_sums(df, ["g"], ["t"], {"v": "cum"}, F.floor(F.col("t") / 100)).collect()}
    want, acc = {}, {}
    for g, t, v in rows:
        acc[g] = acc.get(g, 0) + v
        want[(g, t)] = acc[g]
    assert got == want


def test_wafer_radial_profile(spark, root, world):
    from math import isqrt

    want = {}
    for (project, lot, wafer, x, y, m), row in world.data.items():
        if row["value"] is not None and math.isfinite(row["value"]):
            want.setdefault((project, lot, wafer, m, isqrt(x * x + y * y)), []).append(row["value"])
    got = {tuple(r)[:5]: (r["dies"], r["mean"]) for r in analytics.wafer_radial_profile(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in want.items()}
    for k, (_, mean) in got.items():
        assert mean == pytest.approx(statistics.fmean(want[k]), rel=1e-9, abs=1e-12)


def test_lot_limit_drift(spark, root, world):
    values, want = {}, {}
    for (project, lot, _, _, _, m), row in world.data.items():
        if row["value"] is not None and math.isfinite(row["value"]):
            values.setdefault((project, lot, m), []).append(row["value"])
    for (project, lot, m), v in values.items():
        item = world.items.get((project, m))
        low, high = (item["hard_low"], item["hard_high"]) if item else (None, None)
        if low is not None and high is not None and math.isfinite(low) and math.isfinite(high) and low < high:
            want[project, lot, m] = (len(v), low, high, (statistics.fmean(v) - low) / (high - low))
    got = {tuple(r)[:3]: (r["n_finite"], r["hard_low"], r["hard_high"], r["position"]) for r in analytics.lot_limit_drift(spark, root).collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    for k, v in got.items():
        assert v[3] == pytest.approx(want[k][3], rel=1e-9, abs=1e-9)
