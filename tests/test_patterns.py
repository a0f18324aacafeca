"""Fail clusters against a plain flood fill, and mean levels against every possible cut."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.bruteforce import replay
from tests.landing_builder import PROJECT_ID, make_landing
from wafermill.operators.patterns import level_starts
from wafermill.plans import analytics

ITEMS, READINGS = "item,specLow,specHigh", "lot,wafer,x,y,measurement,value"


def _outside(item, v):
    low, high = item["hard_low"], item["hard_high"]
    return v is not None and v == v and ((low is not None and low == low and v < low) or (high is not None and high == high and v > high))


def _clusters(world):
    fails = defaultdict(int)
    for key, row in world.data.items():
        item = world.items.get((key[0], key[5]))
        if item and _outside(item, row["value"]):
            fails[key[:5]] += 1
    group = {die: die for die in fails}
    changed = True
    while changed:  # hand the least die on from neighbour to neighbour
        changed = False
        for die in fails:
            near = [(*die[:3], die[3] + dx, die[4] + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
            least = min(group[d] for d in near if d in group)
            changed |= least != group[die]
            group[die] = least
    out = []
    for first in set(group.values()):
        own = [d for d in fails if group[d] == first]
        xs, ys = [d[3] for d in own], [d[4] for d in own]
        out.append((*first, len(own), sum(fails[d] for d in own), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1))
    return sorted(out)


def test_fail_clusters(spark, data_dir, tmp_folder):
    rnd = random.Random(2)
    edge = 2**31 - 1
    spiral = [(x, 0) for x in range(30)] + [(30, y) for y in range(1, 30)] + [(x, 30) for x in range(3, 30)] + [(2, y) for y in range(4, 30)]
    dies = {"1": spiral, "2": [(edge, 0), (-edge - 1, 0), (0, edge), (0, -edge - 1), (edge - 1, 1)],
            "3": [(x, y) for x in range(20) for y in range(20) if rnd.random() < 0.3]}
    lines = [f"A,{w},{x},{y},{m},9" for w, own in dies.items() for x, y in own for m in ("m", "n")[: 1 + (x + y) % 2]]
    made_up = make_landing(spark, tmp_folder, [("dev", "test_items", [ITEMS, "m,0,1", "n,,1"]), ("dev", "test_data", [READINGS, *lines, "A,4,0,0,m,1"])])
    for root in (f"{data_dir}/odd", made_up):
        got = sorted(map(tuple, analytics.wafer_fail_clusters(spark, root).collect()))
        assert len(got) > 20 and got == _clusters(replay(root))
        good = {tuple(r)[:3]: r["dies"] - r["good_dies"] for r in analytics.wafer_spec_yield(spark, root).collect()}
        per_wafer = defaultdict(int)
        for r in got:
            per_wafer[r[:3]] += r[5]
        assert per_wafer == {k: n for k, n in good.items() if n}


def _best_cut(values, least=3):
    """Try every cut."""
    n = len(values)
    if n < 2 * least or np.ptp(values) <= 1e-12 * np.abs(values).max():
        return [0]
    price = 4 * math.log(n) * np.sum(np.diff(values) ** 2) / (2 * (n - 1))
    found = []
    for levels in range(1, n // least + 1):
        for cuts in itertools.combinations(range(least, n - least + 1), levels - 1):
            ends = [0, *cuts, n]
            if min(np.diff(ends)) >= least:
                cost = sum(((v - v.mean()) ** 2).sum() for v in (values[a:b] for a, b in itertools.pairwise(ends)))
                found.append((cost + price * (levels - 1), levels, cuts))
    least_cost = min(found)[0]
    return [0, *min(f[1:] for f in found if f[0] <= least_cost + 1e-9 * np.ptp(values) ** 2)[1]]


@pytest.mark.parametrize("seed", range(60))
def test_levels_of_short_series(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 17))
    values = rng.normal(size=n) * 0.2 + np.repeat(rng.integers(0, 3, n), rng.integers(1, 7, n))[:n]
    if seed % 3 == 0:
        values = np.round(values)  # many ties
    if seed % 5 == 0:
        values = 1e6 + values
    assert level_starts(values) == _best_cut(values)


def test_levels_of_a_long_series():
    rng = np.random.default_rng(1)
    starts = [0, 4000, 4010, 15_000]
    values = np.concatenate([rng.normal(m, 1, b - a) for m, (a, b) in zip((0, 30, 5, -5), itertools.pairwise([*starts, 20_000]), strict=True)])
    assert level_starts(values) == starts
    assert level_starts(np.full(1000, 0.1)) == [0]
    assert level_starts(0.1 + 1e-17 * values) == [0]


def test_lot_mean_shifts(spark, data_dir, tmp_folder):
    root = f"{data_dir}/odd"
    got = defaultdict(list)
    for r in sorted(analytics.lot_mean_shifts(spark, root).collect()):
        got[tuple(r)[:2]].append(r)
    sources = {tuple(r)[:2]: r["lots"] for r in analytics.item_variation_sources(spark, root).collect()}
    assert {k: sum(r["lots"] for r in own) for k, own in got.items()} == sources
    assert all([r["level"] for r in own] == list(range(1, len(own) + 1)) for own in got.values())

    # lots land from L9 down to L0 and move from 10 to 20 after the fifth; one lot is loaded again later
    files = [("dev", "test_items", [ITEMS, "m,0,100", "k,0,100"])]
    files += [("dev", "test_data", [READINGS, *(f"L{9 - i},1,{x},0,m,{(10 if i < 5 else 20) + 0.1 * ((i + x) % 3)}" for x in range(4)),
                                    f"L{9 - i},1,0,0,k,7", f"L{9 - i},1,1,0,m,1e30" if i == 3 else ""]) for i in range(10)]
    files += [("dev", "test_data", [READINGS, "L9,2,0,0,m,10.1"])]
    found = [tuple(r) for r in analytics.lot_mean_shifts(spark, make_landing(spark, tmp_folder, files)).orderBy("measurement", "level").collect()]
    assert [r[:6] for r in found] == [(PROJECT_ID, "k", 1, "L9", "L0", 10), (PROJECT_ID, "m", 1, "L9", "L5", 5), (PROJECT_ID, "m", 2, "L4", "L0", 5)]
    assert found[0][6] == 7 and 10 < found[1][6] < 10.3 and 20 < found[2][6] < 20.3
