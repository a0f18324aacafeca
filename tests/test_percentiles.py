"""Percentiles from stored summaries: ranks against sorted readings, and which wafers a load renews.

All files written here are made up for the tests.
"""

import math
import os
import uuid
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tests.bruteforce import replay
from tests.landing_builder import PROJECT_ID, make_landing
from wafermill.plans import percentiles

READINGS = "lot,wafer,x,y,measurement,value"


def _check_ranks(rows, data):
    groups, wafers = defaultdict(list), defaultdict(set)
    for (project, lot, wafer, *_, item), value in data:
        if value is not None and math.isfinite(value):
            for group in (("lot", project, lot, item), ("project", project, None, item)):
                groups[group].append(value)
                wafers[group].add((lot, wafer))
    got = {tuple(r)[:4]: r for r in rows}
    assert len(got) == len(rows) and got.keys() == groups.keys()
    for group, values in groups.items():
        values.sort()
        n, r = len(values), got[group]
        assert (r["wafers"], r["n_finite"]) == (len(wafers[group]), n)
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            first, last = bisect_left(values, r[name]) + 1, bisect_right(values, r[name])
            assert first <= last, "not one of the readings"
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1, (group, name)


def test_ranks_of_landed_readings(spark, data_dir):
    for root in (f"{data_dir}/odd", f"{data_dir}/sf0.001"):
        data = [(k, v["value"]) for k, v in replay(root).data.items()]
        _check_ranks(percentiles.item_quantile_rollup(spark, root).collect(), data)


def test_ranks_after_merging_many_wafers(spark, tmp_folder):
    """Lots of very different size and level, and one wafer larger than a sketch."""
    rng = np.random.default_rng(1)
    data = {}
    for lot in range(12):
        for wafer in range(1 + lot * 3):
            for x in range(5000 if lot == 0 else 120):
                data[(PROJECT_ID, f"L{lot}", str(wafer), x, 0, "m")] = float(rng.normal(lot, 1 + wafer))
    lines = [READINGS, *(f"{','.join(map(str, key[1:]))},{v!r}" for key, v in data.items())]
    root = make_landing(spark, tmp_folder, [("dev", "test_data", lines)])
    _check_ranks(percentiles.item_quantile_rollup(spark, root).collect(), data.items())


def _medians(spark, store):
    return {(r["lot"], r["measurement"]): (r["wafers"], r["n_finite"], r["p50"]) for r in percentiles.read_percentiles(spark, store).collect()}
