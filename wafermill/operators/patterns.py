"""Patterns that need neighbours: clusters of failing dies on a wafer, and levels in a series of lots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.schemas import WAFER_KEY

CLUSTERS = """project_id string, lot string, wafer string, first_x int, first_y int, dies bigint, hard_fails bigint,
    width bigint, height bigint"""
LEVELS = "project_id string, measurement string, level int, first_lot string, last_lot string, lots bigint, mean double"
LEAST_LOTS = 3  # lots that a level holds at least
SAME = 1e-12  # lot means that differ by less than this part of their size are equal


def touching(dies: dict[tuple[int, int], int]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Clusters of dies that touch, corners included: first x and y, dies, sum of their numbers, width and height."""
    left = dict(dies)
    while left:
        (x, y), total = left.popitem()
        found, at = [(x, y)], 0
        while at < len(found):
            x, y = found[at]
            at += 1
            for near in [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]:
                if near in left:
                    total += left.pop(near)
                    found.append(near)
        xs, ys = zip(*found, strict=True)
        yield *min(found), len(found), total, max(xs) - min(xs) + 1, max(ys) - min(ys) + 1


def fail_clusters(die_fails: DataFrame) -> DataFrame:
    """Clusters of neighbouring dies with hard failures, single dies included.

    Only failing dies travel, and a row holds those of one wafer, which has
    room for a limited number of them.
    """
    fails = die_fails.where("hard_fails > 0").groupBy(*WAFER_KEY).agg(
        F.array_agg("x").alias("x"), F.array_agg("y").alias("y"), F.array_agg("hard_fails").alias("n"))

    def run(batches):
        names = [column.split()[0] for column in CLUSTERS.split(",")]
        for batch in batches:
            rows = [(*key, *cluster)
                    for *key, x, y, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for cluster in touching(dict(zip(zip(x, y, strict=True), n, strict=True)))]
            kinds = [pa.string()] * 3 + [pa.int32()] * 2 + [pa.int64()] * 4
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return fails.mapInArrow(run, CLUSTERS)


def level_starts(values: np.ndarray, least: int = LEAST_LOTS) -> list[int]:
    """Where the levels of a series start.

    The cut makes the squared distances from each level's mean, plus a price
    for every further level, smallest. The price is 4 v ln(n), v being half the
    mean squared step between neighbours. Of equally good cuts the one with the
    fewest levels wins, then the one with the earliest starts. Works backwards
    from the end and forgets ends that no longer can be best, so a long series
    takes little more than one pass.
    """
    n = len(values)
    if n < 2 * least or np.ptp(values) <= SAME * np.abs(values).max():
        return [0]
    values = (values - values.mean()) / np.ptp(values)
    price = 4 * np.log(n) * np.sum(np.diff(values) ** 2) / (2 * (n - 1))
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values, values**2))
    tie = 1e-12 * squares[-1]
    best, levels, next_start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[n] = -price
    ends, useless = np.array([n]), {}
    for start in range(n - least, -1, -1):
        if n - start >= 2 * least:
            ends = np.append(ends, start + least)
        ends = ends[~np.isin(ends, useless.pop(start, []))]
        size = ends - start
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / size
        total = spread + best[ends] + price
        good = np.flatnonzero(total <= total.min() + tie)
        pick = good[np.lexsort((ends[good], levels[ends[good]]))[0]]
        best[start], levels[start], next_start[start] = total[pick], levels[ends[pick]] + 1, ends[pick]
        # a start that is at least one level earlier does better with a cut here
        useless[start - least] = ends[spread + best[ends] > best[start] + tie]
    starts = [0]
    while next_start[starts[-1]] < n:
        starts.append(int(next_start[starts[-1]]))
    return starts


def mean_levels(lots: DataFrame) -> DataFrame:
    """Levels of each measurement's lot means; ``lots`` has ``mean`` and ``first``, the order of the lots.

    A group holds one number per lot, not its readings.
    """
    def run(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        # UTF-8 keeps the order of code points
        series = series.assign(_lot=series["lot"].str.encode("utf-8")).sort_values(["loaded_at", "load_id", "_lot"])
        means, names = series["mean"].to_numpy(), series["lot"].to_numpy()
        starts = level_starts(means)
        ends = [*starts[1:], len(means)]
        return pd.DataFrame({
            "project_id": key[0], "measurement": key[1], "level": range(1, len(starts) + 1), "first_lot": names[starts],
            "last_lot": names[np.array(ends) - 1], "lots": np.diff([*starts, len(means)]),
            "mean": [means[a:b].mean() for a, b in zip(starts, ends, strict=True)]})

    series = lots.select("project_id", "measurement", "lot", "mean", "first.loaded_at", "first.load_id")
    # The series are small but take time to cut, so they are dealt out by number, not by size.
    tasks = 4 * lots.sparkSession.sparkContext.defaultParallelism
    return series.repartition(tasks, "project_id", "measurement").groupBy("project_id", "measurement").applyInPandas(run, LEVELS)
