"""How unusual a die's readings of one device are in combination.

Dies with the same measurements of a device form a group within their lot.
A group's covariance comes from moments of runs of its dies: Spark brings the
dies of a group together, each task sums up the runs that it meets, and what is
merged per group is a small number of small matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.session import Staging

DIE = ("project_id", "lot", "wafer", "x", "y", "dut_name")
GROUP = ("project_id", "lot", "dut_name", "items")
LEAST_EIGENVALUE = 1e-9  # of a correlation matrix; below it, measurements repeat one another
_KEYS = "project_id string, lot string, dut_name string, items string"
MOMENTS = f"{_KEYS}, n long, mean array<double>, scatter array<double>, low array<double>, high array<double>"
SHAPES = f"{_KEYS}, group_dies long, mean array<double>, axes array<array<double>>"
_NUMBERS = pa.list_(pa.float64())


def moments(values: np.ndarray) -> tuple:
    """Count, mean, summed products of deviations in units of the range, least and greatest value of some dies."""
    low, high = values.min(axis=0), values.max(axis=0)
    width = np.where(low < high, high - low, 1.0)
    offsets = (values - low) / width
    centre = offsets.mean(axis=0)
    apart = offsets - centre
    return len(values), low + width * centre, (apart.T @ apart).ravel(), low, high


def group_shape(n: np.ndarray, means: np.ndarray, scatters: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple:
    """Merge moments into a group's size, mean and the axes on which its dies spread evenly.

    The axes are None where no distance is defined: with no more dies than
    measurements, a constant one, or some that repeat one another.
    """
    total, items = int(n.sum()), means.shape[1]
    low, high = lows.min(axis=0), highs.max(axis=0)
    width = np.where(low < high, high - low, 1.0)
    offsets = (means - low) / width
    centre = n @ offsets / total
    mean = low + width * centre
    if total <= items or (low == high).any():
        return total, mean, None
    apart = offsets - centre
    share = (highs - lows) / width
    within = scatters.reshape(-1, items, items) * share[:, :, None] * share[:, None, :]
    covariance = (within.sum(axis=0) + (apart.T * n) @ apart) / (total - 1)
    spread = np.sqrt(np.diag(covariance))
    sizes, directions = np.linalg.eigh(covariance / np.outer(spread, spread))
    if sizes[0] < LEAST_EIGENVALUE:
        return total, mean, None
    return total, mean, list((directions / np.sqrt(sizes)).T / spread / width)


def run_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The moments of each run of neighbouring dies of one group; a group may come in several runs."""
    for rows in batches:
        if not rows.num_rows:
            continue
        begins = np.zeros(rows.num_rows, bool)
        begins[0] = True
        for key in GROUP:
            begins[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(begins)
        numbers = rows["values"].flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["values"]).to_numpy())])
        runs = [moments(numbers[ends[a]:ends[b]].reshape(b - a, -1)) for a, b in pairwise([*starts, rows.num_rows])]
        n, *arrays = zip(*runs)
        yield pa.RecordBatch.from_arrays(
            [*(rows[key].take(pa.array(starts)) for key in GROUP), pa.array(n, pa.int64()), *(pa.array(x, _NUMBERS) for x in arrays)],
            names=[*GROUP, "n", "mean", "scatter", "low", "high"])


def group_shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shape of each group, from one row that holds the moments of all its runs."""
    for rows in batches:
        columns = [[x.values.to_numpy() for x in rows[c]] for c in ("n", "mean", "scatter", "low", "high")]
        shapes = [group_shape(n, *(x.reshape(len(n), -1) for x in arrays)) for n, *arrays in zip(*columns)]
        total, mean, axes = zip(*shapes) if shapes else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(rows[key] for key in GROUP), pa.array(total, pa.int64()), pa.array(mean, _NUMBERS), pa.array(axes, pa.list_(_NUMBERS))],
            names=[*GROUP, "group_dies", "mean", "axes"])


def die_distances(readings: DataFrame, staging: Staging) -> DataFrame:
    """Each die's Mahalanobis distance from its group, per device with two or more measurements.

    ``readings`` hold finite values with their ``dut_name``. ``distance`` is
    null where the group defines none. The dies are stored in ``staging``, since
    their groups and their distances each take a look at them; the result reads them.
    """
    each = F.struct("measurement", "value")
    # Readings are sorted for this; one number tells most dies apart, while their texts often begin alike.
    dies = readings.groupBy(F.xxhash64(*DIE), *DIE).agg(
        F.array_sort(F.collect_list(each)).alias("all")).where(F.size("all") > 1)
    dies = dies.select(*DIE, F.to_json("all.measurement").alias("items"), F.col("all.value").alias("values"))
    dies = staging.keep(dies, "dies")

    # Adaptive execution deals a large group to several tasks.
    near = dies.select(*GROUP, "values").hint("rebalance", *GROUP).sortWithinPartitions(F.xxhash64(*GROUP))
    runs = near.mapInArrow(run_moments, MOMENTS).groupBy(*GROUP).agg(
        F.collect_list("n").alias("n"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("mean", "scatter", "low", "high")])
    shapes = runs.mapInArrow(group_shapes, SHAPES)

    apart = F.zip_with("values", "mean", lambda v, m: v - m)

    def along(axis):
        return F.aggregate(F.zip_with(axis, "apart", lambda a, b: a * b), F.lit(0.0), lambda s, p: s + p)

    squared = F.aggregate("axes", F.lit(0.0), lambda s, axis: s + F.pow(along(axis), F.lit(2.0)))
    return dies.join(shapes, list(GROUP)).withColumn("apart", apart).select(
        *DIE, F.size("values").alias("items"), "group_dies", F.sqrt(squared).alias("distance"))
