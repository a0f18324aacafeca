"""Running sums within groups that stay distributed when one group is huge.

A window partitioned by group puts each group in one task. Here a group is
cut into steps, ranges of its order computed from the rows themselves, such as
hours. Each step sums its own rows; a small table of per-(group, step) totals
supplies the sum of everything in earlier steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str], values: dict[str, str], step: Column) -> DataFrame:
    """Add, per row, the sum of each value column over the rows of its group up to and including it.

    ``order`` must order the rows of a group totally, and ``step`` must never
    fall along it. ``values`` maps an input column to the name of its
    running-sum column.
    """
    keys = list(group)
    tagged = df.withColumn("_step", step)
    within = Window.partitionBy(*keys, "_step").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumns({f"_l_{c}": F.sum(c).over(within) for c in values})
    totals = tagged.groupBy(*keys, "_step").agg(*[F.sum(c).alias(f"_t_{c}") for c in values])
    before = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_step", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in values]
    )
    out = local.join(offsets, [*keys, "_step"])
    out = out.withColumns({name: F.col(f"_l_{c}") + F.col(f"_o_{c}") for c, name in values.items()})
    return out.drop("_step", *[f"_l_{c}" for c in values], *[f"_o_{c}" for c in values])
