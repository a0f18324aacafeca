"""How stored rows came to be: versions across loads, duplicates within a file, refresh history.

Everything is derived from the parsed rows and the landing order, with
aggregations keyed by the row key; no step loops over loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_within_load(rows: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per load and key, the row with the highest line number (the one the load stores).

    ``_hash``, a hash of the key, leads the sort by key that ``versions`` needs as well.
    """
    return (
        rows.repartition(*key)
        .withColumn("_hash", F.xxhash64(*key))
        .groupBy("_hash", *key, "load_id")
        .agg(
            F.max_by(F.struct(*values), F.col("line_no")).alias("_v"),
            F.first("load_order").alias("load_order"),
        )
        .select("_hash", "load_id", "load_order", *key, "_v.*")
    )


def versions(rows: DataFrame, key: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keys given by two or more loads: count, first and last load in landing order, and both versions.

    ``rows`` are those of ``latest_within_load``, one per load and key; the first
    and last versions are ``_first`` and ``_last`` structs of ``compare``.
    """
    v = F.struct(*compare)
    out = rows.groupBy("_hash", *key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("load_order").alias("_first_order"),
        F.max("load_order").alias("_last_order"),
        F.min_by(v, F.col("load_order")).alias("_first"),
        F.max_by(v, F.col("load_order")).alias("_last"),
    )
    return out.where(F.col("versions") >= 2).select(
        *key, F.col("versions").cast("long"),
        F.col("_first_order.load_id").alias("first_load_id"),
        F.col("_last_order.load_id").alias("last_load_id"),
        "_first", "_last",
    )


def same(a, b):
    """Null-safe equality; NaN equals NaN in Spark comparisons."""
    return a.eqNullSafe(b)


def duplicate_keys_in_file(readings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys occurring on two or more lines of one file, the kept line, and whether their readings differ."""
    pair = F.struct("value", "yield_type")
    out = readings.groupBy("load_id", *key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("kept_line_no"),
        F.min(pair).alias("_lo"),
        F.max(pair).alias("_hi"),
    )
    return out.where(F.col("lines") >= 2).select(
        "load_id", *key, "lines", F.col("kept_line_no").cast("int"),
        (~same(F.col("_lo"), F.col("_hi"))).alias("values_differ"),
    )


def first_counts(readings: DataFrame, wafer: Sequence[str]) -> DataFrame:
    """Per wafer and load: the reading keys (new_keys) and dies (new_dies) that no earlier load had.

    ``readings`` has the wafer's columns, x, y, measurement and load_order.
    """
    die = [*wafer, "x", "y"]
    first = readings.groupBy(*die, "measurement").agg(F.min("load_order").alias("load_order"))
    per_die = first.groupBy(*die, "load_order").agg(F.count(F.lit(1)).alias("n"))
    new_die = F.col("load_order") == F.min("load_order").over(Window.partitionBy(*die))
    return per_die.withColumn("new_die", new_die).groupBy(*wafer, "load_order").agg(
        F.sum("n").alias("new_keys"), F.count_if("new_die").alias("new_dies")
    )


def refresh_history(touches: DataFrame, firsts: DataFrame, group: Sequence[str], outputs: dict[str, str]) -> DataFrame:
    """Counts as they stood right after each touching load, for every (load, group) touch.

    ``touches`` has (load_id, load_order, *group), one row per load and
    group it touches. ``firsts`` has (*group, load_order, <count columns>):
    how many new items (readings, dies, wafers) first appeared at that
    load. Rows are never deleted, so a count after load L is the sum of
    new items over loads up to L: a running sum per group, ordered by
    landing order, with a load's own new items counted before its touch.
    Rows are one per (group, load), never per reading, and the running
    sums stay distributed even for a group touched by very many loads.
    """
    from wafermill.operators.ordered import running_sums

    count_cols = list(outputs)
    events = firsts.select(*group, "load_order", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("load_id"),
                           *[F.col(c).cast("long").alias(c) for c in count_cols])
    marks = touches.select(*group, "load_order", F.lit(1).alias("_kind"), "load_id",
                           *[F.lit(0).cast("long").alias(c) for c in count_cols])
    both = events.unionByName(marks)
    running = running_sums(both, group, ["load_order", "_kind"], outputs, F.date_trunc("hour", "load_order.loaded_at"))
    return running.where(F.col("_kind") == 1).select(
        "load_id", *group, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in outputs.values()]
    )
