"""Keyed replacement: the latest row per key wins, as a whole.

Loads take effect in landing order, ``(loaded_at, load_id)``, and within a
load the highest line number wins. Replaying any set of loads therefore
reduces to one aggregation: per key, the row with the greatest
``(load_order, line_no)``.

Stored tables are Parquet folders partitioned by project (and, for
readings, by a hash bucket of the lot). An upsert rewrites only the
partitions the batch touches, with dynamic partition overwrite; each
stored row keeps the order of the load that supplied it, so applying a
batch again, or an older batch late, never undoes a newer row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafermill.session import path_exists

ORDER_COLUMNS = ("_loaded_at", "_load_id", "_line_no")
PART_ROWS = 1_000_000  # rows of a stored partition that one task merges and writes


def latest_per_key(rows: DataFrame, key: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest order.

    Spark sorts rows for this. A hash of the key leads the sort, since one number
    tells most keys apart, while their texts often begin alike.
    """
    return (
        rows.withColumn("_hash", F.xxhash64(*key))
        .groupBy("_hash", *key)
        .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_latest"))
        .select(*key, "_latest.*")
    )


def with_order_columns(rows: DataFrame) -> DataFrame:
    """Flatten (load_order, line_no) into the stored order columns."""
    return rows.withColumns({
        "_loaded_at": F.col("load_order.loaded_at"),
        "_load_id": F.col("load_order.load_id"),
        "_line_no": F.col("line_no"),
    })


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A stored table, or None when it has not been written yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def touched_filter(batch: DataFrame, partition_cols: Sequence[str]):
    """A filter on the partition columns selecting the partitions the batch touches.

    Partition values are bounded by projects times lot buckets, so they
    are collected to give the scan a literal filter it can prune with.
    """
    values = [tuple(r) for r in batch.select(*partition_cols).distinct().collect()]
    if not values:
        return None
    cond = F.lit(False)
    by_first: dict = {}
    for v in values:
        by_first.setdefault(v[0], []).append(v[1:])
    for first, rests in by_first.items():
        c = F.col(partition_cols[0]) == F.lit(first)
        if len(partition_cols) > 1:
            c = c & F.struct(*partition_cols[1:]).isin(*[F.struct(*[F.lit(x) for x in r]) for r in rests])
        cond = cond | c
    return cond


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    partition_cols: Sequence[str],
    schema,
) -> None:
    """Merge a batch into a stored table: per key the row with the greatest stored order wins.

    ``batch`` and the stored table share ``schema`` (which includes the
    order columns). Only touched partitions are read and rewritten. Rows move
    once: one shuffle brings together the rows of a key as well as those of a
    partition, which is dealt to several tasks when it is large.
    """
    stored = read_stored(spark, path, schema)
    rows = batch.select(*schema.fieldNames())
    if stored is not None:
        cond = touched_filter(batch, partition_cols)
        if cond is None:
            return
        rows = rows.unionByName(stored.where(cond))
    rows = _deal_out(rows, key, partition_cols)
    together = list(dict.fromkeys([*partition_cols, "_part", *key]))
    values = [c for c in schema.fieldNames() if c not in together]
    merged = latest_per_key(rows, together, values, ORDER_COLUMNS)
    _overwrite(merged.select(*schema.fieldNames()), path, partition_cols)


def _deal_out(rows: DataFrame, key: Sequence[str], partition_cols: Sequence[str]) -> DataFrame:
    """Shuffle rows by partition and ``_part``, a share of about ``PART_ROWS`` rows that holds whole keys."""
    sizes = rows.groupBy(*partition_cols).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("_parts"))
    # One row per large partition, so at most projects times lot buckets.
    large = F.broadcast(sizes.where(F.col("_parts") > 1))
    part = F.pmod(F.xxhash64(*key), F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(large, list(partition_cols), "left").withColumn("_part", part).drop("_parts")
    return dealt.repartition(*partition_cols, "_part")


def replace_rows(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    key: Sequence[str],
    partition_cols: Sequence[str],
    schema,
) -> None:
    """Replace stored rows by key with freshly computed ones (recounted summaries)."""
    stored = read_stored(spark, path, schema)
    rows = new_rows.select(*schema.fieldNames())
    if stored is not None:
        cond = touched_filter(new_rows, partition_cols)
        if cond is None:
            return
        kept = stored.where(cond).join(new_rows.select(*key), list(key), "left_anti")
        rows = rows.unionByName(kept)
    write_partitions(rows, path, partition_cols)


def write_partitions(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Rewrite the partitions of ``rows``; adaptive execution spreads a large one over several tasks and files."""
    _overwrite(rows.hint("rebalance", *partition_cols), path, partition_cols)


def _overwrite(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
