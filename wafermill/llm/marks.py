"""A table of marks of fixed size that tells which rows a join can't need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18  # numbers of 64 marks each; no more than 4 MB, however many keys are marked


def may_match(rows: DataFrame, keys: DataFrame, name: str, *key: str | Column) -> DataFrame:
    """Add the boolean column ``name``: false only for rows whose key isn't among ``keys``.

    ``keys`` has one column for each part of the key. Each key sets one of
    ``SLOTS`` * 64 marks. The marks are small at any number of keys, so they are
    broadcast and no row moves. The more keys, the more rows are true without need.
    """
    mark = _mark(F.xxhash64(*keys.columns))
    marks = keys.select(mark).groupBy("_mark.slot").agg(F.bit_or("_mark.bit").alias("_bits"))
    marks = marks.withColumnRenamed("slot", "_slot")
    rows = rows.withColumn("_mark", _mark(F.xxhash64(*key)))
    found = rows.join(F.broadcast(marks), F.col("_mark.slot") == F.col("_slot"), "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(F.col("_mark.bit")) != 0, F.lit(False))
    return found.withColumn(name, hit).drop("_mark", "_slot", "_bits")


def _mark(value: Column) -> Column:
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(value, 40), F.lit(64)).cast("int"))
    return F.struct(F.pmod(value, F.lit(SLOTS)).alias("slot"), bit.alias("bit")).alias("_mark")
