"""Reading submitted comma-separated files from storage as numbered lines.

Lines keep their file order without a single-task window: each file
split is numbered from its own row ids, and a small per-split table
(one row per block of a file) gives every split its starting line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafermill.session import join_small


def path_matches(spark: SparkSession, path: str) -> bool:
    """Whether the path (a file, folder or glob) names at least one existing file or folder."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath)
    return found is not None and len(found) > 0


def read_lines(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    """The lines of the files at ``path`` as (load_id, line_no, line), numbered across files in path order.

    Line terminators (LF or CRLF) and a leading byte-order mark are removed
    by the text reader. Raises FileNotFoundError when nothing is at the path.
    """
    if not path_matches(spark, path):
        raise FileNotFoundError(path)
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    numbered = join_small(raw, blocks.select("_file", "_block", "_offset", "_first_id"), ["_file", "_block"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("int")
    return numbered.select(F.lit(load_id).cast("long").alias("load_id"), line_no.alias("line_no"), "line")
