"""Session-level helpers: size-checked joins and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast. Per-load
# header rows (a few hundred bytes each), project registries and catalogs
# stay far below it; beyond it the join is left to a shuffle, which
# adaptive execution may still turn into a broadcast from measured sizes
# or split on skew.
BROADCAST_MAX_ROWS = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    rows: int | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is checked to be bounded.

    ``rows`` is a known upper bound of the small side's row count (for
    example the number of loads, for any per-load table); without it the
    small side is counted, one action.
    """
    if rows is None:
        rows = small.count()
    if rows <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints, created here only where none is set.

    Lineage cuts and job stores live under ``spark.checkpoint.dir``. When the
    session names none and runs in local mode (tests, a workstation), a fresh
    folder under the system temporary directory is set; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="wafermill-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder, for one run's tables."""
    base = shared_folder(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Staging:
    """Intermediate tables of one run, written once under a shared folder and read back.

    Writing a DataFrame as Parquet cuts its lineage with one computation
    (a checkpoint computes it twice unless cached) and survives executor
    loss. ``close`` deletes only the folders this object wrote.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = f"{base.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
        self._written: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{name}-{len(self._written)}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self, but: int = 0) -> None:
        """Delete the stored tables, except the last ``but`` of them."""
        done = self._written[: len(self._written) - but]
        for path in done:
            jpath, fs = _fs(self.spark, path)
            fs.delete(jpath, True)
        del self._written[: len(done)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


__all__ = ["BROADCAST_MAX_ROWS", "Staging", "join_small", "new_work_folder", "path_exists", "shared_folder"]
