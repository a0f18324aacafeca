"""Tables that a job writes between its steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wafermill.session import new_work_folder

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Work:
    """Writes intermediate tables once and reads them back, so lost executors cost only their own tasks.

    ``keep`` computes a DataFrame into Parquet and returns the stored table.
    The shuffle files of that computation are released as soon as it is
    stored. ``drop`` deletes tables this object wrote and no longer needs;
    the tables that a returned DataFrame still reads stay in the folder.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = new_work_folder(spark, label)
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{name}"
        before = self.spark.conf.get(CLEAN_SHUFFLES, "false")
        self.spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(CLEAN_SHUFFLES, before)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
