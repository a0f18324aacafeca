"""Tester sessions: measurement files tested shortly after each other, kept from a stream of landed loads.

A store folder keeps the table ``tested``: per load and lot, when it was
tested and how many lines it gave. It is tiny beside the lines, and sessions
are read from it, so a file that lands late extends a session or joins two
whenever it comes, and no watermark drops it. A micro-batch writes the loads
that aren't there yet, into a partition named by the first of them: one that
was stopped or comes again neither loses nor repeats a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafermill.operators.loads import STATUS_LOADED
from wafermill.operators.upsert import read_stored, write_partitions
from wafermill.plans.replay import Replay
from wafermill.session import Staging, new_work_folder
from wafermill.sources.landing import LoadsView, landing
from wafermill.streaming.ingest import run_available, stream_loads

MAX_PAUSE_HOURS = 72  # a weekend doesn't end a session
TESTED = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("tested_at", T.TimestampType()),
    T.StructField("lot", T.StringType()),
    T.StructField("accepted_lines", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def tested_lots(replay: Replay) -> DataFrame:
    """Per loaded measurement file with a test time: its lots and their accepted lines, or one row without a lot."""
    loads = replay.status.where((F.col("kind") == "test_data") & (F.col("status") == STATUS_LOADED) & F.col("tested_at").isNotNull())
    lots = replay.parsed("test_data").groupBy("load_id", "lot").agg(F.count("*").alias("accepted_lines"))
    return loads.select("load_id", "project_id", "tested_at").join(lots, "load_id", "left").withColumn(
        "accepted_lines", F.coalesce("accepted_lines", F.lit(0)).cast("long"))


def tester_sessions_of(tested: DataFrame, max_pause_hours: int = MAX_PAUSE_HOURS) -> DataFrame:
    """Join each project's loads into sessions that end with a pause of more than ``max_pause_hours``.

    Loads in one stretch of that length are always in one session. They are
    added up first, so only a row per stretch has to be put in order, however
    many loads a project has.
    """
    pause = max_pause_hours * 3_600_000_000
    tested = tested.withColumn("stretch", F.floor(F.unix_micros("tested_at") / F.lit(pause)))
    by = ["project_id", "stretch"]
    loads = tested.groupBy(*by, "load_id").agg(F.min("tested_at").alias("at"), F.sum("accepted_lines").alias("accepted_lines"))
    stretches = loads.groupBy(*by).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("loads"),
                                       F.sum("accepted_lines").alias("accepted_lines"))
    before = Window.partitionBy("project_id").orderBy("stretch")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(before))
    starts = F.when(waited.isNull() | (waited > pause), F.col("first"))
    stretches = stretches.withColumn("starts", starts).withColumn("started_at", F.max("starts").over(before))
    session = ["project_id", "started_at"]
    lots = tested.select(*by, "lot").distinct().join(stretches.select(*by, "started_at"), by)
    lots = lots.groupBy(*session).agg(F.count_distinct("lot").alias("lots"))
    found = stretches.groupBy(*session).agg(
        F.max("last").alias("ended_at"), F.sum("loads").alias("loads"), F.sum("accepted_lines").alias("accepted_lines"))
    return found.join(lots, session).select(*session, "ended_at", "loads", "lots", "accepted_lines")


def sessions_stream(spark: SparkSession, loads_stream: DataFrame, lines_dir: str, store: str, checkpoint: str) -> None:
    """Note every measurement load that arrives on ``loads_stream`` under ``store``, in any order.

    Lines and the project registry are read from ``lines_dir``.
    """
    land = landing(spark, lines_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        staging = Staging(spark, store)
        try:
            loads = batch.where("kind = 'test_data'")
            done = read_stored(spark, f"{store}/tested", TESTED)
            if done is not None:
                loads = loads.join(done.select("load_id"), "load_id", "left_anti")
            rows = staging.keep(tested_lots(Replay(LoadsView(land, staging.keep(loads, "loads")))), "tested")
            first = rows.agg(F.min("load_id")).first()[0]
            if first is not None:
                _write(rows.withColumn("batch", F.lit(first)).select(*TESTED.fieldNames()), f"{store}/tested")
        finally:
            staging.close()

    run_available(loads_stream.writeStream.foreachBatch(apply), checkpoint)


def _write(rows: DataFrame, path: str) -> None:
    write_partitions(rows, path, ("batch",))


def read_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The sessions of all loads noted so far."""
    tested = read_stored(spark, f"{store}/tested", TESTED)
    return tester_sessions_of(spark.createDataFrame([], TESTED) if tested is None else tested)


def tester_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the landed loads into a new store and return the testers' sessions per project."""
    store = new_work_folder(spark, "sessions")
    sessions_stream(spark, stream_loads(spark, landing_dir), landing_dir, store, f"{store}/_checkpoint")
    return read_sessions(spark, store)
