"""Alarms for readings outside the limits in force when their file landed.

A store folder keeps three tables: ``revisions`` (every version of every test
item's limits, with the landing order of the load that gave it), ``alarms``,
and ``screened`` (the loads that are done). Each micro-batch first adds the
revisions of its catalog loads, then screens its measurement loads against
the versions before them in landing order, then notes its loads. What a batch
writes lies in a partition named by its first load, so a batch that was
stopped half-way is written again in place, and one that was finished is
skipped: no alarm is lost or repeated, whatever the checkpoint remembers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafermill.operators.screening import screen_status
from wafermill.operators.upsert import latest_per_key, read_stored, write_partitions
from wafermill.plans.replay import Replay
from wafermill.session import Staging, join_small, new_work_folder
from wafermill.sources.landing import LoadsView, landing
from wafermill.streaming.ingest import run_available, stream_loads

LIMITS = ("hard_low", "hard_high", "soft_low", "soft_high")
REVISIONS = "project_id string, measurement string, loaded_at timestamp, revised_by bigint, " + "".join(
    f"{c} double, " for c in LIMITS) + "batch bigint"
ALARMS = """load_id bigint, project_id string, lot string, wafer string, x int, y int, measurement string, value double,
    hard_status string, soft_status string, batch bigint"""
SCREENED = "load_id bigint, batch bigint"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def item_revisions(replay: Replay) -> DataFrame:
    """One row per catalog load and test item it gives: the limits of its last line for that item."""
    rows = latest_per_key(replay.parsed("test_items", distinct_lines=False),
                          ("project_id", "item", "load_id", "load_order"), LIMITS, ("line_no",))
    return rows.select("project_id", F.col("item").alias("measurement"), F.col("load_order.loaded_at").alias("loaded_at"),
                       F.col("load_id").alias("revised_by"), *LIMITS)


def screen_on_landing(readings: DataFrame, revisions: DataFrame, revision_rows: int | None = None) -> DataFrame:
    """Readings outside the limits of the last revision before their load, with both statuses.

    ``readings`` has ``load_order``. Every revision holds from its own landing
    order to that of the item's next one, so a reading meets one of them at most.
    """
    versions = Window.partitionBy("project_id", "measurement").orderBy("since")
    revisions = revisions.withColumn("since", F.struct("loaded_at", F.col("revised_by").alias("load_id")))
    spans = revisions.withColumn("until", F.lead("since").over(versions)).select("project_id", "measurement", "since", "until", *LIMITS)
    own = readings.withColumnsRenamed({"project_id": "_project", "measurement": "_measurement"})
    in_force = ((F.col("_project") == F.col("project_id")) & (F.col("_measurement") == F.col("measurement"))
                & (F.col("since") < F.col("load_order")) & (F.col("until").isNull() | (F.col("load_order") < F.col("until"))))
    found = join_small(own, spans, in_force, rows=revision_rows)
    status = {f"{k}_status": screen_status(F.col("value"), F.col(f"{k}_low"), F.col(f"{k}_high")) for k in ("hard", "soft")}
    outside = F.col("hard_status").isin("below", "above") | F.col("soft_status").isin("below", "above")
    return found.withColumns(status).where(outside).select(
        "load_id", "project_id", "lot", "wafer", "x", "y", "measurement", "value", *status)


def control_alarms_stream(spark: SparkSession, loads_stream: DataFrame, lines_dir: str, store: str, checkpoint: str) -> None:
    """Screen every measurement load that arrives on ``loads_stream`` and keep its alarms under ``store``.

    Lines and the project registry are read from ``lines_dir``. Loads should
    arrive in landing order: a catalog that arrives late changes no alarm that
    was raised before. A load that arrives again raises nothing new.
    """
    land = landing(spark, lines_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = read_stored(spark, f"{store}/screened", _schema(SCREENED))
        staging = Staging(spark, store)
        try:
            loads = batch if done is None else batch.join(done.select("load_id"), "load_id", "left_anti")
            loads = staging.keep(loads, "loads")
            first = loads.agg(F.min("load_id")).first()[0]
            if first is None:
                return
            replay = Replay(LoadsView(land, loads))
            _write(item_revisions(replay), f"{store}/revisions", first, REVISIONS)
            revisions = read_stored(spark, f"{store}/revisions", _schema(REVISIONS))
            if revisions is not None:
                # a line's key may come again in its file; the last line counts
                key = ("load_id", "load_order", "project_id", "lot", "wafer", "x", "y", "measurement")
                readings = latest_per_key(replay.parsed("test_data", distinct_lines=False), key, ("value",), ("line_no",))
                _write(screen_on_landing(readings, revisions), f"{store}/alarms", first, ALARMS)
            _write(loads.select("load_id"), f"{store}/screened", first, SCREENED)
        finally:
            staging.close()

    run_available(loads_stream.writeStream.foreachBatch(apply), checkpoint)


def _write(rows: DataFrame, path: str, first_load: int, ddl: str) -> None:
    rows = rows.withColumn("batch", F.lit(first_load).cast("long"))
    write_partitions(rows.select(*_schema(ddl).fieldNames()), path, ("batch",))


def read_alarms(spark: SparkSession, store: str) -> DataFrame:
    """All alarms raised so far."""
    alarms = read_stored(spark, f"{store}/alarms", _schema(ALARMS))
    if alarms is None:
        alarms = spark.createDataFrame([], _schema(ALARMS))
    return alarms.drop("batch")


def stream_control_alarms(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the landed loads into a new store and return the alarms they raise."""
    store = new_work_folder(spark, "alarms")
    control_alarms_stream(spark, stream_loads(spark, landing_dir), landing_dir, store, f"{store}/_checkpoint")
    return read_alarms(spark, store)
