"""Loading files into stored tables: errors, idempotence, isolation and resume.

All files and rows below are made up for the tests.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from wafermill.sources.landing import landing

HEADER = "lot,wafer,x,y,measurement,value"


def _write(folder, name, lines, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(newline.join(lines))
    return path


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def _landing_files():
    h = "lot,wafer,x,y,measurement,value"
    return [
        ("dev", "duts", ["cellName,module,designType", "d1,m,t"]),
        ("dev", "test_data", [h, "A,1,0,0,m1,1.0", "A,1,0,0,m2,2.0", "A,2,0,0,m1,4.0"]),
        ("nobody", "test_data", [h, "Z,1,0,0,m1,1.0"]),
        ("dev", "test_items", ["item,specLow,specHigh", "m1,0,2"]),
        ("dev", "test_data", [h, "A,1,0,0,m1,", "A,1,2,0,m1,5.0", "A,3,bad,0,m1,7.0"]),
        ("other", "test_data", [h, "A,1,0,0,m1,3.0"]),
    ]


def test_large_partition_is_written_as_several_files(spark, tmp_folder):
    from wafermill.operators.upsert import write_partitions

    path = os.path.join(tmp_folder, f"hot-{uuid.uuid4().hex[:6]}")
    rows = spark.range(400_000).select(F.when(F.col("id") % 50 == 0, "small").otherwise("hot").alias("p"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2m")
    try:
        write_partitions(rows, path, ["p"])
    finally:
        spark.conf.set(size, before)
    files = {p: [f for f in os.listdir(f"{path}/p={p}") if f.endswith(".parquet")] for p in ("hot", "small")}
    assert len(files["hot"]) > 1
    assert spark.read.parquet(path).count() == 400_000


def test_upsert_moves_rows_once_and_splits_large_partitions(spark, tmp_folder, monkeypatch):
    from wafermill.operators import upsert

    monkeypatch.setattr(upsert, "PART_ROWS", 1000)
    written = []
    overwrite = upsert._overwrite
    monkeypatch.setattr(upsert, "_overwrite", lambda rows, *a: (written.append(rows), overwrite(rows, *a)))
    path = os.path.join(tmp_folder, f"merged-{uuid.uuid4().hex[:6]}")
    for load, first in ((1, 0), (2, 4000)):
        batch = spark.range(first, first + 8000).selectExpr(
            "if(id % 50 = 0, 'small', 'hot') as p", "id as k", f"{load} as v",
            f"timestamp_seconds({load}) as _loaded_at", f"{load}L as _load_id", "1 as _line_no")
        upsert.upsert_latest(spark, path, batch, ("k",), ("p",), batch.schema)
    assert {tuple(r) for r in spark.read.parquet(path).groupBy("v").count().collect()} == {(1, 4000), (2, 8000)}
    assert len([f for f in os.listdir(f"{path}/p=small") if f.endswith(".parquet")]) == 1
    moved = written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(p#")
    assert moved == 2  # the rows themselves, and the counts of the partitions
