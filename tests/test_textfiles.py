"""Numbering the lines of submitted files across file splits.

The files below are made up for the test.
"""

import os
import uuid

from wafermill.sources.textfiles import read_lines


def test_line_numbers_survive_many_splits(spark, tmp_folder):
    folder = os.path.join(tmp_folder, f"split-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    first = [f"a{i:04d},{'x' * (i % 17)}" for i in range(600)]
    second = [f"b{i:04d}" for i in range(250)]
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write("\r\n".join(first) + "\r\n")
    with open(os.path.join(folder, "part-2.csv"), "w") as f:
        f.write("\n".join(second))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = read_lines(spark, os.path.join(folder, "part-*.csv"), 7)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(first + second, start=1))
