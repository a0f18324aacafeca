"""The staged pipeline: what each stage drops, on made-up documents, and a whole run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)


def _words(start, n, mark="w"):
    return " ".join(f"{mark}{i}" for i in range(start, start + n))


def test_copies_with_short_lines_go(spark, tmp_path):
    # documents made up for the test: a text with short and blank lines, two copies of it, and others
    text = "Daily news\n\nThe ferry to the island leaves at nine and comes back before dark .\nRead more\n \n"
    rows = [(1, text), (2, text), (3, "A text of its own\nRead more"), (4, text), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = pipeline.cut_repeated_lines(spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: text, 3: "A text of its own", 5: "", 6: None}


def test_copies_leave_nothing_behind(spark):
    body = "A short line\nand a much longer line that holds more than eight words\n"
    docs = _docs(spark, [(1, body), (2, body), (3, body + "something of its own"), (4, None), (5, "")])
    got = pipeline.cut_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert {r["doc_id"]: (r["text"] or "").strip() for r in got.collect()} == {1: body.strip(), 3: "something of its own", 4: "", 5: ""}
    assert all(r["n_chars"] == len(r["text"] or "") for r in got.where("text is not null").collect())


def test_one_of_near_duplicates_and_of_equal_rows_stays(spark):
    docs = _docs(spark, [(1, _words(0, 200)), (2, _words(0, 199)), (3, _words(500, 50)), (3, _words(500, 50)), (4, None), (4, None), (4, "x"), (None, "y")])
    got = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:3]) for r in got.collect()) == [(0, "y"), (1, "w0 "), (3, "w50"), (4, ""), (4, "x")]


def test_documents_with_benchmark_passages_go(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    item = max((r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r["text"]), key=len)
    docs = _docs(spark, [(1, "before " + item + " after"), (2, _words(0, 100)), (3, None)])
    assert sorted(r["doc_id"] for r in pipeline.drop_contaminated(spark, docs, folder).collect()) == [2, 3]


def test_documents_of_low_quality_go(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = pipeline.drop_low_quality(spark, docs, folder)
    assert left.columns == docs.columns
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(left.select("doc_id", F.lit(1).alias("left")), "doc_id", "left")
    share = {r["quality"]: r["s"] for r in labels.groupBy("quality").agg(F.avg(F.coalesce("left", F.lit(0))).alias("s")).collect()}
    assert share[1] > 0.97 and share[0] < 0.1


@pytest.mark.parametrize("empty", [False, True])
def test_whole_run(spark, data_dir, tmp_path, empty):
    folder = f"{data_dir}/sf0.001"
    if empty:
        for name in ("documents", "labels", "benchmark"):
            spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
        folder = str(tmp_path)
    packed = pipeline.run(spark, folder)
    docs = {r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    rows = packed.collect()
    assert (len(rows) == 0) == empty and {r["doc_id"] for r in rows} <= docs
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(end <= 4096 for end in ends.values())
