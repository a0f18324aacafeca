"""Finds benchmark passages in training documents.

Every run of ``size`` benchmark words is a window; windows are broadcast as a
lookup table. A document word can only start a match where the window's
longest word occurs, so documents are first scanned for those words and only
the windows around them are looked up, compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafermill.llm.work import Work

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII other than letters and digits
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Benchmarks are small. Above this many windows the lookup table is joined by
# shuffle, and every document window is looked up.
MAX_WINDOWS = 200_000


def _words(text: str | Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed once per row; as plain columns Spark may repeat them inside every array step."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(k) for k, c in columns.items()]))))


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows of ``benchmark`` (``item_id``, ``text``): ``window``, ``length``, ``key`` and ``items``.

    An item with fewer words is one window; an item without words has none.
    ``key`` is the window's longest word.
    """
    items = _held(benchmark.select("item_id", F.translate("text", UPPER, LOWER).alias("text")), words=_words("text"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(size)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    rows = items.select("item_id", "length", "words", F.explode(starts).alias("start"))
    rows = rows.select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("part"))
    longest = F.element_at(F.array_sort(F.transform("part", lambda w: F.struct((-F.length(w)).alias("n"), w.alias("word")))), 1)["word"]
    return rows.select("item_id", "length", F.array_join("part", " ").alias("window"), F.lower(longest).alias("key")).groupBy(
        "window", "length").agg(F.min("key").alias("key"), F.collect_set("item_id").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of letters and digits with A-Z in lower case. Returns one row per
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``n_items`` and ``items`` (benchmark items whose
    windows occur, sorted as strings) and ``contaminated``. A null text has no
    words. An empty benchmark hits nothing. Items without an id hit words but
    aren't listed.
    """
    work = Work(docs.sparkSession, "contamination")
    windows = work.keep(benchmark_windows(benchmark, size), "windows")
    few = windows.count() <= MAX_WINDOWS
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most ``size`` numbers
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = _held(rows, words=_words("text"))
    if few:
        keys = [r[0] for r in windows.select("key").distinct().collect()]  # at most MAX_WINDOWS words
        at = F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(keys), i)))
    else:
        at = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    rows = _held(rows.drop("text"), at=at, n_words=F.size("words"))
    none = F.array().cast("array<struct<start:int,length:int,window:string>>")
    found = F.concat(none, *[_around(n) for n in lengths])
    marked = work.keep(rows.select("row", "doc_id", "n_words", found.alias("found")), "documents")
    table = windows.select("window", "length", "items")
    hits = marked.where(F.size("found") > 0).select("row", F.inline("found"))
    hits = hits.join(F.broadcast(table) if few else table, ["window", "length"])
    spans = F.flatten(F.transform(F.collect_list(F.struct("start", "length")),
                                  lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    items = F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string")))
    hits = hits.groupBy("row").agg(F.size(F.array_distinct(spans)).alias("hit"), items.alias("found_items"))
    out = marked.select("row", "doc_id", "n_words").join(hits, "row", "left")
    n_hit = F.coalesce(F.col("hit"), F.lit(0)).cast("long")
    listed = F.coalesce("found_items", F.array().cast("array<string>"))
    return out.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                      F.size(listed).cast("long").alias("n_items"), listed.alias("items"), (n_hit > 0).alias("contaminated"))


def _around(length: int) -> Column:
    """Every window of ``length`` words that holds one of the words at the positions ``at``."""
    last = F.col("n_words") - length
    starts = F.array_distinct(F.flatten(F.transform(
        F.when(last >= 0, F.col("at")).otherwise(F.array().cast("array<int>")),
        lambda p: F.sequence(F.greatest(p - length + 1, F.lit(0)), F.least(p, last)))))
    return F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.lit(length).alias("length"),
        F.translate(F.array_join(F.slice("words", s + 1, F.lit(length)), " "), UPPER, LOWER).alias("window")))
