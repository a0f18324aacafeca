"""Turns a folder of raw documents into packed training sequences, stage by stage.

The stages drop documents of low quality, cut lines that the corpus repeats,
keep one document of each group of near duplicates, drop documents that hold
benchmark passages, and pack the rest into sequences of tokens. Each stage's
result is stored before the next one reads it, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafermill.llm.contamination import find_contamination
from wafermill.llm.lines import drop_repeated_lines
from wafermill.llm.marks import may_match
from wafermill.llm.minhash import near_duplicates
from wafermill.llm.packing import cut_pieces, pack
from wafermill.llm.quality import fit_quality, score_quality
from wafermill.llm.queries import HELD_OUT
from wafermill.llm.work import Work

LEAST_QUALITY = 0.5  # documents whose labelled neighbours mostly are of low quality go


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(f"not {HELD_OUT}")
    scored = score_quality(docs, fit_quality(docs, labels), "_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that held nothing else go."""
    cut = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.rlike("text", F.lit(r"\S")))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles, and one of equal rows."""
    groups = near_duplicates(docs, 5, 80)
    kept = _without(docs, groups.where(~F.col("kept")))
    # ids that come more than once are rare; only their texts are compared
    again = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    kept = may_match(kept, again, "_again", "doc_id")
    return kept.where("not _again").union(kept.where("_again").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's token pieces go in the training sequences."""
    return pack(cut_pieces(docs))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    work = Work(spark, "corpus")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        docs, last = work.keep(stage(spark, docs, sf_dir), f"stage{number}"), before
        before = f"stage{number}"
        if last:
            work.drop(last)
    return docs
