"""The corpus jobs over a folder of tables, each as a query of (spark, folder).

The tables are Parquet: ``documents`` (doc_id, text), ``embeddings`` (vec_id,
embedding, label), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``labels`` (doc_id, quality). Every query reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafermill.llm.alignment import align_tokens
from wafermill.llm.contamination import find_contamination
from wafermill.llm.infill import fill_in_middle
from wafermill.llm.lines import drop_repeated_lines
from wafermill.llm.main_text import extract_main_text
from wafermill.llm.minhash import near_duplicates
from wafermill.llm.packing import cut_pieces, pack
from wafermill.llm.quality import fit_quality, score_quality
from wafermill.llm.repeats import remove_repeats
from wafermill.llm.spread import check_spread, fit_references
from wafermill.llm.token_files import write_token_files
from wafermill.llm.vectors import link_vectors

GOOD = 0.7  # score from which a text counts as good
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 4) = 2"  # documents whose labels are never learned from


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes left once every 200-byte string that occurs again is cut."""
    return remove_repeats(_table(spark, folder, "documents"), 200)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its links to vectors of the same label with a cosine of 0.98 or more."""
    return link_vectors(_table(spark, folder, "embeddings"), 0.98)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read where each document lies and a checksum of its ids."""
    return write_token_files(_table(spark, folder, "documents")).documents()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning only from labels of documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, folder, "labels").where(f"not {HELD_OUT}"))
    return score_quality(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), 3, 85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line equals or nearly equals."""
    return drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).drop("row")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in ten-word passages of the benchmark, and from which items."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's token pieces in sequences of 4096 tokens."""
    return pack(cut_pieces(_table(spark, folder, "documents"), capacity=4096), 4096)


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training; digests of the result and of the text rebuilt from it."""
    found = fill_in_middle(_table(spark, folder, "documents"), seed=7, percent=100, suffix_first=50)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def documents_spread_like_their_language(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its repetitions and by how its characters and words are spread."""
    docs = _table(spark, folder, "documents")
    return check_spread(docs, fit_references(docs))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokens(_table(spark, folder, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")
