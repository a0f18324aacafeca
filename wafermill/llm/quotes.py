"""Builds conversations from messages that quote one another.

A reply repeats what it answers behind ``>`` marks, one mark per level. Quoted
passages are hashed and matched with the last message before the reply that
wrote them, so conversations that open with the same words stay apart; the one
that a reply's outermost quote agrees with best is the one it answers.
Following these links gives each message its conversation and its place in it,
and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafermill.llm.contamination import _held
from wafermill.llm.work import Work, partitions

MARKS = r"^(\s*>)+"  # quote marks that start a line
INTRODUCTION = r"^(On|Am|Le|El) .{1,200}(wrote|schrieb|écrit|escribió) ?:$"  # the line mail programs put above a quote


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def _passage(line: Column) -> Column:
    """A line as it is compared: without marks, in lower case, its words parted by one space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (``message_id``, ``role``, ``text``) by what they answer and drop their quotes.

    Larger ids are later messages, and a reply quotes earlier ones. Returns
    per row ``conversation_id`` (the first message's id), ``turn`` (0 for it,
    then one more per reply), ``message_id``, ``parent_id``, ``role`` and
    ``text`` without quoted lines. A quoted passage that
    several earlier messages wrote belongs to the last of them. Messages that quote nothing known start their own
    conversation, as do those without a text, whose text is then empty. Rows
    without a ``message_id`` are left out, since nothing can order them; rows
    that repeat one are returned as often and share its place.
    """
    work = Work(messages.sparkSession, "conversations")
    known = messages.where("message_id is not null").select(
        F.col("message_id").cast("long"), "role", F.coalesce("text", F.lit("")).alias("text"))
    passages = work.keep(_passages(known), "passages")
    votes = _sources(work, passages).groupBy("message_id", "level", "kind", "source").agg(F.sum("n").alias("n"))
    parents = votes.groupBy("message_id").agg(
        F.max_by("source", F.struct(-F.col("level"), "kind", "n", "source")).alias("parent_id"))
    parents = work.keep(parents, "parents")
    placed = _followed(work, known.select("message_id").distinct().join(parents, "message_id", "left"))
    own = F.filter(F.split("text", "\n"), lambda line: (_level(line) == 0) & ~F.trim(line).rlike(INTRODUCTION))
    text = F.trim(F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))
    return known.join(placed, "message_id").select("conversation_id", "turn", "message_id", "parent_id", "role", text.alias("text"))


def _passages(messages: DataFrame) -> DataFrame:
    """What each message holds on each quote level, as hashes, from single lines to texts with what they quote.

    A line (kind 0) may stand in many messages; all text of a level (kind 1)
    in fewer, and that text with the level below it (kind 2) names the message
    it was copied from, unless whole messages repeat.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(_level(line).alias("level"), _passage(line).alias("words")))
    rows = _held(messages.select("message_id", "text"), all_lines=lines).drop("text")
    rows = _held(rows, lines=F.filter("all_lines", lambda line: line["words"] != ""))
    depth = F.coalesce(F.array_max(F.transform("lines", lambda line: line["level"])), F.lit(-1))
    levels = F.when(depth >= 0, F.sequence(F.lit(0), depth)).otherwise(F.array().cast("array<int>"))
    texts = F.transform(levels, lambda k: F.array_join(
        F.transform(F.filter("lines", lambda line: line["level"] == k), lambda line: line["words"]), " "))
    rows = _held(rows, texts=texts)
    single = F.transform("lines", lambda line: F.struct(line["level"].alias("level"), F.lit(0).alias("kind"), line["words"].alias("a"), F.lit("").alias("b")))
    whole = F.transform("texts", lambda t, k: F.struct(k.alias("level"), F.lit(1).alias("kind"), t.alias("a"), F.lit("").alias("b")))
    nested = F.transform("texts", lambda t, k: F.struct(
        k.alias("level"), F.lit(2).alias("kind"), t.alias("a"), F.coalesce(F.get("texts", k + 1), F.lit("")).alias("b")))
    found = rows.select("message_id", F.inline(F.concat(single, whole, nested))).where("a <> ''")
    return found.select("message_id", "level", "kind", F.xxhash64("a", "b").alias("h"), F.xxhash64(F.lit(1), "a", "b").alias("g"),
                        F.length("a").cast("long").alias("n"))


def _sources(work: Work, passages: DataFrame) -> DataFrame:
    """Quoted ``passages``, each with the last earlier message that wrote it as ``source``.

    Messages are dealt to ranges of ids. The last writer is looked up in the
    quote's own range first, then in the ranges before it, so a passage that
    many messages hold is never read in one piece.
    """
    parts = partitions(work.spark)
    cuts = passages.agg(F.percentile_approx("message_id", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    cuts = F.lit(sorted(set(cuts or []))).cast("array<bigint>")
    span = F.size(F.filter(cuts, lambda cut: cut < F.col("message_id")))
    keys = ["kind", "h", "g"]
    rows = passages.withColumn("span", span)
    wrote = F.when(F.col("level") == 0, F.col("message_id"))
    before = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*keys, "span").agg(F.max(wrote).alias("last"), F.max("level").alias("deepest"))
    earlier = earlier.withColumn("above", F.max("last").over(before)).where("deepest > 0 and above is not null")
    near = Window.partitionBy(*keys, "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max(wrote).over(near)).where("level > 0")
    found = found.join(earlier.select(*keys, "span", "above"), [*keys, "span"], "left")
    return found.withColumn("source", F.coalesce("near", "above")).where("source is not null")


def _followed(work: Work, links: DataFrame) -> DataFrame:
    """Follow parents to the first message, twice as far in each round, until every message has reached it."""
    first = F.col("parent_id").isNull()
    nodes = work.keep(links.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("conversation_id"),
                                   F.when(first, 0).otherwise(1).cast("long").alias("turn"), first.alias("there")), "nodes0")
    k = 0
    while not nodes.where("not there").isEmpty():
        k += 1
        up = nodes.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("above"),
                          F.col("turn").alias("more"), F.col("there").alias("arrived"))
        step = nodes.where("not there").join(up, "conversation_id").select(
            "message_id", "parent_id", F.col("above").alias("conversation_id"), (F.col("turn") + F.col("more")).alias("turn"),
            F.col("arrived").alias("there"))
        nodes = work.keep(nodes.where("there").union(step), f"nodes{k}")
        work.drop(f"nodes{k - 1}")
    return nodes.drop("there")
