"""Removes lines that a corpus holds more than once, word for word or with one word changed.

Equal lines meet by their hash, whatever their length. Two long lines are also
alike if one word inserted, deleted or replaced turns one into the other. Such lines share a deletion variant: the line without one of its
words. Variants are joined as hashed keys, each match is compared word for
word, and the earliest line stays. Writing out all variants of every line
would multiply the corpus, so lines that share neither half with another line
are left out first: a single change leaves one half as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafermill.llm.contamination import _held
from wafermill.llm.marks import may_match
from wafermill.llm.work import Work


def _spaced(line: str | Column) -> Column:
    """The words of ``line`` with one space between them; most lines are so already."""
    line = F.col(line) if isinstance(line, str) else line
    uneven = F.lit(False)
    for space in ("  ", "\t", "\x0B", "\f", "\r"):
        uneven |= F.contains(line, F.lit(space))
    return F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line))


def drop_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Cut repeated and nearly repeated lines from ``docs``, keeping the earliest of each.

    ``docs`` has ``doc_id`` and ``text``; all other columns come back inside
    ``row``, unchanged. Lines end at line feeds and are compared by their words in lower case; blank
    lines always stay. A line with fewer than ``min_words`` words goes only if an
    earlier one equals it: in a short line the one other word often is what the
    line says, and any two lines of one word differ in one word. Earlier means a smaller
    (``doc_id``, line number), a missing id first. A line goes if any earlier
    line of the input is alike, whether or not that one stays. Returns per row
    ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``row``. A null
    text stays null. Rows equal in both columns are one document and lose the
    same lines.
    """
    work = Work(docs.sparkSession, "lines")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"), row.alias("row"))
    place = F.struct("doc_id", "line", "version")
    lines = docs.where("text is not null").select(
        "doc_id", "version", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "raw"))
    lines = _held(lines, words=_spaced("raw")).drop("raw")
    lines = _held(lines, n=F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
    lines = lines.where("words <> ''")
    n, odd = F.col("n"), F.col("n") % 2 == 1
    short = F.floor(n / 2).cast("int")
    halves = [F.xxhash64(F.lit(side), F.call_function("substring_index", "words", F.lit(" "), half))
              for side, half in ((0, short), (1, -short), (0, short + 1), (1, -short - 1))]
    halves[2:] = [F.when(odd, h) for h in halves[2:]]  # halves of an even number of words have one length
    halves = [F.when(n >= min_words, h) for h in halves]
    names = [f"half{i}" for i in range(4)]
    keyed = lines.select(F.xxhash64("words").alias("h"), F.xxhash64(F.lit(1), "words").alias("g"), place.alias("at"),
                         *[h.alias(name) for h, name in zip(halves, names, strict=True)])
    firsts = keyed.groupBy("h", "g").agg(F.min("at").alias("at"), *[F.min(name).alias(name) for name in names])
    firsts = work.keep(firsts.drop("h", "g"), "firsts")
    changed = _changed(work, docs, firsts)
    stay = firsts.select("at").join(changed, "at", "left_anti")
    stay = stay.groupBy("at.doc_id", "at.version").agg(F.collect_list("at.line").alias("stay"))
    stay = work.keep(stay, "stay")
    work.drop("firsts", "changed")
    # texts that keep all their lines stay where they are
    cut = may_match(docs, work.keep(_cut(docs, stay), "cut"), "_cut", "doc_id", "version")
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    whole = cut.where("not _cut").select("doc_id", "text", F.when(F.col("text").isNull(), 0).otherwise(lines).cast("long").alias("n_lines"),
                                         F.lit(0).cast("long").alias("n_removed"), "row")
    return whole.union(_rebuilt(cut.where("_cut").drop("_cut"), stay))


def _cut(docs: DataFrame, stay: DataFrame) -> DataFrame:
    """The documents that lose a line: fewer lines stay than hold anything but white space."""
    filled = F.regexp_count("text", F.lit(r"\S[^\n]*"))
    sizes = docs.where("text is not null").select("doc_id", "version", filled.alias("filled"))
    left = stay.select("doc_id", "version", F.size("stay").alias("n"))
    return _matched(sizes, left, "left").where("coalesce(n, 0) < filled").select("doc_id", "version").distinct()


def _changed(work: Work, docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Lines with one word changed from an earlier line."""
    halves = firsts.select("at.*", F.explode(F.array_compact(F.array(*[f"half{i}" for i in range(4)]))).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    near = halves.join(shared, "half", "left_semi").groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
    near = work.keep(near, "shared")
    asked = may_match(docs.drop("row"), near.select("doc_id", "version"), "_asked", "doc_id", "version").where("_asked")
    texts = _matched(asked.drop("_asked"), near, "inner")
    rows = _held(texts, split=F.split("text", "\n")).select(
        "doc_id", "version", F.inline(F.transform("lines", lambda i: F.struct(i.alias("line"), F.lower(F.get("split", i)).alias("raw"))))).distinct()
    rows = rows.select(F.struct("doc_id", "line", "version").alias("at"), F.split(_spaced("raw"), " ").alias("words"))
    rows = work.keep(rows, "near")
    work.drop("shared")
    # each line's key is the XOR of its length and word pairs, so a variant's key needs only the pairs around the missing word
    edge = F.array(F.lit(""))
    padded = _held(rows, padded=F.concat(edge, "words", edge))
    pairs = F.zip_with(F.slice("padded", F.lit(1), F.size("padded") - 1), F.slice("padded", F.lit(2), F.size("padded") - 1),
                       lambda a, b: F.xxhash64(a, b))
    padded = _held(padded, pairs=pairs)
    padded = _held(padded, whole=F.aggregate("pairs", F.xxhash64(F.size("words")), lambda a, b: a.bitwiseXOR(b)))
    padded = _held(padded, shorter=F.col("whole").bitwiseXOR(F.xxhash64(F.size("words"))).bitwiseXOR(F.xxhash64(F.size("words") - 1)))
    without = F.transform(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.struct(
        i.alias("missing"),
        F.col("shorter").bitwiseXOR(F.get("pairs", i)).bitwiseXOR(F.get("pairs", i + 1))
        .bitwiseXOR(F.xxhash64(F.get("padded", i), F.get("padded", i + 2))).alias("key")))
    variants = padded.select("at", F.inline(without))
    whole = padded.select(F.col("at").alias("short"), F.col("whole").alias("key"))
    first = variants.groupBy("key", "missing").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    replaced = variants.join(first, ["key", "missing"]).where("at <> first").select(
        F.col("at").alias("later"), F.col("first").alias("earlier"), F.col("missing").alias("a"), F.col("missing").alias("b"))
    grown = variants.join(whole, "key").select(
        F.greatest("at", "short").alias("later"), F.least("at", "short").alias("earlier"),
        F.when(F.col("at") > F.col("short"), F.col("missing")).alias("a"),
        F.when(F.col("at") < F.col("short"), F.col("missing")).alias("b"))
    pairs = work.keep(replaced.union(grown).distinct(), "pairs")
    later = rows.select(F.col("at").alias("later"), F.col("words").alias("x"))
    earlier = rows.select(F.col("at").alias("earlier"), F.col("words").alias("y"))
    same = _without("x", "a") == _without("y", "b")
    rest = F.when(~same & (F.col("a") == F.col("b")), _without("x", "a"))
    checked = pairs.join(later, "later").join(earlier, "earlier").select("later", "a", same.alias("same"), rest.alias("rest"))
    checked = work.keep(checked.select("later", "a", "same", F.when(F.col("rest").isNotNull(), F.struct(
        F.xxhash64("rest").alias("h"), F.xxhash64(F.lit(1), "rest").alias("g"))).alias("rest")), "checked")
    work.drop("near", "pairs")
    # pairs of repeated words cancel out, so lines unlike the first one of their key may still be alike among themselves
    others = checked.where("rest is not null")
    firsts = others.groupBy("a", "rest").agg(F.min("later").alias("first"), F.count("*").alias("n")).where("n > 1")
    others = others.join(firsts, ["a", "rest"]).where("later <> first")
    changed = checked.where("same").union(others.select(checked.columns)).select(F.col("later").alias("at")).distinct()
    changed = work.keep(changed, "changed")
    work.drop("checked")
    return changed


def _without(words: str, missing: str) -> Column:
    at = F.col(missing)
    cut = F.concat(F.slice(words, F.lit(1), at), F.slice(words, at + 2, F.size(words)))
    return F.when(at.isNull(), F.col(words)).otherwise(cut)


def _matched(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join on document and version, a missing ``doc_id`` matching itself.

    ``lists`` is a stored table: Spark knows its size and moves no texts where it is small.
    """
    lists = lists.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    on = docs["doc_id"].eqNullSafe(lists["_id"]) & (docs["version"] == lists["_version"])
    return docs.join(lists, on, how).drop("_id", "_version")


def _rebuilt(docs: DataFrame, stay: DataFrame) -> DataFrame:
    rows = _held(_matched(docs, stay, "left"), split=F.split("text", "\n"))
    blank = F.array_compact(F.transform("split", lambda line, i: F.when(~F.rlike(line, F.lit(r"\S")), i)))
    kept = F.sort_array(F.array_union(blank, F.coalesce("stay", F.array().cast("array<int>"))))
    rows = _held(rows, kept=kept)
    text = F.array_join(F.transform("kept", lambda i: F.get("split", i)), "\n")
    lines = F.coalesce(F.size("split"), F.lit(0)).cast("long")
    return rows.select("doc_id", F.when(F.col("text").isNotNull(), text).alias("text"),
                       F.when(F.col("text").isNull(), F.lit(0).cast("long")).otherwise(lines).alias("n_lines"),
                       F.when(F.col("text").isNull(), F.lit(0).cast("long")).otherwise(lines - F.size("kept")).alias("n_removed"), "row")
