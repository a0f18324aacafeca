"""Jobs on whole texts against brute force, on made-up documents and on the small data set."""

import hashlib
import random

import pytest

from tests.llm import brute
from wafermill.llm import minhash
from wafermill.llm.contamination import find_contamination
from wafermill.llm.lines import drop_repeated_lines
from wafermill.llm.minhash import near_duplicates
from wafermill.llm.repeats import COVERS, remove_repeats


def _sets(rows):
    return sorted(map(repr, rows))


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_distance(period):
    cover = COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [12, 40])
def test_repeats_of_random_letters(spark, length):
    rnd = random.Random(length)
    rows = [(i, "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 400)))) for i in range(40)]
    rows += [(40 + i, rows[i][1][: rnd.randint(0, 300)] + "é" + rows[i + 5][1]) for i in range(20)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length, with_text=True)
    want = brute.repeated_bytes(rows, length)
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got.collect()) == want


def test_repeats_of_odd_documents(spark, odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.where("doc_id not in (12, 13)").collect()]
    got = remove_repeats(odd_docs.where("doc_id not in (12, 13)"), 200).collect()
    want = [(i, n, cut, spans, hashlib.sha256(kept).hexdigest()) for i, n, cut, spans, kept in brute.repeated_bytes(rows, 200)]
    assert _sets(tuple(r) for r in got) == _sets(want)
    long = {r["doc_id"]: r for r in remove_repeats(odd_docs, 200).collect()}
    assert long[12]["n_removed"] == long[12]["n_bytes"] and long[13]["n_bytes"] - long[13]["n_removed"] == len(" tail")


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(spark, table, odd_docs, width, percent):
    for docs in (table("documents"), odd_docs):
        sets = {d: brute.shingles(t, width) for d, t in brute.texts(docs).items()}
        want = brute.components(sets, brute.similar(sets, percent))
        got = near_duplicates(docs, width, percent).collect()
        assert len(got) == docs.count()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
            d: (len(s), want[d], want[d] == d) for d, s in sets.items()}


def test_links_between_members_that_differ_from_the_centre(spark):
    # made-up chain: each text shares most words with the next one only
    words = [f"w{i}" for i in range(160)]
    rows = [(9 - k, " ".join(words[k * 6 : k * 6 + 100])) for k in range(8)]
    sets = {d: brute.shingles(t, 3) for d, t in rows}
    want = brute.components(sets, brute.similar(sets, 85))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want and len(set(want.values())) == 1


@pytest.mark.parametrize("block", [3, 512])
def test_members_that_link_with_each_other_only(spark, monkeypatch, block):
    # made-up edits of one text: most lie too far from the centre, some of them in groups of their own
    monkeypatch.setattr(minhash, "BLOCK", block)
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(300)]

    def edited(words, n):
        out = list(words)
        for i in rnd.sample(range(len(out)), n):
            out[i] = f"x{rnd.random()}"
        return out

    texts = [base] + [edited(base, 3) for _ in range(8)]
    for _ in range(12):
        other = edited(base, 14)
        texts += [other, *(edited(other, rnd.choice([3, 6, 9])) for _ in range(rnd.randint(0, 4)))]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = {d: brute.shingles(t, 3) for d, t in rows}
    want = brute.components(sets, brute.similar(sets, 85))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want and len(set(want.values())) > 8


def test_repeated_lines(spark, table, odd_docs):
    for docs in (table("documents"), odd_docs):
        texts = brute.texts(docs)
        long = {12: set(), 13: {(13, 0)}} if docs is odd_docs else {}  # 13 is 12 with one more word
        gone = brute.repeated_lines({d: t for d, t in texts.items() if d not in long}, 8).union(*long.values())
        want = {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in texts.items()}
        got = drop_repeated_lines(docs).collect()
        assert len(got) == docs.count()
        assert {r["doc_id"]: r["text"] or "" for r in got} == want
        assert [r["text"] for r in got if r["doc_id"] == 1 and docs is odd_docs] in ([], [None])
        assert {r["row"]["doc_id"] for r in got} == set(texts)


def test_short_lines_that_repeat(spark):
    # made-up lines of one to seven words, some repeated in another case or spacing
    rows = [(1, "Home\n\nRead more about us\nhome"), (2, "read  more about US\n\nRead more about them\n \nEnd"), (3, "Home\nEnd\n")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got} == {
        1: ("Home\n\nRead more about us", 1), 2: ("\nRead more about them\n \nEnd", 1), 3: ("", 2)}


def test_lines_of_repeated_words(spark):
    # made-up lines whose neighbouring words repeat, so that different lines hold the same pairs an odd number of times
    rnd = random.Random(3)
    lines = [" ".join(w for w in "pqrs" for _ in range(rnd.randint(1, 4))) + end for end in (" x", " y", "") for _ in range(60)]
    lines += [" ".join(["no"] * n) for n in (9, 11, 14, 15, 20)] + ["so " + "no " * 10, "so " + "no " * 13]
    rows = [(i // 3, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    gone = brute.repeated_lines(dict(rows), 8)
    want = {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in rows}
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want


def _windows(rows, size):
    out = {}
    for item, text in rows:
        words = _words(text or "")
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            out.setdefault(tuple(words[i : i + n]), set()).add(item)
    return out


def _words(text):
    import re

    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute.lower(text))


def test_contamination(spark, table, odd_docs):
    # made-up items: shorter than a window, without words, missing, repeated, and of common words only
    own = [(1, "nine tall trees"), (2, "..."), (3, None), (4, "the lazy dog while nine tall trees sway beside a COLD river-bank"),
           (4, "one"), (None, "jumps over"), (10, "the lazy dog while nine tall trees sway beside a cold")]
    cases = [(table("documents"), table("benchmark")), (odd_docs, spark.createDataFrame(own, "item_id long, text string"))]
    for docs, benchmark in cases:
        windows = _windows([(r["item_id"], r["text"]) for r in benchmark.collect()], 10)
        want = {}
        for doc, text in brute.texts(docs).items():
            words, hit, items = _words(text), set(), set()
            for n in {len(w) for w in windows}:
                for i in range(len(words) - n + 1):
                    if found := windows.get(tuple(words[i : i + n])):
                        hit.update(range(i, i + n))
                        items |= found
            want[doc] = (len(words), len(hit), sorted(str(i) for i in items if i is not None), bool(hit))
        got = find_contamination(docs, benchmark).collect()
        assert len(got) == docs.count()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == want
        assert any(r["contaminated"] for r in got)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (remove_repeats(none), near_duplicates(none), drop_repeated_lines(none), find_contamination(none, benchmark)):
        assert found.count() == 0
    assert not find_contamination(odd_docs, benchmark).where("contaminated").count()
