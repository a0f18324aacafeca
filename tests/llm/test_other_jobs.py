"""Vectors, web pages, quality scores and conversations."""

import math
import random
import time

import numpy as np
import pytest

from tests.llm import brute
from wafermill.llm.main_text import extract_main_text, main_text
from wafermill.llm.quality import fit_quality, score_quality
from wafermill.llm.quotes import build_conversations
from wafermill.llm.vectors import link_vectors


def test_vector_links(spark):
    rnd = np.random.default_rng(5)
    rows, centres = [], rnd.normal(size=(60, 16))
    for i in range(900):  # a third of all vectors lie around one centre
        v = centres[0 if i % 3 == 0 else i % 60] + rnd.normal(size=16) * rnd.choice([0.02, 0.1, 0.25])
        rows.append((i, [float(x) for x in v * rnd.uniform(0.1, 9)], int(i % 5 == 0)))
    rows += [(900 + i, rows[3][1], rows[3][2]) for i in range(40)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [math.nan] * 16, 1), (1003, rows[0][1], None),
             (1004, [math.inf] + [1.0] * 15, 1), (1005, [None] + [1.0] * 15, 1),
             (1006, rows[0][1][:15], rows[0][2]), (1007, rows[0][1][:15], rows[0][2]), (1008, [*rows[0][1], 0.0], rows[0][2])]
    good = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows[:940]}
    ids = list(good)
    near = np.array([good[i][0] for i in ids]) @ np.array([good[i][0] for i in ids]).T >= 0.98
    near &= np.array([good[i][1] for i in ids])[:, None] == np.array([good[i][1] for i in ids])
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)), strict=True)]
    want = brute.components([r[0] for r in rows], links)
    df = spark.createDataFrame(rows + [rows[7]], "vec_id long, embedding array<double>, label int")
    got = link_vectors(df).collect()
    assert len(got) == len(rows) + 1
    assert {r["vec_id"]: r["component_id"] for r in got} == want
    assert {r["vec_id"]: r["n_links"] for r in got} == dict.fromkeys(want, 0) | dict(zip(ids, (near.sum(1) - 1).tolist(), strict=True))
    assert link_vectors(df.limit(0)).count() == 0


# pages made up for the tests
ARTICLE = "<h1>A day&nbsp;out</h1><p>We left at six, and it rained &amp; rained.<br>Later,\n  the   sun came.</p><ul><li>Bread</li><li>Tea</li></ul>"
TEXT = "A day out We left at six, and it rained & rained. Later, the sun came. Bread Tea"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=x>Home</a></nav><article>{ARTICLE}</article><footer>c</footer></body>",
    f"<body><header>Top</header><main><div class='cookie-notice'>We use cookies.</div>{ARTICLE}<aside>More</aside><form>Mail <input></form></main>",
    f"<body><div id=menu>Home, News</div><div class=story>{ARTICLE}</div><div class='comments'><p>First! Great, really great.</p></div><script>var a='<p>x</p>'</script>",
])
def test_main_text(page):
    assert main_text(page) == TEXT


LONG = "The path follows the river for an hour, crosses it twice, and then climbs through the wood. Take water with you: there is no spring."
STORY = f"<p>{LONG}</p><p>Go early.</p><p>{LONG}</p>"
CARD = "<article class='{}'><h2>Lakes</h2><p>Five lakes to swim in.</p></article>"


@pytest.mark.parametrize("page", [
    f"<body><div><h1>Walks</h1>{STORY}</div>{CARD.format('teaser')}{CARD.format('card')}</body>",
    f"<main><div><h1>Walks</h1>{STORY}</div>{CARD.format('teaser')}</main>",
    f"<article><h1>Walks</h1><p>{LONG}</p><p>Go early.</p><div class=x7><p>Boots at half price!</p></div><p>{LONG}</p></article>",
    f"<article><div class=top><h1>Walks</h1></div><div id=b1><div>Boots at half price!</div>{STORY}</div></article><div>All rights reserved.</div>",
])
def test_main_text_beside_cards_and_adverts(page):
    assert main_text(page) == f"Walks {LONG} Go early. {LONG}"


@pytest.mark.parametrize("page", [
    f"<article><div class=article-header><h1>Walks</h1></div>{STORY}</article>",
    f"<article><h1>Walks</h1><p>{LONG}</p><p class=related-work>Go early.</p><p>{LONG}</p><p class=ad>Boots at half price!</p></article>",
    f"<article><h1>Walks</h1><![<>{STORY}<![if !IE]></article><![a b",
    f"<article><h1>Walks</h1><![CDATA[ x > y ]]>{STORY}</article>",
])
def test_main_text_of_odd_names_and_markup(page):
    assert main_text(page) == f"Walks {LONG} Go early. {LONG}"


def test_broken_pages(spark):
    parts = ["<", ">", "<!", "<![", "<!-", "<!--", "-->", "]]>", "<?", "</", "/>", "&", "&#", "&#x110000;", "&amp", "'", '"', "=", "<p", "<b>", "</b>", "<div class=", "</div>",
             "<li>", "<article>", "</article>", "<script>", "</script", "<td>", "CDATA[", "[", "x", " ", "a.", "\0", "é"]
    rnd = random.Random(8)
    for _ in range(20_000):
        main_text("".join(rnd.choices(parts, k=rnd.randint(1, 14))))
    deep = "".join(f"<div>{i}" for i in range(10_000))
    start = time.perf_counter()
    assert main_text(f"{deep}<p>{LONG}</p>") == f"{9_999} {LONG}"
    assert time.perf_counter() - start < 3


def test_pages_of_the_data_set(spark, table):
    pages = table("pages")
    got = extract_main_text(pages).collect()
    assert len(got) == pages.count() and all(r["n_chars"] == len(r["text"]) for r in got)
    odd = spark.createDataFrame([(1, None, None, 1), (2, "u", "", 2), (3, "u", "<p", 3), (4, "u", "<p>x", 4)], "page_id long, url string, html string, text int")
    assert {r["page_id"]: r["text"] for r in extract_main_text(odd).collect()} == {1: "", 2: "", 3: "", 4: "x"}


def test_held_out_quality(spark, data_dir, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 4 <> 1"))
    held = score_quality(docs, model).join(labels.where("doc_id % 4 = 1"), "doc_id").where("quality is not null")
    right = held.selectExpr("avg(if((score >= 0.7) = (quality = 1), 1, 0)) r", "min(score) lo", "max(score) hi").first()
    assert right["r"] > 0.97 and right["lo"] >= 0 and right["hi"] <= 1
    assert score_quality(odd_docs, model, "own").where("own between 0 and 1").count() == odd_docs.count()
    blank = fit_quality(odd_docs, labels.limit(0))
    assert {r["own"] for r in score_quality(odd_docs, blank, "own").collect()} == {0.5}


def test_conversations(spark):
    # messages made up for the test
    rows = [
        (1, "a", "Shall we meet on Monday?\nI could bring the maps."), (2, "b", "> Shall we meet on Monday?\n\nMonday suits me."),
        (3, "a", "On Friday, b wrote:\n> > Shall we meet on Monday?\n> Monday suits me.\nGood, see you then."), (4, "c", "> i could  bring the MAPS.\nPlease do."),
        (5, "d", "Something else"), (6, "d", "> never written by anyone\nSo what?"), (7, "e", None), (8, "e", ">> Something else\n> lost reply\nAgreed"),
        (None, "f", "x"), (5, "d", "Something else"),
    ]
    got = sorted(tuple(r) for r in build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).fillna(0, ["parent_id"]).collect())
    assert got == [
        (1, 0, 1, 0, "a", "Shall we meet on Monday?\nI could bring the maps."), (1, 1, 2, 1, "b", "Monday suits me."),
        (1, 1, 4, 1, "c", "Please do."), (1, 2, 3, 2, "a", "Good, see you then."), (5, 0, 5, 0, "d", "Something else"),
        (5, 0, 5, 0, "d", "Something else"), (5, 1, 8, 5, "e", "Agreed"), (6, 0, 6, 0, "d", "So what?"), (7, 0, 7, 0, "e", "")]


def test_conversations_with_the_same_opening(spark):
    # messages made up for the test: many conversations open with the same words, and two replies are the same as well
    rows = []
    for i in range(0, 120, 3):
        reply = "Sure, what is it?" if i < 6 else f"Reply {i}"
        rows += [(i, "a", "Hello, can you help me?"), (i + 1, "b", f"> Hello, can you help me?\n{reply}"),
                 (i + 2, "a", f">> Hello, can you help me?\n> {reply}\nThanks {i}")]
    got = build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {(r["message_id"], r["conversation_id"], r["turn"]) for r in got} == {(i, i - i % 3, i % 3) for i in range(120)}


def test_long_reply_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    rows = [(i, "r", f"> line {i - 1}\nline {i}" if i else "line 0") for i in order]
    got = build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {(r["message_id"], r["conversation_id"], r["turn"]) for r in got} == {(i, 0, i) for i in order}
