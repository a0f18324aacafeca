"""Infilling, language spread and token alignment against plain Python versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tests.llm import brute
from wafermill.llm import queries
from wafermill.llm.alignment import align_tokens
from wafermill.llm.infill import BoundarySet, fill_in_middle
from wafermill.llm.spread import check_spread, distances, fit_references

ODD = [None, "", " ", "a", "  two  spaces ", "line\n\nline\n", "it's <|endoftext|> <s> <0x41> x", "▁ is no space", "漢字 😀 é",
       "\x00\x1c\x85  end", "word " * 30, "word " * 30, "no_space" * 3000]  # texts made up for the test


@pytest.fixture(scope="module")
def odd_texts(spark):
    rnd = random.Random(5)
    parts = list("ab T'.\n  é漢▁") + [" the", "  ", " of", "<P>", "12"]
    rows = ODD + ["".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(300)]
    rows = [(i, t, "en", 0) for i, t in enumerate(rows)] + [(3, "a", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, block int").repartition(3)


@pytest.mark.parametrize("offsets", [
    [0], [0, 5, 6, 7, 70_000], range(200_000), range(0, 200_000, 2), range(0, 131_072, 17), [65_535, 65_536, 131_071],
    [0, *range(100_000, 165_000), 900_000]])
def test_boundary_set(offsets):
    offsets = list(offsets)
    found = BoundarySet(np.array(offsets))
    assert len(found) == len(offsets)
    for k in {0, len(offsets) - 1, *random.Random(1).choices(range(len(offsets)), k=200)}:
        assert found.select(k) == offsets[k]
    with pytest.raises(IndexError):
        found.select(len(offsets))


def _infilled(doc_id, text, seed, percent, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("settings", [(7, 100, 50), (1, 40, 0)])
def test_fill_in_middle(table, odd_texts, settings):
    for docs in (table("documents"), odd_texts):
        got = {(r["doc_id"], r["restored"], *r[1:6]) for r in fill_in_middle(docs, *settings).collect()}
        rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
        assert got == {(i, t, *_infilled(i, t, *settings)) for i, t in rows}
        assert fill_in_middle(docs, *settings).count() == len(rows)
    assert fill_in_middle(odd_texts.limit(0)).count() == 0


def test_repetition_counts(table, odd_texts):
    for docs in (table("documents"), odd_texts):
        got = sorted(tuple(r)[:7] for r in check_spread(docs, fit_references(docs)).collect())
        want = []
        for r in docs.collect():
            found = brute.repetition(r["text"] or "")
            want.append((r["doc_id"], *found, found[0] < 20 or 100 * found[4] > 30 * found[0]))
        assert got == sorted(want)
    assert fit_references(odd_texts.limit(0)) == []
    assert check_spread(odd_texts.limit(0), []).count() == 0
    assert all(r["kept"] != r["base_failed"] for r in check_spread(odd_texts, []).collect())


def test_distances():
    counts = np.array([[1, 1, 0], [0, 0, 5], [2, 2, 0], [0, 0, 0]])
    assert distances(counts, np.array([3.0, 3.0, 0.0])).round(9).tolist() == [0, 1, 0, 1]


def test_documents_of_low_quality_are_spread_differently(spark, data_dir):
    got = queries.documents_spread_like_their_language(spark, f"{data_dir}/sf0.01")
    rows = got.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").where("n_words >= 80").collect()
    good, bad = ([r["kept"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert len(good) > 100 and len(bad) > 20
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.05 * len(bad)


@pytest.fixture(scope="module")
def encoders():
    import sentencepiece
    import tokenizers
    from tokenizers.pre_tokenizers import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # every character below U+0800 shows which letters stand for its bytes
    letter = {}
    for c in map(chr, range(0x800)):
        for byte, shown in zip(c.encode(), ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0], strict=True):
            letter[shown] = byte
    for lead in range(0xE1, 0xF4):
        c = bytes([lead, 0x90, 0x80, 0x80][: 3 if lead < 0xF0 else 4]).decode()
        letter[ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0][0]] = lead
    letter[ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str("ࠀ")[0][0][0]] = 0xE0

    def encode_a(text):
        found = a.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(letter[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]

    def encode_b(text):
        ids = b.encode(text)
        return [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in ids]

    return encode_a, encode_b


def test_alignment(table, odd_texts, encoders):
    for docs in (table("documents").where("length(text) < 3000 or text is null"), odd_texts.where("length(text) < 3000 or text is null")):
        rows = docs.collect()
        want = brute.aligned([r["text"] for r in rows], *encoders)
        got = align_tokens(docs).collect()
        assert sorted(map(tuple, got)) == sorted((r["doc_id"], *w) for r, w in zip(rows, want, strict=True))
        hashed = {r["doc_id"]: r["groups"] for r in align_tokens(docs, digest=True).collect()}
        assert hashed == {r["doc_id"]: hashlib.sha256(r["groups"].encode()).hexdigest() if r["groups"] else "" for r in got}
    assert align_tokens(odd_texts.limit(0)).count() == 0
    assert [tuple(r) for r in align_tokens(odd_texts.where("text = '▁ is no space'")).collect()] == [(7, 0, 0, 0, 0, 0, 0, "")]
    assert sorted(r["n_a"] > 5000 for r in align_tokens(odd_texts.where("length(text) > 3000")).collect()) == [True]
