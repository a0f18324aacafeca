import os

import pytest


@pytest.fixture(scope="session")
def table(spark, data_dir):
    """Tables of the small data set with nulls, repeated rows and repeated keys."""
    return lambda name: spark.read.parquet(f"{data_dir}/odd/{name}.parquet")


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: missing, empty, short, repeated and very long texts, and clashing column names."""
    base = "The quick brown fox jumps over the lazy dog while nine tall trees sway beside a cold river bank . "
    long = " ".join(f"w{i * i % 9973}x{i}" for i in range(40_000))
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (6, base * 6), (7, base * 6), (8, "Ünï " + base * 6 + "end"),
        (9, base * 5 + "\nfirst line of its own with more than eight words in it\nx"),
        (10, "First  line of its own with more than eight words in it"),
        (11, "first line of its own with more than eight old words in it"), (12, long), (13, long + " tail"),
        (14, "<|endoftext|> it's 'street IT'S á ẞ \x1c 12,345"), (15, base * 6), (15, base * 6),
    ]
    rows = [(i, t, "x", 0, 0, "y", 1) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, length long, n_words int, words string, score int")
