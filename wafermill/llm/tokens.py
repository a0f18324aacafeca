"""Token ids of whole texts through a public word tokenizer, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END = 1  # closes every document
_SEPARATOR = "<|endoftext|>"
# Latin, Cyrillic and Chinese letters that stay letters when the tokenizer normalises them. İ gets a dot
# of its own in lower case, and some letters of other scripts fall apart; a mark after them joins that part.
_LETTERS = r"A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ一-鿿"
_SMALL = re.compile("[a-zß-öø-ÿ]+").fullmatch  # Latin small letters, which normalisation leaves alone


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes batches of texts with the ``tokenizers`` library.

    The tokenizer must drop white space and never join across it, as word BPE
    does; then a text's ids are those of its white-space separated words, and
    a word seen before needs no second look. At most ``max_words`` words are
    remembered, which bounds a worker's memory; results don't depend on it.
    """

    def __init__(self, path: str, max_words: int = 800_000):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # the same model without the steps that change nothing in words of small letters only
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.max_words = max_words
        self.separator = self.tokenizer.token_to_id(_SEPARATOR)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _encode_words(self, tokenizer, words: list[str]) -> list[np.ndarray]:
        if self.separator is None:
            return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        out = []
        for at in range(0, len(words), 2000):
            joined = _SEPARATOR.join(words[at : at + 2000])
            ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            cuts = [-1, *np.flatnonzero(ids == self.separator).tolist(), len(ids)]
            out += [ids[a + 1 : b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return out

    def _learn(self, words: list[str]) -> None:
        letters, others, special = [], [], []
        for w in words:
            (special if "<|" in w else letters if _SMALL(w) else others).append(w)
        found = self._encode_words(self.letters, letters) + self._encode_words(self.tokenizer, others)
        found += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(special, add_special_tokens=False)]
        for w in letters + others + special:
            self.slots[w] = len(self.slots)
        self.ids = np.concatenate([self.ids, *found])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(f) for f in found])])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another without end ids, and the bounds of each text in them."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # the tokenizer parts these letters from marks too; parting them here leaves fewer words to learn
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, rf"([{_LETTERS}])([.,!%#$&*])", r"\1 \2"))
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        # upper case is folded by the tokenizer anyway; folding it here too halves the words to learn
        keys = [w.lower() if w.isascii() and "<|" not in w else w for w in coded.dictionary.to_pylist()]
        if len(self.slots) > self.max_words:
            self._forget()
        new = [w for w in dict.fromkeys(keys) if w not in self.slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))
        slots = slots[coded.indices.to_numpy()] if len(keys) else np.empty(0, np.int64)
        sizes = self.bounds[slots + 1] - self.bounds[slots]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        where = np.arange(sums[-1]) + np.repeat(self.bounds[slots] - sums[:-1], sizes)
        return self.ids[where], sums[ends]


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``max_bytes``, so that a worker's arrays stay small."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        base = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, base + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end


def with_end(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``END`` after each text."""
    return np.insert(ids, bounds[1:], END), bounds + np.arange(len(bounds))
