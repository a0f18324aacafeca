"""Fingerprints of word sequences, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wafermill.llm.rolling import _BASE, _MIX, _powers, scramble

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLACES = scramble(np.arange(1, 65, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z folded to lower case, and the bounds of each text's words.

    A word is a run without space, tab or line break. A null text has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    at = at - at[0]
    word = ~_SPACE[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = at[:-1][np.diff(at) > 0]
    first[edges] = word[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    sizes = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, sizes)
    values = _MIX[_LOWER[raw[starts[0] :]]]
    values *= _powers(_BASE, int(place.max()) + 1)[place]
    values[~word[starts[0] :]] = 0
    return scramble(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted fingerprints.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    n = len(words) - width + 1
    grams = np.zeros(max(n, 0), np.uint64)
    for k in range(width):
        grams += words[k : k + max(n, 0)] * _PLACES[k]
    scramble(grams)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(grams[a : b - width + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            own = scramble(np.sum(words[a:b] * _PLACES[: b - a], keepdims=True) + np.uint64(b - a))
        else:
            own = np.empty(0, np.uint64)
        out.append(own)
    return out
