"""Rearranges texts for fill-in-the-middle training.

A text is cut at two of its line ends. The part between them moves to the end,
behind the part that follows it, so that a model learns to write a middle that
fits both sides. ``restore`` undoes it. Cuts are drawn from a hash of the
document's id and a seed, so every run gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.llm.tokens import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = "n long, form string, prefix_chars long, middle_chars long, output string, restored string"
_CHUNK = 1 << 16  # offsets that one container covers
_FEW = 4096  # members up to which a plain array takes less room than a bitmap


class _Array:
    """Few offsets, one after another."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class _Bitmap:
    """Many offsets as bits, with the number of bits set before each word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(_CHUNK, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = np.flatnonzero(np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little"))
        return word * 64 + int(bits[k - self.before[word]])


class _Runs:
    """Offsets that follow one another, as first members and the number of members before each run."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.first, self.before = low[starts].astype(np.uint16), starts

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


class BoundarySet:
    """A compressed set of ascending offsets that finds its k-th member without unpacking.

    Offsets are split into chunks of 65,536. Each chunk keeps its members in
    whichever container is smallest: an array, a bitmap or runs. The number of
    members before each container leads from k to its container.
    """

    def __init__(self, offsets: np.ndarray):
        high = offsets // _CHUNK
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys = high[starts]
        self.before = np.append(starts, len(offsets))
        self.containers = [_pack(part % _CHUNK) for part in np.split(offsets, starts[1:])] if len(offsets) else []

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The member with ``k`` smaller ones."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.keys[at]) * _CHUNK + self.containers[at].select(k - int(self.before[at]))


def _pack(low: np.ndarray) -> _Array | _Bitmap | _Runs:
    starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 2 * len(starts) < min(len(low), _FEW):
        return _Runs(low, starts)
    return _Array(low) if len(low) <= _FEW else _Bitmap(low)


def line_ends(text: bytes) -> np.ndarray:
    """Offset 0 and the offset behind every line; the last line may lack its line break."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    last = [] if not text or text.endswith(b"\n") else [len(text)]
    return np.concatenate([[0], ends, last]).astype(np.int64)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the document and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def _chars(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearrange(text: bytes, doc_id: int | None, seed: int, percent: int, suffix_first: int) -> tuple:
    """Number of lines, form, characters of prefix and middle, and the rearranged text."""
    ends = BoundarySet(line_ends(text))
    first, second, chance, order = draws(doc_id, seed)
    n = len(ends) - 1
    if not text or chance % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    a, b = ends.select(low), ends.select(high)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        form, out = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, out = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return n, form, _chars(prefix), _chars(middle), out


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` gave this output and form for."""
    if form == "plain":
        return output
    marks = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    head, middle = output.split(MIDDLE)
    one, two = head.removeprefix(marks[0]).split(marks[1])
    return one + middle + two if form == "psm" else two + middle + one


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut every whole ``text`` of ``docs`` at two line ends and move the middle to the end.

    Returns per row ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and ``restored``, the text rebuilt from
    ``output`` and ``form``. Form ``psm`` gives prefix, suffix, middle, and
    ``spm`` suffix, prefix, middle, each part behind its mark; ``suffix_first``
    is the second one's share in percent. ``percent`` of the texts are
    rearranged. The others stay as they are with form ``plain`` and null parts,
    as do empty texts and those that hold a mark. A null text counts as empty,
    repeated rows get equal results, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_rearrange(seed, percent, suffix_first), f"doc_id long, {FORMS}")


def _rearrange(seed: int, percent: int, suffix_first: int) -> Callable:
    def run(batches):
        for whole in batches:
            for batch in slices(whole, 1):
                texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"").to_pylist()
                found = [rearrange(t, i, seed, percent, suffix_first)
                         for i, t in zip(batch.column(0).to_pylist(), texts, strict=True)]
                n, form, prefix, middle, output = zip(*found, strict=True)
                restored = [restore(o, f) for o, f in zip(output, form, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), *(pa.array(c, pa.binary()).view(pa.string()) for c in (output, restored))],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"])

    return run
