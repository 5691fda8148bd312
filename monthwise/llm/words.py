"""Words and word windows of many texts at once, as 64-bit Rabin-Karp hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. All hashing is done on whole Arrow columns with
numpy: a word's hash is the polynomial of its bytes, a window's hash the
polynomial of its words' hashes, both modulo 2**64. Working memory beside the
text is a few bytes per byte of text, however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are hashed in one numpy pass.
SLICE_BYTES = 1 << 18
#: Bytes of text that one chunk gathers.
CHUNK_BYTES = 4 << 20

# The polynomial's base and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_NOTHING, _NEWLINE = pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary())
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them rarely meet."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[_BLANK] = 0
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)


class Words(NamedTuple):
    """The words of several texts, in order."""

    data: np.ndarray  #: the texts' bytes, a newline after each text
    start: np.ndarray  #: where each word starts in ``data``
    end: np.ndarray  #: where it ends
    key: np.ndarray  #: its 64-bit hash
    bound: np.ndarray  #: words of text i are ``bound[i]`` to ``bound[i + 1]``

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bound) - 1), np.diff(self.bound))


def words_of(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Split texts into words and hash each; null counts as empty.

    ``fold_case`` hashes the letters A-Z like a-z.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), b""), _NOTHING, _NEWLINE)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    if not len(ended):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none.astype(np.uint64), np.zeros(1, np.int64))
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    blank = _BLANK[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    table, key = (_FOLDED if fold_case else _BYTE), np.empty(len(start), np.uint64)
    cuts = np.searchsorted(start, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if lo == hi:
            continue
        first = start[lo]
        size = end[hi - 1] - first
        up, down = (_UP, _DOWN) if size <= len(_UP) else (_powers(_BASE, size), _powers(_INVERSE, size))
        terms = table[data[first : end[hi - 1]]] * up[:size]
        at = start[lo:hi] - first
        key[lo:hi] = mix(np.add.reduceat(terms, at) * down[at])
    return Words(data, start, end, key, np.searchsorted(start, offsets - offsets[0]))


def windows_of(words: Words, width: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start (as a word's number) and hash of every window of ``width`` words.

    No window spans two texts. With ``whole_if_short``, a text of fewer words
    has its whole word sequence as one window.
    """
    counts = np.diff(words.bound)
    lengths = [width, *range(1, width)] if whole_if_short else [width]
    starts, keys = [], []
    for length in lengths:
        if length == width:
            owner = words.owner
            at = np.flatnonzero(owner[: max(0, len(owner) - width + 1)] == owner[width - 1 :])
        else:
            at = words.bound[:-1][counts == length]
        rolled = np.full(len(at), length, np.uint64)
        for shift in range(length):
            rolled = rolled * np.uint64(_BASE) + words.key[at + shift]
        starts.append(at)
        keys.append(mix(rolled))
    start, key = np.concatenate(starts), np.concatenate(keys)
    if len(starts) > 1:
        order = np.argsort(start, kind="stable")
        start, key = start[order], key[order]
    return start, key


def chunks(batches: Iterator[pa.RecordBatch], text: str, most: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of about ``most`` bytes of text.

    A single longer text is a chunk of its own.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + most - size, side="right")))
            held.append(batch.slice(at, to - at))
            size += int(total[to - 1] - before)
            at = to
            if size >= most or at < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
