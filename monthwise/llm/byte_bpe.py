"""Byte-level BPE: texts to token ids and back.

Each task numbers the distinct pieces (words with their space, numbers, runs of
marks or blanks) of a large chunk of texts and encodes them all at once by
replaying the vocabulary's merges in rank order. An inverted index holds, for
each merge, the positions in the pieces where it applies; a merge touches only
these and looks up the pairs with their neighbours anew. The texts' ids are
then gathered from those of their pieces.

The vocabulary is a rank file: on each line a token's bytes in base 64, a
space and its rank. It travels with the tasks, so executors need no copy.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from monthwise.llm.words import chunks

#: How texts split into pieces; each is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose pieces are encoded together.
CHUNK_BYTES = 8 << 20
#: Texts whose ids or bytes are put together in one step.
_ROWS = 250
#: Texts of more characters are split piece by piece instead of into one list.
_LONG = 1 << 22
_NEVER = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens by rank, and which pairs of tokens merge into which."""

    def __init__(self, lines: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.ranks = ranks
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.bound = np.append(0, np.cumsum([len(t) for t in tokens]))
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        pairs.sort()
        self.pairs, self.merged = (np.array(x) for x in zip(*pairs)) if pairs else (np.zeros(1, np.int64) - 1, np.zeros(1, np.int64))

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or _NEVER."""
        code = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.merged[at], _NEVER).astype(np.int32)


@functools.lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def gather(bound: np.ndarray, values: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked lists of ``values``; also where each one ends."""
    size = bound[picked + 1] - bound[picked]
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bound[picked] - (ends - size), size)
    return values[at], ends


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in one array, and the bounds of each piece's ids."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    bound = np.append(0, np.cumsum([len(p) for p in pieces], dtype=np.int64))
    n = len(data)
    token = np.append(vocabulary.byte[data], -1).astype(np.int32)
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    last = np.zeros(n + 1, bool)  # no pair reaches beyond its piece
    last[bound[1:] - 1] = True
    last[n] = True
    merge = np.full(n + 1, _NEVER, np.int32)
    inner = np.flatnonzero(~last)
    merge[inner] = vocabulary.merge_of(token[inner], token[inner + 1])

    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(positions: np.ndarray) -> None:
        """Put positions into the index under the merges that apply there."""
        found = merge[positions]
        order = np.argsort(found, kind="stable")
        positions, found = positions[order], found[order]
        positions = positions[: np.searchsorted(found, _NEVER)]
        found = found[: len(positions)]
        starts = np.flatnonzero(np.diff(found, prepend=-1)).tolist()
        for rank, lo, hi in zip(found[starts].tolist(), starts, [*starts[1:], len(found)]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(waiting, rank)
            index[rank].append(positions[lo:hi])

    enter(inner)
    while waiting:
        rank = heapq.heappop(waiting)
        lists = index.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[merge[at] == rank]
        if len(at) > 1:
            # Of overlapping places, as in "aaa", every other one merges.
            chained = np.append(False, after[at[:-1]] == at[1:])
            if chained.any():
                since = np.arange(len(at)) - np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[since % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        token[at], token[gone] = rank, -1
        merge[gone] = _NEVER
        last[at] = last[gone]
        after[at] = after[gone]
        before[after[at]] = at
        merge[at] = _NEVER
        right = at[~last[at]]
        left = before[at]
        left = left[left >= 0]
        left = left[~last[left]]
        touched = np.concatenate([left, right])
        merge[touched] = vocabulary.merge_of(token[touched], token[after[touched]])
        enter(np.unique(touched))
    kept = token[:-1] >= 0
    return token[:-1][kept], np.append(0, np.cumsum(kept))[bound]


def _encoded(texts: list[str | None], vocabulary: Vocabulary, split: regex.Pattern) -> Iterator[pa.Array]:
    """The texts' ids, for _ROWS texts at a time."""
    numbers: dict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    number = numbers.__getitem__
    rows = [np.fromiter(map(number, split.findall(t) if len(t) < _LONG else (m[0] for m in split.finditer(t))), np.int32) if t else np.zeros(0, np.int32) for t in texts]
    pieces = [piece.encode() for piece in numbers]
    del numbers, number, texts
    ids, bound = encode_pieces(pieces, vocabulary)
    for at in range(0, len(rows), _ROWS):
        some = rows[at : at + _ROWS]
        tokens, ends = gather(bound, ids, np.concatenate(some))
        counts = np.append(0, np.cumsum([len(r) for r in some]))
        yield pa.ListArray.from_arrays(pa.array(np.append(0, ends)[counts].astype(np.int32)), pa.array(tokens))


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """Add each text's token ids as ``token_ids``, replacing a column of that name.

    ``ranks`` is the path of a rank file that the calling process can read.
    Special tokens are not looked for: their strings are ordinary text. Null
    and empty texts have no ids.
    """
    with open(ranks, "rb") as file:
        lines = file.read()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            at = 0
            for ids in _encoded(chunk["text"].to_pylist(), _vocabulary(lines), split):
                yield from chunk.slice(at, len(ids)).append_column("token_ids", pa.chunked_array([ids])).combine_chunks().to_batches()
                at += len(ids)

    docs = docs.drop("token_ids")
    return docs.mapInArrow(task, T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Add the bytes that each row's ``token_ids`` stand for as ``decoded``.

    Null ids give no bytes; a column named ``decoded`` is replaced.
    """
    with open(ranks, "rb") as file:
        lines = file.read()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(lines)
        for batch in (batch.slice(at, _ROWS) for batch in batches for at in range(0, len(batch), _ROWS)):
            ids = pa.compute.fill_null(batch["token_ids"], pa.scalar([], batch["token_ids"].type))
            data, ends = gather(vocabulary.bound, vocabulary.bytes, ids.flatten().to_numpy())
            counts = np.append(0, np.cumsum(pa.compute.list_value_length(ids).to_numpy()))
            offsets = np.append(0, ends)[counts].astype(np.int32)
            decoded = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    docs = docs.drop("decoded")
    return docs.mapInArrow(task, T.StructType([*docs.schema.fields, T.StructField("decoded", T.BinaryType())]))
