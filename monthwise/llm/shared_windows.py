"""Which word windows of a document also stand in other documents.

Every distinct window of every document is looked up among those of all
others, in two shuffles and without moving any text:

1. A task hashes the windows of a chunk of documents. Of the documents in the
   chunk that hold the same window, only the smallest id asks about it, so a
   window that a third of the corpus shares costs one question per chunk and
   no task ever gathers its holders. The others are answered on the spot.
2. Questions go to a piece chosen by the hash's leading bits. A piece sorts
   its hashes, and answers those that more than one document asked about.
   Answers go back to another piece: that of the document, or that of the chunk
   if all holders of a window in the chunk are to learn how many there are.

Questions and answers travel as packed byte strings, one row per chunk and
piece. There are as many pieces as the corpus needs for each to be small. A
shuffle partition holds many of them, sorted by Spark, which can spill; Python
holds one at a time, however large the partition is. A hash keeps 56 bits
beside its piece: with p pieces, two different windows are taken for one with
probability 2**-56 / p.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.words import chunks, windows_of, words_of

_SCHEMA = "bucket int, piece long, home long, kind int, docs binary, counts binary, keys binary, holders binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("piece", pa.int64()), ("home", pa.int64()), ("kind", pa.int32()), *((n, pa.binary()) for n in ("docs", "counts", "keys", "holders"))])
#: What a row holds: questions, answers, or the documents' numbers of distinct windows.
_QUESTION, ANSWER, SIZE = 0, 1, 2
#: About so many bytes of text have their windows in one piece.
PIECE_BYTES = 4 << 20
LAST_ID = (1 << 63) - 1


class Layout(NamedTuple):
    """How the windows of a corpus are divided."""

    buckets: int  #: shuffle partitions
    pieces: int  #: pieces in all of them

    def bucket(self, piece: Column | np.ndarray) -> Column | np.ndarray:
        """The shuffle partition that holds a piece."""
        return (piece % self.buckets).cast("int") if isinstance(piece, Column) else (piece % self.buckets).astype(np.int32)

    def home(self, doc_id: Column | np.ndarray) -> Column | np.ndarray:
        """The piece that gathers what is found about a document."""
        prime, factor = 2_147_483_647, 1_103_515_245
        if isinstance(doc_id, Column):
            return F.pmod(doc_id, F.lit(prime)) * factor % prime % self.pieces
        return np.mod(doc_id, prime) * factor % prime % self.pieces


def layout(docs: DataFrame) -> Layout:
    """Buckets by the session's shuffle partitions, pieces by the size of all texts."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return Layout(buckets, max(buckets, -(-size // PIECE_BYTES)))


def by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows into one table for each piece."""
    held, last = [], None
    for batch in batches:
        piece = batch["piece"].to_numpy()
        cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1), len(piece)]
        for at, to in zip(cuts[:-1], cuts[1:]):
            if at == to:
                continue
            if held and piece[at] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, to - at))
            last = piece[at]
    if held:
        yield pa.Table.from_batches(held)


def sorted_by_piece(rows: DataFrame, buckets: int) -> DataFrame:
    """Bring the rows of each piece together, one piece after another."""
    return rows.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("piece")


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    offsets = (bounds * width).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _rows(kind: int, at: Layout, piece: np.ndarray, home: int, doc: np.ndarray, key: np.ndarray, holders: np.ndarray) -> pa.RecordBatch:
    """One row per piece: its documents, how many hashes each has, the hashes
    and how many documents are known to hold each."""
    order = np.lexsort((doc, piece))
    piece, doc, key, holders = piece[order], doc[order], key[order], holders[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (piece[1:] != piece[:-1]) | (doc[1:] != doc[:-1])
    run = np.flatnonzero(fresh)
    first = np.ones(len(run), bool)
    first[1:] = piece[run[1:]] != piece[run[:-1]]
    row = np.flatnonzero(first)
    runs = np.append(row, len(run))
    packed = np.ascontiguousarray(key, np.uint64).view(np.uint8).reshape(-1, 8)[:, :7]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(at.bucket(piece[run[row]])),
            pa.array(piece[run[row]], pa.int64()),
            pa.array(np.full(len(row), home, np.int64)),
            pa.array(np.full(len(row), kind, np.int32)),
            _binary(doc[run], runs),
            _binary(np.diff(np.append(run, len(doc))).astype(np.uint32), runs),
            _binary(np.ascontiguousarray(packed), np.append(run, len(doc))[runs]),
            _binary(holders.astype(np.uint32), np.append(run, len(doc))[runs]),
        ],
        schema=_ARROW,
    )


def unpack(rows: pa.RecordBatch | pa.Table, kind: int) -> tuple[np.ndarray, ...]:
    """The documents, hashes and holders in the rows of one kind; for sizes, documents and sizes."""
    picked = rows.filter(pc.equal(rows["kind"], kind))
    docs, counts, keys, holders = (b"".join(picked[name].to_pylist()) for name in ("docs", "counts", "keys", "holders"))
    doc, count = np.frombuffer(docs, np.int64), np.frombuffer(counts, np.uint32)
    if kind == SIZE:
        return doc, count.astype(np.int64)
    wide = np.zeros((len(keys) // 7, 8), np.uint8)
    wide[:, :7] = np.frombuffer(keys, np.uint8).reshape(-1, 7)
    return np.repeat(doc, count), wide.view(np.uint64).ravel(), np.frombuffer(holders, np.uint32)


def _ask(width: int, fold_case: bool, whole_if_short: bool, later_only: bool, at: Layout, as_one: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sum spreads the chunks of all tasks over the buckets.
        task = TaskContext.get().partitionId()
        numbers = itertools.count((task << 32) + task * 7919 % at.buckets)
        for chunk, number in zip(chunks(batches, "text"), numbers):
            ids, rank = np.unique(chunk["doc_id"].to_numpy(), return_inverse=True)
            words = words_of(chunk["text"], fold_case)
            start, key = windows_of(words, width, whole_if_short)
            doc = rank[words.owner[start]]
            order = np.lexsort((doc, key))
            key, doc = key[order], doc[order]
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
            key, doc = key[fresh], doc[fresh]
            first = np.ones(len(key), bool)
            first[1:] = key[1:] != key[:-1]
            held = np.diff(np.append(np.flatnonzero(first), len(key)))
            piece = ((key >> np.uint64(32)) * np.uint64(at.pieces) >> np.uint64(32)).astype(np.int64)
            least, held = np.repeat(ids[doc[first]], held), np.repeat(held, held)
            known = ~first & (least < as_one) if later_only else held > 1
            asks = ~known if later_only else first
            yield _rows(_QUESTION, at, piece[asks], number, ids[doc[asks]], key[asks], held[asks])
            found = ids[doc[known]]
            yield _rows(ANSWER, at, at.home(found) if later_only else np.full(len(found), number), -1, found, key[known], held[known])
            if not later_only:
                sizes = np.bincount(doc, minlength=len(ids)).astype(np.uint32)
                row = {"bucket": number % at.buckets, "piece": number, "home": -1, "kind": SIZE, "docs": ids.tobytes(), "counts": sizes.tobytes(), "keys": b"", "holders": b""}
                yield pa.RecordBatch.from_pylist([row], schema=_ARROW)

    return ask


def _answers(rows: pa.Table, later_only: bool, at: Layout, as_one: int) -> pa.RecordBatch:
    """Answer those questions of one piece whose hash another document asked about too."""
    doc, key, holders = unpack(rows, _QUESTION)
    back = np.repeat(rows["home"].to_numpy(), pc.binary_length(rows["keys"]).to_numpy() // 7)
    order = np.argsort(key)
    doc, key, holders, back = doc[order], key[order], holders[order], back[order]
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(start, len(key)))
    least = np.minimum.reduceat(doc, start)
    hit = (doc > np.repeat(least, size)) & np.repeat(least < as_one, size) if later_only else np.repeat(least < np.maximum.reduceat(doc, start), size)
    total = np.repeat(np.add.reduceat(holders.astype(np.int64), start), size)[hit]
    doc, key, back = doc[hit], key[hit], back[hit]
    return _rows(ANSWER, at, at.home(doc) if later_only else back, -1, doc, key, np.minimum(total, 2**32 - 1))


def _answer(later_only: bool, at: Layout, as_one: int = LAST_ID) -> Callable:
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_piece(batches):
            yield from rows.filter(pc.not_equal(rows["kind"], _QUESTION)).to_batches()
            asked = rows.filter(pc.equal(rows["kind"], _QUESTION))
            if len(asked):
                yield _answers(asked, later_only, at, as_one)

    return answer


def shared_windows(docs: DataFrame, at: Layout, width: int, fold_case: bool = False, whole_if_short: bool = False, later_only: bool = False, as_one: int = LAST_ID) -> DataFrame:
    """Find each document's windows that other documents hold too.

    ``docs`` has ``doc_id`` (long, never null) and ``text``; null texts have
    no windows, and rows with one id count as one document. It should be read
    from a table: a task that runs again, after an executor is lost, must see
    its documents in the same order. ``at`` is the corpus's ``layout``. With
    ``later_only``, a window counts only for documents that are not its
    holder of smallest id, and each answer's ``piece`` is the ``home`` of its
    document; ids from ``as_one`` on then count as one document with several
    homes. Otherwise the sizes of all window sets are returned too, and all
    rows about a document, and about its windows' holders in its chunk of the
    corpus, share a piece.

    Returns packed rows for ``unpack``, with the ``bucket`` of each piece.
    """
    asked = docs.select("doc_id", "text").mapInArrow(_ask(width, fold_case, whole_if_short, later_only, at, as_one), _SCHEMA)
    return sorted_by_piece(asked, at.buckets).mapInArrow(_answer(later_only, at, as_one), _SCHEMA)
