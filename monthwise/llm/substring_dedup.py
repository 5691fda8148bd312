"""Remove passages that repeat text of other documents.

Every window of a fixed number of words is hashed and looked up across the
corpus. A window that also stands in a document of smaller id is repeated;
overlapping repeated windows merge into maximal intervals, and their words go.
The first holder of a passage keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import written
from monthwise.llm.shared_windows import ANSWER, LAST_ID, layout, shared_windows, unpack
from monthwise.llm.words import Words, chunks, mix, windows_of, words_of

_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"


def _code(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """One 64-bit value for a document and the kept bits of a window's hash."""
    return mix(mix(doc.view(np.uint64)) + (key << np.uint64(8)))


def _kept_text(words: Words, owner: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    start, stop, text = words.start[kept], words.end[kept] + 1, owner[kept]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    data = words.data.copy()
    data[stop[~last] - 1] = 0x20
    stop[last] -= 1
    step = np.zeros(len(data) + 1, np.int8)
    step[start] += 1
    step[stop] -= 1
    size = np.bincount(text, weights=stop - start, minlength=len(words.bound) - 1)
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(step[:-1], dtype=np.int8) > 0]))


def _cut(chunk: pa.Table, width: int, found: np.ndarray) -> pa.Table:
    ids = chunk["doc_id"].to_numpy()
    words = words_of(chunk["text"])
    owner, n = words.owner, len(words.start)
    start, key = windows_of(words, width)
    code = _code(ids[owner[start]], key)
    at = np.minimum(np.searchsorted(found, code), max(0, len(found) - 1))
    start = start[found[at] == code] if len(found) else start[:0]
    step = np.zeros(n + 1, np.int32)
    step[start] += 1
    step[start + width] -= 1
    gone = np.cumsum(step[:-1]) > 0
    # Intervals of removed words end with their document.
    opens = gone.copy()
    opens[1:] &= ~gone[:-1] | (owner[1:] != owner[:-1])
    closes = gone.copy()
    closes[:-1] &= ~gone[1:] | (owner[1:] != owner[:-1])
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    base = words.bound[owner[first]]
    spans = pa.StructArray.from_arrays([pa.array((first - base).astype(np.int32)), pa.array((last + 1 - base).astype(np.int32))], ["start", "end"])
    bounds = np.searchsorted(owner[first], np.arange(len(ids) + 1)).astype(np.int32)
    removed = np.bincount(owner[gone], minlength=len(ids))
    return pa.table(
        {
            "doc_id": ids,
            "n_words": np.diff(words.bound),
            "n_removed": removed,
            "removed": pa.ListArray.from_arrays(pa.array(bounds), spans),
            "text": _kept_text(words, owner, ~gone),
        }
    )


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that a document
    of smaller id holds too.

    ``docs`` has ``doc_id`` (long) and ``text``, read from a table; other columns
    are ignored. Rows without an id count as one document, later than all others;
    the largest longs, one for each few megabytes of text, stand for them and can't
    be ids. Windows are judged on the texts as given, not on what is left.
    Null and empty texts have no words and come back empty; rows that repeat
    an id keep their passages from one another.

    Returns per row ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the
    intervals of removed words, end exclusive) and ``text`` (the kept words
    joined by one space).
    """
    at = layout(docs)
    # Rows without an id take the last ids, one for each piece, so that no task gathers them all.
    as_one = LAST_ID - at.pieces + 1
    some = F.shiftright(F.monotonically_increasing_id(), 10)
    stand_in = F.lit(as_one) + F.pmod(F.xxhash64(some), F.lit(at.pieces))
    unnamed = written(docs.where("doc_id is null").select(stand_in.alias("doc_id"), "text"), "without-id")
    docs = docs.where("doc_id is not null").select("doc_id", "text").union(unnamed)

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        doc, key, _ = unpack(answers, ANSWER)
        found = np.sort(_code(doc, key))
        parts = [_cut(chunk, width, found) for chunk in chunks(iter(texts.to_batches()), "text")]
        return pa.concat_tables(parts) if parts else _cut(texts, width, found)

    home = at.home(F.col("doc_id"))
    texts = docs.select("doc_id", "text", home.alias("piece"), at.bucket(home).alias("bucket"))
    answers = shared_windows(docs, at, width, later_only=True, as_one=as_one)
    texts, answers = (rows.repartitionById(at.buckets, F.col("bucket")).groupBy("bucket", "piece") for rows in (texts, answers))
    found = texts.cogroup(answers).applyInArrow(cut, _SCHEMA)
    return found.withColumn("doc_id", F.when(F.col("doc_id") < as_one, F.col("doc_id")))
