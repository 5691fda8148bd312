"""Fingerprints of texts that tell how alike two texts are.

A fingerprint keeps, for each of 128 universal hash functions, 16 bits that
stand for the smallest hash among a text's shingles of five words. Two texts
agree in as large a share of these as their shingle sets have in common.

To find near duplicates, fingerprints are cut into bands. Documents that agree
in a whole band meet in Spark, each with the smallest one there rather than all
with all, so that a large group of copies costs no more than its members; groups
join up through the many bands that near duplicates share. Every such pair is
then held to the Jaccard similarity of the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import components, written
from monthwise.llm.words import CHUNK_BYTES, Words, chunks, mix, windows_of, words_of

SHINGLE = 5
HASHES = 128
#: Fingerprint values that make a band: two texts with a Jaccard similarity of
#: 0.8 share one of the 25 bands with a probability of 0.9999.
BAND = 5
_PIECE = 1 << 14
_FACTOR = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64))


def shingles_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles, and where each text's begin; one more at the end.

    A text of fewer words has all of them as its one shingle.
    """
    words: Words = words_of(texts)
    start, key = windows_of(words, SHINGLE, whole_if_short=True)
    return key, np.searchsorted(start, words.bound)


def signatures(key: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """One row of ``HASHES`` 16-bit values for each text."""
    least = np.full((len(bound) - 1, HASHES), np.iinfo(np.uint64).max)
    hashed = np.empty(_PIECE, np.uint64)
    for lo in range(0, len(key), _PIECE):
        piece = key[lo : lo + _PIECE]
        out = hashed[: len(piece)]
        # Texts with shingles in this piece, and where theirs begin.
        first, last = np.searchsorted(bound, [lo, lo + len(piece) - 1], side="right") - 1
        text = np.arange(first, last + 1)
        text = text[bound[text + 1] > np.maximum(bound[text], lo)]
        at = np.maximum(bound[text] - lo, 0)
        found = np.empty((HASHES, len(text)), np.uint64)
        for i in range(HASHES):
            np.multiply(piece, _FACTOR[i], out=out)
            np.add(out, _SHIFT[i], out=out)
            np.minimum.reduceat(out, at, out=found[i])
        least[text] = np.minimum(least[text], found.T)
    return mix(least).astype(np.uint16)


def _fingerprints(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    found = [signatures(*shingles_of(chunk["text"])) for chunk in chunks(iter([batch]), "text", CHUNK_BYTES)]
    return pa.array([row.tobytes() for values in found for row in values.astype(">u2")], pa.binary())


def fingerprint(text: Column | str) -> Column:
    """A text's fingerprint, 256 bytes. Null counts as empty.

    Texts with the same shingles, such as equal ones, have the same. All texts
    without words share one too.
    """

    @F.arrow_udf("binary")
    def minhash(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts)

    return minhash(text)


def likeness(one: str, other: str) -> Column:
    """Share of values, from 0 to 1, in which two columns of fingerprints agree."""
    places = F.sequence(F.lit(1), F.lit(2 * HASHES - 1), F.lit(2))
    same = F.filter(places, lambda at: F.substr(one, at, F.lit(2)) == F.substr(other, at, F.lit(2)))
    return F.size(same) / F.lit(float(HASHES))


def jaccard(one: Column | str, other: Column | str) -> Column:
    """Share of the shingles of two texts that both have; 0 if neither has any."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_jaccard(a, b))

    return compared(one, other)


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's distinct shingles, and the text of each."""
    key, bound = shingles_of(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bound))
    code, first = np.unique(mix(key + mix(text.astype(np.uint64))), return_index=True)
    return code, text[first]


def _jaccard(a: pa.Array, b: pa.Array) -> np.ndarray:
    pairs = pa.RecordBatch.from_arrays([a, b], names=["a", "b"])
    found = [np.zeros(0)]
    for chunk in chunks(iter([pairs]), "a"):
        (one, owner), (other, others) = _distinct(chunk["a"]), _distinct(chunk["b"])
        shared = np.bincount(owner[np.isin(one, other, assume_unique=True)], minlength=len(chunk))
        every = np.bincount(owner, minlength=len(chunk)) + np.bincount(others, minlength=len(chunk)) - shared
        found.append(shared / np.maximum(every, 1))
    return np.concatenate(found)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        key, bound = shingles_of(chunk["text"])
        bands = signatures(key, bound)[:, : HASHES // BAND * BAND].astype(np.uint64).reshape(-1, HASHES // BAND, BAND)
        code = np.zeros(bands.shape[:2], np.uint64)
        for i in range(BAND):
            code = mix(code + bands[:, :, i])
        # Texts without words are like no other.
        offsets = np.append(0, np.cumsum((np.diff(bound) > 0) * code.shape[1])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(code[np.diff(bound) > 0].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([chunk["doc_id"].combine_chunks(), lists], names=["doc_id", "bands"])


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of ``similarity`` or more.

    ``docs`` has ``doc_id`` (long, one row each) and ``text``; other columns are
    ignored. Documents without an id are left out; those without words are alone.

    Returns ``doc_id`` and ``group_id``, the smallest id of its group. Two
    documents of one group are linked, directly or through others. A link is
    missed where no band tells of it, once in some thousands at 0.8.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Equal texts count as one.
    keyed = texts.select("doc_id", F.xxhash64("text").alias("c1"), F.xxhash64(F.lit(1), "text").alias("c2"))
    same = keyed.where(texts["text"].rlike(r"[^\x20\x09-\x0D]")).groupBy("c1", "c2").agg(F.min("doc_id").alias("first"))
    copies = written(keyed.join(same, ["c1", "c2"], "left").select("doc_id", F.coalesce("first", "doc_id").alias("first")), "copies")
    later = copies.where("doc_id <> first").select("doc_id")

    met = texts.mapInArrow(_signed, "doc_id long, bands array<long>").join(later, "doc_id", "left_anti")
    met = written(met.select("doc_id", F.posexplode("bands").alias("band", "code")), "bands")
    hubs = met.groupBy("band", "code").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = written(met.join(hubs, ["band", "code"]).where("doc_id <> hub").select("doc_id", "hub").distinct(), "pairs")
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("_other")), "hub")
    links = both.where(jaccard("text", "_other") >= similarity).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))

    groups = components(links).select(F.col("id").alias("first"), "component")
    return copies.join(groups, "first", "left").select("doc_id", F.coalesce("component", "first").alias("group_id"))
