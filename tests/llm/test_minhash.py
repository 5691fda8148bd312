"""Fingerprints estimate how alike texts are; their bands find all near copies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from monthwise.llm import minhash
from monthwise.llm.minhash import fingerprint, jaccard, likeness, near_copies


def shingles(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a: set, b: set) -> float:
    return len(a & b) / max(1, len(a | b))


def test_likeness_is_near_the_share_of_common_shingles(spark):
    rng = random.Random(1)
    pairs = []
    for kept in (0, 30, 60, 90, 120):  # of 120 made-up words
        words = [str(rng.random()) for _ in range(120)]
        pairs.append((" ".join(words), " ".join([*words[:kept], *(str(rng.random()) for _ in range(120 - kept))])))
    pairs += [("a b", "a b"), ("", None), ("A b c", "a b c")]
    found = spark.createDataFrame(pairs, "x string, y string").select("x", "y", fingerprint("x").alias("a"), fingerprint("y").alias("b"), jaccard("x", "y").alias("exact"))
    found = found.withColumn("near", likeness("a", "b"))
    for row in found.collect():
        exact = similar(shingles(row.x), shingles(row.y))
        assert abs(row.exact - exact) < 1e-9
        assert abs(row.near - exact) < 0.2 or not shingles(row.x)
    assert {r.near for r in found.where("x = y or x = ''").collect()} == {1.0}


def test_signatures_do_not_depend_on_how_texts_are_cut(monkeypatch):
    texts = pa.array(["one two three four five six seven " * 9, "", "x", None, "eight nine " * 30])
    whole = minhash.signatures(*minhash.shingles_of(texts))
    monkeypatch.setattr(minhash, "_PIECE", 5)
    assert np.array_equal(minhash.signatures(*minhash.shingles_of(texts)), whole)
    assert np.array_equal(minhash.signatures(*minhash.shingles_of(texts[4:])), whole[4:])


def test_groups_equal_those_of_all_pairs(spark, corpus, nothing):
    docs = {r.doc_id: shingles(r.text) for r in corpus.collect()}
    group = {d: d for d in docs}
    for _ in docs:  # smaller ids spread along the links
        for a, b in ((a, b) for a in docs for b in docs if docs[a] and similar(docs[a], docs[b]) >= 0.8):
            group[a] = group[b] = min(group[a], group[b])
    found = near_copies(corpus.withColumn("group_id", F.lit("own")))
    assert {r.doc_id: r.group_id for r in found.collect()} == group
    assert near_copies(nothing).collect() == []
