"""Vector search, source mixing and sharding on small tables."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm.hilbert_shards import hilbert_index, hilbert_shards
from monthwise.llm.source_mix import mix_sources, repeated_as_taken
from monthwise.llm.top_k import quantised, top_k


def test_search_equals_brute_force_with_ties_copies_and_bad_vectors(spark):
    rng = random.Random(3)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)] for i in range(300)}
    vectors |= {i: [0.5] * 6 for i in range(300, 420)}
    rows = [*vectors.items(), (None, [0.5] * 6), (1000, None), (1010, [None] * 6), (1020, [float("nan")] * 6), (1030, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(6)
    found = top_k(table.select("vec_id", quantised(F.col("embedding")).alias("vector")), k=5, every=10)
    ids, matrix = np.array(list(vectors)), np.floor(256 * np.array(list(vectors.values()))).astype(int)
    expected = set()
    for at in np.flatnonzero(ids % 10 == 0):
        score = matrix @ matrix[at]
        best = [j for j in np.lexsort((ids, -score)) if j != at][:5]
        expected |= {(int(ids[at]), rank, int(ids[j]), int(score[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("rows", [[], [(10, [1])], [(10, [1, 2]), (11, [3, 4])]])
def test_search_with_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(table, k=5, every=10).collect()] == ([(10, 1, 11, 11)] if len(rows) == 2 else [])


def test_mix_meets_targets(spark, corpus, nothing):
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("é", 2), (None, 1)], "source string, weight int")
    mixed = mix_sources(corpus, weights, share=1.5, epochs=2).cache()
    rows = mixed.collect()
    by = collections.defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        by[row.source].append(row)
    assert len(rows) == corpus.count() and set(by) == {None, "a", "b", "é"}
    assert {r.name for r in rows} == {"own"}
    for own in by.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    total = sum(r["size"] for r in rows)
    assert sum(own[0].target for own in by.values()) == pytest.approx(1.5 * total)
    again = mix_sources(corpus.repartition(3), weights, share=1.5, epochs=2)
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in rows}
    words = repeated_as_taken(mixed).select(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"))))).first()[0]
    assert words == sum(r.taken for r in rows)
    assert mix_sources(nothing, weights).collect() == []


def test_targets_equal_filling_by_hand(spark):
    """Clamp the fullest source again and again, and share what it leaves among the rest."""
    sizes, weights = {"a": 5, "b": 40, "c": 300, "d": 900, None: 20}, {"a": 3, "b": 1, "c": 9, "d": 2, None: 7}
    docs = [(i, "w " * 5, source) for i, source in enumerate(s for s, size in sizes.items() for _ in range(size // 5))]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    mixed = mix_sources(table, spark.createDataFrame(list(weights.items()), "source string, weight int"), share=1.5, epochs=2)
    left, free, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while free:
        fullest = max(free, key=lambda s: weights[s] / sizes[s])
        if left * weights[fullest] / sum(weights[s] for s in free) <= 2 * sizes[fullest]:
            expected |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
            break
        free.remove(fullest)
        expected[fullest] = 2 * sizes[fullest]
        left -= expected[fullest]
    assert {r.source: r.target for r in mixed.select("source", "target").distinct().collect()} == pytest.approx(expected)


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("id div 64 a", "id div 8 % 8 b", "id % 8 c")
    rows = sorted((r.h, r.a, r.b, r.c) for r in cells.withColumn("h", hilbert_index([F.col(x) for x in "abc"], 3)).collect())
    assert [r[0] for r in rows] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(r[1:], s[1:])) == 1 for r, s in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(corpus, nothing):
    rows = hilbert_shards(corpus, 8).collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == corpus.count() and len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(hilbert_shards(corpus.limit(3), 8).collect()) == 3
    assert hilbert_shards(nothing, 8).collect() == []


def test_shards_have_narrow_ranges_of_columns_of_any_name(spark):
    table = spark.range(4096).selectExpr("id doc_id", "'t' text", "id div 64 value", "id % 64 `a.b`")
    found = hilbert_shards(table, 16, columns=("value", "a.b"), bits=6)
    boxes = found.withColumnRenamed("a.b", "other").groupBy("shard").agg(*(f(c) for c in ("value", "other") for f in (F.min, F.max))).collect()
    # A sixteenth of the rows lies in a sixteenth of the plane: a quarter of each column's range.
    assert len(boxes) == 16 and all(box[2] - box[1] == box[4] - box[3] == 15 for box in boxes)
