"""Near duplicates and repeated passages against brute force over small corpora."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from monthwise.llm import jaccard_join, shared_windows
from monthwise.llm.components import components
from monthwise.llm.jaccard_join import near_duplicates
from monthwise.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width=5):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def linked(sets):
    """Smallest id that links of at least 80 hundredths reach, by comparing all pairs."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_all_pairs(corpus):
    sets = {row.doc_id: shingles(row.text) for row in corpus.collect()}
    expected = {i: (len(sets[i]), low) for i, low in linked(sets).items()}
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(corpus).collect()}
    assert found == expected
    assert any(i != low for i, (_, low) in found.items())


def test_repeated_rows_are_one_document(corpus):
    found = near_duplicates(corpus.union(corpus)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, near_duplicates(corpus).collect()))


def test_passages_equal_brute_force(corpus):
    seen, expected = set(), {}
    for row in sorted(corpus.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(row.text or "")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 13)}
        seen.update(windows)
        expected[row.doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = remove_repeated_passages(corpus).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert all(sum(span.end - span.start for span in r.removed) == r.n_removed for r in found)


def test_results_do_not_depend_on_the_size_of_pieces(corpus, monkeypatch):
    whole = [sorted(map(str, f(corpus).collect())) for f in (near_duplicates, remove_repeated_passages)]
    monkeypatch.setattr(shared_windows, "PIECE_BYTES", 500)
    assert whole == [sorted(map(str, f(corpus).collect())) for f in (near_duplicates, remove_repeated_passages)]


def test_rows_without_id(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, passage), (5, passage), (9, passage)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()} == {(5, 0), (9, 30), (None, 30)}
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(5, 5), (9, 5)}


def test_nothing_gives_nothing(nothing):
    assert near_duplicates(nothing).collect() == []
    assert remove_repeated_passages(nothing).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (500, 500)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 50)}


def test_large_group_of_near_copies_with_members_apart(spark):
    """Members too far from the hub are found through others of the group."""
    words = [f"w{i}" for i in range(60)]
    texts = {k: " ".join([*(f"v{i}" for i in range(k)), *words[k:]]) for k in range(0, 40, 2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = linked({k: shingles(t) for k, t in texts.items()})
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).withColumn("x", F.lit(1)).collect()} == expected


def test_many_askers_of_one_block_come_in_pieces(spark, monkeypatch):
    """Documents that share passages, but too few of them to be near duplicates."""
    passages = [" ".join(f"{x}{i}" for i in range(12)) for x in "abcdefghi"]
    texts = dict(enumerate(" ".join(some) for some in itertools.combinations(passages, 4)))
    texts |= {1000 + i: text + " more" for i, text in list(texts.items())[::9]}
    compare = jaccard_join._across

    def across(percent):
        inner = compare(percent)

        def checked(asked, block):
            assert len(asked) <= 40, f"{len(asked)} askers at once"
            return inner(asked, block)

        return checked

    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(jaccard_join, "_across", across)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == linked({i: shingles(text) for i, text in texts.items()})


def test_rows_without_id_spread_over_tasks(spark):
    known, own = (" ".join(f"{x}{i}" for i in range(20)) for x in "ab")
    rows = [(None, f"{known} {own} c{i}") for i in range(80)]
    docs = spark.createDataFrame([(5, known), *rows], "doc_id long, text string").repartition(8).cache()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = remove_repeated_passages(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 20)] * 80 + [(5, 0)]
    assert len({r.task for r in found if r.doc_id is None}) > 2
