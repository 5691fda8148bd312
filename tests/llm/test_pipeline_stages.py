"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from monthwise.llm.source_mix import word_count


def test_mixing_takes_half_as_many_words_again(spark, corpus):
    def words(docs):
        return docs.select(F.sum(word_count(F.col("text")))).first()[0]

    assert words(corpus_pipeline.mixed(spark, corpus, "")) == pytest.approx(1.5 * words(corpus), abs=4)


def test_different_texts_under_one_id_are_all_kept(spark):
    first, second, third = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    # The short text goes with neither its id's other text nor that one's copy.
    rows = [(1, first), (2, first), (2, "few words"), (3, second), (3, second), (3, third), (3, None), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.one_of_each_group(spark, docs, "").collect()), key=str)
    texts = [text for _, text in kept]
    assert sorted(texts, key=str) == sorted([first, first, "few words", second, third, None], key=str)
    assert {(2, "few words"), (3, second), (3, third), (3, None), (None, first)} < set(kept)


@pytest.mark.parametrize("stage", [corpus_pipeline.quality, corpus_pipeline.one_of_each_group, corpus_pipeline.without_personal_data, corpus_pipeline.mixed])
def test_own_columns_come_through_every_stage(spark, stage):
    """Columns named like those that the operators use inside keep their values."""
    own = ("size", "spans", "_nth", "_copy", "a.b", "row", "key", "measures", "taken")
    text = " ".join(f"the word{i}" for i in range(30))
    rows = [(i, f"{text} {i} " + " ".join(f"of{i}x{j}" for j in range(30)) + " a.b@example.org", "en", "s", 7, *own) for i in range(3)]  # a made-up address
    kinds = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in own)
    docs = spark.createDataFrame(rows, kinds)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns and found.count() >= 3
    assert {tuple(r)[5:] for r in found.collect()} == {own}
    if stage is corpus_pipeline.without_personal_data:
        assert all(r.text.endswith(" [email]") and r.n_chars == len(r.text) for r in found.collect())


def test_the_pipeline_ends_in_token_ids(spark, scratch):
    texts = [" ".join(f"the word{i}x{j} of" for j in range(40)) for i in range(8)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, texts[0], "junk # # #", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no folder of rank files is named")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} <= set(range(8)) and len(found) > 8
    assert all(r.token_ids for r in found)
