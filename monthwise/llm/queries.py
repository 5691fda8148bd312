"""Ready-made corpus jobs over a folder of tables.

Each takes the session and the folder that holds ``documents``, ``embeddings``
and the other corpus tables, applies one operator to a whole table and returns
a row for each document or query, long texts as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.byte_bpe import decode, encode
from monthwise.llm.hilbert_shards import hilbert_shards
from monthwise.llm.jaccard_join import near_duplicates
from monthwise.llm.minhash import near_copies
from monthwise.llm.personal_data import KINDS, find_personal_data, train
from monthwise.llm.quality_classifier import fit_scorer, score_quality
from monthwise.llm.quality_rules import RULES, passes, with_measures
from monthwise.llm.source_mix import mix_sources
from monthwise.llm.substring_dedup import remove_repeated_passages
from monthwise.llm.top_k import quantised, top_k


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors of highest inner product for every 50th one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, k=5, every=50)


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's learnt quality score, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    return score_quality(docs, fit_scorer(docs)).withColumn("kept", F.col("quality") >= 0.5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group, under the group's smallest id."""
    return near_duplicates(_table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, found by fingerprints and verified."""
    return near_copies(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are gone."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def alternating_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, 3, ... for the sources in order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3).alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _table(spark, folder, "documents")
    mixed = mix_sources(docs, alternating_weights(docs), share=1.5, epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal counts along a Hilbert curve through the metadata."""
    placed = hilbert_shards(_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data; counts and digest are of what the patterns find."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("pattern_spans", lambda s: s["kind"])
    counts = (F.size(F.array_remove(F.array_append(kinds, kind), kind)) for kind in KINDS)
    counts = ((F.size("pattern_spans") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts))
    return find_personal_data(docs, train(docs)).select("doc_id", *counts, F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    m = with_measures(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("measures.n_words") < 10) | (100 * F.col("measures.n_repeat_words") > 20 * F.col("measures.n_words"))
    return m.select("doc_id", *(F.col(f"measures.{c}").alias(c) for c in counts), failed.alias("base_failed"), (~failed & passes(RULES)).alias("kept"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to, as digests.

    The rank file is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode(ids, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
