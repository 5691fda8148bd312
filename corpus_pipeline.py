"""From raw documents to token ids: the corpus pipeline.

Each stage takes the session, the documents that the stage before kept and the
folder of tables. All but the last return documents with the columns they
came with; each result is written to the shared folder before the next stage
reads it, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.byte_bpe import encode
from monthwise.llm.components import written
from monthwise.llm.jaccard_join import near_duplicates
from monthwise.llm.personal_data import find_personal_data, masked_text, train
from monthwise.llm.quality_rules import keep_good
from monthwise.llm.queries import alternating_weights
from monthwise.llm.source_mix import mix_sources, repeated_as_taken


def held(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage works on, beside the whole row, so that no own column meets one of the stage's."""
    return docs.select(F.struct("*").alias("row"), *needed)


def with_text(rows: DataFrame, changed: Column) -> DataFrame:
    """The rows as they came, with their new ``text`` and, where it has changed, its length."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in rows.schema["row"].dataType.names:
        row = row.withField("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("row.n_chars")))
    return rows.select(row.alias("row")).select("row.*")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, once.

    Documents without an id or without words are no one's duplicates. Different
    texts under one id are documents of their own; all but one of them count
    as later than other ids.
    """
    digest = F.xxhash64("text")
    rows = held(docs, "doc_id", "text")
    texts = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias("first"), F.max(digest).alias("last"))
    several = written(texts.where("first < last").select(F.col("doc_id").alias("id"), "first"), "several-texts")
    keyed = rows.withColumn("key", F.col("doc_id"))
    if not several.isEmpty():
        later = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
        key = F.when(digest != F.col("first"), later).otherwise(F.col("doc_id"))
        keyed = written(rows.join(several, F.col("doc_id") == F.col("id"), "left").select("row", "text", key.alias("key")), "keyed")
    gone = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).where("component_id <> doc_id").select(F.col("doc_id").alias("key"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    kept = keyed.join(gone, "key", "left_anti").withColumn("nth", nth)
    return kept.where("nth = 1 or key is null").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each e-mail address, IP address, card and phone number."""
    rows = held(docs, "text")
    found = find_personal_data(rows, train(rows)).withColumn("text", masked_text())
    return with_text(found, F.size("spans") > 0)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents until sources have their weights' shares."""
    taken = mix_sources(held(docs, "doc_id", "text", "source"), alternating_weights(docs), share=1.5, epochs=2)
    return with_text(repeated_as_taken(taken), F.lit(True))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, by the rank file in the folder TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode(docs.select("doc_id", "source", "text"), ranks).drop("text")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
    ("tokenizing", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
