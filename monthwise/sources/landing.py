"""Readers for the landing datasets: transactions, geo and dialog events.

A dataset lands as Parquet files split into fold folders
(``<root>/<dataset>/fold=<n>/*.parquet``) or as a single Parquet file per
dataset. Either way it is read as one table, keeping duplicate rows; Spark
reads only the columns and row groups a job asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATASETS = ("trx", "geo", "dialog")


def dataset_path(root: str, dataset: str) -> str:
    """Path of a dataset under a landing root: its folder or its single file."""
    return f"{root.rstrip('/')}/{dataset}.parquet"


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read all files (all folds) of one dataset as a single table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_landing(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read a dataset by name from a landing root holding ``<dataset>.parquet``."""
    return read_dataset(spark, dataset_path(root, dataset))
