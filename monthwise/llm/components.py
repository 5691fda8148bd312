"""Connected components of links between documents, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.session import fresh_location


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then neither repeat its work nor lose it with an executor.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that links reach from it.

    ``links`` has longs ``a`` and ``b``; direction, repeats and links of an id
    with itself don't matter. Returns ``id`` and ``component`` for ids with a
    link to another id. Each round joins every id's neighbours to the smallest
    one, so that a chain of n links takes about log(n) rounds. Sums and minima
    combine before each shuffle: an id with very many neighbours is no burden.
    """
    both = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(both, "links")
    while True:
        # Join the larger neighbours of each id to its smallest neighbour ...
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # ... then its smaller ones, and itself.
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
        after = written(small.where("a <> b").distinct(), "links")
        # Every id points straight at a root once no id has two parents and no parent has one.
        many = after.groupBy("a").count().where("count > 1").select("a")
        chained = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        edges = after
        if many.union(chained).isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
