"""Exact top-k search over vectors by a three-phase uniform threshold.

Vectors are cut into two slices of their dimensions, and a score is the sum of
two partial scores that live in different tasks. (1) Each task lists its best
partial scores for each query; the true scores of what they name give every
query a cutoff that its k-th best score can't be below. (2) With the cutoff,
tasks collect every vector whose partial score reaches half of it: a score at
the cutoff has such a half. (3) The missing scores of these few are resolved
exactly.

Queries and vectors meet in blocks. Equal vectors are searched once, however
many rows hold them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.components import written

#: Vectors, and queries, that meet in one piece.
BLOCK = 2048
SLICES = 2


def quantised(vector: Column, steps: int = 256) -> Column:
    """Whole numbers for a vector's components; null if one is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1).astype(np.float64)


def _best(k: int) -> Callable:
    def best(queries: pa.Table, items: pa.Table) -> pa.Table:
        """Each query's best partial scores in a block."""
        if not queries.num_rows or not items.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "item": pa.array([], pa.int64()), "partial": pa.array([], pa.int64())})
        score = _matrix(queries["part"]) @ _matrix(items["values"]).T
        n = min(k, score.shape[1])
        top = np.argpartition(-score, n - 1, axis=1)[:, :n]
        return pa.table(
            {
                "query": np.repeat(queries["id"].to_numpy(), n),
                "item": items["item"].to_numpy()[top.ravel()],
                "partial": np.take_along_axis(score, top, 1).ravel().astype(np.int64),
            }
        )

    return best


def _reaching(queries: pa.Table, items: pa.Table) -> pa.Table:
    """All vectors of a block whose partial score reaches the query's share of its cutoff."""
    if not queries.num_rows or not items.num_rows:
        return pa.table({"query": pa.array([], pa.int64()), "item": pa.array([], pa.int64())})
    score = _matrix(queries["part"]) @ _matrix(items["values"]).T
    cutoff = queries["cutoff"].to_numpy().astype(np.float64)
    query, item = np.nonzero(SLICES * score >= cutoff[:, None])
    return pa.table({"query": queries["id"].to_numpy()[query], "item": items["item"].to_numpy()[item]})


def _sliced(vectors: DataFrame, width: int, own: str, across: str, blocks: int) -> DataFrame:
    """One row for each slice of a vector and each block of the other side."""
    half = -(-width // SLICES)
    return vectors.withColumns(
        {
            own: F.pmod(F.xxhash64("id"), F.col("own_blocks")),
            across: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))),
        }
    ).select("*", F.posexplode(F.array(*(F.slice("vector", i * half + 1, half) for i in range(SLICES)))).alias("slice", "part"))


def _resolved(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Exact scores of (query, item) pairs."""
    left, right = items.select(F.col("id").alias("query"), F.col("vector").alias("q")), items.select(F.col("id").alias("item"), F.col("vector").alias("v"))
    product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.select("query", "item").distinct().join(left, "query").join(right, "item").select("query", "item", product.alias("score"))


def _top(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "item"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, k: int, every: int) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query.

    ``vectors`` has ``vec_id`` (long, unique) and ``vector`` (whole numbers of
    less than 2**20 in size, one length for all); rows where either is null
    take no part.
    Queries are the rows whose id ``every`` divides; a query is no candidate
    of its own. Ties go to the smaller id; with fewer candidates, all are
    returned.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    asked = F.col("vec_id") % every == 0
    rows = written(vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector"), "vectors")
    # Of equal vectors, the k + 1 smallest ids can matter: one may be the query's own.
    order = Window.partitionBy("vector").orderBy("vec_id")
    copies = rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
    items = rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.max(asked).alias("asked"))
    items = written(items, "vectors")
    size, n_queries, width = items.agg(F.count("*"), F.count(F.when(F.col("asked"), 1)), F.max(F.size("vector"))).first()
    item_blocks, query_blocks = -(-size // BLOCK) or 1, -(-n_queries // BLOCK) or 1

    stored = _sliced(items.withColumn("own_blocks", F.lit(item_blocks)), width or SLICES, "item_block", "query_block", query_blocks)
    queries = items.where("asked").withColumn("own_blocks", F.lit(query_blocks))
    keys = ("slice", "query_block", "item_block")
    stored = stored.select(*(F.col(x).alias(f"{x}_2") for x in keys), F.col("id").alias("item"), F.col("part").alias("values"))

    def met(asking: DataFrame, compared: Callable, schema: str) -> DataFrame:
        parts = _sliced(asking, width or SLICES, "query_block", "item_block", item_blocks).drop("vector", "asked", "own_blocks")
        return parts.groupBy(*keys).cogroup(stored.groupBy(*(f"{x}_2" for x in keys))).applyInArrow(compared, schema)

    # Phase 1: local lists, and the cutoff that their best vectors' true scores give.
    lists = met(queries, _best(k + 1), "query long, item long, partial long")
    cutoffs = _top(_resolved(lists, items), k + 1).groupBy("query").agg(F.min("score").alias("cutoff"))
    # Phase 2: all that may reach it. Phase 3: their exact scores.
    reaching = met(queries.join(cutoffs.withColumnRenamed("query", "id"), "id"), _reaching, "query long, item long")
    best = written(_top(_resolved(reaching, items), k + 1).select("query", "item", "score"), "vectors")

    # From distinct vectors back to rows.
    named = items.select("vector", F.col("id").alias("item"))
    holders = copies.join(named, "vector").select("item", "vec_id")
    searched = rows.where(asked).join(named, "vector").select(F.col("vec_id").alias("query_id"), F.col("item").alias("query"))
    found = searched.join(best, "query").join(holders, "item").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
