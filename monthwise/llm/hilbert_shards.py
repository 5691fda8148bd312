"""Shard documents along a Hilbert curve through their metadata.

Several columns are quantised to a few bits each, and rows are ordered by the
position of their cell on a Hilbert curve through all of them. Neighbours on
the curve are near in every column, so a run of it has narrow ranges of all
columns at once, and readers that filter on any of them can skip most shards.
All steps are built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.components import written


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position of a cell on the Hilbert curve, from its coordinates of ``bits`` bits (2 or more).

    Follows the curve from its coarsest level down: a level's bits are undone
    by reflecting or swapping the finer bits, then Gray code gives the order.
    """
    n = len(cells)
    start = F.array(*(c.cast("long") for c in cells))

    def level(x: Column, high: Column) -> Column:
        low = high - 1
        for i in range(n):
            x = _step(x, i, high, low, n)
        return x

    halves = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)))
    turned = F.aggregate(halves, start, level)

    def ordered(x: Column) -> Column:
        gray = [F.get(x, F.lit(0))]
        for i in range(1, n):
            gray.append(gray[-1].bitwiseXOR(F.get(x, F.lit(i))))
        flip = F.aggregate(halves, F.lit(0).cast("long"), lambda t, high: F.when(gray[-1].bitwiseAND(high) != 0, t.bitwiseXOR(high - 1)).otherwise(t))
        coordinates = F.transform(F.array(*gray), lambda g: g.bitwiseXOR(flip))
        return F.aggregate(
            F.array(*(F.lit(b) for b in range(bits - 1, -1, -1))),
            F.lit(0).cast("long"),
            lambda total, b: F.aggregate(coordinates, total, lambda t, c: t * 2 + F.call_function("shiftright", c, b).bitwiseAND(F.lit(1))),
        )

    return F.get(F.transform(F.array(turned), ordered), F.lit(0))


def _step(x: Column, i: int, high: Column, low: Column, n: int) -> Column:
    """Undo one coordinate's bit of a level: reflect the first coordinate, or swap low bits with it."""

    def turned(v: Column) -> Column:
        first, own = F.get(v, F.lit(0)), F.get(v, F.lit(i))
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(high) != 0
        out = [F.get(v, F.lit(k)) for k in range(n)]
        out[0] = F.when(is_set, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))
        if i:
            out[i] = F.when(is_set, own).otherwise(own.bitwiseXOR(swap))
        return F.array(*out)

    return F.get(F.transform(F.array(x), turned), F.lit(0))


def _quantised(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Add ``cell_<column>``: the value's place among all rows, in 2**bits steps.

    Counts per distinct value come first, so a value that very many rows hold
    is one row by then.
    """
    counts = rows.groupBy(column).count()
    upto = F.sum("count").over(Window.orderBy(F.col(column).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("count").over(Window.partitionBy())
    cell = F.floor(F.coalesce(upto, F.lit(0)) * (1 << bits) / total).cast("long")
    cells = counts.select(F.col(column).alias("value"), cell.alias(f"cell_{column}"))
    return rows.join(cells, F.col(column).eqNullSafe(F.col("value"))).drop("value")


def hilbert_shards(docs: DataFrame, shards: int, columns: tuple[str, ...] = ("source", "lang", "magnitude"), bits: int = 5) -> DataFrame:
    """Spread documents over shards of equal counts, close in all ``columns``.

    ``docs`` has ``doc_id`` and ``text``, and the columns to order by, of few
    distinct values each; ``magnitude`` is made here: the text's size as a
    power of two. Nulls are a value like others and come last. Documents in
    one cell are ordered by a hash of their id.

    Returns, without texts, ``doc_id``, ``size`` (UTF-8 bytes plus 1; a null
    text has none), ``text_crc32``, the columns, ``curve`` (position on the
    curve), ``shard`` from 0 and ``slot`` (position in the shard from 0).
    Shards differ by one row at most; with fewer rows than shards, some are
    empty.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = docs.withColumns({"size": (F.octet_length(data) + 1).cast("long"), "text_crc32": F.crc32(data)})
    rows = rows.withColumn("magnitude", F.floor(F.log2(F.col("size").cast("double"))).cast("int"))
    # Own columns may have any name, so they go by numbers until the end.
    names = {f"by_{i}": c for i, c in enumerate(columns)}
    rows = written(rows.select("doc_id", "size", "text_crc32", *(F.col(f"`{c}`").alias(by) for by, c in names.items())), "shards")
    placed = reduce(lambda r, by: _quantised(r, by, bits), names, rows)
    placed = placed.withColumn("curve", hilbert_index([F.col(f"cell_{by}") for by in names], bits)).drop(*(f"cell_{by}" for by in names))

    # Range partitions follow each other along the curve; a row's place is its
    # partition's start and its place in the partition.
    tie = F.xxhash64("doc_id", "text_crc32")
    ranged = placed.withColumn("tie", tie).repartitionByRange("curve", "tie", "doc_id").sortWithinPartitions("curve", "tie", "doc_id")
    ranged = written(ranged.drop("tie").withColumn("at", F.monotonically_increasing_id()), "shards")
    piece, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    pieces = ranged.groupBy(piece.alias("piece")).count()
    starts = pieces.select("piece", (F.sum("count").over(Window.orderBy("piece")) - F.col("count")).alias("start"), F.sum("count").over(Window.partitionBy()).alias("total"))
    rank = F.col("start") + within
    shard = F.floor(rank * shards / F.col("total")).cast("int")
    numbered = ranged.join(starts, piece == F.col("piece")).withColumns({"shard": shard, "rank": rank})
    first = F.ceil(F.col("shard").cast("long") * F.col("total") / shards)
    numbered = numbered.withColumn("slot", (F.col("rank") - first).cast("long")).drop("at", "piece", "start", "total", "rank")
    return numbered.withColumnsRenamed(names)
