"""Mix sources to target weights, with a limit on how often a text repeats.

Targets come from capped water-filling: every source gets its weight's share,
sources that would repeat too often are clamped at their maximum, and what
they can't take goes to the others by weight until no source is above.

A source's target is met by whole repetitions of all its documents and then by
some documents once more, in a seeded order; the last one is cut to fit. The
order runs through buckets of hashes, so that only the documents of one bucket
per source are ever put in order, however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.components import written

BUCKETS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of other than ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    Targets add up to ``total`` unless all sources reach their maximum, which
    is ``epochs`` times their size.
    """
    most = F.col("source_size") * F.lit(float(epochs))
    level, clamped = 0.0, -1
    while True:
        # The level is the target per unit of weight of the sources not clamped.
        full = (most <= F.col("weight") * F.lit(level)) if clamped >= 0 else F.lit(False)
        taken, weight, count = sources.agg(
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0)),
            F.count(F.when(full, 1)),
        ).first()
        if count == clamped or not weight:
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)) if weight else most)
        level, clamped = (total - taken) / weight, count


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how many words of each document a weighted mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has one row
    for each source, null included, with a positive ``weight``. The mix takes
    ``share`` times all words, and none more than ``epochs`` times.

    Returns the rows of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` (words the mix takes from the source) and ``taken`` (words it
    takes from this document, repeats counted), replacing columns of these
    names. Null and empty texts have size 0. The choice depends on
    ``doc_id``, text and seed alone: reruns agree, and repeated rows are
    taken alike except at the cut.
    """
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS)).cast("int")
    made = ("size", "source_size", "target", "taken")
    # Own columns travel in a struct, whatever their names.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in made)).alias("row")
    docs = docs.select(row, "doc_id", "source", "text", word_count(F.col("text")).alias("size"), bucket.alias("bucket"))
    held = written(docs.groupBy("source", "bucket").agg(F.sum("size").alias("held")), "mix")

    sizes = held.groupBy("source").agg(F.sum("held").alias("source_size"))
    weights = weights.select(F.col("source").alias("weighed"), "weight")
    sources = written(sizes.join(weights, F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed"), "mix")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = water_fill(sources, share * total, epochs)

    # Whole repetitions, the words left over, and the bucket in which these run out.
    size = F.col("source_size")
    whole = F.when(size > 0, F.floor(F.round("target") / size)).otherwise(0).cast("long")
    targets = targets.withColumn("whole", whole).withColumn("rest", F.round("target").cast("long") - F.col("whole") * size)
    running = Window.partitionBy("source").orderBy("bucket")
    before = held.withColumn("before", F.sum("held").over(running) - F.col("held"))
    mark = before.select(F.col("source").alias("name"), F.col("bucket").alias("edge"), "before", "held")
    at_edge = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("held"))
    plan = targets.join(mark, F.col("source").eqNullSafe(F.col("name")) & at_edge, "left")
    plan = plan.select(F.col("source").alias("name"), "source_size", "target", "whole", (F.col("rest") - F.col("before")).alias("left"), F.coalesce("edge", F.lit(0)).alias("edge"))
    plan = written(plan, "mix")

    placed = docs.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    extra = F.when(F.col("bucket") < F.col("edge"), F.col("size")).otherwise(0)
    clear = placed.where("bucket <> edge").withColumn("extra", extra)
    order = Window.partitionBy("source").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("size").over(order), F.lit(0))
    edge = placed.where("bucket = edge").withColumn("extra", F.greatest(F.lit(0), F.least("size", F.coalesce("left", F.lit(0)) - earlier)))
    taken = (F.col("whole") * F.col("size") + F.col("extra")).alias("taken")
    return clear.unionByName(edge).select("row.*", *made[:3], taken)


def repeated_as_taken(mixed: DataFrame) -> DataFrame:
    """Turn ``taken`` into rows: whole copies, and a cut one of what is left.

    A cut text is its first words, joined by one space. Documents of which
    nothing is taken are gone.
    """
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rows = mixed.where("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.least("size", F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), F.lit(1), words), " ")
    return rows.withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("text"))).drop("_copy")
