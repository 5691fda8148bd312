"""Distinct clients of any trailing month from one stored sketch per day.

A sketch is a few kilobytes however many clients a day has, and sketches merge:
a month's number of clients comes from at most 31 of them, not from the month's
transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import check_range, day_spine, event_day, frame_end
from monthwise.functions.transactions import CLIENT, EVENT_TIME

#: Base-2 logarithm of a sketch's buckets; 12 gives a standard error of 1.6 %.
LG_BUCKETS = 12


def day_sketches(rows: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """One sketch of the distinct non-null clients of each day."""
    days = rows.select(event_day(time_col).alias("day"), CLIENT).where("day is not null")
    return days.groupBy("day").agg(F.hll_sketch_agg(CLIENT, LG_BUCKETS).alias("clients"))


def store_sketches(rows: DataFrame, path: str, time_col: str = EVENT_TIME) -> None:
    """Add the sketches of all days in ``rows`` to those at ``path``.

    ``rows`` must hold these days whole: a day's latest sketch replaces its earlier ones.
    """
    day_sketches(rows, time_col).withColumn("noted_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def trailing_active_clients(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Approximate number of clients in the trailing month of each day of ``[start, end]``.

    Reads the sketches at ``path`` only. Days with an empty trailing month have 0.
    """
    first, last = check_range(start, end)
    sketches = spark.read.parquet(path).groupBy("day").agg(F.max_by("clients", "noted_at").alias("clients"))
    reach = F.greatest("day", F.lit(first)), F.least(frame_end(F.col("day")), F.lit(last))
    reached = sketches.where(reach[0] <= reach[1]).select(F.explode(F.sequence(*reach)).alias("day"), "clients")
    found = reached.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("active_clients"))
    return day_spine(spark, first, last).join(found, "day", "left").select("day", F.coalesce("active_clients", F.lit(0)).cast("long").alias("active_clients"))
