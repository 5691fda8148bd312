"""Data-quality and coverage reports over landing datasets.

All of these are aggregations with map-side partial aggregation; calendars
are generated on the executors from a range (bounded by its length), never
collected. Reports that compare with a calendar join a spine to per-day
counts, both sides bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import (
    check_range,
    day_spine,
    event_day,
    month_spine,
    whole_months,
)
from monthwise.functions.transactions import CLIENT, EVENT_TIME

# Relative standard deviation asked of the distinct-count sketch.
ACTIVE_CLIENTS_RSD = 0.02


def event_time_bounds(df: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """One row: the smallest and largest non-null event time, untruncated."""
    return df.agg(F.min(time_col).alias("min_date"), F.max(time_col).alias("max_date"))


def dataset_event_time_bounds(datasets: Mapping[str, DataFrame], time_col: str = EVENT_TIME) -> DataFrame:
    """Event-time bounds per named dataset, one row each."""
    parts = [
        event_time_bounds(df.select(time_col), time_col).select(
            F.lit(name).alias("dataset"), "min_date", "max_date"
        )
        for name, df in datasets.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def client_event_time_bounds(df: DataFrame, client_col: str = CLIENT, time_col: str = EVENT_TIME) -> DataFrame:
    """Per client: first and last event time and the number of rows."""
    return df.groupBy(client_col).agg(
        F.min(time_col).alias("first_event_time"),
        F.max(time_col).alias("last_event_time"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def daily_counts(df: DataFrame, start=None, end=None, time_col: str = EVENT_TIME) -> DataFrame:
    """Rows per event day, optionally restricted to a range."""
    days = df.select(event_day(time_col).alias("day"))
    if start is not None or end is not None:
        first, last = check_range(start, end)
        days = days.where(F.col("day").between(F.lit(first), F.lit(last)))
    else:
        days = days.where(F.col("day").isNotNull())
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))


def daily_coverage(
    spark: SparkSession,
    df: DataFrame,
    start,
    end,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Row count for every calendar day of ``[start, end]``, 0 for gaps."""
    spine = day_spine(spark, start, end)
    counts = daily_counts(df, start, end, time_col)
    return (
        spine.join(counts, "day", "left")
        .select("day", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))
    )


def monthly_coverage(
    spark: SparkSession,
    df: DataFrame,
    start,
    end,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Row count for each month lying wholly inside ``[start, end]``, 0 if empty."""
    spine = month_spine(spark, start, end)
    months = whole_months(start, end)
    if months is None:
        return spine.select("month", F.lit(0).cast("long").alias("row_count"))
    first = months[0]
    last = F.last_day(F.lit(months[1]))
    counts = (
        df.select(F.trunc(event_day(time_col), "month").alias("month"))
        .where(F.col("month").between(F.lit(first), last))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return spine.join(counts, "month", "left").select(
        "month", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def coverage(spark: SparkSession, df: DataFrame, start, end, grain: str = "day", time_col: str = EVENT_TIME) -> DataFrame:
    """Row counts per calendar day or per whole month, with zeros."""
    if grain == "day":
        return daily_coverage(spark, df, start, end, time_col)
    if grain == "month":
        return monthly_coverage(spark, df, start, end, time_col)
    raise ValueError(f"unknown grain {grain!r}")


def coverage_by_dataset(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    start,
    end,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Row count per dataset and calendar day of ``[start, end]``, with zeros."""
    first, last = check_range(start, end)
    names = list(datasets)
    spine = spark.createDataFrame([(n,) for n in names], "dataset string").select(
        "dataset", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    )
    counts = None
    for name, df in datasets.items():
        part = daily_counts(df.select(time_col), first, last, time_col).select(
            F.lit(name).alias("dataset"), "day", "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return spine.join(counts, ["dataset", "day"], "left").select(
        "dataset", "day", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def active_clients(
    df: DataFrame,
    grain: str = "day",
    approximate: bool = False,
    rsd: float = ACTIVE_CLIENTS_RSD,
    client_col: str = CLIENT,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Distinct non-null clients per day or month of rows with a date.

    The exact form groups by period and client first (one shuffle, partial
    aggregation). The approximate form merges HyperLogLog++ sketches per
    period, so its shuffle carries one small sketch per period and task.
    """
    if grain == "day":
        period = event_day(time_col).alias("day")
    elif grain == "month":
        period = F.trunc(event_day(time_col), "month").alias("month")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    name = "day" if grain == "day" else "month"
    rows = df.select(period, F.col(client_col).alias("_client")).where(F.col(name).isNotNull())
    if approximate:
        measure = F.approx_count_distinct("_client", rsd)
    else:
        measure = F.count_distinct("_client")
    return rows.groupBy(name).agg(measure.cast("long").alias("active_clients"))


PERCENTS = (5, 25, 50, 75, 95)


def _ordered_bucket(value: Column) -> Column:
    """A whole number that never falls as the value rises; neighbours differ by 0.05 %."""
    size = F.floor(F.log(F.abs(value)) * 2048) + (1 << 21)
    most = F.lit(1 << 23)
    return (
        F.when(F.isnan(value) | (value == float("inf")), most)
        .when(value == float("-inf"), -most)
        .when(value == 0, 0)
        .otherwise(F.signum(value).cast("long") * size)
    )


def feature_distribution(features: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Per period and feature, how many values there are and their quantiles.

    A quantile is the smallest value that at least its share of the values do
    not exceed. Values are counted by narrow ranges first. Running totals over
    these tell which range holds each quantile, and only the values in there
    are put in order: no task sorts all values of a period.
    """
    values = features.select(period, F.posexplode(F.array(*(F.col(c).cast("double") for c in columns))).alias("_at", "value"))
    values = values.withColumn("_bucket", _ordered_bucket(F.col("value")))
    group = Window.partitionBy(period, "_at")
    ranges = values.groupBy(period, "_at", "_bucket").agg(F.count("value").alias("_n"))
    ranges = ranges.withColumns({"_upto": F.sum("_n").over(group.orderBy("_bucket")), "_all": F.sum("_n").over(group)})
    # The place in the order, from 1, of each quantile's value.
    places = F.array(*(F.struct(F.lit(p).alias("percent"), F.ceil(F.col("_all") * p / 100).alias("place")) for p in PERCENTS))
    before = F.col("_upto") - F.col("_n")
    wanted = ranges.select(period, "_at", "_bucket", before.alias("_before"), F.inline(places)).where("_bucket is not null and place > _before and place <= _upto")

    asked = wanted.select(period, "_at", "_bucket").distinct()
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (period, "_at", "_bucket")]
    near = values.alias("v").join(asked.alias("w"), same, "left_semi").groupBy(period, "_at", "_bucket", "value").agg(F.count(F.lit(1)).alias("_n"))
    near = near.withColumn("_upto", F.sum("_n").over(Window.partitionBy(period, "_at", "_bucket").orderBy("value")))
    reached = wanted.alias("w").join(near.alias("v"), [*same, F.col("v._upto") >= F.col("place") - F.col("_before")])
    found = reached.groupBy(f"w.{period}", "w._at").agg(*(F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p:02d}") for p in PERCENTS))

    counts = ranges.groupBy(period, "_at").agg(F.sum("_n").cast("long").alias("n_clients"))
    name = F.get(F.array(*(F.lit(c) for c in columns)), F.col("c._at"))
    both = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in (period, "_at")]
    return counts.alias("c").join(found.alias("f"), both, "left").select(f"c.{period}", name.alias("feature"), "n_clients", *(f"p{p:02d}" for p in PERCENTS))


def duplicate_rows_report(df: DataFrame, columns: Sequence[str] | None = None, time_col: str = EVENT_TIME) -> DataFrame:
    """Per day, all rows and the rows that repeat an identical earlier row.

    Rows are identical when equal in every listed column, nulls equal. Only
    days with at least one repeat are reported; undated rows form a null day.

    One exact grouping on all columns: copies combine before the shuffle.
    """
    cols = list(columns or df.columns)
    copies = df.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_day = copies.groupBy(event_day(time_col).alias("day")).agg(
        F.sum("_n").cast("long").alias("rows"), F.sum(F.col("_n") - 1).cast("long").alias("repeats")
    )
    return per_day.where("repeats > 0")


def dropped_rows(
    df: DataFrame,
    start,
    end,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Rows a calendar-bounded job never stages, with the reason.

    ``null_event_time`` for undated rows; ``outside_calendar`` for rows dated
    before ``start`` or after ``end``.
    """
    first, last = check_range(start, end)
    day = event_day(time_col)
    reason = (
        F.when(F.col(time_col).isNull(), F.lit("null_event_time"))
        .when((day < F.lit(first)) | (day > F.lit(last)), F.lit("outside_calendar"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
