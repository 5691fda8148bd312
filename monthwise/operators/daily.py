"""Per-day and per-calendar-month aggregates of transactions.

Plain grouped aggregations: map-side partial aggregation keeps the shuffle
to one row per group and task even for a very busy client.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.transactions import AMOUNT, CLIENT, EVENT_TIME, EVENT_TYPE


def daily_mean_amount(rows: DataFrame, keys: Sequence[str] = (CLIENT,), day_col: str = EVENT_TIME) -> DataFrame:
    """Mean of non-null amounts per key and day (null when all are null)."""
    return rows.groupBy(*keys, day_col).agg(F.avg(AMOUNT).cast("double").alias("mean_amount"))


def daily_mean_by_type(rows: DataFrame, day_col: str = EVENT_TIME) -> DataFrame:
    """Mean amount per client, event type (text, null its own group) and day."""
    return daily_mean_amount(rows, (CLIENT, EVENT_TYPE), day_col)


def calendar_month_features(rows: DataFrame, keys: Sequence[str] = (CLIENT,), day_col: str = EVENT_TIME) -> DataFrame:
    """Mean amount, total amount and typed-row count per key and calendar month."""
    return rows.groupBy(*keys, F.trunc(F.col(day_col), "month").alias("month")).agg(
        F.avg(AMOUNT).cast("double").alias("avg_amount"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).cast("double").alias("sum_amount"),
        F.count(EVENT_TYPE).cast("long").alias("txn_count"),
    )
