"""Stored totals per client, event type and day, kept in step with the stage.

Trailing-month features need a month of input. With totals stored, a daily run
reads one row per client, type and day of that month instead of every
transaction. Each job that changes staged days has the totals of just these days
computed again, from all staging tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.transactions import CLIENT, EVENT_TIME, EVENT_TYPE, pack_clients, unpack_clients
from monthwise.operators.rolling import N_AMOUNT, N_ROWS, N_TYPED, SUM, add_up, daily_partials, spread_by_month
from monthwise.operators.runlog import contiguous_ranges
from monthwise.plans.store import FeatureStore, staged_ranges
from monthwise.sources.tables import RunMetrics


def refresh_totals(spark: SparkSession, store: FeatureStore, days: Iterable[dt.date]) -> RunMetrics | None:
    """Compute the totals of ``days`` again, if the store keeps totals.

    A store that begins to keep them gets the totals of all staged days.
    """
    table = store.totals(spark)
    if table is None:
        return None
    stages = store.stages(spark)
    days = set(days)
    if not table.days():
        days |= {day for stage in stages for day in stage.days()}
    if not days:
        return None
    sums = daily_partials(pack_clients(staged_ranges(stages, contiguous_ranges(days))), (CLIENT, EVENT_TYPE))
    totals = spread_by_month(sums).select(
        CLIENT, EVENT_TYPE, F.col(EVENT_TIME).alias("day"), F.col(N_ROWS).alias("n_rows"), F.col(N_AMOUNT).alias("n_amounts"), F.coalesce(SUM, F.lit(0.0)).alias("sum_amount")
    )
    return table.replace_day_set(unpack_clients(totals), sorted(days), spread=True)


def client_days(totals: DataFrame) -> DataFrame:
    """Stored totals per client and day: rows, amounts, their sum, and rows with an event type."""
    typed = F.sum(F.when(F.col(EVENT_TYPE).isNotNull(), F.col("n_rows")).otherwise(0)).alias("txn_count")
    return totals.groupBy(CLIENT, "day").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_amounts", "sum_amount")), typed)


def partials_of(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored totals as the daily partials that trailing-month features are made of."""
    typed = F.when(F.col(EVENT_TYPE).isNotNull(), F.col("n_rows")).otherwise(0)
    measures = F.col("sum_amount").alias(SUM), F.col("n_amounts").alias(N_AMOUNT), typed.alias(N_TYPED), F.col("n_rows").alias(N_ROWS)
    return add_up(totals.select(*keys, F.col("day").alias(EVENT_TIME), *measures), keys)
