"""The two job steps and the daily and backfill modes built from them.

* ``ingest`` stages a date range of raw landing rows into a day-partitioned
  staging table, replacing that range.
* ``materialize_features`` reads the staged range plus a 30-day lookback,
  computes trailing-month features and replaces the range in a feature table.

Daily mode is both steps for one day; backfill mode is both steps once for
the whole range. Each step is a single Spark write, never a loop over days,
and returns ``RunMetrics``; when the store keeps a run log, each step also
appends a run record to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.dates import check_range, lookback_start
from monthwise.functions.transactions import CLIENT, EVENT_TIME, EVENT_TYPE, filter_date_range, pack_clients, unpack_clients
from monthwise.operators.profiling import event_time_bounds
from monthwise.operators.rolling import FEATURE_COLUMNS, features_from_partials, rolling_month_features
from monthwise.plans.store import (
    BY_TYPE_ASSET,
    FEATURE_ASSET,
    FEATURE_BY_TYPE_SCHEMA,
    FEATURE_SCHEMA,
    RUN_LOG_SCHEMA,
    STAGE_DAY,
    STAGING_ASSET,
    FeatureStore,
    staged_frame,
    staged_ranges,
    staged_transactions,
    utc_now,
)
from monthwise.plans.totals import partials_of, refresh_totals
from monthwise.sources.tables import DayTable, RunMetrics


def ingest(
    spark: SparkSession,
    source: DataFrame,
    store: FeatureStore,
    start,
    end,
    time_col: str = EVENT_TIME,
    dataset: str = STAGING_ASSET,
) -> RunMetrics:
    """Stage source rows dated in ``[start, end]``, replacing that range.

    All source columns are kept unchanged, duplicates included; undated rows
    are not staged. The staging table (one per dataset) takes the source's
    columns on first use and those that the source gains later; columns that
    the source has lost stay and are null in new rows.
    """
    started = utc_now()
    first, last = check_range(start, end)
    staged = store.admitted(filter_date_range(source, first, last, time_col), time_col)
    target = store.staging(spark, source, dataset)
    staged, added = target.fit(staged)
    metrics = replace(target.replace_range(staged, first, last), columns_added=added)
    if dataset == STAGING_ASSET:
        refresh_totals(spark, store, {*metrics.days_written, *metrics.days_emptied})
    store.record_run(spark, dataset, metrics, started)
    return metrics


def feature_rows(
    staged: DataFrame, start, end, keys: Sequence[str] = (CLIENT,)
) -> DataFrame:
    """Per-transaction features of days ``[start, end]`` from normalized rows."""
    return rolling_month_features(staged, keys, start, end)


def materialize_features(
    spark: SparkSession,
    store: FeatureStore,
    start,
    end,
    by_type: bool = False,
    staging: DayTable | Sequence[DayTable] | None = None,
) -> RunMetrics:
    """Compute features of ``[start, end]`` from all staged rows and store them.

    Reads the days ``[start - 30, end]`` only: their stored totals if the store
    keeps them and no ``staging`` is given, else their staged rows. Replaces the
    range in the feature table; days of the range with no rows are emptied.
    """
    started = utc_now()
    first, last = check_range(start, end)
    keys = (CLIENT, EVENT_TYPE) if by_type else (CLIENT,)
    target = store.features_by_type(spark) if by_type else store.features(spark)
    totals = store.totals(spark) if staging is None else None
    if totals:
        if not totals.days():
            refresh_totals(spark, store, ())
        rows = features_from_partials(partials_of(pack_clients(totals.read(lookback_start(first), last)), keys), keys, first, last)
    else:
        staged = staged_transactions(staging if staging is not None else store.stages(spark), first, last)
        rows = feature_rows(pack_clients(staged), first, last, keys)
    metrics = target.replace_range(unpack_clients(rows), first, last, spread=True)
    store.record_run(spark, BY_TYPE_ASSET if by_type else FEATURE_ASSET, metrics, started)
    return metrics


def run_daily(spark: SparkSession, source: DataFrame, store: FeatureStore, day) -> tuple[RunMetrics, RunMetrics]:
    """Daily mode: stage one day, then compute and store that day's features.

    Every feature table of the store gets the day. Returns the metrics of the
    staging step and of the per-client table.
    """
    staged = ingest(spark, source, store, day, day)
    return staged, materialize_all(spark, store, day, day)


def materialize_all(spark: SparkSession, store: FeatureStore, start, end) -> RunMetrics:
    """``materialize_features`` for every feature table; returns the per-client one's metrics."""
    return [materialize_features(spark, store, start, end, by_type=EVENT_TYPE in keys) for _, _, keys in store.feature_tables(spark)][0]


def default_bounds(source: DataFrame, time_col: str = EVENT_TIME) -> tuple[dt.date, dt.date] | None:
    """Earliest and latest event dates of the source, or None if it has none."""
    row = event_time_bounds(source, time_col).collect()[0]
    if row["min_date"] is None:
        return None
    return row["min_date"].date(), row["max_date"].date()


def run_backfill(
    spark: SparkSession, source: DataFrame, store: FeatureStore, start=None, end=None
) -> tuple[RunMetrics, RunMetrics] | None:
    """Backfill mode: one staging write and one write of each feature table for a whole range.

    Bounds default to the source's earliest and latest event dates; with no
    dated rows there is nothing to do.
    """
    if start is None or end is None:
        bounds = default_bounds(source)
        if bounds is None:
            return None
        start = start if start is not None else bounds[0]
        end = end if end is not None else bounds[1]
    first, last = check_range(start, end)
    staged = ingest(spark, source, store, first, last)
    return staged, materialize_all(spark, store, first, last)


def describe(metrics: RunMetrics) -> dict:
    """Run metadata as a plain record: range, row count and table."""
    return {
        "partition_start": metrics.partition_start,
        "partition_end": metrics.partition_end,
        "row_count": metrics.row_count,
        "table": metrics.table,
        "columns_added": list(metrics.columns_added),
    }


__all__ = [
    "BY_TYPE_ASSET",
    "FEATURE_ASSET",
    "FEATURE_BY_TYPE_SCHEMA",
    "FEATURE_COLUMNS",
    "FEATURE_SCHEMA",
    "FeatureStore",
    "RUN_LOG_SCHEMA",
    "STAGE_DAY",
    "STAGING_ASSET",
    "default_bounds",
    "describe",
    "ingest",
    "materialize_all",
    "materialize_features",
    "run_backfill",
    "run_daily",
    "staged_frame",
    "staged_ranges",
    "staged_transactions",
    "utc_now",
]
