"""Ready-made jobs over a landing folder, one function per report or job.

Each function takes a ``SparkSession`` and the folder holding the landing
tables (``trx``, ``trx_late``, ``trx_reexport``, ``geo``, ``dialog``, ``targets``,
``erasures`` and the run log ``runs``, one Parquet file or folder each) and returns a DataFrame. Jobs that write
tables do so under a fresh folder in the session's shared checkpoint folder
and return what they stored, read back. Defaults follow the daily job
calendar, 2020-12-31 to 2022-12-31.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.dates import (
    DAILY_CALENDAR_END,
    DAILY_CALENDAR_START,
    MONTHLY_CALENDAR_END,
    MONTHLY_CALENDAR_START,
    lookback_start,
)
from monthwise.functions.transactions import CLIENT, EVENT_TIME, EVENT_TYPE, normalize_transactions
from monthwise.operators import active_sketches, activity, daily, dense, known_before, late, profiling, rolling, runlog
from monthwise.plans import erasure, pipeline, recovery, totals
from monthwise.plans.quality import quarantine_dropped_rows
from monthwise.plans.store import FeatureStore
from monthwise.session import fresh_location
from monthwise.sources.landing import read_landing
from monthwise.streaming import jobs
from monthwise.streaming.sources import LandingSource, widened_schema

TRX_COLUMNS = (
    "client_id",
    "event_time",
    "amount",
    "event_type",
    "event_subtype",
    "currency",
    "src_type11",
    "src_type12",
    "dst_type11",
    "dst_type12",
    "src_type22",
    "src_type32",
    "fold",
)

# Day for which a serving snapshot is taken by default: the calendar's last.
DEFAULT_AS_OF = DAILY_CALENDAR_END
CALENDAR = (DAILY_CALENDAR_START, DAILY_CALENDAR_END)
# The days of the re-export of transactions.
REEXPORTED = (dt.date(2022, 10, 1), dt.date(2022, 12, 31))
# Catch-up looks for days strictly before this date by default.
DEFAULT_CATCH_UP_AS_OF = dt.date(2023, 1, 1)


def _trx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_landing(spark, sf_dir, "trx")


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return normalize_transactions(_trx(spark, sf_dir))


# --------------------------------------------------------------- feature reports
def rolling_month_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per transaction, the client's trailing-month mean, total and count."""
    return rolling.rolling_month_features(_rows(spark, sf_dir)).select(
        CLIENT, EVENT_TIME, *rolling.FEATURE_COLUMNS
    )


def rolling_features_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per transaction, trailing-month features of its client and event type."""
    return rolling.rolling_features_by_type(_rows(spark, sf_dir))


def daily_mean_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean amount per client and day."""
    return daily.daily_mean_amount(_rows(spark, sf_dir))


def daily_mean_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean amount per client, event type and day."""
    return daily.daily_mean_by_type(_rows(spark, sf_dir)).select(CLIENT, EVENT_TYPE, EVENT_TIME, "mean_amount")


def dense_daily_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailing-month features per client for every calendar day, quiet days too."""
    return dense.dense_daily_features(_rows(spark, sf_dir), DAILY_CALENDAR_START, DAILY_CALENDAR_END)


def dense_daily_features_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailing-month features per client and event type for every calendar day."""
    return dense.dense_daily_features(
        _rows(spark, sf_dir), DAILY_CALENDAR_START, DAILY_CALENDAR_END, keys=(CLIENT, EVENT_TYPE)
    )


def client_features_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every client's trailing-month features as of the calendar's last day."""
    return dense.features_as_of(_rows(spark, sf_dir), DEFAULT_AS_OF).select(
        CLIENT, "as_of", *rolling.FEATURE_COLUMNS
    )


def month_end_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailing-month features per client at each month end of the calendar."""
    return dense.month_end_features(_rows(spark, sf_dir), DAILY_CALENDAR_START, DAILY_CALENDAR_END).select(
        CLIENT, "month_end", *rolling.FEATURE_COLUMNS
    )


def calendar_month_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, total and count per client and fixed calendar month."""
    return daily.calendar_month_features(_rows(spark, sf_dir)).select(
        CLIENT, "month", *rolling.FEATURE_COLUMNS
    )


# ----------------------------------------------------------------- profiling
def event_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earliest and latest transaction time over all folds."""
    return profiling.event_time_bounds(_trx(spark, sf_dir))


def dataset_event_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earliest and latest event time of each landing dataset."""
    return profiling.dataset_event_time_bounds(
        {name: read_landing(spark, sf_dir, name) for name in ("trx", "geo", "dialog")}
    )


def client_event_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each client's first and last transaction time and row count."""
    return profiling.client_event_time_bounds(_trx(spark, sf_dir))


def daily_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transaction rows per day of the daily calendar, zeros for gaps."""
    return profiling.daily_coverage(spark, _trx(spark, sf_dir), DAILY_CALENDAR_START, DAILY_CALENDAR_END)


def monthly_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transaction rows per whole month of the monthly calendar, zeros included."""
    return profiling.monthly_coverage(spark, _trx(spark, sf_dir), MONTHLY_CALENDAR_START, MONTHLY_CALENDAR_END)


def daily_coverage_all_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per landing dataset and calendar day, zeros included."""
    return profiling.coverage_by_dataset(
        spark,
        {name: read_landing(spark, sf_dir, name) for name in ("trx", "geo", "dialog")},
        DAILY_CALENDAR_START,
        DAILY_CALENDAR_END,
    )


def daily_active_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact number of distinct clients transacting each day."""
    return profiling.active_clients(_trx(spark, sf_dir), "day")


def approx_daily_active_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sketch-based number of distinct clients transacting each day."""
    return profiling.active_clients(_trx(spark, sf_dir), "day", approximate=True)


def approx_monthly_active_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sketch-based number of distinct clients transacting each month."""
    return profiling.active_clients(_trx(spark, sf_dir), "month", approximate=True)


def duplicate_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, rows and exact repeats of an identical transaction row."""
    return profiling.duplicate_rows_report(_trx(spark, sf_dir).select(*TRX_COLUMNS))


# ------------------------------------------------------------------ run log
def _runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_landing(spark, sf_dir, "runs")


def unmaterialized_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar days each job step has never completed successfully."""
    return runlog.unmaterialized_days(spark, _runs(spark, sf_dir), *CALENDAR)


def latest_materialization_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per job step and day, the latest successful run that produced it."""
    return runlog.latest_materialization_per_day(_runs(spark, sf_dir), *CALENDAR)


def stale_feature_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature days whose inputs were re-staged after their features were computed."""
    return runlog.stale_feature_days(_runs(spark, sf_dir), *CALENDAR)


# ------------------------------------------------------------- late delivery
def late_file_affected_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar days whose features a late delivery changes, with late row counts."""
    return late.late_affected_days(read_landing(spark, sf_dir, "trx_late"), *CALENDAR)


def late_file_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery day, late rows and how many re-deliver existing rows."""
    return late.late_overlap(_trx(spark, sf_dir), read_landing(spark, sf_dir, "trx_late"), TRX_COLUMNS)


# ----------------------------------------------------------------- pipelines
def _store(spark: SparkSession, label: str):
    return FeatureStore(fresh_location(spark, label))


def _ingest_dataset(spark: SparkSession, sf_dir: str, dataset: str) -> DataFrame:
    source = read_landing(spark, sf_dir, dataset)
    store = _store(spark, f"ingest_{dataset}")
    pipeline.ingest(spark, source, store, DAILY_CALENDAR_START, DAILY_CALENDAR_END, dataset=dataset)
    staged = store.staging(spark, source, dataset).read(DAILY_CALENDAR_START, DAILY_CALENDAR_END)
    return staged.select(*source.columns)


def ingest_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the calendar's transactions from all folds; return the stage."""
    return _ingest_dataset(spark, sf_dir, "trx")


def ingest_geo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the calendar's geo events from all folds; return the stage."""
    return _ingest_dataset(spark, sf_dir, "geo")


def ingest_dialog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the calendar's dialog events and embeddings; return the stage."""
    return _ingest_dataset(spark, sf_dir, "dialog")


def _staged_calendar(spark: SparkSession, sf_dir: str, label: str):
    source = _trx(spark, sf_dir)
    store = _store(spark, label)
    pipeline.ingest(spark, source, store, DAILY_CALENDAR_START, DAILY_CALENDAR_END)
    return source, store


def materialize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the calendar, compute and store its features; return them."""
    _, store = _staged_calendar(spark, sf_dir, "materialize_features")
    pipeline.materialize_features(spark, store, DAILY_CALENDAR_START, DAILY_CALENDAR_END)
    return store.features(spark).read(DAILY_CALENDAR_START, DAILY_CALENDAR_END)


def materialize_features_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the calendar, compute and store per-type features; return them."""
    _, store = _staged_calendar(spark, sf_dir, "materialize_features_by_type")
    pipeline.materialize_features(spark, store, DAILY_CALENDAR_START, DAILY_CALENDAR_END, by_type=True)
    return store.features_by_type(spark).read(DAILY_CALENDAR_START, DAILY_CALENDAR_END)


def run_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily mode for the calendar's last day, after the 30 days before it
    were staged by earlier daily runs; returns that day's stored features."""
    day = DAILY_CALENDAR_END
    source = _trx(spark, sf_dir)
    store = _store(spark, "run_daily")
    pipeline.ingest(spark, source, store, lookback_start(day), day - dt.timedelta(days=1))
    pipeline.run_daily(spark, source, store, day)
    return store.features(spark).read(day, day)


def run_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill mode over the data's own date bounds; returns stored features."""
    source = _trx(spark, sf_dir)
    store = _store(spark, "run_backfill")
    done = pipeline.run_backfill(spark, source, store)
    if done is None:
        return store.features(spark).read().limit(0)
    staged, _ = done
    return store.features(spark).read(staged.partition_start, staged.partition_end)


def catch_up_missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill the calendar days the run log shows without a successful feature
    run; returns the features stored for those days."""
    source, store = _staged_calendar(spark, sf_dir, "catch_up_missing_days")
    missing, _ = recovery.catch_up_missing_days(spark, source, _runs(spark, sf_dir), store, DEFAULT_CATCH_UP_AS_OF, *CALENDAR)
    return store.features(spark).read().where(F.col(EVENT_TIME).isin(missing))


def late_file_recompute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the calendar, then add the late delivery and rewrite the
    feature days it changes; returns the rewritten days' features."""
    _, store = _staged_calendar(spark, sf_dir, "late_file_recompute")
    pipeline.materialize_features(spark, store, DAILY_CALENDAR_START, DAILY_CALENDAR_END)
    affected, _ = recovery.late_file_recompute(spark, read_landing(spark, sf_dir, "trx_late"), store, *CALENDAR, delivery="late")
    return store.features(spark).read().where(F.col(EVENT_TIME).isin(affected))


def late_delivery_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run records that applying a late delivery to a complete store adds."""
    _, store = _staged_calendar(spark, sf_dir, "late_delivery_run_log")
    pipeline.materialize_features(spark, store, *CALENDAR)
    earlier = {row["run_id"] for row in store.read_run_log(spark).select("run_id").collect()}
    recovery.late_file_recompute(spark, read_landing(spark, sf_dir, "trx_late"), store, *CALENDAR, delivery="late")
    added = store.read_run_log(spark).where(~F.col("run_id").isin(earlier))
    return added.select("asset", "partition_start", "partition_end", "status", "row_count")


def apply_late_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each delivery year's late rows in turn to a store with both
    feature tables; returns the per-type features."""
    _, store = _staged_calendar(spark, sf_dir, "apply_late_deliveries")
    for by_type in (False, True):
        pipeline.materialize_features(spark, store, *CALENDAR, by_type=by_type)
    late_rows = read_landing(spark, sf_dir, "trx_late")
    year = F.year("delivered_at")
    for row in late_rows.select(year.alias("year")).distinct().orderBy("year").collect():
        recovery.late_file_recompute(spark, late_rows.where(year == row["year"]), store, *CALENDAR, delivery=str(row["year"]))
    return store.features_by_type(spark).read(*CALENDAR)


def feature_drift_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantiles over clients of each trailing-month feature, per month end."""
    features = dense.month_end_features(_rows(spark, sf_dir), *CALENDAR)
    return profiling.feature_distribution(features.withColumn("month", F.trunc("month_end", "month")), "month", rolling.FEATURE_COLUMNS)


def client_activity_gaps(spark: SparkSession, sf_dir: str, start=DAILY_CALENDAR_START, end=DAILY_CALENDAR_END) -> DataFrame:
    """Each client's longest quiet run of calendar days, and how long it is dormant."""
    return activity.activity_gaps(_trx(spark, sf_dir), start, end)


def geo_home_cell_features(spark: SparkSession, sf_dir: str, start=DAILY_CALENDAR_START, end=DAILY_CALENDAR_END) -> DataFrame:
    """Per client and day, the trailing month's most frequent cell and its share."""
    return activity.home_cell_features(read_landing(spark, sf_dir, "geo"), start, end)


def feature_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each client's daily features before and after the late delivery."""
    late_rows = normalize_transactions(read_landing(spark, sf_dir, "trx_late"))
    return activity.restated_features(_rows(spark, sf_dir), late_rows, *CALENDAR)


def client_month_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions, locations and dialogs per client and month end, side by side."""
    geo, dialogs = (read_landing(spark, sf_dir, name) for name in ("geo", "dialog"))
    return activity.month_profile(_rows(spark, sf_dir), geo, dialogs, *CALENDAR)


def merge_late_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add only the new rows of the late delivery to the stage; return all staged rows."""
    _, store = _staged_calendar(spark, sf_dir, "merge_late_delivery")
    recovery.merge_late_delivery(spark, read_landing(spark, sf_dir, "trx_late"), store, *CALENDAR, delivery="late")
    return reduce(DataFrame.unionByName, (late.widen_amount(t.read()).select(*TRX_COLUMNS) for t in store.stages(spark)))


def ingest_changed_source(spark: SparkSession, sf_dir: str, start=REEXPORTED[0], end=REEXPORTED[1]) -> DataFrame:
    """Stage the calendar, then replace the days of a re-export whose columns
    have changed; returns all staged rows with old and new columns."""
    _, store = _staged_calendar(spark, sf_dir, "ingest_changed_source")
    reexport = read_landing(spark, sf_dir, "trx_reexport")
    pipeline.ingest(spark, reexport, store, start, end)
    return store.staging(spark).read().select(*TRX_COLUMNS, "event_date", "channel")


def backfill_then_daily_runs(spark: SparkSession, sf_dir: str, backfill_end=dt.date(2022, 12, 24)) -> DataFrame:
    """Backfill the calendar up to a day, then run every later day by itself;
    returns the features per client and per client and type."""
    source = _trx(spark, sf_dir)
    store = FeatureStore(fresh_location(spark, "backfill_then_daily"), by_type=True, day_totals=True)
    pipeline.run_backfill(spark, source, store, DAILY_CALENDAR_START, backfill_end)
    for offset in range(1, (DAILY_CALENDAR_END - backfill_end).days + 1):
        pipeline.run_daily(spark, source, store, backfill_end + dt.timedelta(days=offset))
    levels = {"client": store.features(spark).read().withColumn(EVENT_TYPE, F.lit(None).cast("string")), "client_type": store.features_by_type(spark).read()}
    columns = (CLIENT, EVENT_TYPE, EVENT_TIME, *rolling.FEATURE_COLUMNS)
    return reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("level"), *columns) for name, rows in levels.items()))


def maintain_client_day_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the calendar, replace the re-exported days and add the late
    delivery, totals following each time; returns them per client and day."""
    store = FeatureStore(fresh_location(spark, "client_day_totals"), day_totals=True)
    pipeline.ingest(spark, _trx(spark, sf_dir), store, *CALENDAR)
    pipeline.ingest(spark, read_landing(spark, sf_dir, "trx_reexport"), store, *REEXPORTED)
    recovery.stage_late_delivery(spark, read_landing(spark, sf_dir, "trx_late"), store, *CALENDAR, delivery="late")
    return totals.client_days(store.totals(spark).read()).select(CLIENT, "day", "n_rows", "n_amounts", "sum_amount", "txn_count")


def resync_changed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the calendar and its features, then bring in the re-export's changed
    days only; returns the features of the days that they affect."""
    _, store = _staged_calendar(spark, sf_dir, "resync_changed_days")
    pipeline.materialize_features(spark, store, *CALENDAR)
    done = recovery.resync(spark, read_landing(spark, sf_dir, "trx_reexport"), store, *REEXPORTED)
    return store.features(spark).read().where(F.col(EVENT_TIME).isin(done["recomputed"]))


def trailing_active_clients(spark: SparkSession, sf_dir: str, start=DAILY_CALENDAR_START, end=DAILY_CALENDAR_END) -> DataFrame:
    """Approximate number of clients in each calendar day's trailing month,
    from stored daily sketches."""
    path = fresh_location(spark, "active_sketches")
    active_sketches.store_sketches(_trx(spark, sf_dir), path)
    return active_sketches.trailing_active_clients(spark, path, start, end)


def point_in_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each label with the client's last features known before it was decided,
    late deliveries counting from when they arrived."""
    late_file = read_landing(spark, sf_dir, "trx_late")
    late_rows = normalize_transactions(late_file, extra=("delivered_at",)).withColumnRenamed("delivered_at", "known_at")
    rows = _rows(spark, sf_dir).withColumn("known_at", F.lit(None).cast("timestamp_ntz")).unionByName(late_rows)
    inside = rows.where(F.col(EVENT_TIME).between(*(F.lit(day) for day in CALENDAR)))
    return known_before.features_known_before(read_landing(spark, sf_dir, "targets"), inside)


def erase_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all datasets and features, erase the clients who asked for it, then
    add the late delivery; returns all rows that are staged."""
    store = FeatureStore(fresh_location(spark, "erase_clients"), by_type=True)
    for dataset in ("trx", "geo", "dialog"):
        pipeline.ingest(spark, read_landing(spark, sf_dir, dataset), store, *CALENDAR, dataset=dataset)
    pipeline.materialize_all(spark, store, *CALENDAR)
    erasure.erase_clients(spark, store, read_landing(spark, sf_dir, "erasures"))
    recovery.stage_late_delivery(spark, read_landing(spark, sf_dir, "trx_late"), store, *CALENDAR, delivery="late")
    staged = [("trx", table) for table in store.stages(spark)] + [(name, store.staging(spark, dataset=name)) for name in ("geo", "dialog")]
    return reduce(DataFrame.unionByName, (table.read().select(F.lit(name).alias("dataset"), CLIENT, EVENT_TIME, "fold") for name, table in staged))


def dropped_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the transactions calendar jobs never stage; return them."""
    stored, _ = quarantine_dropped_rows(spark, _trx(spark, sf_dir), fresh_location(spark, "quarantine"), *CALENDAR)
    return stored


# ---------------------------------------------------------------- streaming
def _delivery_sources(spark: SparkSession, sf_dir: str):
    """The transaction files and the late delivery as one landing source.

    Both match one pattern, be they files or folders of part files.
    Parquet columns are read by name, so one schema (amount widened to
    DOUBLE, ``delivered_at`` null where absent) covers both. A batch takes all
    that has arrived.
    """
    schema = widened_schema(LandingSource(f"{sf_dir}/trx.parquet").file_schema(spark))
    file_schema = T.StructType(list(schema.fields) + [T.StructField("delivered_at", T.TimestampNTZType())])
    return [LandingSource(f"{sf_dir}/{{trx,trx_late}}.parquet", file_schema)], schema


def stream_ingest_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the transaction files and the late delivery as a checkpointed
    stream; returns the staged rows."""
    sources, schema = _delivery_sources(spark, sf_dir)
    store = _store(spark, "stream_ingest")
    query = jobs.stream_ingest(spark, sources, schema, store, fresh_location(spark, "checkpoint"))
    query.awaitTermination()
    return jobs.read_stream_stage(spark, store, schema)


def stream_refresh_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the transaction file and the late delivery,
    refreshing the feature days each batch changes; returns the features."""
    sources, schema = _delivery_sources(spark, sf_dir)
    store = _store(spark, "stream_refresh")
    query = jobs.stream_refresh_features(
        spark, sources, schema, store, fresh_location(spark, "checkpoint"), *CALENDAR
    )
    query.awaitTermination()
    return store.features(spark).read(DAILY_CALENDAR_START, DAILY_CALENDAR_END)


def stream_daily_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running row count per transaction day over the transaction files and
    the late delivery, kept by a checkpointed stream; returns the counts."""
    sources, schema = _delivery_sources(spark, sf_dir)
    path = fresh_location(spark, "coverage")
    query = jobs.stream_daily_coverage(spark, sources, schema, path, fresh_location(spark, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(path)
