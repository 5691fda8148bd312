"""The tables one pipeline owns: staged rows, features, day totals and the run log."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from monthwise.functions.dates import check_range, event_day, lookback_start
from monthwise.functions.transactions import CLIENT, EVENT_TIME, EVENT_TYPE, normalize_transactions
from monthwise.session import path_exists
from monthwise.sources.batches import BatchedTable
from monthwise.sources.tables import DayTable, RunMetrics

# Columns that staging adds to a source's own. A source must not have them.
STAGE_DAY, DELIVERY, BATCH = "staged_day", "staged_delivery", "staged_batch"
STAGING_ASSET = "trx"
FEATURE_ASSET = "fetch_daily_data"
BY_TYPE_ASSET = f"{FEATURE_ASSET}_by_type"

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("event_time", T.DateType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("sum_amount", T.DoubleType()),
        T.StructField("txn_count", T.LongType()),
    ]
)

FEATURE_BY_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.DateType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("sum_amount", T.DoubleType()),
        T.StructField("txn_count", T.LongType()),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_amounts", T.LongType()),
        T.StructField("sum_amount", T.DoubleType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("partition_start", T.StringType()),
        T.StructField("partition_end", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass(frozen=True)
class FeatureStore:
    """Locations of the tables one pipeline owns, all under ``root``.

    ``by_type`` adds features per client and event type, and ``day_totals`` stored
    totals per client, type and day, from which features are computed without
    reading transactions again. Both are kept right by every job once they exist.
    """

    root: str
    by_type: bool = False
    day_totals: bool = False

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def features(self, spark: SparkSession) -> DayTable:
        return DayTable(spark, self.path("features"), FEATURE_SCHEMA, "event_time").ensure()

    def features_by_type(self, spark: SparkSession) -> DayTable:
        return DayTable(spark, self.path("features_by_type"), FEATURE_BY_TYPE_SCHEMA, "event_time").ensure()

    def totals(self, spark: SparkSession) -> DayTable | None:
        """The totals per client, event type and day, if this store keeps them."""
        if self.day_totals or DayTable.existing(spark, self.path("totals"), "day"):
            return DayTable(spark, self.path("totals"), TOTALS_SCHEMA, "day").ensure()
        return None

    def staging(self, spark: SparkSession, like: DataFrame | None = None, dataset: str = STAGING_ASSET) -> DayTable:
        """A dataset's staging table, created with the source's schema if absent.

        Without ``like`` the table must already exist.
        """
        path = self.path(dataset)
        if like is not None:
            return DayTable.like(spark, path, like, STAGE_DAY)
        found = DayTable.existing(spark, path, STAGE_DAY)
        if found is None:
            raise ValueError(f"nothing is staged at {path}")
        return found

    def stages(self, spark: SparkSession) -> list[DayTable]:
        """All tables of staged transactions: what features are computed from.

        The main load, late deliveries by label, and streamed files by batch.
        """
        found = (DayTable.existing(spark, self.path(name), STAGE_DAY, extra_partitions=split) for name, split in (("trx", ()), ("deliveries", (DELIVERY,))))
        return [table for table in found if table] + self.streamed(spark).parts()

    def streamed(self, spark: SparkSession) -> BatchedTable:
        """Transactions that a stream has staged."""
        return BatchedTable(spark, self.path("trx_stream"), STAGE_DAY, BATCH)

    def feature_tables(self, spark: SparkSession) -> list[tuple[str, DayTable, tuple[str, ...]]]:
        """The feature tables to keep right, with their asset and keys."""
        tables = [(FEATURE_ASSET, self.features(spark), (CLIENT,))]
        if self.by_type or DayTable.existing(spark, self.path("features_by_type"), "event_time"):
            tables.append((BY_TYPE_ASSET, self.features_by_type(spark), (CLIENT, EVENT_TYPE)))
        return tables

    def erased_path(self) -> str:
        return self.path("erased_clients")

    def erased(self, spark: SparkSession) -> DataFrame:
        """Clients whose rows must not be stored."""
        return spark.read.schema(f"{CLIENT} string").parquet(self.erased_path()).distinct()

    def admitted(self, source: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
        """Source rows as they are staged: with their day, and without erased clients."""
        rows, spark = staged_frame(source, time_col), source.sparkSession
        if CLIENT not in source.columns or not path_exists(spark, self.erased_path()):
            return rows
        return rows.join(self.erased(spark), CLIENT, "left_anti").select(*(rows[f"`{c}`"] for c in rows.columns))

    def run_log_path(self) -> str:
        return self.path("runs")

    def read_run_log(self, spark: SparkSession) -> DataFrame:
        """The store's run records; empty before the first run wrote one."""
        if not path_exists(spark, self.run_log_path()):
            return spark.createDataFrame([], RUN_LOG_SCHEMA)
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(self.run_log_path())

    def record_run(self, spark: SparkSession, asset: str, metrics: RunMetrics, started: dt.datetime) -> None:
        """Append one successful run record to the store's run log."""
        self.record_runs(spark, asset, [(metrics.partition_start, metrics.partition_end, metrics.row_count)], started)

    def record_runs(self, spark: SparkSession, asset: str, ranges: Sequence[tuple[str, str, int]], started: dt.datetime) -> None:
        """Append a successful run record for each range of days, in one write."""
        if not ranges:
            return
        records = [(uuid.uuid4().int >> 65, asset, first, last, "SUCCESS", started, utc_now(), rows) for first, last, rows in ranges]
        spark.createDataFrame(records, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.run_log_path())


def utc_now() -> dt.datetime:
    return dt.datetime.fromtimestamp(time.time(), dt.timezone.utc).replace(tzinfo=None)


def staged_frame(source: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Source rows plus the derived day column the staging table is split by."""
    taken = {c.lower() for c in source.columns} & {STAGE_DAY, DELIVERY, BATCH}
    if taken:
        raise ValueError(f"staging needs the column names {sorted(taken)} for itself; rename those of the source")
    return source.withColumn(STAGE_DAY, event_day(time_col))


def staged_transactions(tables: DayTable | Sequence[DayTable], start, end) -> DataFrame:
    """Normalized staged rows for ``[start - 30 days, end]``, pruned by day."""
    first, last = check_range(start, end)
    return staged_ranges(tables, [(lookback_start(first), last)])


def staged_ranges(tables: DayTable | Sequence[DayTable], ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Normalized staged rows of several date ranges; only their days are read.

    Several staging tables (e.g. late deliveries beside the main load) are
    read as one stage.
    """
    tables = [tables] if isinstance(tables, DayTable) else list(tables)
    return reduce(DataFrame.unionByName, (normalize_transactions(t.read_ranges(ranges), day_col=STAGE_DAY) for t in tables))
