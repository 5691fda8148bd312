"""Incremental jobs over arriving landing files, as Structured Streaming queries.

All three are checkpointed queries that can run continuously or, with
``available_now=True``, process what has arrived and stop (the scheduled
form). A restarted query resumes from its checkpoint, so every file is
taken once.

* ``stream_ingest``: stages each micro-batch into a staging table split by
  day and batch id, so a replayed batch overwrites its own rows and never a
  day's earlier rows; finished batches are packed now and then; undated rows go to a quarantine table split by batch.
* ``stream_refresh_features``: stages like ``stream_ingest`` (calendar days
  only), then recomputes the feature days whose trailing month holds a day
  the batch touched, reading the whole stage for their frames.
* ``stream_daily_coverage``: a running count per event day kept in Spark's
  state store (one entry per day, no watermark, so rows for any past day
  still count), written out whole after every batch.

Micro-batch sinks use ``foreachBatch`` with writes keyed by batch id or
overwriting whole results, which makes a replayed batch harmless.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from monthwise.functions.dates import check_range, event_day
from monthwise.functions.transactions import EVENT_TIME
from monthwise.plans.recovery import affected_by, by_range, counts_by_day, refresh_features
from monthwise.plans.store import BATCH, STAGE_DAY, STAGING_ASSET, FeatureStore, utc_now
from monthwise.plans.totals import refresh_totals
from monthwise.session import session_conf
from monthwise.sources.tables import DayTable, RunMetrics
from monthwise.streaming.sources import LandingSource, landing_stream


#: Batches after which finished ones are packed into plain days.
PACK_EVERY = 100


def _start(
    frame: DataFrame,
    handler,
    checkpoint: str,
    available_now: bool,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _open_stage(spark: SparkSession, store: FeatureStore, schema: T.StructType, batch_id: int, pack_every: int) -> DayTable:
    """Where a batch is staged. Every so many batches, finished ones are packed first."""
    streamed = store.streamed(spark)
    if batch_id and batch_id % pack_every == 0:
        streamed.pack(before=batch_id)
    added = [T.StructField(STAGE_DAY, T.DateType()), T.StructField(BATCH, T.LongType())]
    return streamed.batches(T.StructType([*schema.fields, *added]))


def _stage_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: FeatureStore, stage: DayTable, time_col: str, start=None, end=None) -> RunMetrics:
    dated = store.admitted(batch, time_col).where(F.col(STAGE_DAY).isNotNull())
    if start is not None:
        dated = dated.where(F.col(STAGE_DAY).between(F.lit(start), F.lit(end)))
    rows, _ = stage.fit(dated.withColumn(BATCH, F.lit(batch_id).cast("long")))
    staged = stage.replace_days(rows)
    refresh_totals(spark, store, staged.days_written)
    return staged


def _quarantine_batch(batch: DataFrame, batch_id: int, path: str, time_col: str) -> None:
    undated = batch.where(F.col(time_col).isNull()).withColumn(BATCH, F.lit(batch_id).cast("long"))
    with session_conf(batch.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        undated.write.mode("overwrite").partitionBy(BATCH).parquet(path)


def stream_ingest(
    spark: SparkSession,
    sources: Sequence[LandingSource],
    schema: T.StructType,
    store: FeatureStore,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    time_col: str = EVENT_TIME,
    pack_every: int = PACK_EVERY,
) -> StreamingQuery:
    """Stage arriving files once each; quarantine undated rows."""
    quarantine = store.path("quarantine_stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage = _open_stage(spark, store, schema, batch_id, pack_every)
        _stage_batch(spark, batch, batch_id, store, stage, time_col)
        _quarantine_batch(batch, batch_id, quarantine, time_col)

    stream = landing_stream(spark, sources, schema, files_per_batch)
    return _start(stream, handle, checkpoint, available_now)


def stream_refresh_features(
    spark: SparkSession,
    sources: Sequence[LandingSource],
    schema: T.StructType,
    store: FeatureStore,
    checkpoint: str,
    start,
    end,
    available_now: bool = True,
    files_per_batch: int | None = None,
    time_col: str = EVENT_TIME,
    pack_every: int = PACK_EVERY,
) -> StreamingQuery:
    """Stage arriving rows of ``[start, end]`` and rewrite every feature day they change.

    Frames read all of the store's staged rows, so files that the stream takes
    must not be staged by another job as well.
    """
    first, last = check_range(start, end)

    def handle(batch: DataFrame, batch_id: int) -> None:
        started = utc_now()
        stage = _open_stage(spark, store, schema, batch_id, pack_every)
        staged = _stage_batch(spark, batch, batch_id, store, stage, time_col, first, last)
        rows = stage.read().where(F.col(BATCH) == batch_id).groupBy(STAGE_DAY).agg(F.count(F.lit(1)).alias("row_count"))
        store.record_runs(spark, STAGING_ASSET, by_range(staged.days_written, counts_by_day(rows, STAGE_DAY)), started)
        refresh_features(spark, store, affected_by(staged.days_written, first, last))

    stream = landing_stream(spark, sources, schema, files_per_batch)
    return _start(stream, handle, checkpoint, available_now)


def stream_daily_coverage(
    spark: SparkSession,
    sources: Sequence[LandingSource],
    schema: T.StructType,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    time_col: str = EVENT_TIME,
) -> StreamingQuery:
    """Keep a running row count per event day at ``path``."""
    stream = landing_stream(spark, sources, schema, files_per_batch)
    counts = (
        stream.select(event_day(time_col).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row per day fits in one file. These rows are moved there, so that the
        # parts of the state are kept by a task each, not all by the one that writes.
        batch.repartition(1).write.mode("overwrite").parquet(path)

    return _start(counts, handle, checkpoint, available_now, output_mode="complete")


def read_stream_stage(spark: SparkSession, store: FeatureStore, schema: T.StructType) -> DataFrame:
    """The streamed stage's rows, in the row schema's columns."""
    parts = (table.read().select(*schema.names) for table in store.streamed(spark).parts())
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))
