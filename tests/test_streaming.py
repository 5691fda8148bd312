"""Streaming jobs: files taken once across restarts, late files converge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.plans import pipeline
from monthwise.sources.tables import DayTable
from monthwise.streaming import jobs
from monthwise.streaming.sources import LandingSource, widened_schema
from tests.test_rolling_golden import GOLDEN, SCHEMA, ts

START, END = "2020-01-01", "2021-12-31"


@pytest.fixture()
def landing(spark, scratch):
    """A landing folder holding the golden rows as one file."""
    rows = [(g[0], g[1], ts(g[2]), g[3], g[4]) for g in GOLDEN] + [(16, "a", None, 1.0, 1)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/first")
    return f"{scratch}/landing"


def _add_late_file(spark, landing):
    # A made-up late delivery: one more row for client a on 2021-02-28, amount widened.
    late = spark.createDataFrame(
        [(99, "a", dt.datetime(2021, 2, 28, 9), 128.0, 1, dt.datetime(2021, 7, 1))],
        "id long, client_id string, event_time timestamp_ntz, amount double, event_type int, delivered_at timestamp_ntz",
    )
    late.coalesce(1).write.mode("append").parquet(f"{landing}/late")


def _sources(landing):
    return [
        LandingSource(f"{landing}/first", schema=None),
        LandingSource(f"{landing}/late", schema=None),
    ]


def _schema(spark, landing):
    return widened_schema(spark.read.parquet(f"{landing}/first").schema)


def _with_delivery(schema):
    return T.StructType(list(schema.fields) + [T.StructField("delivered_at", T.TimestampNTZType())])


def _sums(spark, store, day):
    return sorted(r.sum_amount for r in store.features(spark).read(day, day).collect())


def test_refresh_converges_to_backfill_across_restarts(spark, scratch, landing):
    schema = _schema(spark, landing)
    # The late folder exists but is empty at first.
    spark.createDataFrame([], _with_delivery(schema)).write.parquet(f"{landing}/late")
    sources = [
        LandingSource(f"{landing}/first", schema=schema),
        LandingSource(f"{landing}/late", schema=_with_delivery(schema)),
    ]
    store = pipeline.FeatureStore(f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    jobs.stream_refresh_features(spark, sources, schema, store, checkpoint, START, END).awaitTermination()
    assert _sums(spark, store, "2021-02-28") == [30.0, 30.0]
    # A restart with nothing new changes nothing.
    jobs.stream_refresh_features(spark, sources, schema, store, checkpoint, START, END).awaitTermination()
    assert _sums(spark, store, "2021-02-28") == [30.0, 30.0]
    _add_late_file(spark, landing)
    jobs.stream_refresh_features(spark, sources, schema, store, checkpoint, START, END).awaitTermination()
    assert _sums(spark, store, "2021-02-28") == [158.0, 158.0, 158.0]
    assert _sums(spark, store, "2021-03-01") == [184.0]
    assert _sums(spark, store, "2021-03-31") == [96.0]
    assert store.features(spark).read(START, END).count() == len(GOLDEN) + 1


def test_ingest_stages_each_file_once_and_quarantines_undated(spark, scratch, landing):
    schema = _schema(spark, landing)
    sources = [LandingSource(f"{landing}/first", schema=spark.read.parquet(f"{landing}/first").schema)]
    store = pipeline.FeatureStore(f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    for _ in range(2):
        jobs.stream_ingest(spark, sources, schema, store, checkpoint).awaitTermination()
    staged = jobs.read_stream_stage(spark, store, schema)
    assert staged.count() == len(GOLDEN)
    assert dict(staged.dtypes)["amount"] == "double"
    quarantined = spark.read.parquet(store.path("quarantine_stream"))
    assert quarantined.count() == 1 and quarantined.where(F.col("event_time").isNull()).count() == 1


def test_running_coverage_counts_late_rows(spark, scratch, landing):
    schema = _schema(spark, landing)
    first = LandingSource(f"{landing}/first", schema=spark.read.parquet(f"{landing}/first").schema)
    late_schema = _with_delivery(schema)
    spark.createDataFrame([], late_schema).write.parquet(f"{landing}/late")
    sources = [first, LandingSource(f"{landing}/late", schema=late_schema)]
    path, checkpoint = f"{scratch}/coverage", f"{scratch}/checkpoint"
    jobs.stream_daily_coverage(spark, sources, schema, path, checkpoint).awaitTermination()
    counts = {r.day: r.row_count for r in spark.read.parquet(path).collect()}
    assert counts[dt.date(2021, 2, 28)] == 2
    _add_late_file(spark, landing)
    jobs.stream_daily_coverage(spark, sources, schema, path, checkpoint).awaitTermination()
    counts = {r.day: r.row_count for r in spark.read.parquet(path).collect()}
    assert counts[dt.date(2021, 2, 28)] == 3
    assert sum(counts.values()) == len(GOLDEN) + 1


def test_parts_of_the_running_counts_have_tasks_of_their_own(spark, scratch, landing):
    source = [LandingSource(f"{landing}/first", schema=spark.read.parquet(f"{landing}/first").schema)]
    query = jobs.stream_daily_coverage(spark, source, _schema(spark, landing), f"{scratch}/coverage", f"{scratch}/checkpoint")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert max(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(spark.read.parquet(f"{scratch}/coverage").inputFiles()) == 1


def test_files_depend_on_days_not_on_batches(spark, scratch):
    """Nine batches for two days, with packing; made-up rows."""
    kind = "client_id string, event_time timestamp_ntz, amount double, event_type int"
    schema = T.StructType.fromDDL(kind)
    store = pipeline.FeatureStore(f"{scratch}/store")
    for n in range(9):
        rows = [("a", dt.datetime(2021, 3, 1 + n % 2, 12), float(n), 1)]
        spark.createDataFrame(rows, kind).coalesce(1).write.parquet(f"{scratch}/landing/file-{n}")
    source = [LandingSource(f"{scratch}/landing/*", schema=schema)]
    jobs.stream_ingest(spark, source, schema, store, f"{scratch}/checkpoint", files_per_batch=1, pack_every=4).awaitTermination()
    staged = jobs.read_stream_stage(spark, store, schema)
    assert sorted(r.amount for r in staged.collect()) == [float(n) for n in range(9)]
    assert len(staged.inputFiles()) <= 3
    assert len(store.stages(spark)) == 2


def test_a_replayed_batch_counts_once_after_packing(spark, scratch):
    table = pipeline.FeatureStore(f"{scratch}/store").streamed(spark)
    schema = T.StructType.fromDDL("v int, staged_day date, staged_batch long")

    def write(batch: int, *values: int) -> None:
        table.batches(schema).replace_days(spark.createDataFrame([(v, dt.date(2021, 3, 1), batch) for v in values], schema))

    def held() -> list[int]:
        return sorted(r.v for part in table.parts() for r in part.read().collect())

    write(0, 1, 2)
    write(1, 3)
    write(2, 4)  # this batch stops before it is committed, and comes again
    assert table.pack(before=2) == 1
    assert held() == [1, 2, 3]
    write(2, 4)
    assert held() == [1, 2, 3, 4]


def test_a_packing_that_stops_is_finished_by_the_next_reader(spark, scratch, monkeypatch):
    store = pipeline.FeatureStore(f"{scratch}/store")
    schema = T.StructType.fromDDL("v int, staged_day date, staged_batch long")
    store.streamed(spark).batches(schema).append(spark.createDataFrame([(1, dt.date(2021, 3, 1), 0)], schema))

    def stopped(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(DayTable, "replace_day_set", stopped)
        with pytest.raises(InterruptedError):
            store.streamed(spark).pack(before=1)
    for _ in range(2):
        assert [r.v for part in store.streamed(spark).parts() for r in part.read().collect()] == [1]
