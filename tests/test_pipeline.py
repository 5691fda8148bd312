"""Daily and backfill modes of the two job steps, on hand-built landing files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.plans import pipeline
from monthwise.sources.landing import read_dataset
from tests.test_rolling_golden import GOLDEN, SCHEMA, ts

FEATURES = ["client_id", "event_time", "avg_amount", "sum_amount", "txn_count"]


@pytest.fixture()
def landing(spark, scratch):
    """The golden rows written to three fold folders, plus an undated row."""
    rows = [(g[0], g[1], ts(g[2]), g[3], g[4]) for g in GOLDEN] + [(16, "a", None, 1.0, 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("fold", F.col("id") % 3)
    root = f"{scratch}/landing/trx"
    df.write.partitionBy("fold").parquet(root)
    return root


def _features(store, spark, start="2020-01-01", end="2021-12-31"):
    rows = store.features(spark).read(start, end).select(*FEATURES).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v or 0) if not isinstance(v, str) else (False, v) for v in r))


def test_all_folds_read_as_one_table(spark, landing):
    df = read_dataset(spark, landing)
    assert df.count() == 16
    assert sorted(df.select("fold").distinct().toPandas()["fold"]) == [0, 1, 2]


def test_ingest_replaces_only_its_range(spark, scratch, landing):
    source = read_dataset(spark, landing)
    store = pipeline.FeatureStore(f"{scratch}/store")
    pipeline.ingest(spark, source, store, "2021-01-29", "2021-01-31")
    staged = store.staging(spark).read().select("id").collect()
    assert sorted(r.id for r in staged) == [2, 3]
    metrics = pipeline.ingest(spark, source, store, "2021-02-01", "2021-02-27")
    assert metrics.row_count == 0
    assert sorted(r.id for r in store.staging(spark).read().select("id").collect()) == [2, 3]


def test_daily_runs_equal_backfill(spark, scratch, landing):
    source = read_dataset(spark, landing)
    backfill = pipeline.FeatureStore(f"{scratch}/backfill")
    pipeline.run_backfill(spark, source, backfill)
    daily = pipeline.FeatureStore(f"{scratch}/daily")
    days = sorted({ts(g[2]).date() for g in GOLDEN})
    pipeline.ingest(spark, source, daily, "2020-01-01", "2021-12-31")
    for day in days:
        pipeline.run_daily(spark, source, daily, day)
    assert _features(backfill, spark) == _features(daily, spark)
    assert len(_features(backfill, spark)) == len(GOLDEN)


def test_daily_run_without_history_sees_only_its_day(spark, scratch, landing):
    source = read_dataset(spark, landing)
    store = pipeline.FeatureStore(f"{scratch}/store")
    staged, features = pipeline.run_daily(spark, source, store, "2021-02-28")
    assert staged.row_count == 2 and features.row_count == 2
    rows = store.features(spark).read("2021-02-28", "2021-02-28").collect()
    assert {(r.avg_amount, r.sum_amount, r.txn_count) for r in rows} == {(12.0, 24.0, 2)}


def test_rerunning_a_backfill_changes_nothing(spark, scratch, landing):
    source = read_dataset(spark, landing)
    store = pipeline.FeatureStore(f"{scratch}/store")
    pipeline.run_backfill(spark, source, store)
    first = _features(store, spark)
    pipeline.run_backfill(spark, source, store)
    assert _features(store, spark) == first


def test_run_log_records_each_step(spark, scratch, landing):
    source = read_dataset(spark, landing)
    store = pipeline.FeatureStore(f"{scratch}/store")
    pipeline.run_daily(spark, source, store, "2021-02-28")
    log = store.read_run_log(spark).collect()
    assert sorted((r.asset, r.partition_start, r.row_count, r.status) for r in log) == [
        ("fetch_daily_data", "2021-02-28", 2, "SUCCESS"),
        ("trx", "2021-02-28", 2, "SUCCESS"),
    ]


def test_quarantine_counts_reasons(spark, scratch, landing):
    from monthwise.plans.quality import quarantine_dropped_rows

    source = read_dataset(spark, landing)
    stored, counts = quarantine_dropped_rows(spark, source, f"{scratch}/quarantine", "2021-01-01", "2021-12-31")
    assert counts == {"null_event_time": 1, "outside_calendar": 3}
    assert stored.count() == 4 and "reason" in stored.columns


def test_command_line_backfill(spark, scratch, landing, capsys):
    import json

    from monthwise.__main__ import main

    assert main(["backfill", "--landing", landing, "--store", f"{scratch}/cli"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert [r["row_count"] for r in report] == [len(GOLDEN), len(GOLDEN)]
    store = pipeline.FeatureStore(f"{scratch}/cli")
    assert store.features(spark).read().count() == len(GOLDEN)
