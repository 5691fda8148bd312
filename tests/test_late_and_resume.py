"""Late deliveries, stores shared by processes, and jobs that stop halfway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.operators import runlog
from monthwise.plans import pipeline
from monthwise.plans.quality import quarantine_dropped_rows
from monthwise.session import session_conf
from monthwise.sources.tables import DayTable

START, END = "2021-01-01", "2021-12-31"
SCHEMA = "client_id string, event_time timestamp_ntz, amount float, event_type int"
LATE = SCHEMA.replace("float", "double") + ", delivered_at timestamp_ntz"


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2021, month, day, 12)


def rows(spark, *found):
    return spark.createDataFrame(list(found), SCHEMA)


def late(spark, *found):
    """Made-up late rows of client a."""
    return spark.createDataFrame([("a", when, amount, 1, dt.datetime(2022, 1, 1)) for when, amount in found], LATE)


def sums(spark, store, day: str, by_type: bool = False) -> list[float]:
    table = store.features_by_type(spark) if by_type else store.features(spark)
    return sorted(r.sum_amount for r in table.read(day, day).collect())


@pytest.fixture()
def store(spark, scratch):
    """A year with two rows, both feature tables stored."""
    found = pipeline.FeatureStore(f"{scratch}/store")
    source = rows(spark, ("a", at(3, 1), 1.0, 1), ("a", at(3, 10), 2.0, 1))
    pipeline.run_backfill(spark, source, found, START, END)
    pipeline.materialize_features(spark, found, START, END, by_type=True)
    return found


def test_values_keep_their_columns_in_an_existing_table(spark, scratch):
    found = pipeline.FeatureStore(f"{scratch}/store")
    first = rows(spark, ("a", at(1, 1), 1.0, 7)).withColumns({"p": F.lit(1), "q": F.lit(2)})
    second = rows(spark, ("a", at(1, 2), 1.0, 7)).withColumns({"q": F.lit(2), "p": F.lit(1)})
    pipeline.ingest(spark, first, found, START, END)
    pipeline.ingest(spark, second, found, "2021-01-02", "2021-01-02")
    assert {(r.p, r.q, r.event_type) for r in found.staging(spark).read().collect()} == {(1, 2, 7)}


def test_days_written_elsewhere_are_found(spark, store):
    store.features(spark).read().count()
    outside = spark.createDataFrame([("z", 1.0, 1.0, 1)], "client_id string, avg_amount double, sum_amount double, txn_count long")
    outside.write.parquet(f"{store.path('features')}/event_time=2021-08-08")
    assert [r.client_id for r in store.features(spark).read("2021-08-08", "2021-08-08").collect()] == ["z"]


def test_recompute_reads_only_the_days_it_needs(spark, store):
    days = [dt.date(2021, 2, 1), dt.date(2021, 11, 30)]
    staged = pipeline.staged_ranges(store.stages(spark), [(d - dt.timedelta(days=30), d) for d in days])
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = staged._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("], PushedFilters", 1)[0]
    assert all(day in filters for day in ("2021-01-02", "2021-02-01", "2021-10-31", "2021-11-30"))


def test_feature_write_shuffles_output_once(spark, store):
    written = pipeline.feature_rows(pipeline.staged_transactions(store.stages(spark), START, END), START, END)
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REBALANCE_PARTITIONS_BY_COL") == 1


def test_emptied_days_are_emptied_once(spark, store, monkeypatch):
    assert store.features(spark).delete_range("2021-03-01", "2021-03-05").days_emptied == (dt.date(2021, 3, 1),)
    monkeypatch.setattr(DayTable, "_empty_day", lambda *_: pytest.fail("emptied again"))
    assert store.features(spark).delete_range("2021-03-01", "2021-03-05").days_emptied == ()


def test_empty_quarantine_and_unreadable_runs(spark, scratch):
    stored, counts = quarantine_dropped_rows(spark, rows(spark, ("a", at(1, 1), 1.0, 1)), f"{scratch}/dropped", START, END)
    assert stored.collect() == [] and counts == {"null_event_time": 0, "outside_calendar": 0}
    assert {r.reason: r.row_count for r in spark.read.parquet(f"{scratch}/dropped_counts").collect()} == counts
    runs = spark.createDataFrame(
        [(1, "trx", "soon", "2021-01-05", "SUCCESS", at(1, 1)), (2, "trx", "2021-01-02", "2021-01-02", "SUCCESS", at(1, 1))],
        "run_id long, asset string, partition_start string, partition_end string, status string, started_at timestamp_ntz",
    )
    assert [r.run_id for r in runlog.covered_days(runs, START, END).collect()] == [2]
