"""Sources that gain, lose and change columns or rows; clients that are erased."""

from __future__ import annotations

import datetime as dt

import pytest
from monthwise.plans import pipeline, totals
from monthwise.sources.tables import DayTable

START, END = "2021-01-01", "2021-12-31"
SCHEMA = "client_id string, event_time timestamp_ntz, amount float, event_type int"


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2021, month, day, 12)


def rows(spark, *found, schema: str = SCHEMA):
    return spark.createDataFrame(list(found), schema)


def store_of(scratch: str, **kept: bool) -> pipeline.FeatureStore:
    return pipeline.FeatureStore(f"{scratch}/store", **kept)


def reopened(spark, store) -> DayTable:
    """The staging table as another process finds it."""
    spark.sql(f"DROP TABLE `{store.staging(spark).name}`")
    return store.staging(spark)


def test_a_source_gains_and_loses_columns(spark, scratch):
    store = store_of(scratch)
    pipeline.ingest(spark, rows(spark, ("a", at(1, 1), 0.1, 1), ("a", at(1, 2), 0.2, 1)), store, START, END)
    changed = "amount double, channel string, client_id string, event_time timestamp_ntz"
    done = pipeline.ingest(spark, rows(spark, (0.3, "web", "b", at(1, 2)), schema=changed), store, "2021-01-02", "2021-01-02")
    assert done.columns_added == ("channel",) and done.row_count == 1
    for table in (store.staging(spark), reopened(spark, store)):
        found = table.read().select("client_id", "amount", "event_type", "channel")
        assert sorted(tuple(r) for r in found.collect()) == [("a", pytest.approx(0.1, abs=1e-7), 1, None), ("b", 0.3, None, "web")]
        assert dict(found.dtypes)["amount"] == "double"
    # Rows of the first kind still fit.
    assert pipeline.ingest(spark, rows(spark, ("c", at(1, 3), 1.0, 1)), store, "2021-01-03", "2021-01-03").columns_added == ()


def test_a_conflicting_type_changes_nothing(spark, scratch):
    store = store_of(scratch)
    pipeline.ingest(spark, rows(spark, ("a", at(1, 1), 1.0, 1)), store, START, END)
    wrong = "client_id string, event_time timestamp_ntz, amount string, extra int"
    with pytest.raises(ValueError, match="amount is float, not string"):
        pipeline.ingest(spark, rows(spark, ("a", at(1, 1), "1", 1), schema=wrong), store, START, END)
    assert [(r.amount, "extra" in r) for r in store.staging(spark).read().collect()] == [(1.0, False)]


def test_daily_runs_write_and_log_every_feature_table(spark, scratch):
    store = store_of(scratch, by_type=True)
    source = rows(spark, ("a", at(3, 1), 1.0, 1), ("a", at(3, 2), 2.0, 2))
    pipeline.run_backfill(spark, source, store, START, "2021-03-01")
    pipeline.run_daily(spark, source, pipeline.FeatureStore(store.root), "2021-03-02")
    assert sorted(r.sum_amount for r in store.features(spark).read().collect()) == [1.0, 3.0]
    assert sorted((r.event_type, r.sum_amount) for r in store.features_by_type(spark).read().collect()) == [("1", 1.0), ("2", 2.0)]
    log = store.read_run_log(spark).groupBy("asset").count().collect()
    assert {r.asset: r["count"] for r in log} == {"trx": 2, "fetch_daily_data": 2, "fetch_daily_data_by_type": 2}


def test_a_store_can_begin_to_keep_totals(spark, scratch):
    pipeline.ingest(spark, rows(spark, ("a", at(3, 1), 1.0, 1)), store_of(scratch), START, END)
    kept = store_of(scratch, day_totals=True)
    pipeline.materialize_features(spark, kept, START, END)
    assert [r.sum_amount for r in kept.features(spark).read().collect()] == [1.0]


def grouped_frames(monkeypatch) -> list[str]:
    """Plans of the grouped rows that tables are given from now on."""
    plans = []
    for name in ("replace_range", "replace_day_set"):
        def noted(table, frame, *args, write=getattr(DayTable, name), **options):
            plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
            return write(table, frame, *args, **options)

        monkeypatch.setattr(DayTable, name, noted)
    return plans


def packed_first(plan: str) -> bool:
    """Whether client ids are packed before rows are grouped."""
    return "unhex" in plan.rsplit("Aggregate", 1)[1]


def test_day_totals_group_packed_clients(spark, scratch, monkeypatch):
    store = store_of(scratch, day_totals=True)
    plans = grouped_frames(monkeypatch)
    pipeline.ingest(spark, rows(spark, ("ab", at(1, 5), 1.0, 1), (None, at(1, 5), 2.0, 1)), store, START, END)
    assert packed_first(plans[-1])
    assert {(r.client_id, r.sum_amount) for r in store.totals(spark).read().collect()} == {("ab", 1.0), (None, 2.0)}


def shuffles_of_writes(monkeypatch) -> list[int]:
    """Number of shuffles that each frame takes which is written to a table from now on."""
    found = []
    for name in ("replace_range", "replace_day_set"):
        def noted(table, frame, *args, write=getattr(DayTable, name), **options):
            found.append(frame._jdf.queryExecution().executedPlan().toString().count("Exchange "))
            return write(table, frame, *args, **options)

        monkeypatch.setattr(DayTable, name, noted)
    return found


def test_daily_runs_add_up_stored_totals_in_one_shuffle(spark, scratch, monkeypatch):
    store, source = store_of(scratch, by_type=True, day_totals=True), rows(spark, ("ab", at(1, 4), 4.0, 2), ("ab", at(1, 5), 1.0, 1), (None, at(1, 5), None, 1))
    pipeline.run_backfill(spark, source, store, START, at(1, 4).date())
    shuffles = shuffles_of_writes(monkeypatch)
    pipeline.run_daily(spark, source, store, at(1, 5).date())
    # One to add up each client's totals, one to spread the features for writing.
    assert shuffles[-2:] == [2, 2]
    assert {(r.client_id, r.event_time.day, r.sum_amount, r.txn_count) for r in store.features(spark).read().collect()} == {("ab", 4, 4.0, 1), ("ab", 5, 5.0, 2), (None, 5, 0.0, 1)}
