"""Trailing-month features on hand-built rows with known answers.

Covers the month-end clamp, the leap day, same-day rows, rows at the first
and last instant of a day, null amounts, null event types and null clients.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.functions.transactions import normalize_transactions
from monthwise.operators import daily, dense, rolling

SCHEMA = "id long, client_id string, event_time timestamp_ntz, amount float, event_type int"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# (id, client, time, amount, type, avg, sum, count, sum per client and type)
GOLDEN = [
    (1, "a", "2021-01-28 09:00:00", 1.0, 1, 1.0, 1.0, 1, 1.0),
    (2, "a", "2021-01-29 00:00:00", 2.0, 1, 1.5, 3.0, 2, 3.0),
    (3, "a", "2021-01-31 23:59:59.999999", 4.0, 2, 7 / 3, 7.0, 3, 4.0),
    (4, "a", "2021-02-28 08:00:00", 8.0, 1, 7.5, 30.0, 4, 10.0),
    (5, "a", "2021-02-28 20:00:00", 16.0, 2, 7.5, 30.0, 4, 20.0),
    (6, "a", "2021-03-01 00:00:00", 32.0, 1, 56 / 3, 56.0, 3, 40.0),
    (7, "a", "2021-03-31 12:00:00", 64.0, 1, 48.0, 96.0, 2, 96.0),
    (8, "b", "2021-06-01 12:00:00", None, 1, None, 0.0, 1, 0.0),
    (9, "b", "2021-06-02 12:00:00", 10.0, None, 10.0, 10.0, 1, 10.0),
    (10, "b", "2021-06-03 12:00:00", -4.0, None, 3.0, 6.0, 1, 6.0),
    (11, "c", "2020-02-29 12:00:00", 1.0, 1, 1.0, 1.0, 1, 1.0),
    (12, "c", "2020-03-28 12:00:00", 2.0, 1, 1.5, 3.0, 2, 3.0),
    (13, "c", "2020-03-29 12:00:00", 4.0, 1, 3.0, 6.0, 2, 6.0),
    (14, None, "2021-06-01 12:00:00", 3.0, 1, 3.0, 3.0, 1, 3.0),
    (15, None, "2021-06-02 12:00:00", 5.0, 1, 4.0, 8.0, 2, 8.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(g[0], g[1], ts(g[2]), g[3], g[4]) for g in GOLDEN]
    # An undated row belongs to no day and no frame.
    rows.append((16, "a", None, 100.0, 1))
    return spark.createDataFrame(rows, SCHEMA)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


def test_per_transaction_features(raw):
    out = rolling.rolling_month_features(normalize_transactions(raw)).collect()
    assert len(out) == len(GOLDEN)
    got = sorted((r.client_id or "", r.event_time, r.avg_amount, r.sum_amount, r.txn_count) for r in out)
    want = sorted(
        (g[1] or "", ts(g[2]).date(), g[5], g[6], g[7]) for g in GOLDEN
    )
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert _close(g[2], w[2]) and _close(g[3], w[3]) and g[4] == w[4], (g, w)


def test_per_type_sums(raw):
    out = rolling.rolling_features_by_type(normalize_transactions(raw)).collect()
    got = sorted((r.client_id or "", r.event_time, r.event_type or "", r.sum_amount) for r in out)
    want = sorted(
        (g[1] or "", ts(g[2]).date(), "" if g[4] is None else str(g[4]), g[8]) for g in GOLDEN
    )
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want]
    for g, w in zip(got, want):
        assert _close(g[3], w[3]), (g, w)


def test_range_only_reads_thirty_days_back(raw):
    rows = normalize_transactions(raw)
    full = rolling.rolling_month_features(rows, start="2021-03-31", end="2021-03-31").collect()
    assert [(r.sum_amount, r.txn_count) for r in full] == [(96.0, 2)]
    # Dropping everything older than the lookback changes nothing.
    trimmed = rows.where(F.col("event_time") >= F.lit(dt.date(2021, 3, 1)))
    same = rolling.rolling_month_features(trimmed, start="2021-03-31", end="2021-03-31").collect()
    assert [(r.sum_amount, r.txn_count) for r in same] == [(96.0, 2)]


def test_daily_partials_bound_hot_clients(spark):
    # One client with many rows on one day still yields one row per transaction.
    rows = spark.range(5000).select(
        F.lit("hot").alias("client_id"),
        F.lit(dt.datetime(2021, 5, 5, 10)).cast("timestamp_ntz").alias("event_time"),
        F.lit(1.0).cast("float").alias("amount"),
        F.lit(1).alias("event_type"),
    )
    out = rolling.rolling_month_features(normalize_transactions(rows), per_transaction=True)
    assert out.count() == 5000
    assert {(r.sum_amount, r.txn_count) for r in out.distinct().collect()} == {(5000.0, 5000)}


def test_dense_features_by_type_take_one_shuffle(raw):
    out = dense.dense_daily_features(normalize_transactions(raw), "2021-01-01", "2021-05-31", keys=("client_id", "event_type"))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_daily_means(raw):
    rows = normalize_transactions(raw)
    means = {(r.client_id, r.event_time): r.mean_amount for r in daily.daily_mean_amount(rows).collect()}
    assert means[("a", dt.date(2021, 2, 28))] == 12.0
    by_type = {
        (r.client_id, r.event_type, r.event_time): r.mean_amount for r in daily.daily_mean_by_type(rows).collect()
    }
    assert by_type[("a", "1", dt.date(2021, 2, 28))] == 8.0
    assert by_type[("a", "2", dt.date(2021, 2, 28))] == 16.0
    assert means[("b", dt.date(2021, 6, 1))] is None


def test_dense_daily_features_cover_quiet_days(raw):
    rows = normalize_transactions(raw)
    out = dense.dense_daily_features(rows, "2021-01-01", "2021-05-31")
    sums = {r.event_time: r.sum_amount for r in out.where(F.col("client_id") == "a").collect()}
    assert sums[dt.date(2021, 2, 27)] == 7.0
    assert sums[dt.date(2021, 3, 27)] == 56.0
    assert sums[dt.date(2021, 3, 28)] == 32.0
    assert sums[dt.date(2021, 4, 30)] == 64.0
    assert dt.date(2021, 5, 1) not in sums


def test_dense_equals_per_transaction_on_active_days(raw):
    rows = normalize_transactions(raw)
    per_row = {
        (r.client_id, r.event_time, r.sum_amount, r.txn_count)
        for r in rolling.rolling_month_features(rows, start="2020-01-01", end="2021-12-31").collect()
    }
    dense_rows = {
        (r.client_id, r.event_time, r.sum_amount, r.txn_count)
        for r in dense.dense_daily_features(rows, "2020-01-01", "2021-12-31").collect()
    }
    assert per_row <= dense_rows


def test_month_end_frames(raw):
    rows = normalize_transactions(raw)
    out = {
        (r.client_id, r.month_end): (r.sum_amount, r.txn_count)
        for r in dense.month_end_features(rows, "2020-12-31", "2021-12-31").collect()
    }
    assert out[("a", dt.date(2021, 1, 31))] == (7.0, 3)
    assert out[("a", dt.date(2021, 2, 28))] == (30.0, 4)
    assert out[("a", dt.date(2021, 3, 31))] == (96.0, 2)
    # 2021-04-30's frame starts after 2021-03-30, so it still holds 2021-03-31.
    assert out[("a", dt.date(2021, 4, 30))] == (64.0, 1)


def test_as_of_snapshot(raw):
    rows = normalize_transactions(raw)
    out = {r.client_id: (r.sum_amount, r.txn_count) for r in dense.features_as_of(rows, "2021-03-28").collect()}
    assert out == {"a": (32.0, 1)}
