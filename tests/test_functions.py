"""Row preparation, bounds and table helpers on the golden rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from monthwise.functions.dates import check_range, frame_length, lookback_start, parse_date
from monthwise.functions.transactions import (
    filter_date_range,
    normalize_transactions,
    trim_to_range,
    with_lookback,
)
from monthwise.operators.profiling import dropped_rows, event_time_bounds
from monthwise.sources.tables import DayTable
from tests.test_rolling_golden import GOLDEN, SCHEMA, ts


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(g[0], g[1], ts(g[2]), g[3], g[4]) for g in GOLDEN] + [(16, "a", None, 1.0, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_filter_date_range_keeps_whole_days(raw):
    assert _ids(filter_date_range(raw, "2021-01-29", "2021-01-31")) == [2, 3]
    empty = filter_date_range(raw, "2021-02-01", "2021-02-27")
    assert empty.count() == 0 and empty.columns == raw.columns


def test_lookback_and_trim(raw):
    rows = normalize_transactions(raw.withColumnRenamed("id", "_id"))
    assert rows.columns == ["client_id", "event_time", "amount", "event_type"]
    assert dict(rows.dtypes) == {"client_id": "string", "event_time": "date", "amount": "double", "event_type": "string"}
    assert with_lookback(rows, "2021-03-31", "2021-03-31").count() == 2
    assert trim_to_range(rows, "2021-03-31", "2021-03-31").count() == 1
    assert lookback_start("2021-03-31") == dt.date(2021, 3, 1)


def test_dates_parse_and_reject():
    assert parse_date("2021-02-28") == dt.date(2021, 2, 28)
    with pytest.raises(ValueError):
        parse_date("2021-02-30")
    with pytest.raises(ValueError):
        check_range("2021-03-02", "2021-03-01")


def test_frame_lengths(spark):
    from pyspark.sql import functions as F

    days = spark.createDataFrame(
        [(dt.date(2021, 3, 31),), (dt.date(2021, 3, 28),), (dt.date(2020, 3, 29),), (dt.date(2021, 4, 30),)], "d date"
    )
    got = {r.d: r.n for r in days.select("d", frame_length(F.col("d")).alias("n")).collect()}
    assert got == {
        dt.date(2021, 3, 31): 31,
        dt.date(2021, 3, 28): 28,
        dt.date(2020, 3, 29): 29,
        dt.date(2021, 4, 30): 31,
    }


def test_event_time_bounds_keep_timestamps(raw):
    row = event_time_bounds(raw).collect()[0]
    assert row.min_date == dt.datetime(2020, 2, 29, 12) and row.max_date == dt.datetime(2021, 6, 3, 12)


def test_event_time_bounds_of_undated_rows_are_null(spark):
    empty = spark.createDataFrame([(1, None)], "id long, event_time timestamp_ntz")
    row = event_time_bounds(empty).collect()[0]
    assert row.min_date is None and row.max_date is None


def test_dropped_rows_have_reasons(raw):
    out = {r.id: r.reason for r in dropped_rows(raw, "2020-12-31", "2022-12-31").collect()}
    assert out[16] == "null_event_time"
    assert out[11] == "outside_calendar" and 1 not in out


def test_delete_range(spark, scratch):
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("d", T.DateType())])
    table = DayTable(spark, f"{scratch}/t", schema, "d").ensure()
    table.append(spark.createDataFrame([(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 2))], schema))
    table.delete_range("2021-01-02", "2021-01-31")
    assert [r.v for r in table.read().collect()] == [1]
