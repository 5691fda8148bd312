"""Replacing a date range in a day-partitioned table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from monthwise.session import path_exists
from monthwise.sources.tables import DayTable

SCHEMA = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("d", T.DateType())])
START = [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 2)), (3, dt.date(2021, 1, 3))]


def _table(spark, scratch, rows):
    table = DayTable(spark, f"{scratch}/t", SCHEMA, "d").ensure()
    table.append(spark.createDataFrame(rows, SCHEMA))
    return table


def _values(table):
    return sorted(r.v for r in table.read().collect())


@pytest.mark.parametrize(
    "new_rows, expected",
    [
        ([(10, dt.date(2021, 1, 1)), (20, dt.date(2021, 1, 2))], [3, 10, 20]),
        ([(10, dt.date(2021, 1, 1))], [3, 10]),
        ([], [3]),
        ([(10, dt.date(2021, 1, 1)), (10, dt.date(2021, 1, 1))], [3, 10, 10]),
    ],
)
def test_replace_range(spark, scratch, new_rows, expected):
    table = _table(spark, scratch, START)
    metrics = table.replace_range(spark.createDataFrame(new_rows, SCHEMA), "2021-01-01", "2021-01-02")
    assert _values(table) == expected
    assert metrics.row_count == len(new_rows)


def test_replace_range_twice_is_stable(spark, scratch):
    table = _table(spark, scratch, START)
    new = spark.createDataFrame([(10, dt.date(2021, 1, 1)), (20, dt.date(2021, 1, 2))], SCHEMA)
    table.replace_range(new, "2021-01-01", "2021-01-02")
    table.replace_range(new, "2021-01-01", "2021-01-02")
    assert _values(table) == [3, 10, 20]


def test_rows_outside_the_range_are_ignored(spark, scratch):
    table = _table(spark, scratch, START)
    new = spark.createDataFrame([(10, dt.date(2021, 1, 1)), (99, dt.date(2021, 1, 3))], SCHEMA)
    table.replace_range(new, "2021-01-01", "2021-01-02")
    assert _values(table) == [3, 10]


def test_backwards_range_is_rejected(spark, scratch):
    table = _table(spark, scratch, START)
    with pytest.raises(ValueError):
        table.replace_range(spark.createDataFrame([], SCHEMA), "2021-01-02", "2021-01-01")


def test_table_is_found_again_from_its_folder(spark, scratch):
    table = _table(spark, scratch, START)
    table.replace_range(spark.createDataFrame([], SCHEMA), "2021-01-02", "2021-01-02")
    spark.sql(f"DROP TABLE {table.name}")
    again = DayTable(spark, f"{scratch}/t", SCHEMA, "d").ensure()
    assert _values(again) == [1, 3]
    assert again.days() == [dt.date(2021, 1, 1), dt.date(2021, 1, 3)]


def test_empty_first_load_leaves_a_readable_table(spark, scratch):
    table = DayTable(spark, f"{scratch}/t", SCHEMA, "d").ensure()
    table.replace_range(spark.createDataFrame([], SCHEMA), "2021-01-01", "2021-01-31")
    assert table.read().count() == 0
    assert table.read().columns == ["v", "d"]


def test_replace_day_set_only_touches_listed_days(spark, scratch):
    table = _table(spark, scratch, START)
    new = spark.createDataFrame([(30, dt.date(2021, 1, 3)), (20, dt.date(2021, 1, 2))], SCHEMA)
    table.replace_day_set(new, [dt.date(2021, 1, 3), dt.date(2021, 1, 1)])
    assert _values(table) == [2, 30]


TEXTS = T.StructType([T.StructField("client_id", T.StringType()), T.StructField("d", T.DateType())])


def test_stored_files_are_small(spark, scratch):
    table = DayTable(spark, f"{scratch}/t", TEXTS, "d").ensure()
    table.append(spark.createDataFrame([("ab" * 32, dt.date(2021, 1, 1)), (None, dt.date(2021, 1, 1))], TEXTS))
    assert table.read().inputFiles() and all(".zstd." in name for name in table.read().inputFiles())
    assert {r.client_id for r in table.read().collect()} == {"ab" * 32, None}


def test_texts_are_packed_before_rows_are_spread_by_day(spark, scratch):
    table = DayTable(spark, f"{scratch}/t", TEXTS, "d").ensure()
    plan = table._by_day(table.read())._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan.split("RebalancePartitions")[1]


def test_removal_from_a_derived_table_writes_what_stays_once(spark, scratch):
    table = DayTable(spark, f"{scratch}/t", TEXTS, "d").ensure()
    days = [dt.date(2021, 1, n) for n in (1, 2, 3)]
    table.append(spark.createDataFrame([("a", days[0]), ("b", days[0]), (None, days[0]), ("a", days[1]), ("b", days[2])], TEXTS))
    assert table.remove_matching(spark.createDataFrame([("a",)], "client_id string"), derived=True) == 2
    assert {tuple(r) for r in table.read().collect()} == {("b", days[0]), (None, days[0]), ("b", days[2])}
    assert not path_exists(spark, f"{table.path}_kept")
