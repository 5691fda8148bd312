"""Features before decisions, client sketches and quantiles on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from monthwise.operators.active_sketches import store_sketches, trailing_active_clients
from monthwise.functions.transactions import pack_text, unpack_text
from monthwise.operators.activity import home_cell_features, restated_features
from monthwise.operators.dense import dense_daily_features
from monthwise.operators.known_before import features_known_before
from monthwise.operators.profiling import feature_distribution


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_no_later_row_reaches_a_decision(spark):
    rows = [
        ("a", day("2021-01-01"), 1.0, "1", None),
        ("a", day("2021-01-31"), 2.0, "1", None),
        ("a", day("2021-02-05"), None, None, None),
        ("a", day("2021-02-03"), 8.0, "1", moment("2021-02-10 12:00")),
        ("a", day("2021-02-20"), 16.0, "1", None),
        (None, day("2021-01-01"), 32.0, "1", None),
    ]
    known = spark.createDataFrame(rows, "client_id string, event_time date, amount double, event_type string, known_at timestamp_ntz")
    asked = {
        ("a", "2021-01-01 23:00"): (None, None, None, None),  # its own day doesn't count
        ("a", "2021-02-01 00:00"): (day("2021-01-31"), 1.5, 3.0, 2),
        ("a", "2021-02-10 12:00"): (day("2021-02-05"), 2.0, 2.0, 1),  # delivered at this very moment: too late
        ("a", "2021-02-10 12:01"): (day("2021-02-05"), 5.0, 10.0, 2),
        ("a", "2022-01-01 00:00"): (day("2021-02-20"), 26 / 3, 26.0, 3),
        ("b", "2022-01-01 00:00"): (None, None, None, None),
        ("a", None): (None, None, None, None),
    }
    decisions = [(client, at and moment(at), "own") for client, at in asked] * 2
    found = features_known_before(spark.createDataFrame(decisions, "client_id string, decided_at timestamp_ntz, event_time string"), known)
    assert found.columns == ["client_id", "decided_at", "event_time", "feature_day", "avg_amount", "sum_amount", "txn_count"]
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == sorted(((c, at and moment(at), "own", *features) for (c, at), features in [*asked.items()] * 2), key=str)


def test_trailing_clients_come_from_the_latest_sketches(spark, scratch):
    def log(*rows):
        return spark.createDataFrame([(c, moment(t)) for c, t in rows], "client_id string, event_time timestamp_ntz")

    store_sketches(log(("a", "2021-01-31 10:00"), ("a", "2021-02-01 10:00"), ("b", "2021-02-01 11:00"), (None, "2021-03-10 11:00")), f"{scratch}/sketches")
    store_sketches(log(("c", "2021-02-01 10:00")), f"{scratch}/sketches")  # the day as it is now
    found = {r.day: r.active_clients for r in trailing_active_clients(spark, f"{scratch}/sketches", "2021-02-01", "2021-03-10").collect()}
    assert len(found) == 38
    assert [found[day(d)] for d in ("2021-02-01", "2021-02-27", "2021-02-28", "2021-03-01", "2021-03-10")] == [2, 2, 2, 0, 0]


def test_quantiles_with_ties_and_nulls(spark):
    values = [-5.0, -5.0, 0.0, None, 1.0, 1.0001, 1.0002, 1e300, float("inf"), 2.0, 3.0]
    frame = spark.createDataFrame([("m", v, None) for v in values] + [(None, 7.0, None)], "month string, x double, y double")
    found = {(r.month, r.feature): tuple(r)[2:] for r in feature_distribution(frame, "month", ("x", "y")).collect()}
    assert found == {
        ("m", "x"): (10, -5.0, 0.0, 1.0001, 3.0, float("inf")),
        ("m", "y"): (0, None, None, None, None, None),
        (None, "x"): (1, 7.0, 7.0, 7.0, 7.0, 7.0),
        (None, "y"): (0, None, None, None, None, None),
    }


def test_quantiles_put_no_whole_month_in_order(spark):
    """Windows over a month and feature see counts of ranges, not single values."""
    frame = spark.range(1000).select(F.lit("m").alias("month"), F.rand(1).alias("x"))
    plan = feature_distribution(frame, "month", ("x",))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line.split("], [") for line in plan.splitlines() if "Window [" in line]
    over_values = [parts for parts in windows if "value#" in parts[-1]]
    assert over_values and all("_bucket#" in parts[-2] for parts in over_values)


def test_decisions_of_one_client_never_gather_in_a_row(spark):
    """One client may have any number of decisions and late rows: both are put in order, not compared each with each."""
    known = spark.createDataFrame([], "client_id string, event_time date, amount double, event_type string, known_at timestamp_ntz")
    decisions = spark.createDataFrame([], "client_id string, decided_at timestamp_ntz")
    plan = features_known_before(decisions, known)._jdf.queryExecution().analyzed().toString()
    assert "collect_" not in plan and plan.count("Join ") == 1


def made_in_passing(frame) -> bool:
    """Whether rows of quiet days are only made after all grouping, so that no task holds them."""
    return "Aggregate" not in frame._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]


def frame_rows(spark, *rows):
    return spark.createDataFrame([(c, day(d), amount, kind) for c, d, amount, kind in rows], "client_id string, event_time date, amount double, event_type string")


def test_quiet_days_are_made_in_passing(spark):
    rows = frame_rows(spark, ("a", "2021-01-30", 1.0, "1"), ("a", "2021-01-31", None, "1"), ("a", "2021-02-27", 4.0, None), (None, "2021-03-01", 8.0, "2"))
    found = dense_daily_features(rows, "2021-02-26", "2021-03-02")
    assert {(r.client_id, str(r.event_time)[5:], *tuple(r)[2:]) for r in found.collect()} == {
        ("a", "02-26", 1.0, 1.0, 2),
        ("a", "02-27", 2.5, 5.0, 2),
        ("a", "02-28", 2.5, 5.0, 2),
        ("a", "03-01", 4.0, 4.0, 0),
        ("a", "03-02", 4.0, 4.0, 0),
        (None, "03-01", 8.0, 8.0, 1),
        (None, "03-02", 8.0, 8.0, 1),
    }
    assert made_in_passing(found)


def test_quiet_days_of_each_type_are_made_in_passing(spark):
    rows = frame_rows(spark, ("a", "2021-01-31", 1.0, "1"), ("a", "2021-02-01", 2.0, None), ("a", "2021-02-01", 4.0, "1"))
    found = dense_daily_features(rows, "2021-02-28", "2021-03-01", keys=("client_id", "event_type"))
    assert {(r.event_type, r.event_time.day, *tuple(r)[3:]) for r in found.collect()} == {("1", 28, 2.5, 5.0, 2), (None, 28, 2.0, 2.0, 0)}
    assert made_in_passing(found)


def test_restated_days_are_made_in_passing(spark):
    delivered = frame_rows(spark, ("a", "2021-01-31", 1.0, "1"), ("b", "2021-02-01", 2.0, "1"))
    late = frame_rows(spark, ("a", "2021-02-02", 3.0, None))
    found = restated_features(delivered, late, "2021-01-01", "2021-03-01")
    days = {str(r.event_time)[5:]: tuple(r)[2:] for r in found.collect()}
    assert len(days) == 28 and days["02-02"] == days["02-28"] == (1.0, 2.0, 1.0, 4.0, 1, 1) and days["03-01"] == (None, 3.0, 0.0, 3.0, 0, 0)
    assert made_in_passing(found)


def test_home_cells_become_days_after_all_grouping(spark):
    seen = [("ab", "2021-01-31", "y"), ("ab", "2021-02-10", "x"), ("ab", "2021-02-10", None), ("ab", "2021-03-01", "y"), (None, "2021-02-27", None)]
    found = home_cell_features(spark.createDataFrame([(c, day(d), cell) for c, d, cell in seen], "client_id string, event_time date, geohash_5 string"), "2021-02-09", "2021-03-02")
    at = {(r.client_id, str(r.event_time)[5:]): tuple(r)[2:] for r in found.collect()}
    assert len(at) == found.count() == 22 + 4
    assert at["ab", "02-09"] == ("y", 1.0, 1)
    assert at["ab", "02-10"] == at["ab", "02-28"] == ("x", 1 / 3, 3)
    assert at["ab", "03-01"] == at["ab", "03-02"] == ("x", 1 / 3, 3)
    assert at[None, "02-27"] == at[None, "03-02"] == (None, None, 1)
    assert made_in_passing(found)


def test_packed_texts_come_back_exactly(spark):
    texts = ["", "0", "00", "0a1b", "0A1B", "abc", "\x01ab", " 00", "é", "fd" * 32, None]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    packed = frame.select("text", pack_text(F.col("text")).alias("packed"))
    assert packed.where("packed is not null").select("packed").distinct().count() == len(texts) - 1
    back = packed.select("text", unpack_text(F.col("packed")).alias("back"), F.length("packed").alias("size")).collect()
    assert all(r.text == r.back for r in back) and {r.text: r["size"] for r in back}["fd" * 32] == 33
