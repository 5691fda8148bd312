"""Reports over a few made-up landing rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from monthwise import entrypoints
from tests.landing_by_hand import DIALOG, GEO, TRANSACTIONS, ts, write_landing


def day(month: int, number: int, year: int = 2021) -> dt.date:
    return dt.date(year, month, number)


ACTIVE = {(day(1, 31), 1), (day(2, 28), 2), (day(3, 1), 0), (day(1, 1, 2023), 1)}

EXPECTED = {
    "calendar_month_features": {
        ("a", day(1, 1), 1.0, 2.0, 2),
        ("a", day(2, 1), 4.0, 4.0, 0),
        ("b", day(2, 1), None, 0.0, 1),
        (None, day(3, 1), 8.0, 8.0, 1),
        ("b", day(1, 1, 2023), 32.0, 32.0, 1),
    },
    "client_event_time_bounds": {
        ("a", ts("2021-01-31 10:00"), ts("2021-02-28"), 4),
        ("b", ts("2021-02-28 23:59:59.999999"), ts("2023-01-01"), 2),
        (None, ts("2021-03-01"), ts("2021-03-01"), 1),
    },
    "dataset_event_time_bounds": {
        ("trx", ts("2021-01-31 10:00"), ts("2023-01-01")),
        ("geo", ts("2021-01-31 10:00"), ts("2021-01-31 10:00")),
        ("dialog", ts("2020-12-31"), ts("2021-02-01 10:00")),
    },
    "daily_active_clients": ACTIVE,
    "approx_daily_active_clients": ACTIVE,
    "approx_monthly_active_clients": {(d.replace(day=1), n) for d, n in ACTIVE},
    "duplicate_rows_report": {(day(1, 31), 2, 1)},
    "unmaterialized_days": {("trx", day(12, 31, 2022))},
    "stale_feature_days": {(day(12, 30, 2022), 2), (day(12, 31, 2022), 3)},
    "late_file_overlap": {(day(6, 1), 2, 1), (day(6, 2), 1, 0)},
    "materialize_features_by_type": {
        ("a", "1", day(1, 31), 1.0, 2.0, 2),
        ("a", None, day(2, 28), 4.0, 4.0, 0),
        ("b", "2", day(2, 28), None, 0.0, 1),
        (None, "1", day(3, 1), 8.0, 8.0, 1),
    },
    "ingest_geo": {GEO[0]},
    "client_activity_gaps": {
        # Quiet from the day after each last frame: 28 March for a and b.
        ("a", 644, day(3, 28), day(12, 31, 2022), 644),
        ("b", 644, day(3, 28), day(12, 31, 2022), 644),
        (None, 640, day(4, 1), day(12, 31, 2022), 640),
    },
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("landing") / "tables"))


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, landing, name):
    assert {tuple(row) for row in getattr(entrypoints, name)(spark, landing).collect()} == EXPECTED[name]


def test_coverage_counts_every_calendar_day_and_month(spark, landing):
    days = {r.day: r.row_count for r in entrypoints.daily_coverage(spark, landing).collect()}
    assert len(days) == 731 and {d: n for d, n in days.items() if n} == {day(1, 31): 2, day(2, 28): 2, day(3, 1): 1}
    months = {r.month: r.row_count for r in entrypoints.monthly_coverage(spark, landing).collect()}
    assert months == {day(m, 1): {1: 2, 2: 2, 3: 1}.get(m, 0) for m in range(1, 13)}
    every = {(r.dataset, r.day): r.row_count for r in entrypoints.daily_coverage_all_datasets(spark, landing).collect()}
    assert len(every) == 3 * 731 and sum(every.values()) == 5 + 1 + 2
    assert every["dialog", day(12, 31, 2020)] == 1 and every["geo", day(1, 31)] == 1


def test_latest_run_wins_ties_by_number(spark, landing):
    latest = {(r.asset, r.day): r.run_id for r in entrypoints.latest_materialization_per_day(spark, landing).collect()}
    assert len(latest) == 730 + 731
    assert latest["fetch_daily_data", day(12, 31, 2022)] == 3 and latest["fetch_daily_data", day(12, 30, 2022)] == 2
    assert latest["trx", day(12, 30, 2022)] == 4 and ("trx", day(12, 31, 2022)) not in latest


def test_late_row_at_a_month_end_reaches_the_short_month(spark, landing):
    found = {r.day: r.late_rows for r in entrypoints.late_file_affected_days(spark, landing).collect()}
    assert found == {day(1, 31) + dt.timedelta(days=k): 1 for k in range(29)} | {day(12, 30, 2022): 1, day(12, 31, 2022): 1}


def test_dense_features_by_type_fill_quiet_days(spark, landing):
    rows = entrypoints.dense_daily_features_by_type(spark, landing).collect()
    lengths = {("a", "1"): 29, ("a", None): 28, ("b", "2"): 28, (None, "1"): 31}
    found = {key: sorted(r.event_time for r in rows if (r.client_id, r.event_type) == key) for key in lengths}
    assert {key: len(days) for key, days in found.items()} == lengths and len(rows) == sum(lengths.values())
    assert found["a", "1"][-1] == day(2, 28) and found[None, "1"][-1] == day(3, 31)


def test_dialogs_keep_null_embeddings_and_values(spark, landing):
    rows = [tuple(r) for r in entrypoints.ingest_dialog(spark, landing).collect()]
    assert sorted(rows, key=str) == sorted(DIALOG, key=str)


def test_home_cell(spark, landing):
    rows = entrypoints.geo_home_cell_features(spark, landing).collect()
    assert len(rows) == 29 and {tuple(r)[2:] for r in rows} == {("u09tv", 1.0, 1)}


def test_staging_keeps_repeated_rows(spark, landing):
    staged = entrypoints.ingest_transactions(spark, landing).collect()
    assert sorted(map(str, map(tuple, staged))) == sorted(str(t) for t in TRANSACTIONS if t[1] and t[1].year == 2021)
