"""Plan shape: JVM-only expressions, pruned scans, one window for all frames."""

from __future__ import annotations

import datetime as dt
import inspect

from monthwise import entrypoints
from monthwise.functions.dates import day_spine, month_ends, month_spine, whole_months
from monthwise.operators import late, profiling, runlog
from monthwise.plans import pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_one_window(spark, small_dir):
    plan = _plan(entrypoints.rolling_month_features(spark, small_dir))
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Window [") == 1
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "ReadSchema: struct<client_id:string,event_time:timestamp_ntz,amount:float,event_type:int>" in plan


def test_every_report_stays_in_the_jvm(spark, small_dir):
    for name in entrypoints.__dict__:
        if name in {"rolling_month_features", "dense_daily_features", "month_end_features", "late_file_overlap",
                    "duplicate_rows_report", "daily_active_clients", "stale_feature_days"}:
            plan = _plan(getattr(entrypoints, name)(spark, small_dir))
            assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_staged_reads_prune_day_partitions(spark, scratch, small_dir):
    source = entrypoints._trx(spark, small_dir)
    store = pipeline.FeatureStore(scratch)
    pipeline.ingest(spark, source, store, "2022-11-20", "2022-12-31")
    staged = pipeline.staged_transactions(store.staging(spark), "2022-12-31", "2022-12-31")
    plan = _plan(staged)
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("], PushedFilters", 1)[0]
    assert "staged_day" in partition_filters and "2022-12-01" in partition_filters
    assert "ReadSchema: struct<client_id:string,amount:float,event_type:int>" in plan


def test_calendars():
    assert whole_months("2020-12-31", "2021-12-31") == (dt.date(2021, 1, 1), dt.date(2021, 12, 1))
    assert len(month_ends("2020-12-31", "2022-12-31")) == 25
    assert month_ends("2021-03-15", "2021-04-30") == [dt.date(2021, 3, 31), dt.date(2021, 4, 30)]


def test_day_and_month_spines(spark):
    days = [r.day for r in day_spine(spark, "2020-12-31", "2022-12-31").collect()]
    assert len(days) == 731 and dt.date(2021, 1, 1) in days and dt.date(2022, 12, 31) in days
    months = [r.month for r in month_spine(spark, "2020-12-31", "2021-12-31").collect()]
    assert months == [dt.date(2021, m, 1) for m in range(1, 13)]


def test_contiguous_ranges():
    days = [dt.date(2021, 1, d) for d in (1, 2, 3, 5, 7, 8)]
    assert runlog.contiguous_ranges(days) == [
        (dt.date(2021, 1, 1), dt.date(2021, 1, 3)),
        (dt.date(2021, 1, 5), dt.date(2021, 1, 5)),
        (dt.date(2021, 1, 7), dt.date(2021, 1, 8)),
    ]


def test_approximate_active_clients_within_bounds(spark, medium_dir):
    for grain, exact_fn, approx_fn in [
        ("day", entrypoints.daily_active_clients, entrypoints.approx_daily_active_clients),
        ("month", None, entrypoints.approx_monthly_active_clients),
    ]:
        approx = {r[0]: r.active_clients for r in approx_fn(spark, medium_dir).collect()}
        if exact_fn is not None:
            exact = {r[0]: r.active_clients for r in exact_fn(spark, medium_dir).collect()}
        else:
            from monthwise.operators.profiling import active_clients

            exact = {r[0]: r.active_clients for r in active_clients(entrypoints._trx(spark, medium_dir), grain).collect()}
        assert set(approx) == set(exact)
        close = 0
        for key, want in exact.items():
            got = approx[key]
            assert abs(got - want) <= max(0.10 * want, 2), (grain, key, got, want)
            close += abs(got - want) <= max(0.05 * want, 1)
        assert close >= 0.95 * len(exact)


def test_reports_have_no_calendar_of_their_own():
    """A report without dates would leave out days after a fixed calendar's end."""
    reports = [profiling.daily_coverage, profiling.coverage_by_dataset, profiling.dropped_rows, late.late_affected_days]
    reports += [runlog.covered_days, runlog.unmaterialized_days, runlog.latest_materialization_per_day, runlog.stale_feature_days]
    for report in reports:
        given = inspect.signature(report).parameters
        assert given["start"].default is given["end"].default is inspect.Parameter.empty, report.__name__
