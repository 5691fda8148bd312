"""Reports over the run log of the two job steps.

A run covers the days from ``partition_start`` to ``partition_end``
inclusive; only runs with status exactly ``SUCCESS`` count. Runs are fanned
out to the calendar days they cover (clipped to the calendar first, so a run
over decades costs no more than one over the calendar), and the reports are
joins and aggregates on (asset, day) — bounded by assets times days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import (
    LOOKBACK_DAYS,
    check_range,
    in_trailing_month,
    lookback_start,
)

SUCCESS = "SUCCESS"
ASSETS = ("trx", "fetch_daily_data")
FEATURE_ASSET = "fetch_daily_data"
STAGING_ASSET = "trx"


def covered_days(runs: DataFrame, start, end) -> DataFrame:
    """One row per successful run and calendar day it covers."""
    first, last = check_range(start, end)
    own_start, own_end = (F.try_to_date(F.col(c), "yyyy-MM-dd") for c in ("partition_start", "partition_end"))
    run_start, run_end = F.greatest(own_start, F.lit(first)), F.least(own_end, F.lit(last))
    # A run whose dates can't be read covers no day.
    ok = runs.where((F.col("status") == F.lit(SUCCESS)) & own_start.isNotNull() & own_end.isNotNull())
    spans = ok.select(
        "run_id",
        "asset",
        "started_at",
        F.when(run_start <= run_end, F.sequence(run_start, run_end)).alias("_days"),
    )
    return spans.select("run_id", "asset", "started_at", F.explode("_days").alias("day"))


def unmaterialized_days(
    spark: SparkSession,
    runs: DataFrame,
    start,
    end,
    assets: Sequence[str] = ASSETS,
) -> DataFrame:
    """Calendar days each asset has never completed successfully."""
    first, last = check_range(start, end)
    spine = spark.createDataFrame([(a,) for a in assets], "asset string").select(
        "asset", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    )
    done = covered_days(runs.where(F.col("asset").isin(list(assets))), first, last).select("asset", "day")
    return spine.join(done, ["asset", "day"], "left_anti")


def latest_materialization_per_day(
    runs: DataFrame, start, end
) -> DataFrame:
    """Per asset and covered day, the successful run with the latest start.

    Ties on ``started_at`` go to the larger ``run_id``.
    """
    days = covered_days(runs, start, end)
    latest = days.groupBy("asset", "day").agg(F.max(F.struct("started_at", "run_id")).alias("_run"))
    return latest.select("asset", "day", F.col("_run.run_id").alias("run_id"), F.col("_run.started_at").alias("started_at"))


def latest_staging_per_frame(runs: DataFrame, start, end, staging_asset: str = STAGING_ASSET) -> DataFrame:
    """Per day ``d``, the latest start of a successful staging run covering a
    day ``e`` of ``d``'s trailing month."""
    first, last = check_range(start, end)
    staged = (
        covered_days(runs.where(F.col("asset") == F.lit(staging_asset)), lookback_start(first), last)
        .groupBy("day")
        .agg(F.max("started_at").alias("_staged_at"))
    )
    fanned = staged.select(
        F.col("day").alias("_e"),
        "_staged_at",
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), LOOKBACK_DAYS))).alias("day"),
    ).where(F.col("day").between(F.lit(first), F.lit(last)) & in_trailing_month(F.col("_e"), F.col("day")))
    return fanned.groupBy("day").agg(F.max("_staged_at").alias("last_staged_at"))


def stale_feature_days(
    runs: DataFrame,
    start,
    end,
    feature_asset: str = FEATURE_ASSET,
    staging_asset: str = STAGING_ASSET,
) -> DataFrame:
    """Feature days whose frame's inputs were re-staged after the features.

    For each day, the latest successful feature run covering it is compared
    with the latest successful staging run covering any day of its trailing
    month; the day is stale when staging started later.
    """
    first, last = check_range(start, end)
    features = latest_materialization_per_day(runs.where(F.col("asset") == F.lit(feature_asset)), first, last)
    staged = latest_staging_per_frame(runs, first, last, staging_asset)
    joined = features.join(staged, "day")
    return joined.where(F.col("last_staged_at") > F.col("started_at")).select(
        "day", F.col("run_id").alias("feature_run_id")
    )


def contiguous_ranges(days) -> list[tuple]:
    """Collapse a set of calendar days into maximal runs of consecutive days.

    Takes the days as a Python collection: callers hold at most one entry
    per calendar day, so this never sees rows.
    """
    import datetime as dt

    ranges: list[tuple] = []
    for day in sorted(set(days)):
        if ranges and day - ranges[-1][1] == dt.timedelta(days=1):
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges
