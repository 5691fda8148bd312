"""Trailing-month features on a calendar grid rather than per transaction.

* ``dense_daily_features``: one row per key and calendar day whose frame is
  non-empty, quiet days included. Each active day of a key carries the partials
  of its frame (at most 31) and gives the rows of the days up to the next active
  one. Rows leave as they are made: no table of all days is held or shuffled.
* ``features_as_of``: one day's frame per key; a filter and one aggregate.
* ``month_end_features``: the frames of the month ends of a calendar. A row
  can only fall in the frame of its own month's end or the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import (
    LOOKBACK_DAYS,
    check_range,
    frame_end,
    frame_start_exclusive,
    in_trailing_month,
    lookback_start,
    parse_date,
)
from monthwise.functions.transactions import AMOUNT, CLIENT, EVENT_TIME, EVENT_TYPE
from monthwise.operators.rolling import (
    FEATURE_COLUMNS,
    PARTIALS,
    daily_partials,
    finish_features,
)


def daily_frames(days: DataFrame, keys: Sequence[str], measures: Sequence[str], start, end, day_col: str = EVENT_TIME) -> DataFrame:
    """Sums of ``measures`` over the trailing month of each key and day of ``[start, end]``.

    ``days`` has one row per key and active day. Days with an empty trailing
    month have no row. Null measures count as 0.
    """
    first, last = check_range(start, end)
    day = F.col(day_col)
    in_order = Window.partitionBy(*keys).orderBy(F.unix_date(day))
    # Up to the next active day, frames only lose days.
    held = F.collect_list(F.struct(day.alias("_of"), *measures)).over(in_order.rangeBetween(-LOOKBACK_DAYS, 0))
    until = F.least(frame_end(day), F.date_sub(F.lead(day).over(in_order), 1), F.lit(last))
    runs = days.select(*keys, held.alias("_held"), F.greatest(day, F.lit(first)).alias("_from"), until.alias("_until")).where("_from <= _until")
    each = runs.select(*keys, "_held", F.explode(F.sequence("_from", "_until")).alias(day_col))
    kinds = {m: days.schema[m].dataType for m in measures}
    nothing = F.struct(*(F.lit(0).cast(kind).alias(m) for m, kind in kinds.items()))
    inside = F.filter("_held", lambda x: x["_of"] > frame_start_exclusive(day))
    summed = F.aggregate(inside, nothing, lambda done, x: F.struct(*((done[m] + F.coalesce(x[m], F.lit(0).cast(kind))).alias(m) for m, kind in kinds.items())))
    return each.select(*keys, day_col, summed.alias("_sums")).select(*keys, day_col, "_sums.*")


def dense_daily_features(
    rows: DataFrame,
    start,
    end,
    keys: Sequence[str] = (CLIENT,),
    day_col: str = EVENT_TIME,
) -> DataFrame:
    """One feature row per key and day of ``[start, end]`` with a non-empty frame."""
    first, last = check_range(start, end)
    rows = rows.where(F.col(day_col).between(F.lit(lookback_start(first)), F.lit(last)))
    totals = daily_frames(daily_partials(rows, keys, day_col), keys, PARTIALS, first, last, day_col)
    return finish_features(totals).select(*keys, day_col, *FEATURE_COLUMNS)


def features_as_of(
    rows: DataFrame,
    as_of,
    keys: Sequence[str] = (CLIENT,),
    day_col: str = EVENT_TIME,
) -> DataFrame:
    """Each key's features for the trailing month ending on ``as_of``."""
    day = parse_date(as_of)
    frame = rows.where((F.col(day_col) > frame_start_exclusive(F.lit(day))) & (F.col(day_col) <= F.lit(day)))
    return frame.groupBy(*keys).agg(
        F.lit(day).alias("as_of"),
        F.avg(AMOUNT).cast("double").alias("avg_amount"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).cast("double").alias("sum_amount"),
        F.count(EVENT_TYPE).cast("long").alias("txn_count"),
    )


def month_end_features(
    rows: DataFrame,
    start,
    end,
    keys: Sequence[str] = (CLIENT,),
    day_col: str = EVENT_TIME,
) -> DataFrame:
    """Features per key at each month end lying in ``[start, end]``."""
    first, last = check_range(start, end)
    day = F.col(day_col)
    candidates = F.array(F.last_day(day), F.last_day(F.add_months(day, 1)))
    fanned = (
        rows.where(day.between(F.lit(lookback_start(first)), F.lit(last)))
        .withColumn("month_end", F.explode(F.array_distinct(candidates)))
        .where(F.col("month_end").between(F.lit(first), F.lit(last)) & in_trailing_month(day, F.col("month_end")))
    )
    return fanned.groupBy(*keys, "month_end").agg(
        F.avg(AMOUNT).cast("double").alias("avg_amount"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).cast("double").alias("sum_amount"),
        F.count(EVENT_TYPE).cast("long").alias("txn_count"),
    )
