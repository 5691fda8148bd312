"""Reports on a late delivery of transactions.

* ``late_affected_days``: calendar days whose trailing month contains late
  rows. Late rows are counted per event day first, then each day's count is
  fanned out to the (at most 31) days whose frame contains it.
* ``late_overlap``: per delivery day, how many late rows are exact copies of
  rows already delivered. A null-safe semi-join on every column: both sides
  are hashed on all columns, so no single key (even a very busy client)
  concentrates the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import (
    LOOKBACK_DAYS,
    check_range,
    event_day,
    in_trailing_month,
)
from monthwise.functions.transactions import AMOUNT, EVENT_TIME


def late_affected_days(
    late: DataFrame,
    start,
    end,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Days of ``[start, end]`` whose frame holds late rows, with their number."""
    first, last = check_range(start, end)
    per_day = (
        late.select(event_day(time_col).alias("_e"))
        .where(F.col("_e").isNotNull())
        .groupBy("_e")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    fanned = per_day.select(
        "_e", "_n", F.explode(F.sequence(F.col("_e"), F.date_add(F.col("_e"), LOOKBACK_DAYS))).alias("day")
    ).where(F.col("day").between(F.lit(first), F.lit(last)) & in_trailing_month(F.col("_e"), F.col("day")))
    return fanned.groupBy("day").agg(F.sum("_n").cast("long").alias("late_rows"))


def widen_amount(df: DataFrame, amount_col: str = AMOUNT) -> DataFrame:
    """The same rows with the amount widened to DOUBLE (exact for FLOAT)."""
    return df.withColumn(amount_col, F.col(amount_col).cast("double"))


def redelivered_rows(late: DataFrame, delivered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Late rows equal to at least one delivered row in every listed column,
    nulls comparing equal. Each matching late row is kept once per copy.

    One semi-join on all columns, so that no single busy key gathers the rows.
    """
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"d.{c}"))
    return late.alias("l").join(delivered.select(*columns).alias("d"), same, "left_semi")


def late_overlap(
    delivered: DataFrame,
    late: DataFrame,
    columns: Sequence[str],
    delivered_at: str = "delivered_at",
) -> DataFrame:
    """Per delivery day: late rows, and how many re-deliver an existing row."""
    left = widen_amount(late).select(*columns, F.col(delivered_at).cast("date").alias("delivered_day"))
    right = widen_amount(delivered).select(*columns)
    matched = redelivered_rows(left, right, columns).select("delivered_day", F.lit(1).alias("_hit"))
    every = left.select("delivered_day", F.lit(0).alias("_hit"))
    return every.unionByName(matched).groupBy("delivered_day").agg(
        F.count(F.when(F.col("_hit") == 0, 1)).cast("long").alias("rows"),
        F.count(F.when(F.col("_hit") == 1, 1)).cast("long").alias("redelivered"),
    )
