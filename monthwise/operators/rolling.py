"""Trailing-calendar-month features per key: mean amount, total amount, count.

The frame for day ``d`` is ``(add_months(d, -1), d]``, which no fixed range
frame expresses: it is 28 to 31 days long depending on ``d``. The job:

1. pre-aggregates rows to one *partial* per key and day. Rows are added up
   where they are read, so a client holding a third of all rows still ships
   few, and in order of keys, so that repeated client ids compress well;
2. windows over the partials ordered by epoch day, with one range frame per
   possible length, and picks the frame that matches each day. Partials of a
   client are together already, so this needs no shuffle of its own;
3. expands the per-day result back to one row per transaction.

A window partition holds at most one row per active day of a key, however
busy the key is. The expansion is done in bounded chunks after a rebalance,
so a key-day with millions of rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import (
    FRAME_LENGTHS,
    check_range,
    frame_length,
    lookback_start,
)
from monthwise.functions.transactions import AMOUNT, CLIENT, EVENT_TIME, EVENT_TYPE

# Names of the per-day partial measures.
SUM = "_sum_amount"
N_AMOUNT = "_n_amount"
N_TYPED = "_n_typed"
N_ROWS = "_n_rows"
PARTIALS = (SUM, N_AMOUNT, N_TYPED, N_ROWS)

# Rows that are added up at once where they are read.
ROWS_ADDED_UP = 2**19

# Rows of output a single expanded chunk may carry.
ROWS_PER_CHUNK = 16

FEATURE_COLUMNS = ("avg_amount", "sum_amount", "txn_count")


def daily_partials(
    rows: DataFrame,
    keys: Sequence[str] = (CLIENT,),
    day_col: str = EVENT_TIME,
    amount_col: str = AMOUNT,
    count_col: str = EVENT_TYPE,
) -> DataFrame:
    """One row per key and day with the additive measures of that day."""
    amount, counted = F.col(amount_col), F.col(count_col)
    measured = rows.select(
        *keys,
        day_col,
        amount.cast("double").alias(SUM),
        amount.isNotNull().cast("long").alias(N_AMOUNT),
        counted.isNotNull().cast("long").alias(N_TYPED),
        F.lit(1).cast("long").alias(N_ROWS),
    )
    return add_up(measured, keys, day_col)


def add_up(measured: DataFrame, keys: Sequence[str], day_col: str = EVENT_TIME) -> DataFrame:
    """Sums of the partial measures per key and day.

    All rows of a first key (the client) end up in one partition: at most one
    for each of its days and other keys from every ``ROWS_ADDED_UP`` rows read.
    """
    by = [*keys, day_col]
    ordered = measured.select(*by, *PARTIALS)
    return ordered.mapInArrow(_adder(by), ordered.schema).repartition(keys[0]).groupBy(*by).agg(*(F.sum(m).alias(m) for m in PARTIALS))


def _adder(by: list[str], measures: Sequence[str] = PARTIALS, at_once: int = ROWS_ADDED_UP) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the measures of equal keys in the rows of one task, and puts them in order."""

    def added(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(by, use_threads=False).aggregate([(m, "sum") for m in measures])
        sums = sums.select([*by, *(f"{m}_sum" for m in measures)]).rename_columns([*by, *measures])
        return sums.sort_by([(name, "ascending") for name in by]).to_batches(max_chunksize=10_000)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= at_once:
                yield from added(held)
                held, n = [], 0
        if n:
            yield from added(held)

    return add


def _pick_frame(measure: str, spec, length: Column) -> Column:
    """Sum ``measure`` over the frame whose length matches the day."""
    choice = None
    for n in FRAME_LENGTHS:
        over = F.sum(measure).over(spec.rangeBetween(1 - n, 0))
        choice = F.when(length == n, over) if choice is None else choice.when(length == n, over)
    return choice


def trailing_month_totals(
    partials: DataFrame,
    keys: Sequence[str] = (CLIENT,),
    day_col: str = EVENT_TIME,
) -> DataFrame:
    """Totals of each partial measure over every partial row's trailing month.

    Keeps the day's own row count in ``_n_rows`` so callers can restore one
    row per transaction.
    """
    spec = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day_col)))
    length = frame_length(F.col(day_col))
    return partials.select(
        *keys,
        day_col,
        _pick_frame(SUM, spec, length).alias(SUM),
        _pick_frame(N_AMOUNT, spec, length).alias(N_AMOUNT),
        _pick_frame(N_TYPED, spec, length).alias(N_TYPED),
        F.col(N_ROWS),
    )


def finish_features(totals: DataFrame) -> DataFrame:
    """Turn frame totals into the three features.

    The mean skips null amounts and is null when all are null; the sum is 0
    then; the count is the number of rows with a non-null event type.
    """
    return (
        totals.withColumn("avg_amount", F.try_divide(F.col(SUM), F.col(N_AMOUNT)).cast("double"))
        .withColumn("sum_amount", F.coalesce(F.col(SUM), F.lit(0.0)).cast("double"))
        .withColumn("txn_count", F.coalesce(F.col(N_TYPED), F.lit(0)).cast("long"))
    )


def spread_by_month(df: DataFrame, day_col: str = EVENT_TIME) -> DataFrame:
    """Rows spread by month, for tables that are split by day.

    A client's days of one month travel side by side, so its repeated id
    compresses well. Adaptive execution splits large months.
    """
    return df.withColumn("_month", F.trunc(day_col, "month")).hint("rebalance", "_month").drop("_month")


def expand_to_rows(
    df: DataFrame,
    count_col: str = N_ROWS,
    spread_col: str = EVENT_TIME,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading big repeats over tasks.

    Rows first split into chunks of at most ``rows_per_chunk`` repeats; the
    chunks are spread by the month of ``spread_col`` and only then expanded, so
    no single task expands a hot key-day on its own.
    """
    n = F.col(count_col)
    last_chunk = F.floor((n - 1) / rows_per_chunk).cast("long")
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    chunked = chunked.withColumn(
        "_chunk_rows", F.least(F.lit(rows_per_chunk).cast("long"), n - F.col("_chunk") * rows_per_chunk)
    )
    return spread_by_month(chunked, spread_col).withColumn(
        "_repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_chunk_rows")))
    ).drop("_chunk", "_chunk_rows", "_repeat", count_col)


def rolling_month_features(
    rows: DataFrame,
    keys: Sequence[str] = (CLIENT,),
    start=None,
    end=None,
    per_transaction: bool = True,
    day_col: str = EVENT_TIME,
) -> DataFrame:
    """Trailing-month features for normalized transaction rows.

    ``rows`` has the key columns, a DATE ``day_col``, a DOUBLE ``amount`` and
    a text ``event_type``. With ``start``/``end`` only days in that range are
    returned and input before ``start - 30 days`` is never read. With
    ``per_transaction`` the result has one row per input row (a key's
    same-day rows give identical rows); otherwise one row per key and active
    day.
    """
    if start is not None or end is not None:
        first, last = check_range(start, end)
        rows = rows.where(F.col(day_col).between(F.lit(lookback_start(first)), F.lit(last)))
    return features_from_partials(daily_partials(rows, keys, day_col), keys, start, end, per_transaction, day_col)


def features_from_partials(
    partials: DataFrame,
    keys: Sequence[str] = (CLIENT,),
    start=None,
    end=None,
    per_transaction: bool = True,
    day_col: str = EVENT_TIME,
) -> DataFrame:
    """``rolling_month_features`` for rows that are already reduced by ``daily_partials``."""
    totals = trailing_month_totals(partials, keys, day_col)
    if start is not None or end is not None:
        first, last = check_range(start, end)
        totals = totals.where(F.col(day_col).between(F.lit(first), F.lit(last)))
    if per_transaction:
        totals = expand_to_rows(totals, N_ROWS, day_col)
    return finish_features(totals).select(*keys, day_col, *FEATURE_COLUMNS)


def rolling_features_by_type(rows: DataFrame, start=None, end=None, per_transaction: bool = True) -> DataFrame:
    """Trailing-month features per client and event type (null type is a group)."""
    features = rolling_month_features(rows, (CLIENT, EVENT_TYPE), start, end, per_transaction)
    return features.select(CLIENT, EVENT_TYPE, EVENT_TIME, *FEATURE_COLUMNS)
