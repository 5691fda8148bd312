"""Projections and filters that prepare transaction rows for the feature jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import check_range, event_day, lookback_start

# Column names of the transaction model.
CLIENT = "client_id"
EVENT_TIME = "event_time"
AMOUNT = "amount"
EVENT_TYPE = "event_type"


def pack_text(text: Column) -> Column:
    """Text as bytes for a shuffle; hashed ids, which are hexadecimal, take half the room.

    Equal texts give equal bytes and other texts others, so packed ids serve as
    keys. ``unpack_text`` gives back every text exactly.
    """
    halved = F.when(F.lower(F.hex(F.unhex(text))) == text, F.concat(F.lit(b"\x01"), F.unhex(text)))
    return F.coalesce(halved, F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpack_text(packed: Column) -> Column:
    """The text that ``pack_text`` has packed."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def pack_clients(df: DataFrame) -> DataFrame:
    """Rows with packed client ids, for jobs that shuffle them several times."""
    return df.withColumn(CLIENT, pack_text(F.col(CLIENT)))


def unpack_clients(df: DataFrame) -> DataFrame:
    return df.withColumn(CLIENT, unpack_text(F.col(CLIENT)))


def filter_date_range(df: DataFrame, start, end, time_col: str = EVENT_TIME) -> DataFrame:
    """Keep whole rows whose date lies in ``[start, end]``; undated rows fail."""
    first, last = check_range(start, end)
    return df.where(event_day(time_col).between(F.lit(first), F.lit(last)))


def normalize_transactions(
    df: DataFrame,
    client_col: str = CLIENT,
    time_col: str = EVENT_TIME,
    amount_col: str = AMOUNT,
    type_col: str = EVENT_TYPE,
    day_col: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Project the four modelled columns with their working types, and ``extra`` ones as they are.

    ``event_time`` becomes the row's DATE (or is taken from ``day_col`` when the
    caller already holds it, e.g. a day partition column), ``amount`` a DOUBLE
    and ``event_type`` text. Rows without a date are dropped: they belong to no
    day and to no frame.
    """
    day = F.col(day_col) if day_col else event_day(time_col)
    return df.select(
        F.col(client_col).cast("string").alias(CLIENT),
        day.alias(EVENT_TIME),
        F.col(amount_col).cast("double").alias(AMOUNT),
        F.col(type_col).cast("string").alias(EVENT_TYPE),
        *extra,
    ).where(F.col(EVENT_TIME).isNotNull())


def with_lookback(df: DataFrame, start, end, day_col: str = EVENT_TIME) -> DataFrame:
    """Keep ``[start - 30 days, end]`` so the first frames of the range are whole."""
    first, last = check_range(start, end)
    return df.where(F.col(day_col).between(F.lit(lookback_start(first)), F.lit(last)))


def trim_to_range(df: DataFrame, start, end, day_col: str = EVENT_TIME) -> DataFrame:
    """Drop the lookback days once frames are computed."""
    first, last = check_range(start, end)
    return df.where(F.col(day_col).between(F.lit(first), F.lit(last)))
