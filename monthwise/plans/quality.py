"""Quarantine of rows that calendar-bounded jobs never stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.transactions import EVENT_TIME
from monthwise.operators.profiling import dropped_rows

REASONS = ("null_event_time", "outside_calendar")


def quarantine_dropped_rows(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    start,
    end,
    time_col: str = EVENT_TIME,
) -> tuple[DataFrame, dict[str, int]]:
    """Write dropped rows, unchanged and with their reason, to ``path``.

    The table is split by reason and replaced on every run. The number of rows
    per reason, counted during the write, goes to ``<path>_counts``. Returns
    the table read back and the counts.
    """
    observation = Observation()
    rows = dropped_rows(source, start, end, time_col).observe(
        observation,
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS],
    )
    rows.write.mode("overwrite").partitionBy("reason").parquet(path)
    counts = {reason: int(observation.get.get(reason, 0) or 0) for reason in REASONS}
    counted = spark.createDataFrame(list(counts.items()), "reason string, row_count long")
    counted.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}_counts")
    stored = spark.read.schema(rows.schema).parquet(path).select(*source.columns, "reason")
    return stored, counts
