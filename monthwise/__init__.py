"""Per-client trailing-calendar-month transaction features on Spark.

Stages date ranges of landing Parquet data into day-partitioned tables,
computes each client's mean amount, total amount and transaction count over
a trailing calendar month, and stores them so any range can be re-run, with
one code path for a single day and for a full backfill.
"""

from monthwise.operators.dense import dense_daily_features, features_as_of, month_end_features
from monthwise.operators.rolling import rolling_features_by_type, rolling_month_features
from monthwise.plans.pipeline import FeatureStore, ingest, materialize_features, run_backfill, run_daily
from monthwise.sources.landing import read_dataset
from monthwise.sources.tables import DayTable

__version__ = "0.1.0"

__all__ = [
    "DayTable",
    "FeatureStore",
    "dense_daily_features",
    "features_as_of",
    "ingest",
    "materialize_features",
    "month_end_features",
    "read_dataset",
    "rolling_features_by_type",
    "rolling_month_features",
    "run_backfill",
    "run_daily",
]
