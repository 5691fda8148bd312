"""Command line for scheduled runs: ``python -m monthwise <mode> ...``.

Modes:

* ``daily --day D``: stage day D, then compute and store its features.
* ``backfill [--start S --end E]``: one staging write and one feature write
  for the range (default: the data's own earliest and latest dates).
* ``catch-up --runs PATH [--as-of D]``: fill days with transactions but no
  successful feature run in the run log at PATH.

``--landing`` is the transaction dataset (a Parquet file or a folder of fold
folders) and ``--store`` the folder that holds the staging, feature and run
log tables. Run it with ``python -m monthwise`` (the session comes from
the environment's Spark configuration) or submit ``monthwise/__main__.py``
with ``spark-submit``. Each run prints its run metrics as one JSON line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from monthwise.functions.dates import parse_date
from monthwise.plans import pipeline, recovery
from monthwise.sources.landing import read_dataset


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="monthwise", description="Trailing-month feature jobs")
    parser.add_argument("mode", choices=["daily", "backfill", "catch-up"])
    parser.add_argument("--landing", required=True, help="transaction dataset path")
    parser.add_argument("--store", required=True, help="folder of the pipeline's tables")
    parser.add_argument("--day", type=parse_date, help="day of a daily run")
    parser.add_argument("--start", type=parse_date)
    parser.add_argument("--end", type=parse_date)
    parser.add_argument("--runs", help="run log to catch up from")
    parser.add_argument("--as-of", type=parse_date, default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"monthwise-{args.mode}").getOrCreate()
    source = read_dataset(spark, args.landing)
    store = pipeline.FeatureStore(args.store, by_type=True)
    if args.mode == "daily":
        if args.day is None:
            raise SystemExit("daily mode needs --day")
        steps = pipeline.run_daily(spark, source, store, args.day)
        report = [pipeline.describe(m) for m in steps]
    elif args.mode == "backfill":
        steps = pipeline.run_backfill(spark, source, store, args.start, args.end)
        report = [pipeline.describe(m) for m in steps] if steps else []
    else:
        if not args.runs:
            raise SystemExit("catch-up mode needs --runs")
        runs = spark.read.parquet(args.runs)
        first, last = pipeline.default_bounds(source) or (dt.date.today(),) * 2
        missing, metrics = recovery.catch_up_missing_days(
            spark, source, runs, store, args.as_of or dt.date.today(), args.start or first, args.end or last
        )
        report = [{"days_filled": len(missing), **pipeline.describe(metrics)}]
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    sys.exit(main())
