"""A landing folder of a few made-up rows: nulls, repeats, month ends and tied runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TRX = (
    "client_id string, event_time timestamp_ntz, amount float, event_type int, event_subtype int, currency int, "
    "src_type11 int, src_type12 int, dst_type11 int, dst_type12 int, src_type22 int, src_type32 int, fold int"
)


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def trx(client: str | None, when: str | None, amount: float | None, kind: int | None) -> tuple:
    return (client, ts(when), amount, kind, *[None] * 8, 0)


TRANSACTIONS = [
    trx("a", "2021-01-31 10:00", 1.0, 1),
    trx("a", "2021-01-31 10:00", 1.0, 1),
    trx("a", "2021-02-28 00:00", 4.0, None),
    trx("b", "2021-02-28 23:59:59.999999", None, 2),
    trx(None, "2021-03-01 00:00", 8.0, 1),
    trx("a", None, 16.0, 1),
    trx("b", "2023-01-01 00:00", 32.0, 1),
]
LATE = [
    (*trx("a", "2021-01-31 10:00", 1.0, 1), ts("2021-06-01 01:00")),
    (*trx("b", "2022-12-30 00:00", 2.0, 1), ts("2021-06-01 02:00")),
    (*trx("b", None, None, 1), ts("2021-06-02 00:00")),
]
GEO = [("a", ts("2021-01-31 10:00"), "u09t", "u09tv", "u09tvw", 0), ("a", None, "u09t", None, None, 0)]
DIALOG = [("a", ts("2021-02-01 10:00"), [0.5, None], 0), (None, ts("2020-12-31 00:00"), None, 0)]
RUNS = [
    (1, "trx", "2020-12-31", "2022-12-29", "SUCCESS", ts("2023-01-01 00:00"), None, 9),
    (2, "fetch_daily_data", "2020-12-31", "2022-12-31", "SUCCESS", ts("2023-01-02 00:00"), None, 9),
    (3, "fetch_daily_data", "2022-12-31", "2022-12-31", "SUCCESS", ts("2023-01-02 00:00"), None, 9),
    (4, "trx", "2022-12-30", "2022-12-30", "SUCCESS", ts("2023-01-03 00:00"), None, 9),
    (5, "trx", "2022-12-31", "2022-12-31", "FAILURE", ts("2023-01-04 00:00"), None, None),
]


def write_landing(spark: SparkSession, folder: str) -> str:
    def put(name: str, rows: list, schema: str) -> DataFrame:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    put("trx", TRANSACTIONS, TRX)
    put("trx_late", LATE, TRX.replace("float", "double") + ", delivered_at timestamp_ntz")
    put("geo", GEO, "client_id string, event_time timestamp_ntz, geohash_4 string, geohash_5 string, geohash_6 string, fold int")
    put("dialog", DIALOG, "client_id string, event_time timestamp_ntz, embedding array<float>, fold int")
    runs = "run_id long, asset string, partition_start string, partition_end string, status string, started_at timestamp_ntz, finished_at timestamp_ntz, row_count long"
    put("runs", RUNS, runs)
    return folder
