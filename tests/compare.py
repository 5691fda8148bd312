"""Multiset comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LANDING_TABLES = ("trx", "trx_late", "trx_reexport", "geo", "dialog", "targets", "erasures", "runs")

REL_TOL = 1e-9
ABS_TOL = 1e-6


def duckdb_rows(sql: str, sf_dir: str) -> pd.DataFrame:
    """Run expected-result SQL over the landing tables of ``sf_dir`` registered as views."""
    con = duckdb.connect()
    for table in LANDING_TABLES:
        if not os.path.exists(f"{sf_dir}/{table}.parquet"):
            continue
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf_dir}/{table}.parquet')")
    return con.execute(sql).df()


def _norm(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(dtype, T.DateType):
        if isinstance(value, pd.Timestamp):
            return value.date()
        if isinstance(value, dt.datetime):
            return value.date()
        return value
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, pd.Timestamp):
            return value.to_pydatetime()
        return value
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(value)
    if isinstance(dtype, T.ArrayType):
        return tuple(None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) for v in value)
    return value


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _rows(records, schema: T.StructType):
    out = []
    for rec in records:
        out.append(tuple(_norm(v, f.dataType) for v, f in zip(rec, schema.fields)))
    return out


def _sort_key(row, schema: T.StructType):
    key = []
    for pos in sorted(range(len(row)), key=lambda i: _is_float(schema.fields[i].dataType)):
        v = row[pos]
        if v is None:
            key.append((0, ""))
        elif _is_float(schema.fields[pos].dataType):
            key.append((1, float(f"{v:.6g}")))
        else:
            key.append((1, v))
    return tuple(key)


def _close(a, b, dtype) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_float(dtype):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(actual: DataFrame, expected, check_names: bool = True) -> None:
    """Assert ``actual`` equals ``expected`` (pandas frame or row list) as multisets."""
    schema = actual.schema
    got = _rows(actual.collect(), schema)
    if isinstance(expected, pd.DataFrame):
        if check_names:
            assert list(expected.columns) == [f.name for f in schema.fields], (
                list(expected.columns),
                [f.name for f in schema.fields],
            )
        records = expected.astype(object).where(expected.notna(), None).itertuples(index=False, name=None)
    else:
        records = expected
    want = _rows(records, schema)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs expected {len(want)}"
    got.sort(key=lambda r: _sort_key(r, schema))
    want.sort(key=lambda r: _sort_key(r, schema))
    for g, w in zip(got, want):
        ok = all(_close(a, b, f.dataType) for a, b, f in zip(g, w, schema.fields))
        assert ok, f"row differs:\n spark    {g}\n expected {w}"
