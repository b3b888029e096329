"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb
import pandas as pd


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple("<NULL>" if x is None else str(x) for x in map(_value, rec))
            for rec in df.itertuples(index=False)]


TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
         "DOUBLE": "double", "BOOLEAN": "boolean", "HUGEINT": "bigint"}


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The same columns, types and rows; in the same order if the SQL ends by ordering them."""
    got = spark_df.toPandas()
    relation = con.sql(sql)
    assert list(got.columns) == relation.columns
    assert [kind for _, kind in spark_df.dtypes] == [TYPES[str(kind)] for kind in relation.types]
    a, b = rows_of(got), rows_of(relation.df())
    if not re.search(r"ORDER BY [^()]*$", sql):
        a, b = sorted(a), sorted(b)
    if a != b:
        only_a = sorted(set(a) - set(b))[:5]
        only_b = sorted(set(b) - set(a))[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark {only_a}; only sql {only_b}")
    return len(a)
