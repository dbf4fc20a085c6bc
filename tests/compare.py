"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "bike_trips", "access_log", "flight_lines", "trains", "train_stops", "premises",
    "terraces", "licences", "activities", "listings", "portal_pages", "topic_messages",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v, digits):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.asDict().items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def canon_rows(rows, digits=6):
    return sorted((tuple(_canon(v, digits) for v in r) for r in rows), key=repr)


def assert_same(df, sql: str, tables_dir: str, digits: int = 6):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, tables_dir)
    assert s_names == d_names, (s_names, d_names)
    a, b = canon_rows(s_rows, digits), canon_rows(d_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
