"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=sort_key)
