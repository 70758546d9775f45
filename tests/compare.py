"""Compare Spark results with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["inspections", "violations", "bestsellers", "sells", "frequents", "likes", "books", "search_requests", "search_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``tables_dir``."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """'' when equal, else a short description of the difference."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only spark: {list(only_a.elements())[:limit]}; only sql: {list(only_b.elements())[:limit]}"
    )
