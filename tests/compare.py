"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

SOURCE_TABLES = ("user_invoices", "subscription_events", "coupons", "subscription_stats",
                 "churned_subscriptions", "subscription_snapshots", "invoice_plans", "plan_prices")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, source_dir: str, digits: int = 6,
                     columns: list[str] | None = None) -> int:
    """Assert the Spark frame and the SQL return the same bag of rows."""
    cols, expected = duckdb_rows(sql, source_dir)
    names = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in names], (cols, names)
    got = [tuple(r) for r in spark_df.select(*names).collect()]
    a, b = normalized(got, digits), normalized(expected, digits)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(expected)} sql rows\n"
            f"missing from spark: {missing}\nunexpected in spark: {extra}")
    return len(got)
