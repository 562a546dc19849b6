"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("shipments", "shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews",
          "products", "category_translation", "listings", "restaurants", "country_codes", "players")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, float, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(round(x, 6)) if isinstance(x, float) else str(x))
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql: str) -> None:
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {g} != {w}"
