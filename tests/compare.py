"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["raw_customers", "raw_orders", "raw_order_items", "raw_products", "customer_deltas", "order_deltas",
          "order_item_deltas", "product_deltas", "warehouse_jobs", "model_replies", "revenue_targets",
          "column_registry"]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in r))


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def assert_same(spark_rows, duck, context=""):
    a, b = normalise(spark_rows), normalise(duck)
    assert len(a) == len(b), f"{context}: {len(a)} Spark rows against {len(b)} SQL rows"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    assert not bad, f"{context}: {len(bad)} rows differ, first {bad[:2]}"
