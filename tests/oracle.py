"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("history", "prices", "cold_prices", "landed_products", "payloads", "ticker_rules",
          "zones", "hotspots", "density", "scan_points")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def _rows(rows, digits):
    return [tuple(_canon(v, digits) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_matches(spark_df, con, sql: str, ordered: bool = False, digits: int = 9):
    """Same columns and the same multiset of rows (in order when ``ordered``)."""
    expected_rel = con.sql(sql)
    expected_cols = list(expected_rel.columns)
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = _rows(spark_df.collect(), digits)
    want = _rows(expected_rel.fetchall(), digits)
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: got {g}, expected {w}"
