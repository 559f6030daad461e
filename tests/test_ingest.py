"""The landed-batch ingest against a plain-Python re-computation of every step."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfsignals.operators import quality
from shelfsignals.plans import ingest

from .conftest import data_root
from .oracle import duck
from .test_validation import _py_ticker

def KEY(r):
    return r["run_ts"], r["platform_name"], r["zone"], r["product_id"]


def _nulls_first(v):
    return (0, 0) if v is None else (1, v)


def _route(row, rules, baseline):
    name, store, price, ticker = (row["product_name"], row["store_id"], row["discount_price"],
                                  row["parent_ticker"])
    for col, val in (("product_name", name), ("store_id", store), ("discount_price", price),
                     ("parent_ticker", ticker)):
        if val is None:
            return f"Null or missing mandatory field: {col}"
    if not name.strip():
        return "Empty product_name"
    if not store.strip():
        return "Empty store_id"
    if not ticker.strip():
        return "Empty parent_ticker"
    if not row["product_id"]:
        return "Empty product_id"
    if math.isnan(price):
        return "Price must be a valid float"
    if price <= 0:
        return "Price floor violation"
    if price > 5000:
        return "Price ceiling violation"
    base = baseline.get(row["product_id"])
    if base and base[0] >= 3 and base[2] > 0.05 and abs(price - base[1]) / base[2] > 3:
        return "Z-Score outlier violation"
    return None


def _money(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_ingest_matches_python(spark, scale_name):
    root = data_root(scale_name)
    con = duck(root)
    cols = [c[0] for c in con.sql("SELECT * FROM landed_products").description]
    landed = [dict(zip(cols, r)) for r in con.sql("SELECT * FROM landed_products").fetchall()]
    baseline = {r[0]: (r[1], r[2], r[3]) for r in con.sql(quality.OUTLIER_BASELINE_SQL).fetchall()}
    rules = quality.compile_ticker_rules(spark.read.parquet(f"{root}/ticker_rules.parquet"))

    order = ("payload_seq", "ordinal", "product_name", "listed_price", "discount_price",
             "brand_name", "category", "stock_status", "source_store_id")
    kept, best = [], {}
    for r in landed:
        if r["product_id"] is None:
            kept.append(r)
            continue
        k = KEY(r)
        rank = tuple(_nulls_first(r[c]) for c in order)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    kept += [v[1] for v in best.values()]

    accepted, rejected = {}, []
    for r in kept:
        r = dict(r)
        r["store_id"] = r["platform_name"].lower().replace(" ", "_") + "_" + r["zone"]
        r["brand_name"] = r["brand_name"] or "Unknown"
        r["category"] = r["category"] or "General"
        r["parent_ticker"] = _py_ticker(rules, r["brand_name"], r["product_name"],
                                        r["platform_name"], r["store_id"])
        reason = _route(r, rules, baseline)
        if reason:
            rejected.append((r["run_ts"], r["product_id"], r["product_name"], reason))
        else:
            ts = r["run_ts"].replace(tzinfo=None)
            accepted[(ts, r["platform_name"], r["store_id"], r["product_id"])] = (
                ts, ts, r["platform_name"], r["store_id"], r["product_id"], r["product_name"],
                r["category"], r["brand_name"], _money(r["listed_price"]),
                _money(r["discount_price"]), r["stock_status"], r["parent_ticker"])

    got = {(r.observed_at, r.platform_name, r.store_id, r.product_id): tuple(r)
           for r in ingest.ingest_landed_batch(spark, root).collect()}
    assert got == accepted

    store = ingest.open_store(spark, root, "python-check")
    store.ingest(spark.read.parquet(f"{root}/landed_products.parquet"), "check")
    got_q = sorted(((r.rejected_at, r.product_id, r.product_name, r.reason)
                    for r in store.quarantine().collect()), key=repr)
    want_q = sorted(((t.replace(tzinfo=None), p, n, reason) for t, p, n, reason in rejected),
                    key=repr)
    assert got_q == want_q


def _prepared(spark, root):
    con = duck(root)
    cols = [c[0] for c in con.sql("SELECT * FROM landed_products").description]
    landed = [dict(zip(cols, r)) for r in con.sql("SELECT * FROM landed_products").fetchall()]
    baseline = {r[0]: (r[1], r[2], r[3]) for r in con.sql(quality.OUTLIER_BASELINE_SQL).fetchall()}
    rules = quality.compile_ticker_rules(spark.read.parquet(f"{root}/ticker_rules.parquet"))
    for r in landed:
        r["store_id"] = r["platform_name"].lower().replace(" ", "_") + "_" + r["zone"]
        r["parent_ticker"] = _py_ticker(rules, r["brand_name"], r["product_name"],
                                        r["platform_name"], r["store_id"])
        r["run_ts"] = r["run_ts"].replace(tzinfo=None)
    return con, landed, baseline, rules


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_split_quarantine_and_sink_match_python(spark, scale_name):
    from shelfsignals.plans import validation
    root = data_root(scale_name)
    _con, landed, baseline, rules = _prepared(spark, root)
    want = sorted(((r["run_ts"], r["platform_name"], r["zone"], r["payload_seq"], r["ordinal"],
                    r["product_id"], r["product_name"],
                    "quarantine" if _route(r, rules, baseline) else "valid",
                    _route(r, rules, baseline)) for r in landed), key=repr)
    got = sorted((tuple(r) for r in validation.split_quarantine(spark, root).collect()), key=repr)
    assert got == want
    sink = sorted((tuple(r) for r in ingest.quarantine_sink(spark, root).collect()), key=repr)
    assert sink == sorted(((w[0], w[5], w[6], w[8]) for w in want if w[7] == "quarantine"),
                          key=repr)


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_upsert_history_matches_python(spark, scale_name):
    from shelfsignals.operators.history import CURRENT_HISTORY_SQL
    from shelfsignals.plans import storage
    root = data_root(scale_name)
    con, landed, _baseline, _rules = _prepared(spark, root)
    hcols = [c[0] for c in con.sql(CURRENT_HISTORY_SQL).description][:12]
    merged = {}
    for row in con.sql(CURRENT_HISTORY_SQL).fetchall():
        rec = dict(zip(hcols, row[:12]))
        rec["observed_at"] = rec["observed_at"].replace(tzinfo=None)
        rec["effective_at"] = rec["effective_at"].replace(tzinfo=None)
        merged[(rec["observed_at"], rec["platform_name"], rec["store_id"],
                rec["product_id"])] = tuple(rec[c] for c in hcols)
    order = ("payload_seq", "ordinal", "product_name", "listed_price", "discount_price",
             "brand_name", "category", "stock_status", "source_store_id")
    best = {}
    for r in landed:
        if r["product_id"] is None or r["discount_price"] is None:
            continue
        k = (r["run_ts"], r["platform_name"], r["store_id"], r["product_id"])
        rank = tuple(_nulls_first(r[c]) for c in order)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)

    def money(x):
        return None if math.isnan(x) or abs(x) >= 1e8 else _money(x)
    for k, (_rank, r) in best.items():
        merged[k] = (r["run_ts"], r["run_ts"], r["platform_name"], r["store_id"],
                     r["product_id"], r["product_name"], r["category"], r["brand_name"],
                     money(r["listed_price"]), money(r["discount_price"]), r["stock_status"],
                     r["parent_ticker"])
    got = sorted((tuple(r) for r in storage.upsert_history(spark, root).collect()), key=repr)
    assert got == sorted(merged.values(), key=repr)
