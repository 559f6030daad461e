"""Validation of landed products: reference queries and brute-force Python checks."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from shelfsignals.operators import quality
from shelfsignals.plans import validation

from .conftest import data_root
from .oracle import assert_matches, duck

CASES = {
    "stamp_observations": (validation.stamp_observations, quality.STAMP_OBSERVATIONS_SQL),
    "dedupe_products": (validation.dedupe_products, quality.DEDUPE_PRODUCTS_SQL),
    "check_price_bounds": (validation.check_price_bounds, quality.CHECK_PRICE_BOUNDS_SQL),
    "outlier_baseline": (validation.outlier_baseline, quality.OUTLIER_BASELINE_SQL),
    "price_outliers": (validation.price_outliers, quality.PRICE_OUTLIERS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_root(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_query(spark, scale, name):
    root, con = scale
    job, sql = CASES[name]
    assert_matches(job(spark, root), con, sql)


def _py_strip(s):
    return s.strip()


def _py_ticker(rules, brand, name, platform, store):
    brand = "Unknown" if not brand else brand
    b = _py_strip(brand)
    if b:
        for tier, _p, pattern, ticker in rules:
            if tier == 1 and re.match(pattern, b, re.IGNORECASE):
                return ticker
    n = _py_strip(name) if name else ""
    if n:
        for tier, _p, pattern, ticker in rules:
            if tier == 2 and re.search(pattern, n, re.IGNORECASE):
                return ticker
    plat, st = (platform or "").lower(), (store or "").lower()
    if "blinkit" in plat or "blinkit" in st or "grofers" in st:
        return "ZOMATO"
    if "swiggy" in plat or "swiggy" in st:
        return "SWIGGY"
    return "UNLISTED"


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_ticker_resolution_matches_python_regex(spark, scale_name):
    root = data_root(scale_name)
    rules = quality.compile_ticker_rules(spark.read.parquet(f"{root}/ticker_rules.parquet"))
    rows = validation.stamped_landed(spark, root).select(
        "brand_name", "product_name", "platform_name", "store_id", "parent_ticker").collect()
    for r in rows:
        want = _py_ticker(rules, r.brand_name, r.product_name, r.platform_name, r.store_id)
        assert r.parent_ticker == want, (r, want)


def test_ticker_rules_on_built_rows(spark):
    rules = [(1, 1, r"kaveri", "KAVRIND"), (1, 2, r"nandi\b", "NANDIAGRO"),
             (1, 3, r"lotus\s+valley", "LOTUSVAL"), (1, 4, r"vanya|vellum", "PINEWOOD"),
             (1, 5, r"unknown", "UNLISTED"), (1, 6, r"crème", "AMBROSIA"),
             (2, 1, r"\bhoney\b", "TARANGCON"), (2, 2, r"\bbiscuits?\b", "SURYODAY")]
    data = [  # brand, name, platform, store, expected
        ("  Kaveri Dairy", "x", "Zepto", "zepto_BLR_IND", "KAVRIND"),
        ("Nandini", "x", "Zepto", "zepto_BLR_IND", "UNLISTED_FALLBACK"),
        ("LOTUS  VALLEY", "x", "Zepto", "zepto_BLR_IND", "LOTUSVAL"),
        ("Vellum Co", "x", "Zepto", "zepto_BLR_IND", "PINEWOOD"),
        (None, "Pure Honey 500 g", "Blinkit", "blinkit_BLR_IND", "UNLISTED"),
        ("Acme", "Pure Honey 500 g", "Blinkit", "blinkit_BLR_IND", "TARANGCON"),
        ("Acme", "Honeycomb", "Blinkit", "blinkit_BLR_IND", "ZOMATO"),
        ("Acme", "Biscuit", "Swiggy Instamart", "swiggy_instamart_X", "SURYODAY"),
        ("Acme", "Chips", "Swiggy Instamart", "swiggy_instamart_X", "SWIGGY"),
        ("CRÈME co", "Chips", "Zepto", "zepto_X", "AMBROSIA"),
        ("Acme", "Chips", "Zepto", "grofers_1", "ZOMATO"),
    ]
    df = spark.createDataFrame([d[:4] for d in data],
                               "brand_name string, product_name string, platform_name string, "
                               "store_id string")
    got = [r.parent_ticker for r in quality.resolve_ticker(df, rules).collect()]
    want = [("UNLISTED" if d[4] == "UNLISTED_FALLBACK" else d[4]) for d in data]
    assert got == want


def test_required_and_bounds_order(spark):
    rows = [  # name, store, price, ticker, product_id -> reason
        (None, "s", 1.0, "T", "p", "Null or missing mandatory field: product_name"),
        ("n", "s", None, "T", "p", "Null or missing mandatory field: discount_price"),
        ("n", "s", 1.0, None, "p", "Null or missing mandatory field: parent_ticker"),
        (" \t", "s", 1.0, "T", "p", "Empty product_name"),
        ("n", " ", 1.0, "T", "p", "Empty store_id"),
        ("n", "s", 1.0, "　", "p", "Empty parent_ticker"),
        ("n", "s", 1.0, "T", "", "Empty product_id"),
        ("n", "s", 1.0, "T", None, "Empty product_id"),
        ("n", "s", 1.0, "T", "0", None),
        ("n", "s", float("nan"), "T", "p", "Price must be a valid float"),
    ]
    df = spark.createDataFrame([r[:5] for r in rows], "product_name string, store_id string, "
                               "discount_price double, parent_ticker string, product_id string")
    got = [r[0] for r in df.select(quality.required_reason(df)).collect()]
    assert got == [r[5] for r in rows]
    prices = spark.createDataFrame([(0.0,), (0.01,), (5000.0,), (5000.01,), (-3.0,)], "p double")
    got = [r[0] for r in prices.select(quality.bounds_reason(prices.p)).collect()]
    assert got == ["Price floor violation", None, None, "Price ceiling violation",
                   "Price floor violation"]


def test_outlier_example(spark):
    hist = spark.createDataFrame([("a", 50.0), ("a", 52.0), ("a", 54.0), ("b", 7.0), ("b", 7.0),
                                  ("b", 7.0), ("c", 1.0), ("c", 100.0)],
                                 "product_id string, discount_price double")
    base = quality.outlier_baseline(hist)
    landed = spark.createDataFrame(
        [("a", 56.0), ("a", 57.0), ("b", 700.0), ("c", 1000.0), ("d", 5.0), (None, 5.0),
         ("a", float("nan"))], "product_id string, discount_price double")
    out = {(r.product_id, r.discount_price): (r.is_outlier, r.z)
           for r in quality.price_outliers(landed, base).collect()}
    assert out[("a", 56.0)][0] is False and abs(out[("a", 56.0)][1] - 2.449489742783178) < 1e-9
    assert out[("a", 57.0)][0] is True and abs(out[("a", 57.0)][1] - 3.0618621784789726) < 1e-9
    assert out[("b", 700.0)] == (False, None)
    assert out[("c", 1000.0)] == (False, None)
    assert out[("d", 5.0)] == (False, None)
    assert len(out) == 5
    assert not any(k[0] is None or math.isnan(k[1]) for k in out)


def test_ticker_rules_of_any_number_keep_their_order(spark):
    rules = spark.createDataFrame(
        [(1, k, f"brand{k}x", "AAA" if k % 2000 else "BBB") for k in range(6000)] + [(1, 6000, "brand.*", "CCC")],
        "tier int, priority int, pattern string, ticker string")
    compiled = quality.compile_ticker_rules(rules)
    assert len(compiled) < 10
    rows = spark.createDataFrame([("brand2000x",), ("brand5999x",), ("brandy",)], "b string")
    blank = F.lit("")
    got = rows.select(quality.ticker_expression(compiled, F.col("b"), blank, blank, blank)).collect()
    assert [r[0] for r in got] == ["BBB", "AAA", "CCC"]
