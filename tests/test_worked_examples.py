"""Company and brand signals on small made-up histories whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import companies, platforms, vintages


def _history(spark, rows):
    """Rows of ``(day, product, price, in stock)`` of one brand and company."""
    frame = spark.createDataFrame(
        [(dt.datetime(2026, 1, day, 18, n % 60), "Zepto", "s", product, "Amul", price, stock, "DAIRY")
         for n, (day, product, price, stock) in enumerate(rows)],
        "observed_at timestamp, platform_name string, store_id string, product_id string, brand_name string, "
        "discount_price int, stock_status boolean, parent_ticker string")
    return frame.select(*[F.col(f.name).cast(f.dataType) if f.name in frame.columns
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields])


def test_ticker_signals(spark):
    history = _history(spark, [(1, "a", 10, True), (1, "b", 40, True),
                               (2, "a", 20, True), (2, "b", 40, False), (2, "c", 5, True),
                               (4, "c", 5, True), (4, "c", None, False),
                               (5, "d", 90, True)])
    got = companies.ticker_signals(history).orderBy("observed_date").collect()
    assert [(r.observed_date.day, r.observations, r.matched_items) for r in got] == [(1, 2, 0), (2, 3, 2), (4, 2, 1), (5, 1, 0)]
    assert [r.oos_rate for r in got] == pytest.approx([0, 100 / 3, 50, 0])
    # On the second day one price doubled and the other stayed: the geometric mean is the root of 2.
    assert [r.price_change for r in got] == pytest.approx([0, math.sqrt(2) - 1, 0, 0])
    assert [r.price_index for r in got] == pytest.approx([100, *[100 * math.sqrt(2)] * 3])


def test_brand_price_index(spark):
    history = _history(spark, [(1, "a", 40, True), (1, "b", 60, False), (1, "c", None, True), (2, "a", 55, True),
                               (5, "a", 0, True), (6, "a", 0, True), (7, "a", 20, True)])
    got = companies.brand_price_index(history).orderBy("observed_date").collect()
    assert [r.index_value for r in got] == pytest.approx([50, 55, 0, 0, 20])
    assert [r.drift_dod for r in got[:4]] == pytest.approx([0, 0.1, -1, 0])
    assert got[4].drift_dod is None


def test_platform_price_gaps(spark):
    history = _history(spark, [(1, "a", 100, True), (1, "b", 100, True), (1, "c", 121, False), (1, "d", 7, True)])
    shops = {"a": "Zepto", "b": " BLINKIT\u00a0", "c": "Swiggy", "d": "Zepto"}
    platform = F.create_map(*[F.lit(x) for pair in shops.items() for x in pair])[F.col("product_id")]
    history = history.withColumns({"platform_name": platform, "store_id": F.lit("blr_1"),
                                   "product_name": F.when(F.col("product_id") == "d", "Ghee").otherwise("Milk")})
    got = {r.platform: (r.city, r.shared_products, r.price_ratio) for r in platforms.platform_price_gaps(history).collect()}
    # The others' level is the root of 100 * 121 for the first two, and 100 for the third; nobody else sells ghee.
    assert {k: v[:2] for k, v in got.items()} == dict.fromkeys(["zepto", "blinkit", "swiggy"], ("Bangalore", 1))
    assert [got[k][2] for k in ("zepto", "blinkit", "swiggy")] == pytest.approx([100 / 110, 100 / 110, 1.21])


def test_discount_depth(spark):
    history = _history(spark, [(1, "a", 80, True), (1, "b", 100, True), (1, "c", 110, False), (2, "a", 100, True)])
    got = platforms.discount_depth(history.withColumn("listed_price", F.lit(100).cast("decimal(10,2)"))).orderBy("observed_date")
    assert [tuple(r)[3:5] for r in got.collect()] == [(3, 1), (1, 0)]
    assert [x for r in got.collect() for x in tuple(r)[5:]] == pytest.approx([100 / 3, 20, 0, 0])


def test_feed_vintages(spark):
    def at(day, hour, minute):
        return F.lit(dt.datetime(2026, 1, day, hour, minute))
    seen = _history(spark, [(1, "a", 10, True), (1, "b", 10, True)])
    # Both products are in the delivery of the 2nd at 01:30, one written at that very minute. On the 3rd one turns out
    # to have been out of stock, and on the 5th the other loses its brand.
    first = seen.withColumn("effective_at", F.when(F.col("product_id") == "a", at(1, 19, 0)).otherwise(at(2, 1, 30)))
    sold_out = seen.where("product_id = 'a'").withColumns({"effective_at": at(2, 1, 31), "stock_status": F.lit(False)})
    unbranded = seen.where("product_id = 'b'").withColumns({"effective_at": at(4, 9, 0), "brand_name": F.lit(None).cast("string")})
    log = vintages.feed_vintages(first.union(first).union(sold_out).union(unbranded)).orderBy("delivered_at").collect()
    assert [(r.delivered_at, r.total_products, r.oos_products, r.oos_rate) for r in log] == [
        (dt.datetime(2026, 1, 2, 1, 30), 2, 0, 0.0), (dt.datetime(2026, 1, 3, 1, 30), 2, 1, 50.0),
        (dt.datetime(2026, 1, 5, 1, 30), 1, 1, 100.0)]
