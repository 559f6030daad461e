"""Nights ingested one after another, in one run or several, and histories tagged anew."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import baselines
from shelfsignals.operators import history as hist
from shelfsignals.operators import indices, quality
from shelfsignals.plans import nights, signals, storage
from shelfsignals.sources.tables import read_table

from .conftest import data_root

NIGHTS = [dt.date(2026, 11, 1), dt.date(2026, 11, 2), dt.date(2026, 11, 3)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _tables(spark, root, landed):
    """A made-up catalog of one product whose price was 10, 12 and 11."""
    old = [(dt.datetime(2026, 10, d, 18), p) for d, p in ((1, 10), (2, 12), (3, 11))]
    history = spark.createDataFrame(
        [(t, t, "Zepto", "zepto_BLR_IND", "p1", "Milk", "Dairy", "Amul", p, p, True, "X", t) for t, p in old],
        "observed_at timestamp, effective_at timestamp, platform_name string, store_id string, product_id string, "
        "product_name string, category string, brand_name string, listed_price int, discount_price int, "
        "stock_status boolean, parent_ticker string, timestamp timestamp")
    history = history.select(*[F.col(f.name).cast(f.dataType) if f.name in history.columns
                               else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields])
    history.write.parquet(f"{root}/history.parquet")
    storage.price_rows_of_history(history).write.parquet(f"{root}/prices.parquet")
    spark.createDataFrame([(1, 1, "amul", "AMUL")], "tier int, priority int, pattern string, ticker string") \
        .write.parquet(f"{root}/ticker_rules.parquet")
    _land(spark, root, landed)


def _land(spark, root, landed):
    rows = [(dt.datetime.combine(d, dt.time(18)), "Zepto", "BLR_IND", 0, i, "s", "p1" if p else None, "Milk", "Amul",
             "Dairy", p, p, True) for i, (d, p) in enumerate(landed)]
    spark.createDataFrame(rows, schemas.LANDED).write.mode("append").parquet(f"{root}/landed_products.parquet")


def test_a_night_counts_in_the_next_nights_checks(spark, tmp_path):
    root, place = str(tmp_path / "in"), str(tmp_path / "wh")
    # 13.4 is within three deviations of the three old prices; it widens the range for 15.0.
    _tables(spark, root, [(NIGHTS[0], 13.4), (NIGHTS[1], None)])
    nights.ingest_nights(spark, root, place)
    _land(spark, root, [(NIGHTS[2], 15.0)])
    got = nights.ingest_nights(spark, root, place)
    assert [float(r.discount_price) for r in got.orderBy("observed_at").collect()] == [10, 12, 11, 13.4, 15.0]
    wh = nights.open_nights(spark, root, place)
    assert [(r.accepted, r.failed) for r in nights.ledger(wh).orderBy("observed_date").collect()] == [
        (1, False), (0, True), (1, False)]
    assert wh.hot().count() == 5
    assert _rows(nights.ingest_nights(spark, root)) == _rows(got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_counts_give_the_outlier_baseline(spark, scale):
    history = signals.load_current_history(spark, data_root(scale), through=None)
    want = {r.product_id: r for r in quality.outlier_baseline(history).collect()}
    # Counted in two parts, with rows counted too often and taken back again.
    early = history.where("observed_at < '2026-10-01 00:00:00'")
    counts = baselines.add_counts(baselines.price_counts(history), baselines.price_counts(early),
                                  baselines.price_counts(early, -1))
    got = {r.product_id: r for r in baselines.baseline_of_counts(counts).collect()}
    assert got.keys() == want.keys()
    for product, row in got.items():
        assert (row.hist_rows, row.hist_median) == (want[product].hist_rows, want[product].hist_median)
        assert row.hist_std == pytest.approx(want[product].hist_std, rel=1e-9, abs=1e-9)


def test_stored_counts_follow_the_ingested_history(spark, tmp_path):
    place = str(tmp_path / "wh")
    got = nights.ingest_nights(spark, data_root("odd"), place)
    wh = nights.open_nights(spark, data_root("odd"), place)
    stored = baselines.StoredBaseline(wh)
    assert _rows(stored.counts().drop("product_bucket")) == _rows(baselines.price_counts(got))
    # A night that was cut off after booking, before it entered the ledger, is booked once.
    batch = got.where("discount_price is not null").limit(5)
    stored.book(batch, batch.limit(0), "again")
    once = _rows(stored.counts().drop("product_bucket"))
    stored.book(batch, batch.limit(0), "again")()
    assert _rows(stored.counts().drop("product_bucket")) == once != _rows(baselines.price_counts(got))


def test_nights_keep_one_row_per_key(spark):
    root = data_root("odd")
    got = nights.ingest_nights(spark, root)
    keys = got.groupBy(*schemas.HISTORY_KEY).count()
    assert keys.where("count > 1").count() == 0
    before = signals.load_current_history(spark, root)
    assert before.join(got, list(schemas.HISTORY_KEY), "left_anti").count() == 0


def test_retagged_tickers_depend_on_labels_alone(spark):
    root = data_root("odd")
    got = storage.retag_history(spark, root)
    current = signals.load_current_history(spark, root, through=None)
    assert got.count() == current.count()
    assert got.where("parent_ticker is null").count() == 0
    labels = current.drop("parent_ticker").join(got, list(schemas.HISTORY_KEY))
    several = labels.groupBy("brand_name", "product_name", "platform_name", "store_id").agg(
        F.count_distinct("parent_ticker").alias("n"))
    assert several.where("n > 1").count() == 0


def test_delivered_index_equals_the_point_in_time_index(spark):
    root = data_root("odd")
    history = read_table(spark, root, "history")
    got = {r.observed_date: r for r in signals.index_revisions(spark, root).collect()}
    current = {r.observed_date: r.index_value for r in signals.inflation_index(spark, root).collect()}
    assert {d: r.current_value for d, r in got.items()} == current
    days = sorted(got)
    for day in [days[0], days[1], days[len(days) // 2], days[-1]]:
        t = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1, 30)).isoformat(sep=" ")
        known = hist.point_in_time(history, t).where(F.col("observed_at") <= F.lit(t).cast("timestamp"))
        want = {r.observed_date: r.index_value for r in indices.inflation_index(known).collect()}.get(day)
        assert got[day].delivered_value == want


def test_nights_work_out_current_history_once(spark, tmp_path):
    root, place = data_root("odd"), str(tmp_path / "wh")
    wh = nights.open_nights(spark, root, place, ("history", "prices", "cold_prices"))
    assert _rows(wh.history().drop("observed_date")) == _rows(hist.current_history(read_table(spark, root, "history")))
    for rows, source in ((wh.history(), "history.parquet"), (wh.cold(), "cold_prices.parquet")):
        assert rows.inputFiles() and not any(source in file for file in rows.inputFiles())
