"""Streams end where the batch jobs end, whatever the batching, and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.plans import ingest
from shelfsignals.sources.streams import stream_table
from shelfsignals.sources.tables import read_table
from shelfsignals.sources.warehouse import Warehouse
from shelfsignals.streaming import jobs

from .conftest import data_root
from .oracle import assert_matches, duck


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_into_files(spark, df, folder, parts, seed=7):
    """Write ``df`` as ``parts`` files in shuffled row order, one file per write."""
    rng = random.Random(seed)
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    order = list(range(parts))
    rng.shuffle(order)
    for i, p in enumerate(order):
        (tagged.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))
    return folder


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_stream_sync_prices_matches_reference(spark, scale_name):
    root = data_root(scale_name)
    assert_matches(jobs.stream_sync_prices(spark, root), duck(root), jobs.STREAM_SYNC_PRICES_SQL)


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_stream_brand_stockouts_matches_reference(spark, scale_name):
    root = data_root(scale_name)
    assert_matches(jobs.stream_brand_stockouts(spark, root), duck(root),
                   jobs.STREAM_BRAND_STOCKOUTS_SQL)


def test_mirror_streams_survive_restart_and_any_order(spark, tmp_path):
    root = data_root("odd")
    src = str(tmp_path / "src")
    history = read_table(spark, root, "history")
    folder = os.path.join(src, "history.parquet")
    parts = 5
    _split_into_files(spark, history, folder, parts)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    held = str(tmp_path / "held")
    os.makedirs(held)
    for f in files[3:]:
        os.rename(os.path.join(folder, f), os.path.join(held, f))

    wh = Warehouse.fresh(spark, "restart-sync").import_tables(root, ["prices"])
    feed_wh = Warehouse.fresh(spark, "restart-feed")
    jobs.sync_prices_stream(spark, wh, stream_table(spark, src, "history", 1))
    jobs.brand_stockouts_stream(spark, feed_wh, stream_table(spark, src, "history", 1))
    for f in files[3:]:
        os.rename(os.path.join(held, f), os.path.join(folder, f))
    jobs.sync_prices_stream(spark, wh, stream_table(spark, src, "history", 1))
    jobs.brand_stockouts_stream(spark, feed_wh, stream_table(spark, src, "history", 1))

    con = duck(root)
    assert_matches(wh.hot(), con, jobs.STREAM_SYNC_PRICES_SQL)
    assert_matches(jobs.read_stockout_feed(feed_wh), con, jobs.STREAM_BRAND_STOCKOUTS_SQL)


def test_landed_stream_equals_batch_after_restart(spark, tmp_path):
    root = data_root("odd")
    src = str(tmp_path / "src")
    landed = read_table(spark, root, "landed_products")
    folder = os.path.join(src, "landed_products.parquet")
    _split_into_files(spark, landed, folder, 4)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    held = str(tmp_path / "held")
    os.makedirs(held)
    for f in files[2:]:
        os.rename(os.path.join(folder, f), os.path.join(held, f))

    store = ingest.open_store(spark, root, "restart-landed")
    jobs.landed_stream(store, stream_table(spark, src, "landed_products", 1))
    for f in files[2:]:
        os.rename(os.path.join(held, f), os.path.join(folder, f))
    jobs.landed_stream(store, stream_table(spark, src, "landed_products", 1))
    # Replaying a micro-batch (same epoch, same rows) changes nothing.
    landed_parts = spark.read.parquet(store.wh.path("landed"))
    first_epoch = landed_parts.where(F.col("epoch") == "stream-0").select(*landed.columns)
    replay = spark.createDataFrame(first_epoch.collect(), landed.schema)
    store.ingest(replay, "stream-0")

    batch = ingest.open_store(spark, root, "batch-landed")
    batch_accepted = batch.ingest(landed, "batch")
    assert _rows(jobs.accepted_rows(store)) == _rows(ingest.written_rows(batch, batch_accepted))
    assert _rows(store.quarantine()) == _rows(batch.quarantine())
    assert _rows(store.wh.history()) == _rows(batch.wh.history())
    assert _rows(store.wh.hot()) == _rows(batch.wh.hot())


def test_ingest_batch_is_idempotent(spark):
    root = data_root("odd")
    store = ingest.open_store(spark, root, "rerun-landed")
    landed = read_table(spark, root, "landed_products")
    first = _rows(ingest.written_rows(store, store.ingest(landed, "b1")))
    quarantine = _rows(store.quarantine())
    second = _rows(ingest.written_rows(store, store.ingest(landed, "b1")))
    assert first == second
    assert _rows(store.quarantine()) == quarantine
    assert len(quarantine) > 0


@pytest.mark.parametrize("name", ["synced", "counted"])
def test_first_arrivals_are_dealt_once(spark, tmp_path, name):
    at = dt.datetime(2026, 11, 2, 18)
    row = (at, at, "Zepto", "zepto_BLR_IND", "p1", "Milk", "Dairy", "Amul", None, None, True, None, at, None, None)
    rows = spark.createDataFrame([row, row], schemas.HISTORY)
    changes = jobs.HistoryMirror(Warehouse(spark, str(tmp_path)), name).changes(rows)
    assert [r["sign"] for r in changes.collect()] == [1]
    assert changes._jdf.queryExecution().sparkPlan().toString().count("Window [") == 1


def test_mirror_stores_each_micro_batch_once(spark, tmp_path):
    at = dt.datetime(2026, 11, 2, 18)

    def rows(*versions):
        return spark.createDataFrame(
            [(at, at + dt.timedelta(hours=hour), "Zepto", "zepto_BLR_IND", product, "Milk", "Dairy", "Amul", None, None,
              stocked, None, at, None, None) for product, hour, stocked in versions], schemas.HISTORY)

    def absorb(epoch, *versions):
        seen = []
        mirror.absorb(rows(*versions), epoch, lambda changes: seen.extend(changes.collect()))
        return sorted((r["product_id"], r["sign"], r["stock_status"]) for r in seen)

    mirror = jobs.HistoryMirror(Warehouse(spark, str(tmp_path)), "counted", "stock_status")
    assert absorb(0, ("a", 1, True), ("b", 1, True), ("b", 1, True)) == [("a", 1, True), ("b", 1, True)]
    stored = set(tmp_path.rglob("*.parquet"))
    second = [("a", -1, True), ("a", 1, False), ("c", 1, True)]
    for _ in range(2):  # the second time as after a crash
        assert absorb(1, ("a", 2, False), ("b", 0, False), ("b", 1, True), ("c", 1, True)) == second
    assert absorb(2, ("a", 3, True), ("a", 1, True)) == [("a", -1, False), ("a", 1, True)]
    assert stored <= set(tmp_path.rglob("*.parquet"))
    assert sum(spark.read.parquet(str(p)).count() for p in tmp_path.rglob("*.parquet") if p.is_file()) == 7
