"""Tier reads, merges, tiering and feeds against reference queries; reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import indices, stockouts
from shelfsignals.operators import storage as merges
from shelfsignals.plans import storage
from shelfsignals.sources import tiers
from shelfsignals.sources.warehouse import Warehouse

from .conftest import data_root
from .oracle import assert_matches, duck

CASES = {
    "scan_hot_window": (storage.scan_hot_window, storage.SCAN_HOT_WINDOW_SQL),
    "scan_cold_archive": (storage.scan_cold_archive, storage.SCAN_COLD_ARCHIVE_SQL),
    "federate_tiers": (storage.federate_tiers, storage.FEDERATE_TIERS_SQL),
    "tier_provenance": (storage.tier_provenance, storage.TIER_PROVENANCE_SQL),
    "reconcile_tiers": (storage.reconcile_tiers, storage.RECONCILE_TIERS_SQL),
    "sync_prices": (storage.sync_prices, storage.SYNC_PRICES_SQL),
    "backfill_prices": (storage.backfill_prices, storage.BACKFILL_PRICES_SQL),
    "archive_cold": (storage.archive_cold, storage.ARCHIVE_COLD_SQL),
    "purge_hot": (storage.purge_hot, storage.PURGE_HOT_SQL),
    "tier_offload": (storage.tier_offload, storage.TIER_OFFLOAD_SQL),
    "export_stockout_feed": (storage.export_stockout_feed, storage.EXPORT_STOCKOUT_FEED_SQL),
    "export_inflation_feed": (storage.export_inflation_feed, storage.EXPORT_INFLATION_FEED_SQL),
    "export_dates": (storage.export_dates, storage.EXPORT_DATES_SQL),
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


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_offload_rerun_changes_nothing(spark):
    root = data_root("odd")
    wh = Warehouse.fresh(spark, "offload-rerun").import_tables(root, ["prices", "cold_prices"])
    storage.offload(wh)
    cold1, hot1 = _sorted(wh.cold()), _sorted(wh.hot())
    storage.offload(wh)
    assert _sorted(wh.cold()) == cold1
    assert _sorted(wh.hot()) == hot1
    cutoff = tiers.cutoff_of(tiers.DEFAULT_AS_OF)
    assert wh.hot().where(F.col("timestamp") < F.lit(cutoff).cast("timestamp")).count() == 0


def _listings(spark, days, price=1):
    """Made-up hot rows: two products on each of ``days`` of January 2026."""
    rows = [(dt.datetime(2026, 1, day, 10), "s", None, "Zepto", p, p, price, price, None, None, True)
            for day in days for p in ("a", "b")]
    plain = spark.createDataFrame(rows, "timestamp timestamp, store_id string, parent_ticker string, platform_name string, "
                                  "product_id string, product_name string, listed_price int, discount_price int, "
                                  "category string, brand_name string, stock_status boolean")
    return plain.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PRICES.fields])


def _files(wh, table):
    return {os.path.join(folder, f) for folder, _, files in os.walk(wh.path(table)) for f in files if f[0] not in "._"}


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), buckets=64)
    storage.mirror_to_hot(wh, _listings(spark, [1, 2]))
    before = _files(wh, "prices")
    storage.mirror_to_hot(wh, _listings(spark, [2], price=5).where("product_id = 'a'"))
    assert len(before - _files(wh, "prices")) == 1
    assert sorted((r.timestamp.day, r.product_id, int(r.discount_price)) for r in wh.hot().collect()) == [
        (1, "a", 1), (1, "b", 1), (2, "a", 5), (2, "b", 1)]


def test_emptied_cells_stay_empty(spark, tmp_path):
    root, place = str(tmp_path / "in"), str(tmp_path / "wh")
    _listings(spark, [1, 2]).write.parquet(f"{root}/prices.parquet")
    wh = Warehouse(spark, place).import_tables(root, ["prices"])
    merges.merge_into(wh, "prices", wh.hot().where("day(timestamp) = 1"), merges.delete_keys(schemas.PRICES_KEY))
    for seen in (wh, Warehouse(spark, place).import_tables(root, ["prices"])):
        assert sorted((r.timestamp.day, r.product_id) for r in seen.hot().collect()) == [(2, "a"), (2, "b")]


def test_a_merge_cut_off_while_replacing_is_finished_by_its_token(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    storage.mirror_to_hot(wh, _listings(spark, [1, 2]))
    replace = merges.replace_cells

    def lost(wh, table, rows, cells, compression=None):
        replace(wh, table, rows.limit(0), cells)  # the old partitions are gone, the new ones not there yet
        raise RuntimeError("lost")

    monkeypatch.setattr(merges, "replace_cells", lost)
    with pytest.raises(RuntimeError, match="lost"):
        storage.mirror_to_hot(wh, _listings(spark, [2], price=5), token="n1")
    monkeypatch.setattr(merges, "replace_cells", replace)
    storage.mirror_to_hot(wh, _listings(spark, [2], price=5), token="n1")
    assert sorted((r.timestamp.day, int(r.discount_price)) for r in wh.hot().collect()) == [(1, 1), (1, 1), (2, 5), (2, 5)]


def test_jobs_continue_in_a_lasting_warehouse(spark, tmp_path):
    root, place = data_root("odd"), str(tmp_path / "wh")
    storage.upsert_history(spark, root, place)
    # The landed rows are in the warehouse's history alone, so the mirrored tier shows that it was used.
    hot = storage.sync_prices(spark, root, warehouse=place)
    assert {(r.timestamp, r.store_id, r.product_id) for r in hot.collect()} >= {
        (r.observed_at, r.store_id, r.product_id) for r in Warehouse(spark, place).read("history").where(
            "effective_at >= '2026-11-27 00:00:00'").collect()}
    archived = _sorted(storage.tier_offload(spark, root, warehouse=place))
    assert _sorted(storage.tier_offload(spark, root, warehouse=place)) == archived
    wh = Warehouse(spark, place).import_tables(root, ["prices"])
    assert wh.hot().where("timestamp < '2026-11-01 00:00:00'").count() == 0 and wh.hot().count() > 0


def test_upsert_history_is_idempotent(spark):
    root = data_root("odd")
    first = _sorted(storage.upsert_history(spark, root))
    wh = Warehouse.fresh(spark, "upsert-twice").import_tables(root, ["history"])
    from shelfsignals.operators import quality
    from shelfsignals.sources.tables import read_table
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    batch = quality.resolve_ticker(
        quality.stamp_observations(read_table(spark, root, "landed_products")), rules)
    batch = batch.where(F.col("product_id").isNotNull() & F.col("discount_price").isNotNull())
    rows = storage.history_rows(storage.one_row_per_key(batch))
    storage.upsert_history_rows(wh, rows)
    storage.upsert_history_rows(wh, rows)
    assert _sorted(wh.history().select(*schemas.HISTORY_BASE_COLUMNS)) == first
    keys = wh.history().groupBy("observed_at", "platform_name", "store_id", "product_id").count()
    assert keys.where("count > 1").count() == 0


def test_delivery_manifest_counts_rows(spark):
    root = data_root("sf0.01")
    m = storage.delivery_manifest(spark, root)
    got = {r.feed: r.total for r in m.groupBy("feed").agg(F.sum("rows").alias("total")).collect()}
    assert got["stockout"] == storage.export_stockout_feed(spark, root).count()
    assert got["inflation"] == storage.export_inflation_feed(spark, root).count()
    assert m.where("files < 1 OR size_kb <= 0").count() == 0
    assert m.where("length(month) <> 2 OR length(day) <> 2").count() == 0


def test_changed_and_damaged_deliveries_are_noticed(spark, tmp_path, monkeypatch):
    # Made-up stockout rates of two days.
    def rates(oos):
        return spark.createDataFrame([(dt.date(2026, 1, d), "Zepto", b, 10, n, 10.0 * n) for d, b, n in ((1, "a", 1), (2, "a", oos), (2, "b", 3))],
                                     "observed_date date, platform_name string, brand_name string, total_products long, "
                                     "oos_products long, oos_rate double")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert storage.deliver(wh, "stockout", rates(2)) == []
    assert storage.deliver(wh, "stockout", rates(2).orderBy("brand_name")) == []
    assert storage.deliver(wh, "stockout", rates(5)) == ["2026-01-02"]
    write = storage.write_feed
    monkeypatch.setattr(storage, "write_feed", lambda wh, feed, rows: write(wh, feed, rows.where("brand_name = 'a'")))
    with pytest.raises(storage.DeliveryError, match="1 dates did not read back, first 2026-01-02"):
        storage.deliver(wh, "stockout", rates(5))


def _small_history(spark, tmp_path) -> str:
    """Tables with one observation, stored with an outdated ticker."""
    at = dt.datetime(2026, 11, 2, 18)
    row = (at, at, "Zepto", "zepto_BLR_IND", "p1", "Amul Milk", "Dairy", "Amul", Decimal(30), Decimal(28), True, "OLD", at, None, None)
    root = str(tmp_path)
    spark.createDataFrame([row], schemas.HISTORY).write.parquet(f"{root}/history.parquet")
    spark.createDataFrame([], schemas.PRICES).write.parquet(f"{root}/prices.parquet")
    spark.createDataFrame([(1, 1, "amul", "NEW")], schemas.TICKER_RULES).write.parquet(f"{root}/ticker_rules.parquet")
    return root


def test_delivery_works_out_current_history_once(spark, tmp_path, monkeypatch):
    read = []
    for module, name in ((stockouts, "brand_stockouts"), (indices, "inflation_index")):
        signal = getattr(module, name)
        monkeypatch.setattr(module, name, lambda rows, signal=signal: read.append(set(rows.inputFiles())) or signal(rows))
    manifest = storage.delivery_manifest(spark, _small_history(spark, tmp_path))
    assert sorted((r["feed"], r["rows"]) for r in manifest.collect()) == [("inflation", 1), ("stockout", 1)]
    assert read[0] == read[1] and not any("history.parquet" in file for file in read[0])


def test_retagging_works_out_current_history_once(spark, tmp_path, monkeypatch):
    read = []
    history = Warehouse.history
    monkeypatch.setattr(Warehouse, "history", lambda wh: read.append(1) or history(wh))
    tags = storage.retag_history(spark, _small_history(spark, tmp_path), str(tmp_path / "warehouse"))
    assert [(r["old_ticker"], r["parent_ticker"]) for r in tags.collect()] == [("OLD", "NEW")]
    assert [r["parent_ticker"] for r in spark.read.parquet(str(tmp_path / "warehouse/history")).where("product_id is not null").collect()] == ["NEW"]
    assert len(read) == 1


def test_overlaid_dates_are_dealt_once(spark, tmp_path, monkeypatch):
    def observed(product, written, price):  # made-up observations of one evening
        at = dt.datetime(2026, 11, 2, 18)
        return (at, at + dt.timedelta(hours=written), "Zepto", "zepto_BLR_IND", product, "Milk", "Dairy", "Amul",
                Decimal(price), Decimal(price), True, "AMUL", at, None, None)

    stored = [observed("versions", 1, 10), observed("versions", 2, 11), observed("versions", 2, 11), observed("replaced", 9, 20)]
    spark.createDataFrame(stored, schemas.HISTORY).write.parquet(str(tmp_path / "in/history.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh")).import_tables(str(tmp_path / "in"), ["history"])
    plans, write = [], merges.write_partitioned

    def planned(rows, path, **how):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path, **how)

    monkeypatch.setattr(merges, "write_partitioned", planned)
    new = spark.createDataFrame([observed("replaced", 1, 21), observed("added", 1, 30)], schemas.HISTORY)
    merges.overlay_dates(wh, "history", new, [dt.date(2026, 11, 2)])
    assert sorted((r["product_id"], int(r["discount_price"])) for r in wh.history().collect()) == [
        ("added", 30), ("replaced", 21), ("versions", 11)]
    assert [plan.count("Exchange") for plan in plans] == [1]
