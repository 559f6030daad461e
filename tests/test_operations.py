"""The nightly cycle: one run or several, cut off or not, leaves the same warehouse and heartbeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import indices, stockouts
from shelfsignals.plans import nights, operations, storage
from shelfsignals.sources import tiers
from shelfsignals.sources.tables import read_table

from .conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """The small dirty tables with two nights more: one right behind the others without a valid price, one later."""
    source, root = data_root("odd"), str(tmp_path_factory.mktemp("catalog"))
    for name in ("history", "prices", "cold_prices", "ticker_rules"):
        read_table(spark, source, name).write.parquet(f"{root}/{name}.parquet")
    landed = read_table(spark, source, "landed_products")
    last = landed.agg(F.max(F.to_date("run_ts"))).first()[0]
    newest = landed.where(F.to_date("run_ts") == F.lit(last))
    free = newest.withColumns({"run_ts": F.col("run_ts") + F.expr("interval 1 day"), "discount_price": F.lit(0.0)})
    later = newest.withColumn("run_ts", F.col("run_ts") + F.expr("interval 9 days"))
    return root, landed.unionByName(free), later, last + dt.timedelta(days=1)


def test_nights_in_several_runs_equal_one_run(spark, catalog, tmp_path, monkeypatch):
    root, landed, later, bad_night = catalog
    landed.write.parquet(f"{root}/landed_products.parquet")
    place = str(tmp_path / "wh")
    # The first run is lost while it offloads the second night.
    calls = []

    def lost(wh, as_of):
        calls.append(as_of)
        if len(calls) == 2:
            raise RuntimeError("lost")
        storage.offload(wh, as_of)

    monkeypatch.setattr(operations, "offload", lost)
    with pytest.raises(RuntimeError, match="lost"):
        operations.nightly_operations(spark, root, place)
    monkeypatch.setattr(operations, "offload", storage.offload)
    operations.nightly_operations(spark, root, place)
    later.write.mode("append").parquet(f"{root}/landed_products.parquet")
    got = operations.nightly_operations(spark, root, place)
    once = str(tmp_path / "once")
    assert _rows(got) == _rows(operations.nightly_operations(spark, root, once))

    wh = nights.open_nights(spark, root, place, ("history", "prices", "cold_prices"))
    beats = {r.night: r for r in got.collect()}
    bad, newest = beats[bad_night], beats[max(beats)]
    assert (bad.run_status, bad.total_rows_committed, bad.platform_breakdown) == ("FAILED", 0, {})
    assert newest.run_status == "SUCCESS"
    assert newest.platform_breakdown == operations.rows_by_platform(wh.history())
    assert newest.total_rows_committed == wh.history().count()
    assert _rows(wh.history()) == _rows(nights.open_nights(spark, root, once).history())
    # Old prices are in the archive alone, and every price of the start is still in one of the tiers.
    cutoff = tiers.cutoff_of((dt.datetime.combine(max(beats), dt.time()) + dt.timedelta(days=1)).isoformat(sep=" "))
    assert wh.hot().where(F.col("timestamp") < F.lit(cutoff).cast("timestamp")).count() == 0
    kept = wh.hot().union(wh.cold()).select(*schemas.PRICES_KEY)
    assert read_table(spark, root, "prices").join(kept, list(schemas.PRICES_KEY), "left_anti").count() == 0
    # Both feeds say what the history says.
    days = F.date_format("observed_date", "yyyy-MM-dd")
    assert _rows(storage.read_feed(wh, "stockout")) == _rows(
        stockouts.brand_stockouts(wh.history()).withColumn("observed_date", days))
    assert _rows(storage.read_feed(wh, "inflation")) == _rows(
        indices.inflation_index(wh.history()).withColumn("observed_date", days))
