"""The dashboard's federated reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfsignals.functions.classify import TARGET_ZONES
from shelfsignals.operators import filters, indices, stockouts
from shelfsignals.plans import dashboard

from .conftest import data_root
from .oracle import assert_matches, duck


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_federated_brand_stockouts_matches_reference(spark, scale_name):
    root = data_root(scale_name)
    assert_matches(dashboard.federated_brand_stockouts(spark, root), duck(root),
                   dashboard.FEDERATED_BRAND_STOCKOUTS_SQL)


def test_dashboard_series_are_consistent(spark):
    root = data_root("sf0.01")
    series = dashboard.dashboard_signals(spark, root)
    assert series.columns == dashboard.SERIES_COLUMNS
    signals = {r.signal for r in series.select("signal").distinct().collect()}
    assert signals == {"brand_oos_rate", "zone_sr", "zone_svv_ema", "staples_index",
                       "staples_drift", "staples_volatility", "inflation_index", "inflation_dod",
                       "spread_pct"}
    brand = series.where(F.col("signal") == "brand_oos_rate").count()
    assert brand == dashboard.federated_brand_stockouts(spark, root).count()
    mumbai = dashboard.dashboard_signals(spark, root, city="Mumbai")
    zones = {r.series for r in mumbai.where("signal = 'zone_sr'").select("series").distinct()
             .collect()}
    assert zones == {"Lower Parel"}
    spread = [d.where("signal = 'spread_pct'").count() for d in (series, mumbai)]
    assert spread[0] == spread[1] > 0


@pytest.mark.parametrize("city", [None, "Mumbai", "Other"])
def test_dated_series_equal_the_single_signals(spark, city):
    root = data_root("odd")
    rows = dashboard.federated_rows(spark, root, city).cache()
    zones = stockouts.stockout_velocity(stockouts.zone_stockouts(filters.keep_target_zones(rows, TARGET_ZONES)))
    staples, inflation = indices.staples_index(rows), indices.inflation_index(rows)
    expected = {
        "brand_oos_rate": stockouts.brand_stockouts(rows).select(
            "observed_date", F.concat_ws(" | ", "platform_name", "brand_name"), "oos_rate"),
        "zone_sr": zones.select("observed_date", "zone", "sr"),
        "zone_svv_ema": zones.select("observed_date", "zone", "svv_ema"),
        "staples_index": staples.select("observed_date", F.lit("all"), "index_value"),
        "staples_drift": staples.select("observed_date", F.lit("all"), "drift_dod"),
        "staples_volatility": staples.select("observed_date", F.lit("all"), "volatility_7d"),
        "inflation_index": inflation.select("observed_date", F.lit("all"), "index_value"),
        "inflation_dod": inflation.select("observed_date", F.lit("all"), "inflation_dod")}
    found = {}
    for signal, date, series, value in dashboard.dashboard_signals(spark, root, city).where("signal <> 'spread_pct'").collect():
        found.setdefault(signal, {})[date, series] = value
    for signal, frame in expected.items():
        assert found.get(signal, {}) == pytest.approx({(d, s): v for d, s, v in frame.collect()}), signal
