"""Signal jobs against their DuckDB reference queries, on clean and dirty tables."""

from __future__ import annotations

import pytest

from shelfsignals.operators import (audits, companies, coverage, filters, history, indices, movements,
                                    platforms, reports, spreads, stockouts, vintages)
from shelfsignals.plans import signals, storage

from .conftest import data_root
from .oracle import assert_matches, duck

CASES = {
    "current_history": (signals.current_history, history.CURRENT_HISTORY_SQL, False),
    "scan_history": (signals.scan_history, history.SCAN_HISTORY_SQL, False),
    "conform_history": (signals.conform_history, history.CONFORM_HISTORY_SQL, False),
    "point_in_time": (signals.point_in_time, history.POINT_IN_TIME_SQL, False),
    "staple_sector": (signals.staple_sector_map, filters.STAPLE_SECTOR_SQL, False),
    "store_zone": (signals.store_zone_map, filters.STORE_ZONE_SQL, False),
    "store_city": (signals.store_city_map, filters.STORE_CITY_SQL, False),
    "filter_staples": (signals.filter_staples, filters.FILTER_STAPLES_SQL, False),
    "filter_city": (signals.filter_city, filters.FILTER_CITY_SQL, False),
    "filter_target_zones": (signals.filter_target_zones, filters.FILTER_TARGET_ZONES_SQL, False),
    "brand_stockouts": (signals.brand_stockouts, stockouts.BRAND_STOCKOUTS_SQL, False),
    "city_brand_stockouts": (signals.city_brand_stockouts, stockouts.CITY_BRAND_STOCKOUTS_SQL,
                             False),
    "zone_stockouts": (signals.zone_stockouts, stockouts.ZONE_STOCKOUTS_SQL, False),
    "stockout_velocity": (signals.stockout_velocity, stockouts.STOCKOUT_VELOCITY_SQL, False),
    "platform_summary": (signals.platform_summary, stockouts.PLATFORM_SUMMARY_SQL, False),
    "sector_prices": (signals.sector_prices, indices.SECTOR_PRICES_SQL, False),
    "inflation_index": (signals.inflation_index, indices.INFLATION_INDEX_SQL, False),
    "staples_index": (signals.staples_index, indices.STAPLES_INDEX_SQL, False),
    "city_inflation_index": (signals.city_inflation_index, indices.CITY_INFLATION_INDEX_SQL,
                             False),
    "city_staples_index": (signals.city_staples_index, indices.CITY_STAPLES_INDEX_SQL, False),
    "point_in_time_inflation_index": (signals.point_in_time_inflation_index,
                                      indices.POINT_IN_TIME_INFLATION_INDEX_SQL, False),
    "latest_signal": (signals.latest_signal, indices.LATEST_SIGNAL_SQL, False),
    "latest_city_price": (signals.latest_city_price, spreads.LATEST_CITY_PRICE_SQL, False),
    "regional_spreads": (signals.regional_spreads, spreads.REGIONAL_SPREADS_SQL, False),
    "spread_alerts": (signals.spread_alerts, spreads.SPREAD_ALERTS_SQL, False),
    "top_spreads": (signals.top_spreads, spreads.TOP_SPREADS_SQL, True),
    "latest_feed": (signals.latest_feed, reports.LATEST_FEED_SQL, True),
    "latest_tickers": (signals.latest_tickers, reports.LATEST_TICKERS_SQL, True),
    "brand_stockout_report": (signals.brand_stockout_report, reports.BRAND_STOCKOUT_REPORT_SQL,
                              True),
    "brand_price_index": (signals.brand_price_index, companies.BRAND_PRICE_INDEX_SQL, False),
    "ticker_signals": (signals.ticker_signals, companies.TICKER_SIGNALS_SQL, False),
    "store_coverage": (signals.store_coverage, coverage.STORE_COVERAGE_SQL, False),
    "spread_report": (signals.spread_report, spreads.SPREAD_REPORT_SQL, False),
    "price_change_log": (signals.price_change_log, movements.PRICE_CHANGE_LOG_SQL, False),
    "stockout_streaks": (signals.stockout_streaks, movements.STOCKOUT_STREAKS_SQL, False),
    "platform_price_gaps": (signals.platform_price_gaps, platforms.PLATFORM_PRICE_GAPS_SQL, False),
    "discount_depth": (signals.discount_depth, platforms.DISCOUNT_DEPTH_SQL, False),
    "feed_vintages": (signals.feed_vintages, vintages.FEED_VINTAGES_SQL, False),
    "audit_tiers": (storage.audit_tiers, audits.AUDIT_TIERS_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_root(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_query(spark, scale, name):
    root, con = scale
    job, sql, ordered = CASES[name]
    assert_matches(job(spark, root), con, sql, ordered=ordered)
