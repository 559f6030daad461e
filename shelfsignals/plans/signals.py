"""Signal jobs over the observation history.

Each job takes ``(spark, root)``: it reads the tables under ``root``, takes
the current version of every history key, and returns the signal as a
DataFrame. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsignals.functions.classify import TARGET_ZONES, staple_sector, store_city, store_zone
from shelfsignals import schemas
from shelfsignals.operators import (as_known, companies, coverage, filters, history as hist, indices, movements,
                                    platforms, quality, reports, revisions, spreads, stockouts, vintages)
from shelfsignals.sources.tables import read_table

DEFAULT_POINT_IN_TIME = "2026-10-15 00:00:00"


def load_current_history(spark: SparkSession, root: str, through: str | None = "stock_status") -> DataFrame:
    """Current history with its columns up to ``through``; most signals need no later ones."""
    return hist.current_history(read_table(spark, root, "history"), through)


def current_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per history key: the latest written version."""
    return load_current_history(spark, root, through=None)


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """The 11 analysis columns of current history."""
    return load_current_history(spark, root, through="parent_ticker").select(*schemas.ANALYSIS_COLUMNS)


def conform_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored history row in the current schema, repeats kept."""
    return hist.conform_history(read_table(spark, root, "history"))


def point_in_time(spark: SparkSession, root: str, t: str = DEFAULT_POINT_IN_TIME) -> DataFrame:
    """History as known at ``t`` (UTC)."""
    return hist.point_in_time(read_table(spark, root, "history"), t).select(
        *schemas.HISTORY_BASE_COLUMNS)


def staple_sector_map(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct category with its staple sector."""
    return filters.distinct_mapping(load_current_history(spark, root, "category"), "category", "sector",
                                    staple_sector)


def store_zone_map(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct store id with its scan zone."""
    return filters.distinct_mapping(read_table(spark, root, "history"), "store_id", "zone",
                                    store_zone)


def store_city_map(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct store id with its city."""
    return filters.distinct_mapping(read_table(spark, root, "history"), "store_id", "city",
                                    store_city)


def filter_staples(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_staples(load_current_history(spark, root, "category"))


def filter_city(spark: SparkSession, root: str, city: str = "Mumbai") -> DataFrame:
    return filters.filter_city(load_current_history(spark, root, "product_id"), city)


def filter_target_zones(spark: SparkSession, root: str) -> DataFrame:
    # Store ids are part of the history key, so the stored rows have the same ones.
    return filters.filter_target_zones(load_current_history(spark, root, "product_id"), TARGET_ZONES,
                                       read_table(spark, root, "history"))


def brand_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Daily out-of-stock rate per platform and brand."""
    return stockouts.brand_stockouts(load_current_history(spark, root))


def city_brand_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.city_brand_stockouts(load_current_history(spark, root)).select(
        "city", "observed_date", "platform_name", "brand_name", "total_products",
        "oos_products", "oos_rate")


def zone_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.zone_stockouts(load_current_history(spark, root))


def stockout_velocity(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.stockout_velocity(stockouts.zone_stockouts(load_current_history(spark, root)))


def platform_summary(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.platform_summary(load_current_history(spark, root))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.run_metrics(load_current_history(spark, root))


def approx_distinct_brand_products(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.approx_distinct_brand_products(load_current_history(spark, root))


def sector_prices(spark: SparkSession, root: str) -> DataFrame:
    return indices.sector_prices(load_current_history(spark, root))


def inflation_index(spark: SparkSession, root: str) -> DataFrame:
    return indices.inflation_index(load_current_history(spark, root))


def staples_index(spark: SparkSession, root: str) -> DataFrame:
    return indices.staples_index(load_current_history(spark, root))


def city_inflation_index(spark: SparkSession, root: str) -> DataFrame:
    h = load_current_history(spark, root).withColumn("city", store_city("store_id"))
    return indices.inflation_index(h, keys=["city"])


def city_staples_index(spark: SparkSession, root: str) -> DataFrame:
    h = load_current_history(spark, root).withColumn("city", store_city("store_id"))
    return indices.staples_index(h, keys=["city"])


def point_in_time_inflation_index(spark: SparkSession, root: str,
                                  t: str = DEFAULT_POINT_IN_TIME) -> DataFrame:
    """Backtest: the inflation index from rows written and observed by ``t``."""
    known = hist.point_in_time(read_table(spark, root, "history"), t)
    known = known.where(F.col("observed_at") <= F.lit(t).cast("timestamp"))
    return indices.inflation_index(known)


def latest_signal(spark: SparkSession, root: str) -> DataFrame:
    return indices.latest_signal(indices.staples_index(load_current_history(spark, root)))


def latest_city_price(spark: SparkSession, root: str) -> DataFrame:
    return spreads.latest_city_price(load_current_history(spark, root))


def regional_spreads(spark: SparkSession, root: str) -> DataFrame:
    return spreads.regional_spreads(spreads.latest_city_price(load_current_history(spark, root)))


def spread_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spreads.spread_alerts(regional_spreads(spark, root))


def top_spreads(spark: SparkSession, root: str) -> DataFrame:
    return spreads.top_spreads(regional_spreads(spark, root))


def latest_feed(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_feed(load_current_history(spark, root, through=None))


def latest_tickers(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_tickers(load_current_history(spark, root, through="parent_ticker"))


def brand_stockout_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.brand_stockout_report(brand_stockouts(spark, root))


def signal_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both display tables (brand stockouts and the inflation index) as one tagged frame."""
    current = load_current_history(spark, root)
    return reports.signal_reports(stockouts.brand_stockouts(current),
                                  indices.inflation_index(current))



def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Selling-price changes of each listing between consecutive observations."""
    return movements.price_change_log(load_current_history(spark, root))


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive out-of-stock observations of each listing."""
    return movements.stockout_streaks(load_current_history(spark, root))


def feed_vintages(spark: SparkSession, root: str) -> DataFrame:
    """What every daily delivery of the stockout feed changed."""
    return vintages.feed_vintages(read_table(spark, root, "history"))


def platform_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's price level against the others for the same products, per day and city."""
    return platforms.platform_price_gaps(load_current_history(spark, root, "discount_price"))


def discount_depth(spark: SparkSession, root: str) -> DataFrame:
    """How many listings of each company sell below list price on each platform and day, and how far below."""
    return platforms.discount_depth(load_current_history(spark, root, "parent_ticker"))


def brand_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean selling price of each brand with its change since the brand's previous date."""
    return companies.brand_price_index(load_current_history(spark, root, "discount_price"))


def ticker_signals(spark: SparkSession, root: str) -> DataFrame:
    """Daily stockout rate and like-for-like price index of each listed company."""
    return companies.ticker_signals(load_current_history(spark, root, "parent_ticker"))


def store_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Products seen per day, platform and zone against those of the trailing week."""
    return coverage.store_coverage(read_table(spark, root, "history"))


def spread_report(spark: SparkSession, root: str) -> DataFrame:
    """Cross-city spreads for display, largest first."""
    return spreads.spread_report(regional_spreads(spark, root))


def index_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each day's inflation index as first delivered and as known today."""
    return revisions.index_revisions(read_table(spark, root, "history"))


def prices_as_known(spark: SparkSession, root: str) -> DataFrame:
    """For each landed product, the price and stock status that history knew of its listing when its run began."""
    landed = quality.stamp_observations(read_table(spark, root, "landed_products")).where("product_id is not null")
    requests = landed.select("run_ts", "platform_name", "zone", "payload_seq", "ordinal", "product_id", "store_id")
    return as_known.last_known(requests, read_table(spark, root, "history"), "run_ts").drop("store_id")
