"""The dashboard's page load over the federated price tiers.

The dashboard reads the hot window and the cold archive as one federated
frame, optionally narrows it to one city, and derives the brand stockout
rates, zone stockout velocity and both indices from one aggregation over it.
Cross-city spreads need the latest prices and read the frame on their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsignals.functions.classify import TARGET_ZONES, observed_date, staple_sector, store_city, store_zone
from shelfsignals.operators import indices, spreads, stockouts
from shelfsignals.plans.storage import DEFAULT_AS_OF, FEDERATE_TIERS_SQL, federate_tiers
from shelfsignals.session import reliable_checkpoint

SERIES_COLUMNS = ["signal", "observed_date", "series", "value"]


def federated_rows(spark: SparkSession, root: str, city: str | None = None,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = federate_tiers(spark, root, as_of)
    if city is not None:
        rows = rows.where(store_city("store_id") == F.lit(city))
    return rows


def federated_brand_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Brand stockout rates over both price tiers."""
    return stockouts.brand_stockouts(federated_rows(spark, root))


#: Grouping ids of the sets below: which of date, platform, brand and zone are summed over (bits from the left).
BY_BRAND, BY_ZONE, BY_DATE = 0b0001, 0b0110, 0b0111


def daily_sums(rows: DataFrame) -> DataFrame:
    """Stockout counts and basket sums per date and brand, per date and zone, and per date, in one aggregation."""
    tagged = rows.select(observed_date().alias("observed_date"), "platform_name", "brand_name",
                         store_zone("store_id").alias("zone"), staple_sector("category").alias("sector"),
                         "stock_status", "discount_price")
    sets = [["observed_date", "platform_name", "brand_name"], ["observed_date", "zone"], ["observed_date"]]
    return tagged.groupingSets(sets, "observed_date", "platform_name", "brand_name", "zone").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("total_products"),
        F.count_if(~F.col("stock_status")).alias("oos_products"),
        F.struct(*indices.sector_sums(F.col("sector"), in_stock_only=True)).alias("in_stock"),
        F.struct(*indices.sector_sums(F.col("sector"), in_stock_only=False)).alias("all_rows"))


def dashboard_signals(spark: SparkSession, root: str, city: str | None = None,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All chart series of one page load, in long form: signal, date, series, value.

    * ``brand_oos_rate``   -- per platform and brand (series ``platform | brand``)
    * ``zone_sr`` / ``zone_svv_ema`` -- per target zone (all zones if none present)
    * ``staples_index``    -- the in-stock basket index, with ``drift`` and ``volatility``
    * ``inflation_index``  -- the basket index over all rows, with ``inflation_dod``
    * ``spread_pct``       -- per product over all cities (series ``product | brand``), no date
    """
    # All dated series follow from these sums, which are small: a row per date and brand or zone.
    sums = reliable_checkpoint(daily_sums(federated_rows(spark, root, city, as_of)))
    rate = F.lit(100.0) * F.col("oos_products") / F.col("total_products")

    def series(frame: DataFrame, signal: str, name: Column, value: str | Column) -> DataFrame:
        return frame.select(F.lit(signal).alias("signal"), "observed_date", name.alias("series"),
                            (F.col(value) if isinstance(value, str) else value).alias("value"))

    brands = sums.where((F.col("level") == BY_BRAND) & F.col("brand_name").isNotNull())
    zones = sums.where(F.col("level") == BY_ZONE)
    in_target = F.col("zone").isin(list(TARGET_ZONES))
    shown = zones.where(in_target | ~zones.where(in_target).exists()).withColumn("sr", rate)
    velocity = stockouts.stockout_velocity(shown)
    dates = sums.where(F.col("level") == BY_DATE)
    staples = indices.staples_of_sums(dates.select("observed_date", "in_stock.*"), [])
    inflation = indices.inflation_of_sums(dates.select("observed_date", "all_rows.*"), [])
    whole = F.lit("all")
    # Spreads compare cities, so they always read all of them.
    spread = spreads.regional_spreads(spreads.latest_city_price(
        federated_rows(spark, root, None, as_of).withColumn("effective_at", F.col("observed_at"))))
    parts = [
        series(brands, "brand_oos_rate", F.concat_ws(" | ", "platform_name", "brand_name"), rate),
        series(velocity, "zone_sr", F.col("zone"), "sr"),
        series(velocity, "zone_svv_ema", F.col("zone"), "svv_ema"),
        series(staples, "staples_index", whole, "index_value"),
        series(staples, "staples_drift", whole, "drift_dod"),
        series(staples, "staples_volatility", whole, "volatility_7d"),
        series(inflation, "inflation_index", whole, "index_value"),
        series(inflation, "inflation_dod", whole, "inflation_dod"),
        series(spread.withColumn("observed_date", F.lit(None).cast("date")), "spread_pct",
               F.concat_ws(" | ", "product_name", "brand_name"), "spread_pct")]
    return reduce(DataFrame.unionByName, parts)


# Reference query (DuckDB dialect).
FEDERATED_BRAND_STOCKOUTS_SQL = f"""WITH federated AS ({FEDERATE_TIERS_SQL})
SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date, platform_name, brand_name,
       count(*) AS total_products,
       count(*) FILTER (WHERE NOT stock_status) AS oos_products,
       100.0 * count(*) FILTER (WHERE NOT stock_status) / count(*) AS oos_rate
FROM federated WHERE brand_name IS NOT NULL
GROUP BY ALL"""
