"""Stockout signals: per brand, per zone, and the zone-level velocity series.

All aggregations are hash aggregations with map-side partial aggregation, so
a hot brand or platform only adds partial rows, never a giant group. Window
steps run after the reduction to one row per day and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.functions.classify import (CITY_RULES, ZONE_RULES, observed_date, sql_case,
                                             store_city, store_zone)
from shelfsignals.functions.numeric import exact_mean
from shelfsignals.operators.history import CURRENT_HISTORY_CTE

BRAND_KEY = ["observed_date", "platform_name", "brand_name"]


def _rate(oos: str, total: str):
    return F.try_divide(F.col(oos).cast("double") * 100.0, F.col(total).cast("double"))


def brand_stockouts(history: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Rows and out-of-stock rows per day, platform and brand (null brands dropped)."""
    keys = list(extra_keys or []) + BRAND_KEY
    return (history
            .where(F.col("brand_name").isNotNull())
            .withColumn("observed_date", observed_date("observed_at"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_products"),
                 F.count_if(~F.col("stock_status")).alias("oos_products"))
            .withColumn("oos_rate", _rate("oos_products", "total_products")))


def signed_counts(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """What signed history rows (1 for a new version, -1 for the one it replaces) add to each brand's counts."""
    return (changes
            .where(F.col("brand_name").isNotNull())
            .withColumn("observed_date", observed_date("observed_at"))
            .groupBy(*extra_keys, *BRAND_KEY)
            .agg(F.sum("sign").alias("total"), F.sum(F.when(~F.col("stock_status"), F.col("sign")).otherwise(0)).alias("oos"))
            .where("total <> 0 or oos <> 0"))


def rates_of_counts(counts: DataFrame) -> DataFrame:
    """:func:`brand_stockouts` from the sum of signed counts."""
    return (counts.groupBy(*BRAND_KEY)
            .agg(F.sum("total").alias("total_products"), F.sum("oos").alias("oos_products"))
            .where("total_products > 0")
            .withColumn("oos_rate", _rate("oos_products", "total_products")))


def city_brand_stockouts(history: DataFrame) -> DataFrame:
    """Brand stockouts computed separately for each city of the store."""
    with_city = history.withColumn("city", store_city("store_id"))
    return brand_stockouts(with_city, extra_keys=["city"])


def zone_stockouts(history: DataFrame) -> DataFrame:
    """Rows, in-stock rows, out-of-stock rows and the stockout rate per day and zone."""
    return (history
            .withColumn("observed_date", observed_date("observed_at"))
            .withColumn("zone", store_zone("store_id"))
            .groupBy("observed_date", "zone")
            .agg(F.count(F.lit(1)).alias("total_products"),
                 F.count_if(F.col("stock_status")).alias("in_stock_products"))
            .withColumn("oos_products", F.col("total_products") - F.col("in_stock_products"))
            .withColumn("sr", _rate("oos_products", "total_products")))


def stockout_velocity(zone_daily: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Day-over-day change of each zone's rate and its exponential average.

    ``svv`` is the difference to the zone's previous date (0 on its first);
    ``svv_ema`` follows ``e[0] = svv[0]``, ``e[t] = alpha*svv[t] + (1-alpha)*e[t-1]``.
    The recurrence folds the zone's ordered daily values; its cost grows with
    the number of days, not with the number of observations.
    """
    w = Window.partitionBy("zone").orderBy("observed_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    svv = F.coalesce(F.col("sr") - F.lag("sr").over(w), F.lit(0.0))
    out = zone_daily.select("observed_date", "zone", "sr").withColumn("svv", svv)
    history_list = F.collect_list("svv").over(running)
    ema = F.aggregate(
        F.slice(history_list, 2, 1 << 30),
        F.element_at(history_list, 1),
        lambda acc, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * acc)
    return out.withColumn("svv_ema", ema)


def platform_summary(history: DataFrame) -> DataFrame:
    """Rows, in-stock rows and mean selling price per platform."""
    return (history.groupBy("platform_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("stock_status")).alias("in_stock_rows"),
                 exact_mean("discount_price").alias("avg_selling_price")))


def run_metrics(history: DataFrame, status: str = "success") -> DataFrame:
    """One heartbeat row: status, total rows and a platform-to-rows map."""
    per_platform = history.groupBy("platform_name").agg(F.count(F.lit(1)).alias("n"))
    return per_platform.agg(
        F.lit(status).alias("status"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.map_from_entries(F.collect_list(F.struct("platform_name", "n")))
        .alias("platform_breakdown"))


def approx_distinct_brand_products(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product ids per day, platform and brand (HyperLogLog++)."""
    return (history
            .where(F.col("brand_name").isNotNull())
            .withColumn("observed_date", observed_date("observed_at"))
            .groupBy(*BRAND_KEY)
            .agg(F.approx_count_distinct("product_id", rsd).alias("distinct_products")))


# Reference queries (DuckDB dialect) over the current history view.
_DATE = "CAST(observed_at AT TIME ZONE 'UTC' AS DATE)"

BRAND_STOCKOUTS_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT {_DATE} AS observed_date, platform_name, brand_name,
       count(*) AS total_products,
       count(*) FILTER (WHERE NOT stock_status) AS oos_products,
       100.0 * count(*) FILTER (WHERE NOT stock_status) / count(*) AS oos_rate
FROM current_history WHERE brand_name IS NOT NULL
GROUP BY ALL"""

CITY_BRAND_STOCKOUTS_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT {sql_case("store_id", CITY_RULES)} AS city, {_DATE} AS observed_date,
       platform_name, brand_name,
       count(*) AS total_products,
       count(*) FILTER (WHERE NOT stock_status) AS oos_products,
       100.0 * count(*) FILTER (WHERE NOT stock_status) / count(*) AS oos_rate
FROM current_history WHERE brand_name IS NOT NULL
GROUP BY ALL"""

ZONE_STOCKOUTS_CTE = f"""zone_stockouts AS (
  SELECT {_DATE} AS observed_date, {sql_case("store_id", ZONE_RULES)} AS zone,
         count(*) AS total_products,
         count(*) FILTER (WHERE stock_status) AS in_stock_products,
         count(*) FILTER (WHERE NOT stock_status) AS oos_products,
         100.0 * count(*) FILTER (WHERE NOT stock_status) / count(*) AS sr
  FROM current_history GROUP BY ALL)"""

ZONE_STOCKOUTS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{ZONE_STOCKOUTS_CTE}
SELECT * FROM zone_stockouts"""

STOCKOUT_VELOCITY_SQL = f"""WITH RECURSIVE {CURRENT_HISTORY_CTE},
{ZONE_STOCKOUTS_CTE},
v AS (
  SELECT observed_date, zone, sr,
         coalesce(sr - lag(sr) OVER (PARTITION BY zone ORDER BY observed_date), 0.0) AS svv,
         row_number() OVER (PARTITION BY zone ORDER BY observed_date) AS n
  FROM zone_stockouts),
e AS (
  SELECT zone, n, svv AS ema FROM v WHERE n = 1
  UNION ALL
  SELECT v.zone, v.n, 0.5 * v.svv + 0.5 * e.ema FROM e JOIN v ON v.zone = e.zone AND v.n = e.n + 1)
SELECT v.observed_date, v.zone, v.sr, v.svv, e.ema AS svv_ema
FROM v JOIN e ON v.zone = e.zone AND v.n = e.n"""

PLATFORM_SUMMARY_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT platform_name, count(*) AS rows,
       count(*) FILTER (WHERE stock_status) AS in_stock_rows,
       CAST(sum(discount_price) AS DOUBLE) / count(discount_price) AS avg_selling_price
FROM current_history GROUP BY platform_name"""
