"""Display tables and newest-first feeds.

The top-n feeds use ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-n followed by one small merge; the full history is never
sorted globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.operators.history import CURRENT_HISTORY_CTE


def _ranked_head(df: DataFrame, order: list[Column], n: int, rank_name: str,
                 columns: list[str]) -> DataFrame:
    head = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(rank.alias(rank_name), *columns)


def latest_feed(history: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` rows by ``timestamp`` (nulls last) with the index columns."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("effective_at").desc(),
             F.col("platform_name").asc(), F.col("store_id").asc(), F.col("product_id").asc()]
    return _ranked_head(history, order, n, "position",
                        ["timestamp", "category", "price_index_value", "daily_drift_velocity"])


def latest_tickers(history: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` observations with store, product, brand and ticker."""
    order = [F.col("observed_at").desc(), F.col("effective_at").desc(),
             F.col("platform_name").asc(), F.col("store_id").asc(), F.col("product_id").asc()]
    return _ranked_head(history, order, n, "rank",
                        ["platform_name", "store_id", "product_id", "brand_name", "parent_ticker"])


def percent_text(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as text with two decimals and '%'.

    Rounded to nearest from the value of the double, so 3 of 4,000 gives 0.07%.
    """
    return F.concat(F.format_number(F.lit(100.0) * numerator / denominator, 2), F.lit("%"))


def brand_stockout_report(brand_daily: DataFrame) -> DataFrame:
    """Brand stockouts with display names, newest date first."""
    return (brand_daily
            .select(F.date_format("observed_date", "yyyy-MM-dd").alias("date"),
                    F.col("platform_name").alias("platform"),
                    F.col("brand_name").alias("brand"),
                    F.col("total_products").alias("total"),
                    F.col("oos_products").alias("out_of_stock"),
                    percent_text(F.col("oos_products"), F.col("total_products"))
                    .alias("oos_rate_text"))
            .orderBy(F.col("date").desc(), F.col("platform").asc(), F.col("brand").asc()))


def inflation_report(index_daily: DataFrame) -> DataFrame:
    """The inflation index with display names, newest date first."""
    return (index_daily
            .select(F.date_format("observed_date", "yyyy-MM-dd").alias("date"),
                    F.round("dairy_avg_price", 2).alias("dairy_and_bread"),
                    F.round("produce_avg_price", 2).alias("fruits_and_vegetables"),
                    F.round("staples_avg_price", 2).alias("groceries"),
                    F.round("index_value", 2).alias("index_value"),
                    F.format_string("%.2f%%", F.col("inflation_dod") * 100.0)
                    .alias("change_text"))
            .orderBy(F.col("date").desc()))


def signal_reports(brand_daily: DataFrame, index_daily: DataFrame) -> DataFrame:
    """Both display tables in one frame, tagged by ``report``; each newest first."""
    brand = brand_stockout_report(brand_daily).withColumn("report", F.lit("brand_stockouts"))
    index = inflation_report(index_daily).withColumn("report", F.lit("inflation_index"))
    both = brand.unionByName(index, allowMissingColumns=True)
    return both.orderBy(F.col("report").asc(), F.col("date").desc(),
                        F.col("platform").asc_nulls_first(), F.col("brand").asc_nulls_first())


# Reference queries (DuckDB dialect) over the current history view.
LATEST_FEED_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, effective_at DESC,
            platform_name, store_id, product_id) AS INTEGER) AS position,
       "timestamp", category, price_index_value, daily_drift_velocity
FROM current_history
ORDER BY "timestamp" DESC NULLS LAST, effective_at DESC, platform_name, store_id, product_id
LIMIT 100"""

LATEST_TICKERS_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT CAST(row_number() OVER (ORDER BY observed_at DESC, effective_at DESC,
            platform_name, store_id, product_id) AS INTEGER) AS rank,
       platform_name, store_id, product_id, brand_name, parent_ticker
FROM current_history
ORDER BY observed_at DESC, effective_at DESC, platform_name, store_id, product_id
LIMIT 20"""

BRAND_STOCKOUT_REPORT_SQL = f"""WITH {CURRENT_HISTORY_CTE},
brand AS (
  SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date, platform_name, brand_name,
         count(*) AS total, count(*) FILTER (WHERE NOT stock_status) AS out_of_stock
  FROM current_history WHERE brand_name IS NOT NULL GROUP BY ALL)
SELECT strftime(observed_date, '%Y-%m-%d') AS date, platform_name AS platform, brand_name AS brand,
       total, out_of_stock,
       printf('%.2f%%', 100.0 * out_of_stock / total) AS oos_rate_text
FROM brand
ORDER BY date DESC, platform, brand"""
