"""Daily signals per brand and per listed company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.functions.classify import observed_date
from shelfsignals.operators.history import CURRENT_HISTORY_CTE
from shelfsignals.operators.indices import relative_change

ITEM = ["parent_ticker", "platform_name", "store_id", "product_id"]


def _mean_price():
    return F.sum("discount_price").cast("double") / F.count("discount_price")


def brand_price_index(history: DataFrame) -> DataFrame:
    """Mean selling price per brand and date, and its change since the brand's previous date."""
    daily = (history.where(F.col("brand_name").isNotNull() & F.col("discount_price").isNotNull())
             .groupBy(observed_date().alias("observed_date"), "brand_name")
             .agg(_mean_price().alias("index_value")))
    return daily.withColumn("drift_dod", relative_change("index_value", ["brand_name"]))


def ticker_signals(history: DataFrame) -> DataFrame:
    """Per company and date: stockout rate and a price index chained over matched items.

    Only items priced on both a date and the company's previous date move the index, by the
    geometric mean of their price ratios, so a change of assortment does not. Observations are
    reduced to one price per item and day before any window, so an item polled all day is small.
    """
    rows = (history.where(F.col("parent_ticker").isNotNull())
            .withColumn("observed_date", observed_date()))
    by_date = Window.partitionBy("parent_ticker").orderBy("observed_date")
    daily = (rows.groupBy("parent_ticker", "observed_date")
             .agg(F.count(F.lit(1)).alias("observations"), F.count_if(~F.col("stock_status")).alias("out"))
             .withColumn("previous_date", F.lag("observed_date").over(by_date)))
    of_item = Window.partitionBy(*ITEM).orderBy("observed_date")
    changes = (rows.where(F.col("discount_price") > 0).groupBy(*ITEM, "observed_date")
               .agg(_mean_price().alias("price"))
               .select("parent_ticker", "observed_date",
                       F.lag("observed_date").over(of_item).alias("previous_date"),
                       F.log(F.col("price") / F.lag("price").over(of_item)).alias("change"))
               .groupBy("parent_ticker", "observed_date", "previous_date")
               .agg(F.count("change").alias("matched_items"), F.avg("change").alias("change")))
    matched = daily.join(changes, ["parent_ticker", "observed_date", "previous_date"], "left")
    change = F.coalesce(F.col("change"), F.lit(0.0))
    return matched.select(
        "observed_date", "parent_ticker", "observations",
        (F.lit(100.0) * F.col("out") / F.col("observations")).alias("oos_rate"),
        F.coalesce("matched_items", F.lit(0)).alias("matched_items"),
        F.expm1(change).alias("price_change"),
        (F.lit(100.0) * F.exp(F.sum(change).over(by_date))).alias("price_index"))


# Reference queries (DuckDB dialect).
BRAND_PRICE_INDEX_SQL = f"""WITH {CURRENT_HISTORY_CTE},
daily AS (
  SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date, brand_name,
         CAST(sum(discount_price) AS DOUBLE) / count(*) AS index_value
  FROM current_history WHERE brand_name IS NOT NULL AND discount_price IS NOT NULL GROUP BY ALL),
paired AS (
  SELECT *, lag(index_value) OVER (PARTITION BY brand_name ORDER BY observed_date) AS before FROM daily)
SELECT observed_date, brand_name, index_value,
       CASE WHEN before IS NULL OR (before = 0 AND index_value = 0) THEN 0
            WHEN before <> 0 THEN index_value / before - 1 END AS drift_dod
FROM paired"""

TICKER_SIGNALS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
rows_by_date AS (
  SELECT *, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date
  FROM current_history WHERE parent_ticker IS NOT NULL),
daily AS (
  SELECT observed_date, parent_ticker, count(*) AS observations,
         100.0 * count(*) FILTER (WHERE NOT stock_status) / count(*) AS oos_rate,
         lag(observed_date) OVER (PARTITION BY parent_ticker ORDER BY observed_date) AS previous_date
  FROM rows_by_date GROUP BY observed_date, parent_ticker),
items AS (
  SELECT observed_date, parent_ticker, platform_name, store_id, product_id,
         avg(CAST(discount_price AS DOUBLE)) AS price
  FROM rows_by_date WHERE discount_price > 0 GROUP BY ALL),
changes AS (
  SELECT d.observed_date, d.parent_ticker, count(*) AS matched_items, avg(ln(a.price / b.price)) AS change
  FROM daily d
  JOIN items a ON a.parent_ticker = d.parent_ticker AND a.observed_date = d.observed_date
  JOIN items b ON b.parent_ticker = d.parent_ticker AND b.observed_date = d.previous_date
   AND b.platform_name = a.platform_name AND b.store_id = a.store_id AND b.product_id = a.product_id
  GROUP BY ALL)
SELECT observed_date, parent_ticker, observations, oos_rate, coalesce(matched_items, 0) AS matched_items,
       exp(coalesce(change, 0)) - 1 AS price_change,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY parent_ticker ORDER BY observed_date)) AS price_index
FROM daily LEFT JOIN changes USING (observed_date, parent_ticker)"""
