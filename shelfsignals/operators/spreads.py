"""Cross-city price spreads.

The latest price per (product, brand, city) is a grouped max over a struct
that encodes the pick order, so it runs as a partial aggregation: a product
polled all day in every store only contributes one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.functions.classify import CITIES, CITY_RULES, sql_case, store_city
from shelfsignals.operators.history import CURRENT_HISTORY_CTE

SPREAD_COLUMNS = ["product_name", "brand_name", "cheapest_city", "cheapest_price",
                  "dearest_city", "dearest_price", "spread", "spread_pct"]


def latest_city_price(history: DataFrame) -> DataFrame:
    """Latest non-null selling price per (product_name, brand_name, city).

    Latest means the greatest observed_at, then effective_at; the lowest price
    breaks remaining ties.
    """
    pick = F.max(F.struct(F.col("observed_at"), F.col("effective_at"),
                          (-F.col("discount_price")).alias("neg_price")))
    return (history
            .where(F.col("brand_name").isNotNull() & F.col("discount_price").isNotNull())
            .withColumn("city", store_city("store_id"))
            .groupBy("product_name", "brand_name", "city")
            .agg(pick.alias("p"))
            .select("product_name", "brand_name", "city",
                    (-F.col("p.neg_price")).cast("double").alias("price"),
                    F.col("p.observed_at").alias("observed_at")))


def regional_spreads(city_prices: DataFrame, cities=CITIES) -> DataFrame:
    """Cheapest and dearest city per product over positive prices in ``cities``.

    Needs prices in at least two cities; ties at either end take the city
    listed first in ``cities``.
    """
    order = F.lit(len(cities))
    for i, c in reversed(list(enumerate(cities))):
        order = F.when(F.col("city") == c, F.lit(i)).otherwise(order)
    grouped = (city_prices
               .where(F.col("city").isin(list(cities)) & (F.col("price") > 0))
               .withColumn("_order", order)
               .groupBy("product_name", "brand_name")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min(F.struct(F.col("price"), F.col("_order"), F.col("city"))).alias("lo"),
                    F.max(F.struct(F.col("price"), (-F.col("_order")).alias("o"),
                                   F.col("city"))).alias("hi")))
    return (grouped.where(F.col("_n") >= 2)
            .select("product_name", "brand_name",
                    F.col("lo.city").alias("cheapest_city"),
                    F.col("lo.price").alias("cheapest_price"),
                    F.col("hi.city").alias("dearest_city"),
                    F.col("hi.price").alias("dearest_price"))
            .withColumn("spread", F.col("dearest_price") - F.col("cheapest_price"))
            .withColumn("spread_pct", F.lit(100.0) * F.col("spread") / F.col("cheapest_price")))


def spread_alerts(spreads: DataFrame, threshold_pct: float = 15.0) -> DataFrame:
    """Spreads strictly above ``threshold_pct``."""
    return spreads.where(F.col("spread_pct") > threshold_pct)


def top_spreads(spreads: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest percentage spreads, ranked from 1."""
    order = [F.col("spread_pct").desc(), F.col("product_name").asc(), F.col("brand_name").asc()]
    top = spreads.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *SPREAD_COLUMNS)


def spread_report(spreads: DataFrame) -> DataFrame:
    """Spreads with both cities labelled by their price, largest percentage first."""
    def label(city: str, price: str):
        return F.concat(F.col(city), F.lit(" (\u20b9"), F.col(price).cast("decimal(10,2)").cast("string"), F.lit(")"))
    return spreads.select("brand_name", "product_name",
                          label("cheapest_city", "cheapest_price").alias("cheapest_region"),
                          label("dearest_city", "dearest_price").alias("most_expensive_region"),
                          "spread", "spread_pct").orderBy(F.col("spread_pct").desc())


# Reference queries (DuckDB dialect) over the current history view.
LATEST_CITY_PRICE_CTE = f"""latest_city_price AS (
  SELECT product_name, brand_name, city, CAST(discount_price AS DOUBLE) AS price, observed_at
  FROM (
    SELECT *, {sql_case("store_id", CITY_RULES)} AS city FROM current_history
    WHERE brand_name IS NOT NULL AND discount_price IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY product_name, brand_name, city
                             ORDER BY observed_at DESC, effective_at DESC, discount_price ASC) = 1)"""

LATEST_CITY_PRICE_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{LATEST_CITY_PRICE_CTE}
SELECT * FROM latest_city_price"""

REGIONAL_SPREADS_CTE = f"""ranked AS (
  SELECT *, CASE city WHEN 'Bangalore' THEN 0 WHEN 'Mumbai' THEN 1 ELSE 2 END AS city_order
  FROM latest_city_price
  WHERE city IN ('Bangalore', 'Mumbai', 'Delhi-NCR') AND price > 0),
regional_spreads AS (
  SELECT product_name, brand_name,
         arg_min(city, (price, city_order)) AS cheapest_city, min(price) AS cheapest_price,
         arg_min(city, (-price, city_order)) AS dearest_city, max(price) AS dearest_price,
         max(price) - min(price) AS spread,
         100.0 * (max(price) - min(price)) / min(price) AS spread_pct
  FROM ranked GROUP BY product_name, brand_name HAVING count(*) >= 2)"""

REGIONAL_SPREADS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{LATEST_CITY_PRICE_CTE},
{REGIONAL_SPREADS_CTE}
SELECT * FROM regional_spreads"""

SPREAD_ALERTS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{LATEST_CITY_PRICE_CTE},
{REGIONAL_SPREADS_CTE}
SELECT * FROM regional_spreads WHERE spread_pct > 15"""

TOP_SPREADS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{LATEST_CITY_PRICE_CTE},
{REGIONAL_SPREADS_CTE}
SELECT CAST(row_number() OVER (ORDER BY spread_pct DESC, product_name, brand_name) AS INTEGER) AS rank, *
FROM regional_spreads ORDER BY spread_pct DESC, product_name, brand_name LIMIT 15"""

SPREAD_REPORT_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{LATEST_CITY_PRICE_CTE},
{REGIONAL_SPREADS_CTE}
SELECT brand_name, product_name, format('{{}} (₹{{:.2f}})', cheapest_city, cheapest_price) AS cheapest_region,
       format('{{}} (₹{{:.2f}})', dearest_city, dearest_price) AS most_expensive_region, spread, spread_pct
FROM regional_spreads"""
