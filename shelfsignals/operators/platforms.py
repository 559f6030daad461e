"""How the storefronts price: against each other, and against their own list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.functions.classify import CITY_RULES, observed_date, sql_case, store_city
from shelfsignals.functions.numeric import exact_mean
from shelfsignals.operators.history import CURRENT_HISTORY_CTE
from shelfsignals.operators.quality import unicode_strip


def _label(column: str):
    return F.lower(unicode_strip(F.col(column)))


def platform_price_gaps(history: DataFrame) -> DataFrame:
    """Per day, city and platform: its price level against the other platforms, over shared products.

    Platforms number products differently, so brand and name identify one, without regard to case and outer
    white space. ``price_ratio`` is the geometric mean of the platform's mean price over the geometric mean of
    the others'. Observations are reduced to one price per platform, product and day before any window.
    """
    product = ["observed_date", "city", "brand", "product"]
    same = Window.partitionBy(*product)
    price = F.log(exact_mean("discount_price"))
    priced = (history.where(F.col("brand_name").isNotNull() & (F.col("discount_price") > 0))
              .groupBy(observed_date().alias("observed_date"), store_city("store_id").alias("city"),
                       _label("brand_name").alias("brand"), _label("product_name").alias("product"),
                       _label("platform_name").alias("platform"))
              .agg(price.alias("level"))
              .withColumns({"platforms": F.count(F.lit(1)).over(same), "levels": F.sum("level").over(same)}))
    others = (F.col("levels") - F.col("level")) / (F.col("platforms") - 1)
    return (priced.where("platforms > 1").withColumn("gap", F.col("level") - others)
            .groupBy("observed_date", "city", "platform")
            .agg(F.count(F.lit(1)).alias("shared_products"), F.exp(F.avg("gap")).alias("price_ratio")))


def discount_depth(history: DataFrame) -> DataFrame:
    """Per day, platform and listed company: how many listings sell below list price, and how far below.

    The average is over the discounted listings alone, 0 when there are none.
    """
    listed, paid = F.col("listed_price"), F.col("discount_price")
    saved = F.when(paid < listed, 100.0 * (1 - paid.cast("double") / listed.cast("double")))
    return (history.where((listed > 0) & (paid > 0) & F.col("parent_ticker").isNotNull())
            .groupBy(observed_date().alias("observed_date"), "platform_name", "parent_ticker")
            .agg(F.count(F.lit(1)).alias("listings"), F.count(saved).alias("discounted"),
                 (100.0 * F.count(saved) / F.count(F.lit(1))).alias("discounted_pct"),
                 F.coalesce(F.avg(saved), F.lit(0.0)).alias("avg_discount_pct")))


# Reference queries (DuckDB dialect). The characters are Unicode's white space and the four ASCII separators.
_WHITE = "'" + "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "'"

PLATFORM_PRICE_GAPS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
priced AS (
  SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date,
         {sql_case("store_id", CITY_RULES)} AS city, lower(trim(platform_name, {_WHITE})) AS platform,
         lower(trim(brand_name, {_WHITE})) AS brand, lower(trim(product_name, {_WHITE})) AS product,
         avg(CAST(discount_price AS DOUBLE)) AS price
  FROM current_history WHERE brand_name IS NOT NULL AND discount_price > 0 GROUP BY ALL),
gaps AS (
  SELECT a.observed_date, a.city, a.platform, a.product, a.brand, ln(any_value(a.price)) - avg(ln(b.price)) AS gap
  FROM priced a JOIN priced b USING (observed_date, city, brand, product)
  WHERE a.platform <> b.platform GROUP BY ALL)
SELECT observed_date, city, platform, count(*) AS shared_products, exp(avg(gap)) AS price_ratio
FROM gaps GROUP BY ALL"""

DISCOUNT_DEPTH_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date, platform_name, parent_ticker,
       count(*) AS listings, count(*) FILTER (WHERE discount_price < listed_price) AS discounted,
       100.0 * count(*) FILTER (WHERE discount_price < listed_price) / count(*) AS discounted_pct,
       coalesce(avg(100 * (1 - CAST(discount_price AS DOUBLE) / CAST(listed_price AS DOUBLE)))
                FILTER (WHERE discount_price < listed_price), 0) AS avg_discount_pct
FROM current_history WHERE listed_price > 0 AND discount_price > 0 AND parent_ticker IS NOT NULL
GROUP BY ALL"""
