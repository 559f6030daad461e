"""What the stockout feed said at each daily delivery, kept as a log of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.operators.history import KEY
from shelfsignals.operators.stockouts import BRAND_KEY, signed_counts

#: Minutes after midnight (UTC) at which the feed is delivered.
DELIVERY_MINUTE = 90
DAY = 24 * 3600 * 1_000_000


def first_delivery(written: str, minute: int = DELIVERY_MINUTE):
    """The first daily delivery that a row written at ``written`` is in; one written exactly then still is."""
    at = F.unix_micros(F.col(written))
    return F.timestamp_micros(at + F.pmod(minute * 60 * 1_000_000 - at, F.lit(DAY)))


def feed_vintages(history: DataFrame, minute: int = DELIVERY_MINUTE) -> DataFrame:
    """Brand stockout counts as delivered, one row per delivery and group that changed since the one before.

    Every stored version of an observation counts from its first delivery until that of the version which
    replaces it. These signed changes are summed per delivery and group, then run up over the deliveries, so
    history is read once, however many deliveries there are. A group that dropped out has counts of 0 and no
    rate.
    """
    # Oldest first; among versions written at one time the last is the one that current history keeps.
    rest = ["product_name", "category", "brand_name", "listed_price", "discount_price", "stock_status"]
    versions = Window.partitionBy(*KEY).orderBy("effective_at", *[F.col(c).desc_nulls_last() for c in rest])
    known = (history.select(*KEY, "effective_at", *rest)
             .withColumn("delivered_at", first_delivery("effective_at", minute))
             .withColumn("replaced_at", F.lead("delivered_at").over(versions))
             .where("replaced_at is null or replaced_at > delivered_at"))
    signs = F.array(F.struct(F.col("delivered_at").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))
    changes = (known.select("observed_at", "platform_name", "brand_name", "stock_status", F.explode(signs).alias("change"))
               .select("*", F.col("change.at").alias("delivered_at"), F.col("change.sign").alias("sign"))
               .where("delivered_at is not null"))
    so_far = Window.partitionBy(*BRAND_KEY).orderBy("delivered_at")
    total, oos = F.sum("total").over(so_far), F.sum("oos").over(so_far)
    return (signed_counts(changes, "delivered_at")
            .select("delivered_at", *BRAND_KEY, total.alias("total_products"), oos.alias("oos_products"))
            .withColumn("oos_rate", F.try_divide(100.0 * F.col("oos_products"), F.col("total_products"))))


# Reference query (DuckDB dialect): the whole feed at every delivery, compared with the delivery before.
FEED_VINTAGES_SQL = """WITH written AS (
  SELECT DISTINCT ON (observed_at, platform_name, store_id, product_id, delivered_at) *
  FROM (SELECT *, time_bucket(INTERVAL 1 DAY, effective_at - INTERVAL 90 MINUTE - INTERVAL 1 MICROSECOND)
                  + INTERVAL 1 DAY + INTERVAL 90 MINUTE AS delivered_at FROM history)
  ORDER BY effective_at DESC, product_name NULLS FIRST, category NULLS FIRST, brand_name NULLS FIRST,
           listed_price NULLS FIRST, discount_price NULLS FIRST, stock_status),
deliveries AS (
  SELECT unnest(generate_series(min(delivered_at), max(delivered_at), INTERVAL 1 DAY)) AS delivered_at FROM written),
known AS (
  SELECT d.delivered_at, w.observed_at, w.platform_name, arg_max(coalesce(w.brand_name, chr(0)), w.delivered_at) AS brand,
         arg_max(w.stock_status, w.delivered_at) AS in_stock
  FROM written w JOIN deliveries d ON w.delivered_at <= d.delivered_at
  GROUP BY d.delivered_at, w.observed_at, w.platform_name, w.store_id, w.product_id),
feeds AS (
  SELECT delivered_at, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date, platform_name, brand AS brand_name,
         count(*) AS total, count(*) FILTER (WHERE NOT in_stock) AS oos
  FROM known WHERE brand <> chr(0) GROUP BY ALL),
dropped AS (
  SELECT f.delivered_at + INTERVAL 1 DAY AS delivered_at, f.observed_date, f.platform_name, f.brand_name
  FROM feeds f JOIN deliveries d ON d.delivered_at = f.delivered_at + INTERVAL 1 DAY
  ANTI JOIN feeds n ON n.delivered_at = f.delivered_at + INTERVAL 1 DAY AND n.observed_date = f.observed_date
                   AND n.platform_name = f.platform_name AND n.brand_name = f.brand_name)
SELECT f.delivered_at, f.observed_date, f.platform_name, f.brand_name, f.total AS total_products,
       f.oos AS oos_products, 100.0 * f.oos / f.total AS oos_rate
FROM feeds f LEFT JOIN feeds p ON p.delivered_at = f.delivered_at - INTERVAL 1 DAY AND p.observed_date = f.observed_date
                              AND p.platform_name = f.platform_name AND p.brand_name = f.brand_name
WHERE p.total IS DISTINCT FROM f.total OR p.oos IS DISTINCT FROM f.oos
UNION ALL SELECT *, 0, 0, NULL FROM dropped"""
