"""Row-by-row comparison of the observation history with the price tiers that mirror it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsignals.functions.classify import observed_date
from shelfsignals.operators.history import CURRENT_HISTORY_CTE, KEY

COMPARED = ["product_name", "brand_name", "category", "listed_price", "discount_price", "stock_status", "parent_ticker"]


def audit_tiers(history: DataFrame, *tiers: DataFrame) -> DataFrame:
    """Per date: history keys that the tiers match, hold with other values or lack, and tier keys unknown to history.

    ``history`` is current history; ``tiers`` have ``observed_at`` as their time column. A key held several
    times matches only if every copy does: its smallest and its greatest copy then both equal history's row.
    """
    values = F.struct(*COMPARED)
    copies = None
    for tier in tiers:
        part = tier.select(*KEY, values.alias("copy"))
        copies = part if copies is None else copies.unionByName(part)
    copies = copies.groupBy(*KEY).agg(F.min("copy").alias("least"), F.max("copy").alias("most"))
    both = history.select(*KEY, values.alias("row")).join(copies, KEY, "full")
    known, held = F.col("row").isNotNull(), F.col("least").isNotNull()
    same = F.col("row").eqNullSafe(F.col("least")) & F.col("row").eqNullSafe(F.col("most"))
    return both.groupBy(observed_date().alias("observed_date")).agg(
        F.count_if(known).alias("history_keys"), F.count_if(known & held & same).alias("matching_keys"),
        F.count_if(known & held & ~same).alias("differing_keys"), F.count_if(known & ~held).alias("missing_keys"),
        F.count_if(~known).alias("orphaned_keys"))


# Reference query (DuckDB dialect).
AUDIT_TIERS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
tiers AS (
  SELECT "timestamp" AS observed_at, * EXCLUDE ("timestamp") FROM prices
  UNION ALL BY NAME SELECT "timestamp" AS observed_at, * EXCLUDE ("timestamp") FROM cold_prices),
keys AS (
  SELECT observed_at, platform_name, store_id, product_id, bool_or(h.stock_status IS NOT NULL) AS known,
         bool_or(t.stock_status IS NOT NULL) AS held,
         bool_or({" OR ".join(f"h.{c} IS DISTINCT FROM t.{c}" for c in COMPARED)}) AS differs
  FROM current_history h FULL JOIN tiers t USING (observed_at, platform_name, store_id, product_id)
  GROUP BY ALL)
SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date,
       count(*) FILTER (WHERE known) AS history_keys,
       count(*) FILTER (WHERE known AND held AND NOT differs) AS matching_keys,
       count(*) FILTER (WHERE known AND held AND differs) AS differing_keys,
       count(*) FILTER (WHERE known AND NOT held) AS missing_keys,
       count(*) FILTER (WHERE NOT known) AS orphaned_keys
FROM keys GROUP BY ALL"""
