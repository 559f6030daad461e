"""Row filters with an "all rows when nothing matches" fallback, and rule lookups.

The fallback is decided by an EXISTS subquery: Spark evaluates it once as a
separate small job and inlines the boolean, so the filter needs no join and
no global window over the fact rows. The narrow tagged rows are checkpointed
first (to the shared checkpoint folder), so the subquery and the filter read
one materialised copy instead of deriving the input twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsignals.functions.classify import (CITY_RULES, OTHER, SECTOR_RULES, ZONE_RULES, sql_case,
                                             staple_sector, store_city, store_zone)
from shelfsignals.operators.history import CURRENT_HISTORY_CTE

KEY_COLUMNS = ["observed_at", "platform_name", "store_id", "product_id"]


def distinct_mapping(df: DataFrame, column: str, label: str, rule) -> DataFrame:
    """Each distinct value of ``column`` (null included) with its rule label."""
    return df.select(column).distinct().withColumn(label, rule(column))


def filter_staples(history: DataFrame) -> DataFrame:
    """Rows of the three staple sectors; all rows as Groceries when there are none."""
    tagged = history.select(*KEY_COLUMNS, staple_sector("category").alias("sector"))
    any_staple = tagged.where(F.col("sector") != OTHER).exists()
    return (tagged.where((F.col("sector") != OTHER) | ~any_staple)
            .withColumn("sector", F.when(any_staple, F.col("sector"))
                        .otherwise(F.lit("Groceries"))))


def filter_city(history: DataFrame, city: str) -> DataFrame:
    """Rows whose store maps to ``city``."""
    return (history.select(*KEY_COLUMNS, store_city("store_id").alias("city"))
            .where(F.col("city") == F.lit(city)))


def keep_target_zones(rows: DataFrame, zones, stores: DataFrame | None = None) -> DataFrame:
    """Rows whose store is in one of ``zones``, or all rows when none is.

    The second case is told from ``stores``, any frame with the same store ids that is cheaper to
    read than ``rows``.
    """
    in_target = store_zone("store_id").isin(list(zones))
    any_target = (rows if stores is None else stores).where(in_target).exists()
    return rows.where(in_target | ~any_target)


def filter_target_zones(history: DataFrame, zones, stores: DataFrame | None = None) -> DataFrame:
    """Rows in one of ``zones``, or every row when no row is in any of them."""
    return (keep_target_zones(history.select(*KEY_COLUMNS), zones, stores)
            .withColumn("zone", store_zone("store_id")))


# Reference queries (DuckDB dialect) over the current history view.
STAPLE_SECTOR_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT category, {sql_case("category", SECTOR_RULES)} AS sector
FROM (SELECT DISTINCT category FROM current_history)"""

STORE_ZONE_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_id, {sql_case("store_id", ZONE_RULES)} AS zone
FROM (SELECT DISTINCT store_id FROM current_history)"""

STORE_CITY_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT store_id, {sql_case("store_id", CITY_RULES)} AS city
FROM (SELECT DISTINCT store_id FROM current_history)"""

FILTER_STAPLES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
tagged AS (
  SELECT observed_at, platform_name, store_id, product_id,
         {sql_case("category", SECTOR_RULES)} AS sector
  FROM current_history)
SELECT * FROM tagged WHERE sector <> 'Other'
UNION ALL
SELECT observed_at, platform_name, store_id, product_id, 'Groceries' AS sector FROM tagged
WHERE NOT EXISTS (SELECT 1 FROM tagged WHERE sector <> 'Other')"""

FILTER_CITY_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT * FROM (
  SELECT observed_at, platform_name, store_id, product_id,
         {sql_case("store_id", CITY_RULES)} AS city
  FROM current_history)
WHERE city = 'Mumbai'"""

FILTER_TARGET_ZONES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
tagged AS (
  SELECT observed_at, platform_name, store_id, product_id,
         {sql_case("store_id", ZONE_RULES)} AS zone
  FROM current_history)
SELECT * FROM tagged
WHERE zone IN ('Indiranagar', 'HSR Layout', 'Lower Parel')
   OR NOT EXISTS (SELECT 1 FROM tagged WHERE zone IN ('Indiranagar', 'HSR Layout', 'Lower Parel'))"""
