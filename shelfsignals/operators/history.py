"""Versioned history: the current row per key, point-in-time views, schema conformance.

History is append-heavy: a key (observed_at, platform_name, store_id,
product_id) may land several times, as exact repeats or as re-versions with
a later ``effective_at``. The current view keeps one row per key.

Scale: the key includes the observation time, so no key is hot even when a
single product dominates the table. Rows are dealt by key before they are
sorted. Spark would otherwise sort every input split first to drop repeats
early, and a split of well-compressed Parquet holds many more rows than a
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals import schemas

KEY = list(schemas.HISTORY_KEY)


def keep_first_per_key(df: DataFrame, key, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.repartition(*key).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def version_order(df: DataFrame, key=KEY) -> list[Column]:
    """Latest ``effective_at`` first, then the other columns ascending, nulls first.

    The trailing columns make the pick deterministic among tied versions, and
    exact repeats collapse to one row.
    """
    rest = [c for c in df.columns if c not in key and c != "effective_at"]
    return [F.col("effective_at").desc()] + [F.col(c).asc_nulls_first() for c in rest]


def current_history(history: DataFrame, through: str | None = None) -> DataFrame:
    """The latest written version of every history key.

    With ``through``, the columns after that one are left out and neither read nor sorted: versions
    tied up to it are equal in all columns returned.
    """
    if through is not None:
        history = history.select(*history.columns[:history.columns.index(through) + 1])
    return keep_first_per_key(history, KEY, version_order(history))


def point_in_time(history: DataFrame, t) -> DataFrame:
    """History as known at ``t``: rows written by then, latest version per key."""
    known = history.where(F.col("effective_at") <= F.lit(t).cast("timestamp"))
    return current_history(known)


def conform_history(history: DataFrame) -> DataFrame:
    """Current schema: late columns present, a null ``timestamp`` taken from ``observed_at``."""
    out = history
    for name in schemas.LATE_COLUMNS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(schemas.HISTORY[name].dataType))
    out = out.withColumn("timestamp", F.coalesce(F.col("timestamp"), F.col("observed_at")))
    return out.select([f.name for f in schemas.HISTORY.fields])


# Reference query: the current history view, used as a CTE by other reference queries.
CURRENT_HISTORY_CTE = """current_history AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY observed_at, platform_name, store_id, product_id
      ORDER BY effective_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
               brand_name ASC NULLS FIRST, listed_price ASC NULLS FIRST,
               discount_price ASC NULLS FIRST, stock_status ASC NULLS FIRST,
               parent_ticker ASC NULLS FIRST, "timestamp" ASC NULLS FIRST,
               price_index_value ASC NULLS FIRST, daily_drift_velocity ASC NULLS FIRST) AS _rank
    FROM history) WHERE _rank = 1)"""

CURRENT_HISTORY_SQL = f"WITH {CURRENT_HISTORY_CTE}\nSELECT * FROM current_history"

SCAN_HISTORY_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT observed_at, platform_name, store_id, product_id, product_name, category, brand_name,
       listed_price, discount_price, stock_status, parent_ticker
FROM current_history"""

POINT_IN_TIME_SQL = """SELECT observed_at, effective_at, platform_name, store_id, product_id, product_name,
       category, brand_name, listed_price, discount_price, stock_status, parent_ticker
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY observed_at, platform_name, store_id, product_id
    ORDER BY effective_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
             brand_name ASC NULLS FIRST, listed_price ASC NULLS FIRST,
             discount_price ASC NULLS FIRST, stock_status ASC NULLS FIRST,
             parent_ticker ASC NULLS FIRST, "timestamp" ASC NULLS FIRST,
             price_index_value ASC NULLS FIRST, daily_drift_velocity ASC NULLS FIRST) AS _rank
  FROM history WHERE effective_at <= TIMESTAMPTZ '2026-10-15 00:00:00+00')
WHERE _rank = 1"""

CONFORM_HISTORY_SQL = """SELECT observed_at, effective_at, platform_name, store_id, product_id, product_name,
       category, brand_name, listed_price, discount_price, stock_status, parent_ticker,
       coalesce("timestamp", observed_at) AS "timestamp", price_index_value, daily_drift_velocity
FROM history"""
