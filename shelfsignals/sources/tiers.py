"""Reads of the hot and cold price tiers and their federation.

The hot tier holds recent price rows, the cold tier archives older ones.
A federated read takes the hot window, adds the archive, and keeps one row
per key with the hot row winning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals import schemas

DEFAULT_AS_OF = "2026-12-01 00:00:00"
RETENTION_DAYS = 30
FEDERATED_COLUMNS = ["observed_at"] + schemas.PRICE_COLUMNS[1:]
FEDERATED_KEY = ["observed_at", "platform_name", "store_id", "product_id"]


def cutoff_of(as_of: str, days: int = RETENTION_DAYS) -> str:
    """``as_of`` minus ``days`` days, as a timestamp literal (UTC)."""
    t = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)
    return t.isoformat(sep=" ")


def _ts(value: str):
    return F.lit(value).cast("timestamp")


def hot_window(prices: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hot rows with ``cutoff <= timestamp <= as_of``, time column named ``observed_at``."""
    cutoff = cutoff_of(as_of)
    return (prices.where((F.col("timestamp") >= _ts(cutoff)) & (F.col("timestamp") <= _ts(as_of)))
            .withColumnRenamed("timestamp", "observed_at")
            .select(*FEDERATED_COLUMNS))


def cold_archive(cold: DataFrame) -> DataFrame:
    """Every archived row, time column named ``observed_at``."""
    return cold.withColumnRenamed("timestamp", "observed_at").select(*FEDERATED_COLUMNS)


def cold_preference(prefix_tier: bool = False):
    """Order among rows of one key: highest selling price (nulls lowest), then listed price.

    The remaining columns only make the pick deterministic.
    """
    order = [F.col("discount_price").desc_nulls_last(), F.col("listed_price").desc_nulls_last(),
             F.col("stock_status").desc(), F.col("product_name").asc(),
             F.col("category").asc_nulls_first(), F.col("brand_name").asc_nulls_first(),
             F.col("parent_ticker").asc_nulls_first()]
    return ([F.col("_tier").asc()] + order) if prefix_tier else order


def dedupe_cold(cold: DataFrame, key) -> DataFrame:
    """One archived row per key by :func:`cold_preference`."""
    w = Window.partitionBy(*key).orderBy(*cold_preference())
    return cold.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def federate(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """One row per key: the hot row if any, else the preferred cold row.

    Both sides are shuffled once on the key; rows older than the hot cutoff
    never meet a hot row but still need the cold de-duplication.
    """
    both = (hot.withColumn("_tier", F.lit(0))
            .unionByName(cold.withColumn("_tier", F.lit(1))))
    w = Window.partitionBy(*FEDERATED_KEY).orderBy(*cold_preference(prefix_tier=True))
    return (both.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .drop("_r", "_tier"))


def provenance(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """'federated', 'hot only', 'cold only' or 'empty', with both row counts."""
    counts = (hot.select(F.lit(1).alias("h"), F.lit(0).alias("c"))
              .unionByName(cold.select(F.lit(0).alias("h"), F.lit(1).alias("c")))
              .agg(F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("hot_rows"),
                   F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("cold_rows")))
    label = (F.when((F.col("hot_rows") > 0) & (F.col("cold_rows") > 0), F.lit("federated"))
             .when(F.col("hot_rows") > 0, F.lit("hot only"))
             .when(F.col("cold_rows") > 0, F.lit("cold only"))
             .otherwise(F.lit("empty")))
    return counts.select(label.alias("provenance"), "hot_rows", "cold_rows")


