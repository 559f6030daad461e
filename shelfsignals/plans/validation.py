"""Validation jobs over landed product records.

Each job takes ``(spark, root)`` and reads ``landed_products`` (plus
``ticker_rules`` and ``history`` where needed) under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsignals.operators import quality
from shelfsignals.operators.history import current_history
from shelfsignals.sources.tables import read_table

LANDED_ID = quality.LANDED_ID


def stamped_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows stamped with store id and times, and resolved to a ticker."""
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    stamped = quality.stamp_observations(read_table(spark, root, "landed_products"))
    return quality.resolve_ticker(stamped, rules)


def landed_baseline(spark: SparkSession, root: str, approximate: bool = False) -> DataFrame:
    """The outlier baseline of the landed products."""
    history = current_history(read_table(spark, root, "history"), through="discount_price")
    landed = read_table(spark, root, "landed_products")
    return quality.outlier_baseline(quality.of_products(history, landed), approximate=approximate)


def stamp_observations(spark: SparkSession, root: str) -> DataFrame:
    """Each landed row with its canonical store id and observation times."""
    stamped = quality.stamp_observations(read_table(spark, root, "landed_products"))
    return stamped.select(*LANDED_ID, "product_id", "source_store_id", "store_id",
                          "observed_at", "effective_at")


def dedupe_products(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with repeated product ids within a fetch removed."""
    return quality.dedupe_products(read_table(spark, root, "landed_products"))


def resolve_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Each landed row with its parent company's ticker."""
    return stamped_landed(spark, root).select(*LANDED_ID, "product_id", "parent_ticker")


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """The first failing required-field check of each landed row."""
    df = stamped_landed(spark, root)
    return df.select(*LANDED_ID, "product_id", quality.required_reason(df).alias("reason"))


def check_price_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Floor and ceiling check of each landed selling price."""
    df = read_table(spark, root, "landed_products")
    price = F.col("discount_price")
    return (df.where(quality.valid_price(price))
            .select(*LANDED_ID, "product_id", "discount_price",
                    quality.bounds_reason(price).alias("reason")))


def outlier_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per product: count, median and population std of stored selling prices."""
    return quality.outlier_baseline(
        current_history(read_table(spark, root, "history"), through="discount_price"))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Landed prices far from the product's stored prices."""
    landed = read_table(spark, root, "landed_products")
    return quality.price_outliers(landed, landed_baseline(spark, root)).select(
        *LANDED_ID, "product_id", "discount_price", "hist_rows", "z", "is_outlier")


def price_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Outlier counts per product with an approximate (sketch) median."""
    landed = read_table(spark, root, "landed_products")
    flagged = quality.price_outliers(landed, landed_baseline(spark, root, approximate=True))
    return (flagged.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.count_if(F.col("is_outlier")).alias("outlier_rows")))


def split_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route each landed row to history or quarantine; fails when none is valid."""
    routed = quality.split_quarantine(stamped_landed(spark, root), landed_baseline(spark, root))
    routed = quality.require_valid_rows(routed)
    return routed.select(*LANDED_ID, "product_id", "product_name", "route", "reason")
