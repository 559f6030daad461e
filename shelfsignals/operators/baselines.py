"""Outlier baselines kept as counts of prices, so that new and replaced prices can be booked.

A product's baseline (how many prices it has, their median and their standard deviation) follows from how
often each price occurs. These counts are far fewer than the observations, add up across batches, and a
replaced price is taken back by counting it once less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsignals.operators import storage
from shelfsignals.sources.tables import path_exists
from shelfsignals.sources.warehouse import Warehouse, write_partitioned

PRODUCT_BUCKET = "product_bucket"
#: Folders of the stored counts; a night rewrites those that hold its products.
PRODUCT_BUCKETS = 16


def price_counts(history: DataFrame, sign: int = 1) -> DataFrame:
    """``product_id, price, n``: how often each product was seen at each selling price.

    Rows without a price count nowhere. With ``sign`` -1 the counts take the rows back.
    """
    return (history.where(F.col("discount_price").isNotNull())
            .groupBy("product_id", F.col("discount_price").alias("price"))
            .agg((F.count(F.lit(1)) * sign).alias("n")))


def add_counts(*parts: DataFrame) -> DataFrame:
    """The sum of several price counts, without prices that no longer occur."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("product_id", "price").agg(F.sum("n").alias("n")).where("n <> 0")


def baseline_of_counts(counts: DataFrame) -> DataFrame:
    """Per product: stored price count, median and population standard deviation.

    Equal to ``quality.outlier_baseline`` over the counted rows. A product costs memory in its distinct
    prices, however often it was seen.
    """
    price = F.col("price").cast("double")
    grouped = counts.groupBy("product_id").agg(
        F.sum("n").alias("hist_rows"), F.percentile(price, 0.5, F.col("n")).alias("hist_median"),
        (F.sum(F.col("price") * F.col("n")).cast("double") / F.sum("n")).alias("mean"),
        F.collect_list(F.struct(price.alias("price"), "n")).alias("prices"))
    squares = F.aggregate("prices", F.lit(0.0), lambda total, p: total + p["n"] * F.pow(p["price"] - F.col("mean"), 2.0))
    return grouped.select("product_id", "hist_rows", "hist_median", F.sqrt(squares / F.col("hist_rows")).alias("hist_std"))


class StoredBaseline:
    """The price counts of a warehouse's history, counted once and then kept in step with it."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.path = wh.path("price_counts")
        if not path_exists(wh.spark, f"{self.path}/_SUCCESS"):
            write_partitioned(self._bucketed(price_counts(wh.history())), self.path, part=PRODUCT_BUCKET)

    def _bucketed(self, counts: DataFrame) -> DataFrame:
        return counts.withColumn(PRODUCT_BUCKET, F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_BUCKETS)).cast("int"))

    def counts(self) -> DataFrame:
        return self.wh.spark.read.schema(
            f"product_id string, price decimal(10,2), n long, {PRODUCT_BUCKET} int").parquet(self.path)

    def of_products(self, rows: DataFrame) -> DataFrame:
        """Baseline of the products that occur in ``rows``."""
        return baseline_of_counts(self.counts().join(rows.select("product_id").distinct(), "product_id", "left_semi"))

    def book(self, written: DataFrame, replaced: DataFrame, token: str):
        """Count the prices of rows ``written`` to history and take back those they ``replaced``.

        Call the function returned once the batch is recorded as done. Booked again with the same
        ``token`` before that, a batch counts once.
        """
        changes = self._bucketed(add_counts(price_counts(written), price_counts(replaced, -1)))

        def booked() -> DataFrame:
            touched = [r[0] for r in changes.select(PRODUCT_BUCKET).distinct().collect()]
            current = self.counts().where(F.col(PRODUCT_BUCKET).isin(touched)).drop(PRODUCT_BUCKET)
            return self._bucketed(add_counts(current, changes.drop(PRODUCT_BUCKET)))

        counts, done = storage.kept_until_done(self.wh, f"price-counts-{token}", booked)
        write_partitioned(counts, self.path, part=PRODUCT_BUCKET, dynamic=True)
        return done
