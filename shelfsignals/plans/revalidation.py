"""Stored history checked anew against the rules for landed products.

Old rows were stored before some of today's checks existed. History itself stays as it is, because backtests
must find what was once known; signals can read the clean copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals import schemas
from shelfsignals.operators import quality, storage
from shelfsignals.operators.history import CURRENT_HISTORY_CTE
from shelfsignals.session import reliable_checkpoint
from shelfsignals.sources.tables import read_or_empty, read_table
from shelfsignals.sources.warehouse import DATE_PART, Warehouse, with_date_part, write_partitioned

KEY = list(schemas.HISTORY_KEY)
REJECTED = T.StructType([schemas.HISTORY[c] for c in (*KEY, "product_name", "discount_price")]
                        + [T.StructField("reason", T.StringType())])


def tag_history(current: DataFrame, rules) -> DataFrame:
    """Current history with the ticker that ``rules`` give today, and the stored one as ``stored_ticker``."""
    return quality.resolve_stored_tickers(current.withColumnRenamed("parent_ticker", "stored_ticker"), rules)


def judge_history(tagged: DataFrame) -> DataFrame:
    """Rows of :func:`tag_history` as history rows with ``reason``, their first failing check, or null.

    The ticker checked is today's; the stored one stays in the row. Prices are compared with those of all
    rows that pass the other checks.
    """
    price = F.col("discount_price")
    sound = tagged.where(quality.required_reason(tagged).isNull() & quality.bounds_reason(price).isNull())
    judged = quality.split_quarantine(tagged, quality.outlier_baseline(sound))
    return judged.drop("parent_ticker", "route").withColumnRenamed("stored_ticker", "parent_ticker").select(
        *schemas.HISTORY.fieldNames(), "reason")


def clean_history(wh: Warehouse) -> DataFrame:
    """The rows of history that passed when it was last checked."""
    stored = read_or_empty(wh.spark, wh.path("clean_history"), schemas.HISTORY)
    return stored.where(F.col("observed_at").isNotNull()).select(*schemas.HISTORY.fieldNames())


def rejected_history(wh: Warehouse) -> DataFrame:
    """Every history row ever rejected, with its reason."""
    return read_or_empty(wh.spark, wh.path("rejected_history"), REJECTED)


def revalidate_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write a clean history, add the failing rows to the quarantine of history, and return them.

    With a ``warehouse`` path, a later run renews the clean history and adds only rows and reasons that the
    quarantine lacks.
    """
    wh = Warehouse.at(spark, warehouse, "revalidate-history").import_tables(root, ["history"])
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    staged = wh.staging_path("current-history")
    wh.history().write.parquet(staged)
    tagged = tag_history(spark.read.schema(schemas.HISTORY).parquet(staged), rules)
    judged = judge_history(tagged)
    failing = reliable_checkpoint(judged.where("reason is not null").select(*REJECTED.fieldNames()))
    passing = with_date_part(judged.where("reason is null").drop("reason"), "observed_at")
    # A row of nulls per date replaces what an earlier run kept of a date on which nothing passes now.
    dates = tagged.select(F.to_date("observed_at").alias(DATE_PART)).distinct()
    write_partitioned(passing.unionByName(dates, allowMissingColumns=True), wh.path("clean_history"), dynamic=True)
    new = failing.join(rejected_history(wh), [*KEY, "reason"], "left_anti")
    new.select(*REJECTED.fieldNames()).write.mode("append").parquet(wh.path("rejected_history"))
    storage.delete_path(spark, staged)
    return failing


# Reference query (DuckDB dialect) for the rows rejected. Every row has a ticker, as the last rule always gives one.
REVALIDATE_HISTORY_SQL = f"""WITH {CURRENT_HISTORY_CTE},
checked AS (
  SELECT *, CASE WHEN discount_price IS NULL THEN 'Null or missing mandatory field: discount_price'
                 WHEN trim(product_name) = '' THEN 'Empty product_name'
                 WHEN trim(store_id) = '' THEN 'Empty store_id'
                 WHEN product_id = '' THEN 'Empty product_id'
                 WHEN discount_price <= 0 THEN 'Price floor violation'
                 WHEN discount_price > 5000 THEN 'Price ceiling violation' END AS first_reason
  FROM current_history),
baseline AS (
  SELECT product_id, count(*) AS n, median(CAST(discount_price AS DOUBLE)) AS mid,
         stddev_pop(CAST(discount_price AS DOUBLE)) AS spread
  FROM checked WHERE first_reason IS NULL GROUP BY product_id)
SELECT observed_at, platform_name, store_id, product_id, product_name, discount_price,
       coalesce(first_reason, 'Z-Score outlier violation') AS reason
FROM checked LEFT JOIN baseline USING (product_id)
WHERE first_reason IS NOT NULL
   OR (n >= 3 AND spread > 0.05 AND abs(CAST(discount_price AS DOUBLE) - mid) / spread > 3)"""
