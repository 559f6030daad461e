"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfsignals.operators import stockouts
from shelfsignals.operators.history import current_history
from shelfsignals.plans import signals, validation
from shelfsignals.sources.tables import read_table

from .conftest import data_root


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_distinct_products_within_bound(spark, scale_name):
    root = data_root(scale_name)
    approx = signals.approx_distinct_brand_products(spark, root)
    exact = (current_history(read_table(spark, root, "history"))
             .where(F.col("brand_name").isNotNull())
             .withColumn("observed_date", F.to_date("observed_at"))
             .groupBy(*stockouts.BRAND_KEY)
             .agg(F.countDistinct("product_id").alias("exact")))
    joined = approx.join(exact, stockouts.BRAND_KEY, "full")
    assert joined.where(F.col("exact").isNull() | F.col("distinct_products").isNull()).count() == 0
    off = joined.where(F.abs(F.col("distinct_products") - F.col("exact"))
                       > F.greatest(F.lit(1.0), F.col("exact") * 0.05))
    assert off.count() == 0


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_approximate_outliers_differ_only_where_allowed(spark, scale_name):
    root = data_root(scale_name)
    approx = validation.price_outliers_approx(spark, root)
    exact_rows = validation.price_outliers(spark, root)
    exact = exact_rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows_exact"),
        F.count_if(F.col("is_outlier")).alias("outliers_exact"),
        F.max("hist_rows").alias("hist_rows"),
        F.count_if(F.abs(F.col("z") - 3.0) <= 0.1).alias("near_limit"))
    joined = approx.join(exact, "product_id", "full")
    assert joined.where(F.col("landed_rows").isNull() | F.col("rows_exact").isNull()).count() == 0
    assert joined.where(F.col("landed_rows") != F.col("rows_exact")).count() == 0
    unexplained = joined.where((F.col("outlier_rows") != F.col("outliers_exact"))
                               & (F.col("hist_rows") <= 100)
                               & (F.abs(F.col("outlier_rows") - F.col("outliers_exact"))
                                  > F.col("near_limit")))
    assert unexplained.count() == 0


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_run_metrics_counts_current_rows(spark, scale_name):
    from shelfsignals.operators.history import CURRENT_HISTORY_SQL

    from .oracle import duck
    root = data_root(scale_name)
    con = duck(root)
    want = dict(con.sql(f"SELECT platform_name, count(*) FROM ({CURRENT_HISTORY_SQL}) "
                        "GROUP BY platform_name").fetchall())
    row = signals.run_metrics(spark, root).collect()
    assert len(row) == 1 and row[0].status == "success"
    assert row[0].platform_breakdown == want
    assert row[0].total_rows == sum(want.values())


def test_run_metrics_of_empty_history(spark):
    from shelfsignals import schemas
    empty = spark.createDataFrame([], schemas.HISTORY)
    row = stockouts.run_metrics(empty).collect()[0]
    assert (row.status, row.total_rows, row.platform_breakdown) == ("success", 0, {})
