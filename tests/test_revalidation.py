"""Stored history checked anew, and files that readers can skip."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfsignals.operators import storage
from shelfsignals.plans import revalidation
from shelfsignals.sources.warehouse import Warehouse

from .conftest import data_root
from .oracle import assert_matches, duck


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_rejected_rows_match_reference(spark, scale_name):
    root = data_root(scale_name)
    assert_matches(revalidation.revalidate_history(spark, root), duck(root), revalidation.REVALIDATE_HISTORY_SQL)


def test_second_run_adds_nothing_and_clean_history_holds_the_rest(spark, tmp_path):
    root, path = data_root("odd"), str(tmp_path / "warehouse")
    first = revalidation.revalidate_history(spark, root, path)
    wh = Warehouse(spark, path)
    rejected = revalidation.rejected_history(wh).count()
    assert rejected == first.count() > 0
    revalidation.revalidate_history(spark, root, path)
    assert revalidation.rejected_history(wh).count() == rejected
    history = Warehouse(spark, path).import_tables(root, ["history"]).history()
    expected = history.join(first, revalidation.KEY, "left_anti")
    clean = revalidation.clean_history(wh)
    assert clean.count() == expected.count() == history.count() - rejected
    assert clean.exceptAll(expected.select(*clean.columns)).isEmpty()


def test_history_files_are_ordered_by_time_of_writing_and_name_their_products(spark, tmp_path):
    root = data_root("odd")
    wh = Warehouse(spark, str(tmp_path)).import_tables(root, ["history"])
    storage.merge_into(wh, "history", wh.history(), storage.replace_keys(revalidation.KEY))
    files = glob.glob(f"{tmp_path}/history/*/*/*.parquet")
    for name in files:
        written = [t for t in pq.ParquetFile(name).read(["effective_at"])["effective_at"].to_pylist() if t is not None]
        assert written == sorted(written)
    # An id between those of the files, which only their dictionaries or Bloom filters can rule out.
    ids = sorted(r[0] for r in wh.written("history").select("product_id").distinct().collect())
    absent = spark.read.parquet(f"{tmp_path}/history").where(F.col("product_id") == ids[len(ids) // 2] + "-none")
    assert absent.collect() == []
    scan = absent._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_stored_tickers_equal_those_of_every_row_searched(spark):
    from shelfsignals.operators import quality

    rules = [(1, 1, "acme", "ACME"), (2, 1, "milk", "DAIRY")]
    rows = [(b, n, p, "store") for b in ("Acme Foods", "", None, "Other") for n in ("Milk", "Bread", " ", None)
            for p in ("Blinkit", "Swiggy", None)]
    stored = spark.createDataFrame(rows * 2, "brand_name string, product_name string, platform_name string, store_id string")
    found = quality.resolve_stored_tickers(stored, rules)
    want = quality.resolve_ticker(stored, rules)
    assert found.columns == want.columns and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
