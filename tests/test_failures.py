"""Failure and empty-input paths: missing archive, strict envelopes, runs with no valid row."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import quality
from shelfsignals.plans import ingest, storage

from .conftest import data_root


def _copy_tables(spark, src, dst, names):
    for name in names:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(dst, f"{name}.parquet"))


def test_missing_archive_is_an_empty_tier(spark, tmp_path):
    root = str(tmp_path)
    _copy_tables(spark, data_root("sf0.001"), root, ["prices"])
    cold = storage.scan_cold_archive(spark, root)
    assert cold.count() == 0 and cold.columns[0] == "observed_at"
    prov = storage.tier_provenance(spark, root).collect()[0]
    assert prov.provenance == "hot only" and prov.cold_rows == 0
    late = storage.tier_provenance(spark, root, as_of="2030-01-01 00:00:00").collect()[0]
    assert late.provenance == "empty"


def _payload_root(spark, tmp_path, bodies):
    # Made-up responses for the test.
    rows = [(dt.datetime(2026, 11, 1, 18), platform, "BLR_IND", i, 200, "application/json", b)
            for i, (platform, b) in enumerate(bodies)]
    root = str(tmp_path)
    spark.createDataFrame(rows, schemas.PAYLOADS).write.parquet(f"{root}/payloads.parquet")
    return root


def test_split_fails_when_no_row_is_valid(spark):
    rows = spark.createDataFrame(
        [(None, "s", 1.0, "T", "p")],
        "product_name string, store_id string, discount_price double, parent_ticker string, "
        "product_id string")
    routed = rows.withColumn("route", F.lit("quarantine"))
    with pytest.raises(Exception, match="no landed row passed validation"):
        quality.require_valid_rows(routed).collect()


def test_ingest_fails_when_no_row_is_accepted(spark, tmp_path):
    root = str(tmp_path)
    src = data_root("sf0.001")
    _copy_tables(spark, src, root, ["history", "prices", "ticker_rules"])
    bad = (spark.read.parquet(f"{src}/landed_products.parquet")
           .withColumn("discount_price", F.lit(-1.0)))
    bad.write.parquet(f"{root}/landed_products.parquet")
    with pytest.raises(ingest.NoValidRows):
        ingest.ingest_landed_batch(spark, root)
