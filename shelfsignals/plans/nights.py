"""Nightly ingest of landed products into a lasting warehouse.

Each night is validated against everything accepted before it, of which it reads only the price counts of
its own products. A night's own dates in ``history``, ``prices`` and ``quarantine`` are written from the
input tables and the night's rows alone, and the night enters the ledger last. A night interrupted by a crash is therefore not yet
visible and is done again in full by the next run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import quality, storage
from shelfsignals.operators.baselines import StoredBaseline
from shelfsignals.plans.storage import history_rows, price_rows_of_history
from shelfsignals.sources.tables import read_or_empty, read_table
from shelfsignals.sources.warehouse import (DATE_PART, Warehouse, on_dates, with_date_part,
                                            write_partitioned)

LEDGER = "accepted long, rejected long, failed boolean, landed long, observed_date date"
log = logging.getLogger(__name__)


def ledger(wh: Warehouse) -> DataFrame:
    """One row per ingested night: accepted and rejected rows, and whether it failed for want of any accepted."""
    return read_or_empty(wh.spark, wh.path("nights"), LEDGER)


def ingest_night(wh: Warehouse, rules, stored: StoredBaseline, landed: DataFrame, night, n_landed: int) -> bool:
    """Validate the ``n_landed`` rows landed on ``night`` and write what they change; returns whether any was accepted."""
    rows = quality.default_labels(quality.stamp_observations(quality.dedupe_products(landed)))
    baseline = stored.of_products(landed)
    staging = wh.staging_path("routed")
    # Counted while the rows are written, so that no second scan is needed.
    seen = Observation()
    (quality.split_quarantine(quality.resolve_ticker(rows, rules), baseline)
     .observe(seen, F.count_if(F.col("route") == "valid").alias("accepted"),
              F.count_if(F.col("route") != "valid").alias("rejected"))
     .write.mode("overwrite").parquet(staging))
    accepted_rows, rejected_rows = seen.get["accepted"], seen.get["rejected"]
    routed = wh.spark.read.parquet(staging)
    rejected = routed.where(F.col("route") != "valid").select(
        F.col("run_ts").alias("rejected_at"), "product_id", "product_name", "reason")
    write_partitioned(with_date_part(rejected, "rejected_at"), wh.path("quarantine"), dynamic=True)
    booked = None
    if accepted_rows:
        accepted = history_rows(routed.where(F.col("route") == "valid"))
        storage.overlay_dates(wh, "prices", price_rows_of_history(accepted), [night])
        storage.overlay_dates(wh, "history", accepted, [night])
        replaced = wh.input_on("history", [night]).join(accepted, list(schemas.HISTORY_KEY), "left_semi")
        booked = stored.book(accepted, replaced, night.isoformat())
    entry = wh.spark.createDataFrame([(accepted_rows, rejected_rows, not accepted_rows, n_landed, night)], LEDGER)
    write_partitioned(entry, wh.path("nights"), dynamic=True)
    if booked:
        booked()
    storage.delete_path(wh.spark, staging)
    return bool(accepted_rows)


def landed_nights(landed: DataFrame) -> dict:
    """How many rows landed on each night, in date order."""
    counts = with_date_part(landed, "run_ts").groupBy(DATE_PART).count().where(F.col(DATE_PART).isNotNull())
    return dict(sorted(tuple(r) for r in counts.collect()))


def open_nights(spark: SparkSession, root: str, warehouse: str | None = None,
                tables=("history", "prices")) -> Warehouse:
    """The warehouse over the tables of ``root`` as left by the nights in its ledger."""
    wh = Warehouse.at(spark, warehouse, "ingest-nights")
    done = storage.distinct_dates(ledger(wh))
    nights = landed_nights(read_table(spark, root, "landed_products"))
    wh.import_tables(root, tables, unfinished=nights.keys() - done).keep_input("history")
    return wh.keep_input("cold") if "cold_prices" in tables else wh


def remaining_nights(spark: SparkSession, root: str, wh: Warehouse) -> Iterator[tuple[object, Callable[[], bool]]]:
    """Every night of ``landed_products`` that is not in the ledger yet, in date order, with the job that ingests it.

    Rows that arrived for a night after it was ingested are left out and reported in the log.
    """
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    landed = read_table(spark, root, "landed_products")
    done = {r[DATE_PART]: r["landed"] for r in ledger(wh).collect()}
    stored = StoredBaseline(wh)
    for night, n in landed_nights(landed).items():
        if night not in done:
            yield night, partial(ingest_night, wh, rules, stored, landed.where(on_dates("run_ts", [night])), night, n)
        elif n > (done[night] or n):
            log.warning("%s was ingested with %d rows; %d came later and are left out", night, done[night], n - done[night])


def ingest_nights(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Ingest every night of ``landed_products`` not in the ledger yet, in date order.

    A night is a UTC date of ``run_ts``. A night without an accepted row is recorded as failed and
    changes no history; later nights still run. With a ``warehouse`` path, later runs continue where
    this one ended; ``history`` and ``prices`` under ``root`` must stay as they were. Returns history
    after the last night.
    """
    wh = open_nights(spark, root, warehouse)
    for _night, ingest in remaining_nights(spark, root, wh):
        ingest()
    return wh.history().select(*schemas.HISTORY_BASE_COLUMNS)
