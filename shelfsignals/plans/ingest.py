"""Ingest of landed product records into history, the hot tier and the quarantine.

The ingest is defined per run date ``d`` (the UTC date of ``run_ts``), as a
pure function of

* every landed row received so far whose run falls on ``d``,
* the history and hot-tier rows of ``d`` in the input tables, and
* the outlier baseline frozen when the ingest store was created.

For each touched date the job recomputes: de-duplication within each fetch,
stamping, default labels, ticker resolution and the ordered checks; then it
rewrites ``history[d]``, ``prices[d]`` and ``quarantine[d]``. Because the
result depends only on what has arrived, not on how it was split into
batches, a streaming ingest ends in the same state as one batch job, and a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals import schemas
from shelfsignals.operators import quality, storage
from shelfsignals.operators.history import current_history
from shelfsignals.plans.storage import history_rows, price_rows_of_history
from shelfsignals.sources.tables import path_exists, read_or_empty, read_table
from shelfsignals.sources.warehouse import (DATE_PART, Warehouse, partitioned_schema, with_date_part,
                                            write_partitioned)

HISTORY_KEY = list(schemas.HISTORY_KEY)
LANDED_WITH_PARTS = partitioned_schema(schemas.LANDED).add("epoch", "string")


class NoValidRows(RuntimeError):
    """Raised when a batch run accepts no row."""


class IngestStore:
    """A warehouse prepared for ingest: frozen baseline, landed rows and the keys accepted from them."""

    def __init__(self, wh: Warehouse, rules, batch_history: DataFrame | None = None):
        self.wh = wh
        self.spark = wh.spark
        self.rules = rules
        self.batch_history = batch_history

    # Frozen inputs -------------------------------------------------------
    def ensure_baseline(self, history: DataFrame | None = None) -> DataFrame:
        """Outlier baseline over history as it was when the store was first used.

        ``history`` (current history) defaults to the store's own history table.
        """
        path = self.wh.path("baseline")
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            source = self.wh.history() if history is None else history
            quality.outlier_baseline(source).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def baseline_for(self, landed: DataFrame) -> DataFrame:
        """The frozen baseline or, for a single batch, that of the batch's products alone."""
        if self.batch_history is None:
            return self.ensure_baseline()
        return quality.outlier_baseline(quality.of_products(self.batch_history, landed))

    # Landed rows ---------------------------------------------------------
    def land(self, landed: DataFrame, epoch: str) -> list:
        """Store landed rows under their run date and ``epoch``; returns the run dates."""
        return storage.land_rows(self.wh, "landed", landed.select(*schemas.LANDED.fieldNames()),
                                 "run_ts", epoch)

    def landed_on(self, dates: list) -> DataFrame:
        df = read_or_empty(self.spark, self.wh.path("landed"), LANDED_WITH_PARTS)
        return df.where(F.col(DATE_PART).isin(dates)).drop(DATE_PART, "epoch")

    # Recompute -----------------------------------------------------------
    def route(self, landed: DataFrame) -> DataFrame:
        """Dedupe, stamp, default, resolve and check; one routed row per kept landed row."""
        rows = quality.dedupe_products(landed)
        rows = quality.default_labels(quality.stamp_observations(rows))
        rows = quality.resolve_ticker(rows, self.rules)
        return quality.split_quarantine(rows, self.baseline_for(landed))

    def apply_dates(self, dates: list, require_valid: bool = False) -> DataFrame:
        """Recompute history, hot tier and quarantine for ``dates``; returns accepted rows."""
        spark, wh = self.spark, self.wh
        if not dates:
            return spark.createDataFrame([], partitioned_schema(schemas.HISTORY))
        routed_path = wh.staging_path("routed")
        self.route(self.landed_on(dates)).write.mode("overwrite").parquet(routed_path)
        routed = spark.read.parquet(routed_path)
        if require_valid and routed.where(F.col("route") == "valid").limit(1).count() == 0:
            raise NoValidRows("no landed row passed validation")
        accepted = history_rows(routed.where(F.col("route") == "valid"))
        rejected = routed.where(F.col("route") == "quarantine").select(
            F.col("run_ts").alias("rejected_at"), "product_id", "product_name", "reason")
        storage.overlay_dates(wh, "history", accepted, dates)
        storage.overlay_dates(wh, "prices", price_rows_of_history(accepted), dates)
        self._replace_dates("accepted", with_date_part(accepted.select(*HISTORY_KEY), "observed_at"), dates)
        self._replace_dates("quarantine", with_date_part(rejected, "rejected_at"), dates)
        return accepted

    def _replace_dates(self, table: str, rows: DataFrame, dates: list) -> None:
        """Make ``rows`` the content of ``dates``; a row of nulls, which readers skip, keeps an empty date."""
        marks = self.spark.createDataFrame([(d,) for d in dates], f"{DATE_PART} date")
        write_partitioned(rows.unionByName(marks, allowMissingColumns=True), self.wh.path(table), dynamic=True)

    def accepted(self) -> DataFrame:
        """History keys of every row accepted so far."""
        keys = T.StructType([schemas.HISTORY[c] for c in HISTORY_KEY])
        return read_or_empty(self.spark, self.wh.path("accepted"), keys).where("observed_at is not null")

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, self.wh.path("quarantine"), quality_schema()).where("rejected_at is not null")

    def ingest(self, landed: DataFrame, epoch: str, require_valid: bool = False) -> DataFrame:
        """Land ``landed`` under ``epoch`` and recompute every run date it touches."""
        return self.apply_dates(self.land(landed, epoch), require_valid=require_valid)


def quality_schema():
    return T.StructType([T.StructField("rejected_at", T.TimestampType()),
                         T.StructField("product_id", T.StringType()),
                         T.StructField("product_name", T.StringType()),
                         T.StructField("reason", T.StringType())])


def open_store(spark: SparkSession, root: str, job: str, single_batch: bool = False,
               warehouse: str | None = None) -> IngestStore:
    """A warehouse over the tables under ``root``, ready for ingest: that at ``warehouse``, or a fresh one.

    Nothing is copied: a run date is read from ``root`` until an ingest touches it. The outlier
    baseline is frozen when a warehouse is first opened, over all of current history; a store for a
    ``single_batch`` computes it for the products of that batch only.
    """
    wh = Warehouse.at(spark, warehouse, job).import_tables(root, ["history", "prices"])
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    history = current_history(read_table(spark, root, "history"), through="discount_price")
    if single_batch:
        return IngestStore(wh, rules, history)
    store = IngestStore(wh, rules)
    store.ensure_baseline(history)
    return store


def batch_label(landed: DataFrame) -> str:
    """A label that follows from the rows of a batch, whatever their order."""
    digest = landed.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*landed.columns)),
                        F.sum(F.xxhash64(*landed.columns, F.lit(1)) % (1 << 40))).first()
    return "batch-" + "-".join(f"{(value or 0) % (1 << 64):x}" for value in digest)


def written_rows(store: IngestStore, accepted: DataFrame) -> DataFrame:
    """History rows of the accepted keys, read back after the write."""
    keys = accepted.select(*HISTORY_KEY)
    return (store.wh.history().join(keys, HISTORY_KEY, "left_semi")
            .select(*schemas.HISTORY_BASE_COLUMNS))


def ingest_landed_batch(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed rows, quarantine rejects, upsert accepted rows, mirror to the hot tier.

    Returns one row per accepted key with the values written. Fails when no
    row is accepted.
    """
    landed = read_table(spark, root, "landed_products")
    store = open_store(spark, root, "ingest-landed", single_batch=True)
    accepted = store.ingest(landed, "batch", require_valid=True)
    return written_rows(store, accepted)


def append_quarantine(wh: Warehouse, rejected: DataFrame, batch_id: str) -> None:
    """Append rejected rows under ``batch_id``; writing the same batch again replaces it."""
    rows = rejected.withColumn("batch_id", F.lit(batch_id))
    write_partitioned(rows, wh.path("quarantine"), part="batch_id", dynamic=True)


def quarantine_sink(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Route every landed row and append the rejects to the quarantine table.

    Returns the quarantine table after the run (without its batch column). With a ``warehouse`` path, a
    later run appends its rejects there; the same rows sent again are stored once.
    """
    wh = Warehouse.at(spark, warehouse, "quarantine-sink")
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    landed = read_table(spark, root, "landed_products")
    history = current_history(read_table(spark, root, "history"), through="discount_price")
    baseline = quality.outlier_baseline(quality.of_products(history, landed))
    stamped = quality.resolve_ticker(quality.stamp_observations(landed), rules)
    routed = quality.split_quarantine(stamped, baseline)
    rejected = routed.where(F.col("route") == "quarantine").select(
        F.col("run_ts").alias("rejected_at"), "product_id", "product_name", "reason")
    append_quarantine(wh, rejected, batch_label(landed))
    return wh.quarantine().drop("batch_id")
