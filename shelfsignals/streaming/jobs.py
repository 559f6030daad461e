"""Structured Streaming versions of the mirror, stockout and ingest jobs.

Every stream reads files with an explicit schema, keeps its progress in a checkpoint folder inside the
warehouse (a restart resumes where it stopped), and applies each micro-batch in ``foreachBatch``:

* the mirror of history finds the keys whose current version a micro-batch changes. Each such change is
  booked once: the old version's share of a stockout rate is taken off and the new one's added, and the
  hot tier gets the new row. The work follows the size of the micro-batch, not that of its dates;
* the ingest keeps every landed row by run date and recomputes the dates a micro-batch touches.

The final state depends on the rows that have arrived, not on their order or batching, so it equals the
batch job's, and a replayed micro-batch (after a failure) changes nothing. No watermark is used: rows of
any age are applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals import schemas
from shelfsignals.operators import storage, stockouts
from shelfsignals.operators.history import CURRENT_HISTORY_CTE, version_order
from shelfsignals.plans import ingest as ingest_plan
from shelfsignals.plans import payloads as payload_plan
from shelfsignals.plans.storage import mirror_to_hot, price_rows_of_history, read_feed, write_feed
from shelfsignals.sources.streams import stream_table
from shelfsignals.sources.tables import read_or_empty
from shelfsignals.sources.warehouse import BUCKET, CELL, DATE_PART, Warehouse, partitioned_schema, write_partitioned

HISTORY_KEY = list(schemas.HISTORY_KEY)


def run_stream(stream: DataFrame, handler, checkpoint: str, once: bool = True):
    """Run ``handler(batch_df, epoch)`` over the stream until the available input is done."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


# History mirror ------------------------------------------------------------
class HistoryMirror:
    """Current history of all rows that have arrived, in the folder ``name`` of a stream's warehouse.

    It is kept as the changes of every micro-batch, each in a folder of its own, with the columns up to
    ``through``. Arriving rows are so dealt and written once, and nothing stored is ever rewritten. The
    current version of a key is the first, in version order, of those that any micro-batch made current.
    """

    def __init__(self, wh: Warehouse, name: str, through: str = "parent_ticker"):
        self.wh = Warehouse(wh.spark, wh.path(name), wh.buckets)
        names = schemas.HISTORY.fieldNames()
        self.columns = names[:names.index(through) + 1]
        fields = [schemas.HISTORY[c] for c in self.columns]
        self.schema = T.StructType(fields).add("sign", "integer").add(DATE_PART, "date").add(BUCKET, "integer")

    def _folder(self, epoch: int) -> str:
        return f"{self.wh.path('changes')}/epoch={epoch}"

    def changes(self, rows: DataFrame, epoch: int = 0) -> DataFrame:
        """What ``rows`` change: the new current versions with ``sign`` 1, those they replace with -1.

        They carry the partition columns and are dealt by them. What ``epoch`` stored itself, before it was
        cut off, does not count.
        """
        wh = self.wh
        versions = wh.with_cells(rows.select(*self.columns), "history").withColumn("sign", F.lit(1))
        stored = read_or_empty(wh.spark, wh.path("changes"), T.StructType([*self.schema]).add("epoch", "integer"))
        stored = stored.where(F.col("epoch") != epoch).drop("epoch")
        stored_cells = set(storage.touched_cells(stored))
        cells = stored_cells and stored_cells.intersection(storage.touched_cells(versions))
        if cells:
            keys = versions.where(wh.in_cells(cells)).select(*HISTORY_KEY)
            earlier = stored.where(wh.in_cells(cells) & (F.col("sign") == 1)).join(keys, HISTORY_KEY, "left_semi")
            versions = versions.unionByName(earlier.withColumn("sign", F.lit(-1)))
        # Of equal versions (a repeated row) the stored one comes first and stays.
        order = version_order(versions.drop("sign", *CELL)) + [F.col("sign")]
        of_key = Window.partitionBy(*CELL, *HISTORY_KEY).orderBy(*order)
        so_far = of_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # If the first version of a key is new, it replaces the first of the stored ones.
        return (versions.repartition(*CELL)
                .withColumns({"_first": F.first("sign").over(so_far), "_new": F.count_if(F.col("sign") == 1).over(so_far),
                              "_stored": F.count_if(F.col("sign") == -1).over(so_far)})
                .where("_first = 1 and if(sign = 1, _new = 1, _stored = 1)").drop("_first", "_new", "_stored"))

    def absorb(self, rows: DataFrame, epoch: int, use: Callable[[DataFrame], None]) -> None:
        """Store the changes of one micro-batch and hand them to ``use``.

        If the micro-batch is cut off and replayed, ``use`` gets the same ones again, so it must leave the
        same state when called twice.
        """
        write_partitioned(self.changes(rows, epoch), self._folder(epoch), part=CELL, dynamic=True, dealt=True)
        use(read_or_empty(self.wh.spark, self._folder(epoch), self.schema).drop(*CELL))


def sync_prices_stream(spark: SparkSession, wh: Warehouse, history: DataFrame):
    mirror = HistoryMirror(wh, "synced")

    def handle(batch: DataFrame, epoch: int) -> None:
        mirror.absorb(batch, epoch, lambda changes: mirror_to_hot(
            wh, price_rows_of_history(changes.where("sign = 1")), token=f"stream-{epoch}", stored=True))
    return run_stream(history, handle, wh.path("_checkpoints/sync_prices"))


def stream_sync_prices(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Mirror history, read as a stream, into the hot tier; returns the hot tier afterwards.

    With a ``warehouse`` path, later runs resume where this one stopped.
    """
    wh = Warehouse.at(spark, warehouse, "stream-sync").import_tables(root, ["prices"])
    sync_prices_stream(spark, wh, stream_table(spark, root, "history"))
    return wh.hot()


STOCKOUT_CHANGES = "stockout_changes"
_CHANGES_SCHEMA = "platform_name string, brand_name string, total long, oos long, observed_date date, epoch string"


def book_stockouts(wh: Warehouse, changes: DataFrame, epoch: int) -> None:
    """Store what a micro-batch adds to and takes off the counts of each brand, and renew their dates' feed."""
    signed = stockouts.signed_counts(changes).withColumn("epoch", F.lit(f"stream-{epoch}"))
    write_partitioned(signed, wh.path(STOCKOUT_CHANGES), part=[DATE_PART, "epoch"], dynamic=True)
    booked = read_or_empty(wh.spark, wh.path(STOCKOUT_CHANGES), _CHANGES_SCHEMA)
    dates = storage.distinct_dates(booked.where(F.col("epoch") == f"stream-{epoch}"))
    if dates:
        days = wh.spark.createDataFrame([(d,) for d in dates], f"{DATE_PART} date")
        # A date left without any brand gets one row without a brand, which readers skip.
        rates = stockouts.rates_of_counts(booked.where(F.col(DATE_PART).isin(dates)))
        write_feed(wh, "stockout", days.join(rates, DATE_PART, "left"))


def brand_stockouts_stream(spark: SparkSession, wh: Warehouse, history: DataFrame):
    mirror = HistoryMirror(wh, "counted", through="stock_status")

    def handle(batch: DataFrame, epoch: int) -> None:
        mirror.absorb(batch, epoch, lambda changes: book_stockouts(wh, changes, epoch))
    return run_stream(history, handle, wh.path("_checkpoints/brand_stockouts"))


def read_stockout_feed(wh: Warehouse) -> DataFrame:
    feed = read_feed(wh, "stockout").where(F.col("brand_name").isNotNull())
    return feed.withColumn("observed_date", F.to_date("observed_date"))


def stream_brand_stockouts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Brand stockout rates kept current from history read as a stream.

    With a ``warehouse`` path, later runs resume where this one stopped.
    """
    wh = Warehouse.at(spark, warehouse, "stream-stockouts")
    brand_stockouts_stream(spark, wh, stream_table(spark, root, "history"))
    return read_stockout_feed(wh)


# Ingest ----------------------------------------------------------------------
def landed_stream(store: ingest_plan.IngestStore, landed: DataFrame):
    def handle(batch: DataFrame, epoch: int) -> None:
        store.ingest(batch, f"stream-{epoch}")
    return run_stream(landed, handle, store.wh.path("_checkpoints/landed"))


def accepted_rows(store: ingest_plan.IngestStore) -> DataFrame:
    """History rows of every key accepted from the landed rows received so far."""
    return ingest_plan.written_rows(store, store.accepted())


def stream_ingest_landed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Ingest landed records read as a stream; returns the rows written for accepted keys.

    With a ``warehouse`` path, later runs resume where this one stopped; ``history`` and ``prices`` under
    ``root`` must stay as they were.
    """
    store = ingest_plan.open_store(spark, root, "stream-landed", warehouse=warehouse)
    landed_stream(store, stream_table(spark, root, "landed_products"))
    return accepted_rows(store)


PAYLOAD_LANDING = "payload_landing"


def _land_payloads(store: ingest_plan.IngestStore, batch: DataFrame, epoch: str) -> list:
    return storage.land_rows(store.wh, PAYLOAD_LANDING, batch.select(*schemas.PAYLOADS.fieldNames()),
                             "run_ts", epoch)


def payload_stream(store: ingest_plan.IngestStore, payload_rows: DataFrame):
    """Land raw payloads per run date, then re-walk and re-ingest every touched date."""
    wh = store.wh
    schema = partitioned_schema(schemas.PAYLOADS).add("epoch", "string")

    def handle(batch: DataFrame, epoch: int) -> None:
        dates = _land_payloads(store, batch, f"stream-{epoch}")
        if not dates:
            return
        day = (read_or_empty(wh.spark, wh.path(PAYLOAD_LANDING), schema)
               .where(F.col(DATE_PART).isin(dates)).drop(DATE_PART, "epoch"))
        payload_plan.write_errors(wh, payload_plan.ops.check_envelopes(
            payload_plan.ops.filter_payloads(day)))
        products = payload_plan.products_of_payloads(day)
        store.land(products, "walked")
        store.apply_dates(dates)
    return run_stream(payload_rows, handle, wh.path("_checkpoints/payloads"))


def stream_ingest_payloads(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The nightly ingest over payloads read as a stream; returns the rows written.

    With a ``warehouse`` path, later runs resume where this one stopped, as :func:`stream_ingest_landed`.
    """
    store = ingest_plan.open_store(spark, root, "stream-payloads", warehouse=warehouse)
    payload_stream(store, stream_table(spark, root, "payloads"))
    return accepted_rows(store)


# Reference queries (DuckDB dialect): the final state after the whole input has arrived.
_PRICE_COLS = ("store_id, parent_ticker, platform_name, product_id, product_name, listed_price, "
               "discount_price, category, brand_name, stock_status")

STREAM_SYNC_PRICES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
mirrored AS (SELECT observed_at AS "timestamp", {_PRICE_COLS} FROM current_history)
SELECT * FROM mirrored
UNION ALL
SELECT p.* FROM prices p ANTI JOIN mirrored m
  ON p."timestamp" = m."timestamp" AND p.platform_name = m.platform_name
 AND p.store_id = m.store_id AND p.product_id = m.product_id"""

STREAM_BRAND_STOCKOUTS_SQL = stockouts.BRAND_STOCKOUTS_SQL
