"""Storage jobs: tier reads, history merges, hot/cold tiering and feed delivery.

Jobs that write apply their merge to the cells it touches and return what the table holds afterwards,
read back from storage. Given a ``warehouse`` path, they continue there, so that tonight's run builds on
last night's; without one they start a fresh warehouse under the shared scratch root
(``spark.checkpoint.dir``). The input tables under ``root`` are what a warehouse starts from.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsignals import schemas
from shelfsignals.operators import audits, indices, quality, stockouts, storage
from shelfsignals.operators.history import CURRENT_HISTORY_CTE, current_history
from shelfsignals.session import reliable_checkpoint
from shelfsignals.sources import tiers
from shelfsignals.sources.tables import read_or_empty, read_table, table_path
from shelfsignals.sources.warehouse import Warehouse, on_dates, write_partitioned

log = logging.getLogger(__name__)
DEFAULT_AS_OF = tiers.DEFAULT_AS_OF
DEFAULT_SYNC_SINCE = "2026-11-27 00:00:00"
PRICES_KEY = list(schemas.PRICES_KEY)
HISTORY_KEY = list(schemas.HISTORY_KEY)


def _ts(value: str):
    return F.lit(value).cast("timestamp")


# Reads ---------------------------------------------------------------------
def scan_hot_window(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hot-tier rows of the 30 days up to ``as_of``, time column ``observed_at``."""
    return tiers.hot_window(read_table(spark, root, "prices"), as_of)


def scan_cold_archive(spark: SparkSession, root: str) -> DataFrame:
    """The cold archive, time column ``observed_at``; empty if there is no archive."""
    cold = read_or_empty(spark, table_path(root, "cold_prices"), schemas.PRICES)
    return tiers.cold_archive(cold)


def federate_tiers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per key over the hot window and the archive; hot wins."""
    return tiers.federate(scan_hot_window(spark, root, as_of), scan_cold_archive(spark, root))


def tier_provenance(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether a federated read draws on both tiers or only one."""
    return tiers.provenance(scan_hot_window(spark, root, as_of), scan_cold_archive(spark, root))


def reconcile_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Stored row counts of history and the hot tier; the hot tier must not be empty."""
    h = read_table(spark, root, "history").select(F.lit("history").alias("tier"))
    p = read_table(spark, root, "prices").select(F.lit("prices").alias("tier"))
    tags = spark.createDataFrame([("history",), ("prices",)], "tier string")
    counts = h.unionByName(p).groupBy("tier").agg(F.count(F.lit(1)).alias("rows"))
    return (tags.join(counts, "tier", "left")
            .select("tier", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .withColumn("ok", (F.col("tier") == "history") | (F.col("rows") > 0)))


def audit_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the history keys that both price tiers together match, alter or lack, and keys only they have."""
    history = current_history(read_table(spark, root, "history"), through="parent_ticker")
    return audits.audit_tiers(history, *[tiers.cold_archive(read_table(spark, root, name))
                                         for name in ("prices", "cold_prices")])


def export_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates present in either delivery feed."""
    current = current_history(read_table(spark, root, "history"))
    a = stockouts.brand_stockouts(current).select("observed_date")
    b = indices.inflation_index(current).select("observed_date")
    return a.union(b).distinct()


# History merges ------------------------------------------------------------
def _price_decimal(c: str):
    """A double price as decimal(10,2), rounded half up; null if it does not fit."""
    return F.round(F.col(c).try_cast("decimal(38,20)"), 2).try_cast("decimal(10,2)")


def history_rows(batch: DataFrame) -> DataFrame:
    """Stamped, resolved landed rows shaped as history rows written at ``run_ts``."""
    return batch.select(
        F.col("observed_at"), F.col("run_ts").alias("effective_at"), "platform_name",
        "store_id", "product_id", "product_name", "category", "brand_name",
        _price_decimal("listed_price").alias("listed_price"),
        _price_decimal("discount_price").alias("discount_price"),
        "stock_status", "parent_ticker",
        F.col("observed_at").alias("timestamp"),
        F.lit(None).cast("decimal(10,2)").alias("price_index_value"),
        F.lit(None).cast("decimal(10,4)").alias("daily_drift_velocity"))


def one_row_per_key(batch: DataFrame) -> DataFrame:
    """Within a batch, the lowest (payload_seq, ordinal), then product_name, per history key.

    The remaining columns settle rows tied on all of those.
    """
    w = Window.partitionBy(*HISTORY_KEY).orderBy(
        *[F.col(c).asc_nulls_first() for c in
          ("payload_seq", "ordinal", "product_name", "listed_price", "discount_price",
           "brand_name", "category", "stock_status", "source_store_id")])
    return batch.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def upsert_history_rows(wh: Warehouse, rows: DataFrame) -> list[tuple]:
    """Insert new keys and replace matching keys; returns the cells that this rewrote."""
    return storage.merge_into(wh, "history", rows, storage.replace_keys(HISTORY_KEY))


def mirror_to_hot(wh: Warehouse, rows: DataFrame, existing_wins: bool = False, token: str | None = None,
                  stored: bool = False) -> None:
    """Write price rows into the hot tier; new values win unless ``existing_wins``."""
    policy = (storage.insert_missing(PRICES_KEY) if existing_wins
              else storage.replace_keys(PRICES_KEY))
    storage.merge_into(wh, "prices", rows.select(*schemas.PRICE_COLUMNS), policy, token=token, stored=stored)


def price_rows_of_history(history: DataFrame) -> DataFrame:
    """History rows in the price-tier layout (``timestamp`` = observed_at)."""
    return history.select(F.col("observed_at").alias("timestamp"),
                          *[c for c in schemas.PRICE_COLUMNS if c != "timestamp"])


def upsert_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge the landed batch (stamped and resolved, not validated) into history."""
    wh = Warehouse.at(spark, warehouse, "upsert-history").import_tables(root, ["history"])
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    batch = quality.resolve_ticker(
        quality.stamp_observations(read_table(spark, root, "landed_products")), rules)
    batch = batch.where(F.col("product_id").isNotNull() & F.col("discount_price").isNotNull())
    upsert_history_rows(wh, history_rows(one_row_per_key(batch)))
    return wh.history().select(*schemas.HISTORY_BASE_COLUMNS)


def sync_prices(spark: SparkSession, root: str, since: str = DEFAULT_SYNC_SINCE,
                warehouse: str | None = None) -> DataFrame:
    """Mirror history rows written since ``since`` into the hot tier; history wins."""
    wh = Warehouse.at(spark, warehouse, "sync-prices").import_tables(root, ["history", "prices"])
    recent = wh.history().where(
        F.col("effective_at") >= _ts(since))
    mirror_to_hot(wh, price_rows_of_history(recent))
    return wh.hot()


def backfill_prices(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """Add history rows of the retention window that the hot tier lacks; hot rows win."""
    wh = Warehouse.at(spark, warehouse, "backfill-prices").import_tables(root, ["history", "prices"])
    recent = wh.history().where(
        F.col("observed_at") >= _ts(tiers.cutoff_of(as_of)))
    mirror_to_hot(wh, price_rows_of_history(recent), existing_wins=True)
    return wh.hot()


def retag_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Resolve the tickers of all stored history anew and write the changed ones back.

    Only cells with a changed ticker are rewritten, in history and in the hot tier. Returns every
    history key with its old and its new ticker.
    """
    wh = Warehouse.at(spark, warehouse, "retag-history").import_tables(root, ["history", "prices"])
    rules = quality.compile_ticker_rules(read_table(spark, root, "ticker_rules"))
    # Stored before anything is rewritten, since the old tickers are gone afterwards.
    path = wh.staging_path("retagged")
    current = wh.with_cells(wh.history().withColumn("old_ticker", F.col("parent_ticker")), "history")
    quality.resolve_ticker(current, rules).write.parquet(path)
    retagged = spark.read.parquet(path)
    cells = storage.touched_cells(retagged.where(~F.col("parent_ticker").eqNullSafe(F.col("old_ticker"))))
    storage.replace_cells(wh, "history", retagged.drop("old_ticker").where(wh.in_cells(cells)), cells)
    # Only dates that the hot tier holds can have stale tickers there.
    hot_dates = storage.distinct_dates(wh.read("prices", keep_partition=True))
    tickers = retagged.where(on_dates("observed_at", hot_dates)).select(
        F.col("observed_at").alias("timestamp"), *PRICES_KEY[1:], F.col("parent_ticker").alias("new_ticker"))
    stale = (wh.hot().join(tickers, PRICES_KEY)
             .where(~F.col("parent_ticker").eqNullSafe(F.col("new_ticker")))
             .withColumn("parent_ticker", F.col("new_ticker")))
    mirror_to_hot(wh, stale)
    return retagged.select(*HISTORY_KEY, "old_ticker", "parent_ticker")


# Tiering -------------------------------------------------------------------
def archive_old_hot(wh: Warehouse, cutoff: str) -> DataFrame:
    """Merge hot rows older than ``cutoff`` into the gzip archive; returns the moved rows.

    The moved rows are materialised first, so later steps never re-read a
    hot partition that the purge may rewrite.
    """
    moved_path = wh.staging_path("moved")
    wh.hot().where(F.col("timestamp") < _ts(cutoff)).write.mode("overwrite").parquet(moved_path)
    moved = read_or_empty(wh.spark, moved_path, schemas.PRICES)
    storage.merge_into(wh, "cold", moved, storage.replace_keys(PRICES_KEY), compression="gzip")
    return moved


def verify_archived(wh: Warehouse, moved: DataFrame) -> None:
    """Raise unless every moved key can be read back from the archive."""
    # The merge that archived them holds every cell in which they lie.
    missing = moved.select(*PRICES_KEY).join(wh.written("cold").select(*PRICES_KEY), PRICES_KEY,
                                             "left_anti")
    if missing.limit(1).count() > 0:
        raise RuntimeError("archive verification failed: moved rows are missing from the archive")


def purge_archived(wh: Warehouse, cutoff: str) -> None:
    """Delete hot rows older than ``cutoff`` whose key is in the archive."""
    archived_old = (wh.hot().where(F.col("timestamp") < _ts(cutoff))
                    .join(wh.cold().select(*PRICES_KEY).distinct(), PRICES_KEY, "left_semi"))
    storage.merge_into(wh, "prices", archived_old, storage.delete_keys(PRICES_KEY))


def archive_cold(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 warehouse: str | None = None) -> DataFrame:
    """Merge hot rows older than 30 days into the archive; returns the rows written."""
    wh = Warehouse.at(spark, warehouse, "archive-cold").import_tables(root, ["prices", "cold_prices"])
    moved = archive_old_hot(wh, tiers.cutoff_of(as_of))
    return wh.cold().join(moved.select(*PRICES_KEY), PRICES_KEY, "left_semi").select(
        *schemas.PRICE_COLUMNS)


def purge_hot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
              warehouse: str | None = None) -> DataFrame:
    """Delete archived hot rows older than 30 days; returns the hot tier afterwards."""
    wh = Warehouse.at(spark, warehouse, "purge-hot").import_tables(root, ["prices", "cold_prices"])
    purge_archived(wh, tiers.cutoff_of(as_of))
    return wh.hot()


def tier_offload(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 warehouse: str | None = None) -> DataFrame:
    """Archive old hot rows, verify them, then purge them; returns the archive afterwards."""
    wh = Warehouse.at(spark, warehouse, "tier-offload").import_tables(root, ["prices", "cold_prices"])
    offload(wh, as_of)
    return wh.cold()


def offload(wh: Warehouse, as_of: str = DEFAULT_AS_OF) -> None:
    """The offload steps on an existing warehouse: archive, verify, purge."""
    cutoff = tiers.cutoff_of(as_of)
    moved = archive_old_hot(wh, cutoff)
    verify_archived(wh, moved)
    storage.merge_into(wh, "prices", moved, storage.delete_keys(PRICES_KEY))


# Feeds ---------------------------------------------------------------------
FEED_PARTS = ["year", "month", "day"]
STOCKOUT_FEED = T.StructType([
    T.StructField("observed_date", T.StringType()), T.StructField("platform_name", T.StringType()),
    T.StructField("brand_name", T.StringType()), T.StructField("total_products", T.LongType()),
    T.StructField("oos_products", T.LongType()), T.StructField("oos_rate", T.DoubleType())])
INFLATION_FEED = T.StructType(
    [T.StructField("observed_date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ("dairy_avg_price", "produce_avg_price", "staples_avg_price", "index_value",
        "inflation_dod")])
FEEDS = {"stockout": STOCKOUT_FEED, "inflation": INFLATION_FEED}
#: The columns of history that the feeds are made of.
FEED_INPUTS = ["observed_at", "platform_name", "category", "brand_name", "discount_price", "stock_status"]


def write_feed(wh: Warehouse, feed: str, rows: DataFrame) -> None:
    """Write a feed under year=/month=/day=, replacing only the dates it carries."""
    d = F.col("observed_date")
    out = (rows.withColumn("year", F.date_format(d, "yyyy"))
           .withColumn("month", F.date_format(d, "MM"))
           .withColumn("day", F.date_format(d, "dd"))
           .withColumn("observed_date", F.date_format(d, "yyyy-MM-dd")))
    write_partitioned(out, wh.feed_root(feed), part=FEED_PARTS, dynamic=True)


def read_feed(wh: Warehouse, feed: str, with_parts: bool = False) -> DataFrame:
    schema = T.StructType(list(FEEDS[feed].fields)
                          + [T.StructField(p, T.StringType()) for p in FEED_PARTS])
    df = read_or_empty(wh.spark, wh.feed_root(feed), schema)
    return df if with_parts else df.select(*FEEDS[feed].fieldNames())


def export_stockout_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the daily brand stockout feed; returns the feed read back."""
    wh = Warehouse.at(spark, warehouse, "export-stockout").import_tables(root, ["history"])
    current = wh.history()
    write_feed(wh, "stockout", stockouts.brand_stockouts(current))
    return read_feed(wh, "stockout")


def export_inflation_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the daily inflation index feed; returns the feed read back."""
    wh = Warehouse.at(spark, warehouse, "export-inflation").import_tables(root, ["history"])
    current = wh.history()
    write_feed(wh, "inflation", indices.inflation_index(current))
    return read_feed(wh, "inflation")


def manifest(wh: Warehouse) -> DataFrame:
    """One row per feed and delivered date: data files, their size in KB and rows."""
    parts = []
    for feed in FEEDS:
        df = read_feed(wh, feed, with_parts=True)
        per_file = (df.select(F.col("_metadata.file_path").alias("file"),
                              F.col("_metadata.file_size").alias("size"), *FEED_PARTS)
                    .groupBy("file", *FEED_PARTS)
                    .agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
        parts.append(per_file.groupBy(*FEED_PARTS)
                     .agg(F.count(F.lit(1)).alias("files"),
                          (F.sum("size") / 1024.0).alias("size_kb"),
                          F.sum("rows").alias("rows"))
                     .select(F.lit(feed).alias("feed"), *FEED_PARTS, "files", "size_kb", "rows"))
    return parts[0].unionByName(parts[1])


class DeliveryError(RuntimeError):
    """Raised when a feed reads back differently from what was delivered."""


CHECKSUMS = "rows long, digest long, observed_date string, feed string"


def checksums(rows: DataFrame, feed: str) -> DataFrame:
    """Per date of a feed: its rows and a digest that doesn't depend on their order."""
    columns = [F.date_format("observed_date", "yyyy-MM-dd"), *FEEDS[feed].fieldNames()[1:]]
    # Doubled rows cancel out in an exclusive or, so they are told by a second hash that adds up.
    total = F.sum(F.xxhash64(F.lit(1), *columns) % (1 << 40))
    return (rows.groupBy(columns[0].alias("observed_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*columns)).bitwiseXOR(total).alias("digest"))
            .select("rows", "digest", "observed_date", F.lit(feed).alias("feed")))


def deliver(wh: Warehouse, feed: str, rows: DataFrame) -> list[str]:
    """Write ``feed``, read it back and compare; returns the dates whose earlier delivery said something else.

    Raises :class:`DeliveryError` if a date doesn't read back as it was delivered.
    """
    rows = reliable_checkpoint(rows)
    sent = checksums(rows, feed)
    write_feed(wh, feed, rows)
    same = ["observed_date", "feed", "rows", "digest"]
    lost = sent.join(checksums(read_feed(wh, feed), feed), same, "left_anti").select("observed_date").collect()
    if lost:
        raise DeliveryError(f"{feed} feed of {len(lost)} dates did not read back, first {min(r[0] for r in lost)}")
    before = read_or_empty(wh.spark, wh.path("deliveries"), CHECKSUMS).where(F.col("feed") == feed)
    changed = sorted(r[0] for r in before.join(sent, ["observed_date", "feed"], "left_semi")
                     .join(sent, same, "left_anti").select("observed_date").collect())
    write_partitioned(sent, wh.path("deliveries"), part=["feed", "observed_date"], dynamic=True)
    return changed


def delivery_manifest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Deliver both feeds, check that they read back, and list the delivered partitions.

    Dates that an earlier delivery in the same ``warehouse`` gave differently are reported in the log.
    """
    wh = Warehouse.at(spark, warehouse, "delivery").import_tables(root, ["history"])
    # Both feeds read the same few columns, so current history is worked out once.
    staging = wh.staging_path("current")
    wh.history().select(*FEED_INPUTS).write.parquet(staging)
    current = spark.read.parquet(staging)
    for feed, signal in (("stockout", stockouts.brand_stockouts), ("inflation", indices.inflation_index)):
        changed = deliver(wh, feed, signal(current))
        if changed:
            log.warning("the %s feed was delivered anew with other rows for %s", feed, ", ".join(changed))
        read_feed(wh, feed).limit(5).collect()
    storage.delete_path(spark, staging)
    return manifest(wh)


# Reference queries (DuckDB dialect) with the default parameters.
_AS_OF = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"
_CUTOFF = "TIMESTAMPTZ '2026-11-01 00:00:00+00'"
_PRICE_COLS = ("store_id, parent_ticker, platform_name, product_id, product_name, listed_price, "
               "discount_price, category, brand_name, stock_status")
_COLD_ORDER = ("discount_price DESC NULLS LAST, listed_price DESC NULLS LAST, stock_status DESC, "
               "product_name, category NULLS FIRST, brand_name NULLS FIRST, "
               "parent_ticker NULLS FIRST")

SCAN_HOT_WINDOW_SQL = f"""SELECT "timestamp" AS observed_at, {_PRICE_COLS}
FROM prices WHERE "timestamp" >= {_CUTOFF} AND "timestamp" <= {_AS_OF}"""

SCAN_COLD_ARCHIVE_SQL = f"""SELECT "timestamp" AS observed_at, {_PRICE_COLS} FROM cold_prices"""

FEDERATE_TIERS_SQL = f"""SELECT observed_at, {_PRICE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY observed_at, platform_name, store_id, product_id
                               ORDER BY tier, {_COLD_ORDER}) AS _r
  FROM (SELECT 0 AS tier, * FROM ({SCAN_HOT_WINDOW_SQL})
        UNION ALL BY NAME
        SELECT 1 AS tier, * FROM ({SCAN_COLD_ARCHIVE_SQL})))
WHERE _r = 1"""

TIER_PROVENANCE_SQL = f"""SELECT CASE WHEN h > 0 AND c > 0 THEN 'federated' WHEN h > 0 THEN 'hot only'
            WHEN c > 0 THEN 'cold only' ELSE 'empty' END AS provenance,
       h AS hot_rows, c AS cold_rows
FROM (SELECT (SELECT count(*) FROM ({SCAN_HOT_WINDOW_SQL})) AS h,
             (SELECT count(*) FROM cold_prices) AS c)"""

RECONCILE_TIERS_SQL = """SELECT 'history' AS tier, count(*) AS rows, true AS ok FROM history
UNION ALL
SELECT 'prices' AS tier, count(*) AS rows, count(*) > 0 AS ok FROM prices"""

SYNC_PRICES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
mirrored AS (
  SELECT observed_at AS "timestamp", {_PRICE_COLS} FROM current_history
  WHERE effective_at >= TIMESTAMPTZ '2026-11-27 00:00:00+00')
SELECT * FROM mirrored
UNION ALL
SELECT p.* FROM prices p ANTI JOIN mirrored m
  ON p."timestamp" = m."timestamp" AND p.platform_name = m.platform_name
 AND p.store_id = m.store_id AND p.product_id = m.product_id"""

BACKFILL_PRICES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
recent AS (
  SELECT observed_at AS "timestamp", {_PRICE_COLS} FROM current_history
  WHERE observed_at >= {_CUTOFF})
SELECT * FROM prices
UNION ALL
SELECT r.* FROM recent r ANTI JOIN prices p
  ON p."timestamp" = r."timestamp" AND p.platform_name = r.platform_name
 AND p.store_id = r.store_id AND p.product_id = r.product_id"""

ARCHIVE_COLD_SQL = f"""SELECT * FROM prices WHERE "timestamp" < {_CUTOFF}"""

PURGE_HOT_SQL = f"""SELECT * FROM prices WHERE "timestamp" >= {_CUTOFF}
UNION ALL
SELECT p.* FROM prices p ANTI JOIN cold_prices c
  ON p."timestamp" = c."timestamp" AND p.platform_name = c.platform_name
 AND p.store_id = c.store_id AND p.product_id = c.product_id
WHERE p."timestamp" < {_CUTOFF}"""

TIER_OFFLOAD_SQL = f"""WITH moved AS (SELECT * FROM prices WHERE "timestamp" < {_CUTOFF}),
kept AS (
  SELECT c.* FROM cold_prices c ANTI JOIN moved m
    ON c."timestamp" = m."timestamp" AND c.platform_name = m.platform_name
   AND c.store_id = m.store_id AND c.product_id = m.product_id)
SELECT * FROM moved
UNION ALL
SELECT * EXCLUDE (_r) FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp", platform_name, store_id, product_id
                               ORDER BY {_COLD_ORDER}) AS _r FROM kept)
WHERE _r = 1"""

EXPORT_STOCKOUT_FEED_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT strftime(CAST(observed_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS observed_date,
       platform_name, brand_name,
       count(*) AS total_products,
       count(*) FILTER (WHERE NOT stock_status) AS oos_products,
       100.0 * count(*) FILTER (WHERE NOT stock_status) / count(*) AS oos_rate
FROM current_history WHERE brand_name IS NOT NULL
GROUP BY ALL"""

EXPORT_INFLATION_FEED_SQL = (
    "SELECT strftime(observed_date, '%Y-%m-%d') AS observed_date, dairy_avg_price, "
    "produce_avg_price, staples_avg_price, index_value, inflation_dod FROM ("
    + indices.INFLATION_INDEX_SQL + ")")

EXPORT_DATES_SQL = ("SELECT DISTINCT observed_date FROM (SELECT observed_date FROM ("
                    + stockouts.BRAND_STOCKOUTS_SQL + ") UNION ALL SELECT observed_date FROM ("
                    + indices.INFLATION_INDEX_SQL + "))")
