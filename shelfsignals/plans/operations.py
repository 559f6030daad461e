"""The whole nightly cycle in one lasting warehouse, with a heartbeat for every night.

A night is ingested, both delivery feeds are renewed, old hot prices move to the archive, and the heartbeat
is written last. A cycle that was cut off has no heartbeat, so the next run does what it lacked.

The work of a night follows what the night changed: the daily sums behind the price index are kept, one row
per date, and only the night's own date is summed and delivered anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import indices, stockouts, storage
from shelfsignals.plans import nights
from shelfsignals.plans.storage import offload, write_feed
from shelfsignals.sources.tables import path_exists, read_or_empty
from shelfsignals.sources.warehouse import DATE_PART, Warehouse, on_dates, write_partitioned

HEARTBEAT = ("run_status string, total_rows_committed long, platform_breakdown map<string,long>, hot_rows long, "
             "cold_rows long, stored map<string,long>, observed_date date")


def heartbeats(wh: Warehouse) -> DataFrame:
    """One row per finished night; ``stored`` counts the rows of history after it, also if the night failed."""
    return read_or_empty(wh.spark, wh.path("heartbeats"), HEARTBEAT)


def renew_feeds(wh: Warehouse, night) -> None:
    """Bring both delivery feeds up to the warehouse's history, of which only ``night`` has changed."""
    path = wh.path("sector_sums")
    first = not path_exists(wh.spark, f"{path}/_SUCCESS")
    rows = wh.history() if first else night_rows(wh, night)
    write_feed(wh, "stockout", stockouts.brand_stockouts(rows))
    # Stored after the stockout feed: once there are sums, that feed is complete.
    write_partitioned(indices.daily_sector_sums(rows, [], in_stock_only=False), path, dynamic=not first)
    write_feed(wh, "inflation", indices.inflation_of_sums(wh.spark.read.parquet(path), []))


def night_rows(wh: Warehouse, night) -> DataFrame:
    """History of an ingested night, which the warehouse holds itself."""
    return wh.written("history").where(on_dates("observed_at", [night]))


def rows_by_platform(history: DataFrame) -> dict[str, int]:
    return {r["platform_name"]: r["count"] for r in history.groupBy("platform_name").count().collect()}


def stored_rows(wh: Warehouse, before: dict[str, int] | None, night) -> dict[str, int]:
    """Rows of history per platform after ``night``, from those ``before`` it if they are known."""
    if before is None:
        return rows_by_platform(wh.history())
    now = rows_by_platform(night_rows(wh, night))
    if not now:  # a failed night changes nothing
        return before
    then = rows_by_platform(wh.input_on("history", [night]))
    counts = {p: before.get(p, 0) + now.get(p, 0) - then.get(p, 0) for p in before.keys() | now.keys()}
    return {platform: n for platform, n in counts.items() if n}


def finish_night(wh: Warehouse, night, failed: bool, before: dict[str, int] | None) -> dict[str, int]:
    """Feeds, offload and heartbeat of an ingested ``night``; returns the rows of history per platform."""
    if not failed:
        renew_feeds(wh, night)
    offload(wh, (dt.datetime.combine(night, dt.time()) + dt.timedelta(days=1)).isoformat(sep=" "))
    stored = stored_rows(wh, before, night)
    told = {} if failed else stored
    tiers = [rows.select(*schemas.PRICES_KEY).distinct().count() for rows in (wh.hot(), wh.cold())]
    row = ("FAILED" if failed else "SUCCESS", sum(told.values()), told, *tiers, stored, night)
    write_partitioned(wh.spark.createDataFrame([row], HEARTBEAT), wh.path("heartbeats"), dynamic=True)
    return stored


def nightly_operations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the nightly cycle for every landed night without a heartbeat, in date order; returns all heartbeats.

    ``run_status`` is SUCCESS, or FAILED for a night without an accepted row, which reports no rows. With a
    ``warehouse`` path, later runs continue where this one ended; the input tables must stay as they were.
    """
    wh = nights.open_nights(spark, root, warehouse, ("history", "prices", "cold_prices"))
    told = {r[DATE_PART]: r["stored"] for r in heartbeats(wh).collect()}
    before = told[max(told)] if told else None
    cut_off = nights.ledger(wh).where(~F.col(DATE_PART).isin(list(told))).orderBy(DATE_PART).collect()
    for entry in cut_off:
        before = finish_night(wh, entry[DATE_PART], entry["failed"], before)
    for night, ingest in nights.remaining_nights(spark, root, wh):
        accepted = ingest()
        before = finish_night(wh, night, not accepted, before)
    return heartbeats(wh).select(F.col(DATE_PART).alias("night"), "run_status", "total_rows_committed",
                                 "platform_breakdown", "hot_rows", "cold_rows")
