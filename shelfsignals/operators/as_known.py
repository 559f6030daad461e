"""What was known at many points in time, in one pass over history.

A version of an observation is known from the later of the time it observes and the time it was written. At
any moment the known state of a listing is the newest observation among its known versions, a running
maximum over time. It is taken day by day, and one summary row per listing and day carries the maximum on,
so that a listing polled all day spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.operators.history import KEY, keep_first_per_key, version_order

LISTING = ["platform_name", "store_id", "product_id"]


def last_known(requests: DataFrame, history: DataFrame, time: str) -> DataFrame:
    """``requests`` with ``known_price``, ``known_in_stock`` and ``known_observed_at`` of their listing at ``time``.

    A request names a listing by LISTING; repeated requests are kept. The answer is the latest observation
    up to then, in the version last written by then, and null if there is none. A null price stays null
    rather than giving way to an older one.
    """
    asked = requests.select(F.struct("*").alias("request"), *LISTING, F.col(time).alias("at"))
    rows = history.join(asked.select(*LISTING).distinct(), LISTING, "left_semi")
    # Of versions written at the same time one counts; after that no two of a listing tie.
    versions = keep_first_per_key(rows, [*KEY, "effective_at"], version_order(rows)[1:]).select(
        *LISTING, F.greatest("observed_at", "effective_at").alias("at"),
        F.struct("observed_at", "effective_at", "discount_price", "stock_status").alias("state"))

    def by_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", F.to_date("at"))

    events = by_day(versions.unionByName(asked, allowMissingColumns=True))
    daily = events.groupBy(*LISTING, "day").agg(F.max("state").alias("best"))
    before = Window.partitionBy(*LISTING).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select(*LISTING, "day", F.max("best").over(before).alias("carried"))
    # The frame takes in all events of the same moment, so a version written just then is known.
    so_far = Window.partitionBy(*LISTING, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("today", F.max("state").over(so_far)).where(F.col("request").isNotNull())
             .join(carried, [*LISTING, "day"], "left"))
    state = F.greatest("today", "carried")
    return found.select("request.*", state["discount_price"].alias("known_price"),
                        state["stock_status"].alias("known_in_stock"), state["observed_at"].alias("known_observed_at"))


# Reference query (DuckDB dialect).
PRICES_AS_KNOWN_SQL = """WITH requests AS (
  SELECT row_number() OVER () AS id, *, replace(lower(platform_name), ' ', '_') || '_' || zone AS store_id
  FROM landed_products WHERE product_id IS NOT NULL),
answers AS (
  SELECT r.id, h.discount_price, h.stock_status, h.observed_at, row_number() OVER (
    PARTITION BY r.id
    ORDER BY h.observed_at DESC, h.effective_at DESC, h.product_name ASC NULLS FIRST, h.category ASC NULLS FIRST,
             h.brand_name ASC NULLS FIRST, h.listed_price ASC NULLS FIRST, h.discount_price ASC NULLS FIRST,
             h.stock_status ASC NULLS FIRST) AS n
  FROM requests r JOIN history h
    ON h.platform_name = r.platform_name AND h.store_id = r.store_id AND h.product_id = r.product_id
   AND h.observed_at <= r.run_ts AND h.effective_at <= r.run_ts)
SELECT r.run_ts, r.platform_name, r.zone, r.payload_seq, r.ordinal, r.product_id, a.discount_price AS known_price,
       a.stock_status AS known_in_stock, a.observed_at AS known_observed_at
FROM requests r LEFT JOIN answers a ON a.id = r.id AND a.n = 1"""
