"""Per-listing movement logs: selling-price changes and out-of-stock streaks.

A listing is one product on one platform in one store. Both logs need each
observation's neighbour in the listing's time order. A window over a whole
listing would put all of a heavily polled listing into one task, so the
series is split by day:

* row-level windows run per (listing, day), bounded by one day's polls;
* a summary with one row per (listing, day) carries the values at each
  day's edges, and a window over that summary (bounded by the calendar)
  hands each day its predecessor's last value and successor's first value;
* the per-day results are stitched with an equi-join on (listing, day).

Streak lengths are then summed with a partial aggregation, so a streak that
spans many days is counted across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.operators.history import CURRENT_HISTORY_CTE

LISTING = ["platform_name", "store_id", "product_id"]
DAY = "_day"


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date("observed_at"))


def price_change_log(history: DataFrame) -> DataFrame:
    """Each observation whose selling price differs from the listing's previous known price.

    Observations without a price are skipped; the first priced observation
    of a listing is not a change.
    """
    priced = _by_day(history.where(F.col("discount_price").isNotNull()).select(
        *LISTING, "observed_at", "discount_price"))
    in_day = Window.partitionBy(*LISTING, DAY).orderBy("observed_at")
    rows = (priced.withColumn("_prev_price", F.lag("discount_price").over(in_day))
            .withColumn("_prev_at", F.lag("observed_at").over(in_day)))
    days = (priced.groupBy(*LISTING, DAY)
            .agg(F.max_by("discount_price", "observed_at").alias("_last_price"),
                 F.max("observed_at").alias("_last_at")))
    across = Window.partitionBy(*LISTING).orderBy(DAY)
    edges = days.select(*LISTING, DAY,
                        F.lag("_last_price").over(across).alias("_day_prev_price"),
                        F.lag("_last_at").over(across).alias("_day_prev_at"))
    stitched = rows.join(edges, LISTING + [DAY], "left")
    old = F.coalesce(F.col("_prev_price"), F.col("_day_prev_price"))
    old_at = F.when(F.col("_prev_price").isNotNull(), F.col("_prev_at")).otherwise(
        F.col("_day_prev_at"))
    return (stitched.withColumn("old_price", old).withColumn("previous_observed_at", old_at)
            .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("discount_price")))
            .select(*LISTING, "observed_at", "previous_observed_at",
                    F.col("old_price").cast("double").alias("old_price"),
                    F.col("discount_price").cast("double").alias("new_price"),
                    (F.col("discount_price") - F.col("old_price")).cast("double").alias("change")))


def stockout_streaks(history: DataFrame) -> DataFrame:
    """Runs of consecutive out-of-stock observations per listing (gaps and islands).

    A run starts at an out-of-stock observation whose previous observation
    was in stock (or absent) and lasts while the listing stays out of stock.
    ``ended_at`` is the first in-stock observation after the run, null while
    it is still open.
    """
    obs = _by_day(history.select(*LISTING, "observed_at", "stock_status")).withColumn(
        "_out", ~F.col("stock_status"))
    in_day = Window.partitionBy(*LISTING, DAY).orderBy("observed_at")
    rows = (obs.withColumn("_prev_out", F.lag("_out").over(in_day))
            .withColumn("_next_at", F.lead("observed_at").over(in_day)))
    # Starts inside a day that do not depend on the previous day.
    inner_start = F.col("_out") & F.col("_prev_out").isNotNull() & ~F.col("_prev_out")
    days = (rows.groupBy(*LISTING, DAY)
            .agg(F.min_by("_out", "observed_at").alias("_first_out"),
                 F.max_by("_out", "observed_at").alias("_last_out"),
                 F.min("observed_at").alias("_first_at"),
                 F.count_if(inner_start).alias("_inner_starts")))
    across = Window.partitionBy(*LISTING).orderBy(DAY)
    prev_last_out = F.lag("_last_out").over(across)
    edges = (days.withColumn("_day_prev_out", prev_last_out)
             .withColumn("_day_next_at", F.lead("_first_at").over(across))
             .withColumn("_head_start", F.col("_first_out")
                         & F.coalesce(~F.col("_day_prev_out"), F.lit(True)))
             .withColumn("_starts", F.col("_inner_starts") + F.col("_head_start").cast("long")))
    edges = edges.withColumn("_offset", F.coalesce(F.sum("_starts").over(
        across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select(
        *LISTING, DAY, "_day_prev_out", "_day_next_at", "_offset")
    stitched = rows.join(edges, LISTING + [DAY], "left")
    prev_out = F.coalesce(F.col("_prev_out"), F.col("_day_prev_out"))
    start = F.col("_out") & F.coalesce(~prev_out, F.lit(True))
    stitched = stitched.withColumn("_start", start.cast("long")).withColumn(
        "_run", F.col("_offset") + F.sum("_start").over(
            in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    next_at = F.coalesce(F.col("_next_at"), F.col("_day_next_at"))
    runs = (stitched.where(F.col("_out")).withColumn("_after", next_at)
            .groupBy(*LISTING, "_run")
            .agg(F.min("observed_at").alias("started_at"),
                 F.max("observed_at").alias("last_out_at"),
                 F.max_by("_after", "observed_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("observations")))
    return runs.select(*LISTING, "started_at", "last_out_at", "ended_at", "observations")


# Reference queries (DuckDB dialect) over the current history view.
PRICE_CHANGE_LOG_SQL = f"""WITH {CURRENT_HISTORY_CTE}
SELECT platform_name, store_id, product_id, observed_at, previous_observed_at,
       CAST(old_price AS DOUBLE) AS old_price, CAST(discount_price AS DOUBLE) AS new_price,
       CAST(discount_price - old_price AS DOUBLE) AS change
FROM (
  SELECT *, lag(discount_price) OVER w AS old_price, lag(observed_at) OVER w AS previous_observed_at
  FROM current_history WHERE discount_price IS NOT NULL
  WINDOW w AS (PARTITION BY platform_name, store_id, product_id ORDER BY observed_at))
WHERE old_price IS NOT NULL AND old_price <> discount_price"""

STOCKOUT_STREAKS_SQL = f"""WITH {CURRENT_HISTORY_CTE},
o AS (
  SELECT platform_name, store_id, product_id, observed_at, NOT stock_status AS is_out,
         lag(NOT stock_status) OVER w AS prev_out, lead(observed_at) OVER w AS next_at
  FROM current_history
  WINDOW w AS (PARTITION BY platform_name, store_id, product_id ORDER BY observed_at)),
r AS (
  SELECT *, sum(CASE WHEN is_out AND coalesce(NOT prev_out, true) THEN 1 ELSE 0 END)
            OVER (PARTITION BY platform_name, store_id, product_id ORDER BY observed_at
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o)
SELECT platform_name, store_id, product_id, min(observed_at) AS started_at,
       max(observed_at) AS last_out_at, arg_max_null(next_at, observed_at) AS ended_at,
       count(*) AS observations
FROM r WHERE is_out GROUP BY platform_name, store_id, product_id, run"""
