"""The staples basket: daily sector prices, the weighted index, drift and volatility.

One aggregation pass over the observations produces, per day (and optional
group such as city), exact decimal sums and counts for each staple sector
plus the same totals over every row. The "no staple row at all" fallback,
which prices every row as Groceries, is then decided on those daily rows,
so the fact table is read once whichever branch applies. Filling, drift and
volatility are window steps over one row per day and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.functions.classify import (CITY_RULES, OTHER, SECTOR_RULES, SECTORS, observed_date,
                                             sql_case, staple_sector)
from shelfsignals.operators.history import CURRENT_HISTORY_CTE, POINT_IN_TIME_SQL

# Basket weights of the index, in sector order: dairy & bread, fruits & vegetables, groceries.
WEIGHTS = (0.4, 0.3, 0.3)
SECTOR_COLUMNS = ("dairy_avg_price", "produce_avg_price", "staples_avg_price")


def sector_sums(sector: Column, in_stock_only: bool) -> list[Column]:
    """Sums and counts of selling prices per staple sector and over all rows, as aggregates."""
    price = F.col("discount_price")
    eligible = F.col("stock_status") if in_stock_only else F.lit(True)
    aggs = []
    for i, name in enumerate(SECTORS):
        hit = eligible & (sector == name)
        aggs.append(F.sum(F.when(hit, price)).alias(f"_sum{i}"))
        aggs.append(F.count(F.when(hit, price)).alias(f"_cnt{i}"))
    aggs.append(F.count_if(eligible & (sector != OTHER)).alias("_kept"))
    aggs.append(F.sum(price).alias("_all_sum"))
    aggs.append(F.count(price).alias("_all_cnt"))
    return aggs


def daily_sector_sums(history: DataFrame, keys: list[str], in_stock_only: bool) -> DataFrame:
    return (history
            .withColumn("observed_date", observed_date("observed_at"))
            .groupBy(*keys, "observed_date")
            .agg(*sector_sums(staple_sector("category"), in_stock_only)))


def _mean(total, count):
    return F.try_divide(total.cast("double"), count.cast("double"))


def sector_prices(history: DataFrame, keys: list[str] | None = None,
                  in_stock_only: bool = False) -> DataFrame:
    """Mean selling price of each staple sector per day (and group), unfilled.

    Days without a staple row are left out. If a group has no staple row at
    all, every row of it is priced as Groceries.
    """
    keys = list(keys or [])
    return sector_means(daily_sector_sums(history, keys, in_stock_only), keys)


def sector_means(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Sector prices from the daily sums of :func:`daily_sector_sums`."""
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    has_staples = F.max("_kept").over(group) > 0
    daily = daily.withColumn("_has_staples", has_staples)
    staples = daily.where(F.col("_has_staples") & (F.col("_kept") > 0)).select(
        *keys, "observed_date",
        *[_mean(F.col(f"_sum{i}"), F.col(f"_cnt{i}")).alias(SECTOR_COLUMNS[i])
          for i in range(len(SECTORS))])
    fallback = daily.where(~F.col("_has_staples")).select(
        *keys, "observed_date",
        F.lit(None).cast("double").alias(SECTOR_COLUMNS[0]),
        F.lit(None).cast("double").alias(SECTOR_COLUMNS[1]),
        _mean(F.col("_all_sum"), F.col("_all_cnt")).alias(SECTOR_COLUMNS[2]))
    return staples.unionByName(fallback)


def fill_gaps(df: DataFrame, columns, keys: list[str], order: str = "observed_date") -> DataFrame:
    """Forward fill, then backward fill, then 0, per group over ordered rows."""
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    past = part.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future = part.orderBy(order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    for c in columns:
        df = df.withColumn(c, F.coalesce(F.last(c, ignorenulls=True).over(past),
                                         F.first(c, ignorenulls=True).over(future),
                                         F.lit(0.0)))
    return df


def relative_change(value: str, keys: list[str], order: str = "observed_date"):
    """``value / previous - 1``: 0 on the first row and for 0/0, null for x/0 with x != 0."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(order)
    prev = F.lag(value).over(w)
    cur = F.col(value)
    return (F.when(prev.isNull(), F.lit(0.0))
            .when((prev == 0) & (cur == 0), F.lit(0.0))
            .when(prev == 0, F.lit(None).cast("double"))
            .otherwise(cur / prev - 1.0))


def basket(sectors: DataFrame, keys: list[str]) -> DataFrame:
    """Sector prices with gaps filled, and their weighted sum ``index_value``."""
    filled = fill_gaps(sectors, SECTOR_COLUMNS, keys)
    index = sum(F.lit(w) * F.col(c) for w, c in zip(WEIGHTS, SECTOR_COLUMNS))
    return filled.withColumn("index_value", index)


def inflation_index(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily weighted basket over all rows, filled sector means and day-over-day change."""
    keys = list(keys or [])
    return inflation_of_sums(daily_sector_sums(history, keys, in_stock_only=False), keys)


def inflation_of_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`inflation_index` from the daily sums of :func:`daily_sector_sums`."""
    daily = basket(sector_means(sums, keys), keys)
    return daily.withColumn("inflation_dod", relative_change("index_value", keys)).select(
        *keys, "observed_date", *SECTOR_COLUMNS, "index_value", "inflation_dod")


def staples_index(history: DataFrame, keys: list[str] | None = None,
                  volatility_rows: int = 7) -> DataFrame:
    """Daily basket over in-stock rows with drift and a rolling sample-std volatility.

    Volatility covers this and the previous ``volatility_rows - 1`` rows
    (dates without data are skipped, not filled); null drifts are ignored and
    fewer than two values give 0.
    """
    keys = list(keys or [])
    return staples_of_sums(daily_sector_sums(history, keys, in_stock_only=True), keys, volatility_rows)


def staples_of_sums(sums: DataFrame, keys: list[str], volatility_rows: int = 7) -> DataFrame:
    """:func:`staples_index` from the daily sums over in-stock rows of :func:`daily_sector_sums`."""
    daily = basket(sector_means(sums, keys), keys)
    daily = daily.withColumn("drift_dod", relative_change("index_value", keys))
    w = ((Window.partitionBy(*keys) if keys else Window.partitionBy())
         .orderBy("observed_date").rowsBetween(-(volatility_rows - 1), Window.currentRow))
    vol = F.coalesce(F.stddev_samp("drift_dod").over(w), F.lit(0.0))
    return daily.withColumn("volatility_7d", vol).select(
        *keys, "observed_date", "index_value", "drift_dod", "volatility_7d")


def latest_signal(staples: DataFrame) -> DataFrame:
    """The newest index reading, with drift and volatility in percent."""
    newest = staples.agg(F.max_by(F.struct("observed_date", "index_value", "drift_dod",
                                           "volatility_7d"), "observed_date").alias("r"))
    return (newest.where(F.col("r").isNotNull())
            .select(F.col("r.observed_date").alias("observed_date"),
                    F.col("r.index_value").alias("index_value"),
                    (F.col("r.drift_dod") * 100.0).alias("drift_pct"),
                    (F.col("r.volatility_7d") * 100.0).alias("volatility_pct")))


# Reference queries (DuckDB dialect) over the current history view.
def _basket_sql(source: str, in_stock_only: bool, keys: str = "") -> str:
    """CTEs ``tagged`` .. ``filled`` computing the filled daily sector means."""
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys} " if keys else ""
    eligible = " AND stock_status" if in_stock_only else ""
    corr = f"WHERE k.{keys} = t.{keys}" if keys else ""
    sector = sql_case("category", SECTOR_RULES)
    means = ",\n    ".join(
        f"CAST(sum(discount_price) FILTER (WHERE sector = '{name}') AS DOUBLE)"
        f" / count(discount_price) FILTER (WHERE sector = '{name}') AS {col}"
        for name, col in zip(SECTORS, SECTOR_COLUMNS))
    fills = ",\n    ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER past, "
        f"first_value({c} IGNORE NULLS) OVER future, 0.0) AS {c}" for c in SECTOR_COLUMNS)
    return f"""tagged AS (
  SELECT {k}CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observed_date,
         {sector} AS sector, discount_price, stock_status
  FROM {source}),
kept AS (SELECT * FROM tagged WHERE sector <> 'Other'{eligible}),
basket AS (
  SELECT * FROM kept
  UNION ALL
  SELECT {k}observed_date, 'Groceries' AS sector, discount_price, stock_status FROM tagged t
  WHERE NOT EXISTS (SELECT 1 FROM kept k {corr})),
daily AS (
  SELECT {k}observed_date,
    {means}
  FROM basket GROUP BY ALL),
filled AS (
  SELECT {k}observed_date,
    {fills}
  FROM daily
  WINDOW past AS ({part}ORDER BY observed_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         future AS ({part}ORDER BY observed_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
indexed AS (
  SELECT *, 0.4 * dairy_avg_price + 0.3 * produce_avg_price + 0.3 * staples_avg_price AS index_value,
         lag(0.4 * dairy_avg_price + 0.3 * produce_avg_price + 0.3 * staples_avg_price)
           OVER ({part}ORDER BY observed_date) AS prev_index
  FROM filled),
drifted AS (
  SELECT *, CASE WHEN prev_index IS NULL THEN 0.0
                 WHEN prev_index = 0 AND index_value = 0 THEN 0.0
                 WHEN prev_index = 0 THEN NULL
                 ELSE index_value / prev_index - 1 END AS drift
  FROM indexed)"""


SECTOR_PRICES_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{_basket_sql("current_history", False)}
SELECT * FROM daily"""

INFLATION_INDEX_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{_basket_sql("current_history", False)}
SELECT observed_date, dairy_avg_price, produce_avg_price, staples_avg_price, index_value,
       drift AS inflation_dod
FROM drifted"""

STAPLES_INDEX_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{_basket_sql("current_history", True)}
SELECT observed_date, index_value, drift AS drift_dod,
       coalesce(stddev_samp(drift) OVER (ORDER BY observed_date
                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0.0) AS volatility_7d
FROM drifted"""

LATEST_SIGNAL_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{_basket_sql("current_history", True)},
staples AS (
  SELECT observed_date, index_value, drift AS drift_dod,
         coalesce(stddev_samp(drift) OVER (ORDER BY observed_date
                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0.0) AS volatility_7d
  FROM drifted)
SELECT observed_date, index_value, 100 * drift_dod AS drift_pct, 100 * volatility_7d AS volatility_pct
FROM staples ORDER BY observed_date DESC LIMIT 1"""

_CITY_SOURCE = f"""city_history AS (
  SELECT *, {sql_case("store_id", CITY_RULES)} AS city FROM current_history)"""

CITY_INFLATION_INDEX_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{_CITY_SOURCE},
{_basket_sql("city_history", False, "city")}
SELECT city, observed_date, dairy_avg_price, produce_avg_price, staples_avg_price, index_value,
       drift AS inflation_dod
FROM drifted"""

CITY_STAPLES_INDEX_SQL = f"""WITH {CURRENT_HISTORY_CTE},
{_CITY_SOURCE},
{_basket_sql("city_history", True, "city")}
SELECT city, observed_date, index_value, drift AS drift_dod,
       coalesce(stddev_samp(drift) OVER (PARTITION BY city ORDER BY observed_date
                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0.0) AS volatility_7d
FROM drifted"""

POINT_IN_TIME_INFLATION_INDEX_SQL = f"""WITH known AS (
  SELECT * FROM ({POINT_IN_TIME_SQL}) WHERE observed_at <= TIMESTAMPTZ '2026-10-15 00:00:00+00'),
{_basket_sql("known", False)}
SELECT observed_date, dairy_avg_price, produce_avg_price, staples_avg_price, index_value,
       drift AS inflation_dod
FROM drifted"""
