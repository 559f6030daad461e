"""How much of each zone's catalog a day's captures saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.functions.classify import ZONE_RULES, observed_date, sql_case, store_zone

GROUP = ["platform_name", "zone"]


def store_coverage(history: DataFrame, days: int = 7) -> DataFrame:
    """Distinct products per run day, platform and zone against those of the last ``days`` days.

    All values come from the history key, so versions need no resolving. Each sighting stands for
    the days until the product's next one, at most ``days``; these spans never overlap, which makes
    the trailing distinct count a plain count.
    """
    seen = history.select(observed_date().alias("day"), "platform_name",
                          store_zone("store_id").alias("zone"), "product_id").distinct()
    following = F.lead("day").over(Window.partitionBy(*GROUP, "product_id").orderBy("day"))
    spans = seen.withColumn("until", F.least(F.date_add("day", days - 1), F.date_sub(following, 1)))
    counted = (spans.withColumn("run_day", F.explode(F.sequence("day", "until")))
               .groupBy("run_day", *GROUP)
               .agg(F.count_if(F.col("run_day") == F.col("day")).alias("products"),
                    F.count(F.lit(1)).alias("products_7d")))
    run_days = history.select(observed_date().alias("run_day")).distinct()
    return (counted.join(run_days, "run_day", "left_semi")
            .withColumn("coverage", F.col("products") / F.col("products_7d")))


# Reference query (DuckDB dialect).
STORE_COVERAGE_SQL = f"""WITH seen AS (
  SELECT DISTINCT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, platform_name,
         {sql_case("store_id", ZONE_RULES)} AS zone, product_id
  FROM history)
SELECT run_day, platform_name, zone,
       count(DISTINCT product_id) FILTER (WHERE day = run_day) AS products,
       count(DISTINCT product_id) AS products_7d,
       count(DISTINCT product_id) FILTER (WHERE day = run_day) / count(DISTINCT product_id) AS coverage
FROM seen JOIN (SELECT DISTINCT day AS run_day FROM seen) ON day BETWEEN run_day - 6 AND run_day
GROUP BY ALL"""
