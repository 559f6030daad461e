"""The inflation index as delivered each day, against today's value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsignals.functions.classify import observed_date
from shelfsignals.operators import indices
from shelfsignals.operators.history import KEY, current_history, keep_first_per_key, version_order


def first_delivery(written: str, minutes: int):
    """The date whose delivery, ``minutes`` into the next day, is the first at or after ``written``."""
    return F.to_date(F.col(written) - F.expr(f"INTERVAL {minutes} MINUTES") - F.expr("INTERVAL 1 MICROSECOND"))


def index_revisions(history: DataFrame, minutes: int = 90) -> DataFrame:
    """Per date of the inflation index: its value when delivered, its value now, and later rows.

    A date's index is delivered ``minutes`` into the next day, from the rows observed and written by
    then. Every version of a row counts for the deliveries from its writing until the next
    version's. Versions are summed by date and span first; only these sums are spread over the
    deliveries they count for, so that table grows with the calendar and not with history.
    """
    history = history.select(*history.columns[:history.columns.index("discount_price") + 1])
    versions = keep_first_per_key(history, [*KEY, "effective_at"], version_order(history))
    replaced = F.lead("effective_at").over(Window.partitionBy(*KEY).orderBy("effective_at"))
    versions = (versions.withColumn("known_at", F.greatest("effective_at", "observed_at"))
                .withColumn("replaced_at", F.greatest(replaced, "observed_at"))
                .withColumn("since", first_delivery("known_at", minutes))
                .withColumn("until", F.when(replaced.isNotNull(), first_delivery("replaced_at", minutes)))
                .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))
    spans = indices.daily_sector_sums(versions, ["since", "until"], in_stock_only=False)
    last = history.select(observed_date().alias("d")).agg(F.max("d")).scalar()
    end = F.coalesce(F.date_sub("until", 1), last)
    sums = [c for c in spans.columns if c.startswith("_")]
    daily = (spans.where(F.col("since") <= end)
             .withColumn("delivery", F.explode(F.sequence("since", end)))
             .groupBy("delivery", "observed_date").agg(*[F.sum(c).alias(c) for c in sums]))
    delivered = (indices.basket(indices.sector_means(daily, ["delivery"]), ["delivery"])
                 .where(F.col("delivery") == F.col("observed_date"))
                 .select("observed_date", F.col("index_value").alias("delivered_value")))
    current = current_history(history)
    now = indices.inflation_index(current).select("observed_date", F.col("index_value").alias("current_value"))
    late = (current.groupBy(observed_date().alias("observed_date"))
            .agg(F.count_if(first_delivery("effective_at", minutes) > observed_date()).alias("late_rows")))
    return (now.join(delivered, "observed_date", "left").join(late, "observed_date", "left")
            .select("observed_date", "delivered_value", "current_value", "late_rows"))
