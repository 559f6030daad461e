"""Price-change and stockout-streak logs on built listings."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsignals.operators import movements


def _history(spark, rows):
    df = spark.createDataFrame(rows, "platform_name string, store_id string, product_id string, "
                                     "observed_at string, discount_price double, "
                                     "stock_status boolean")
    return (df.withColumn("observed_at", F.col("observed_at").cast("timestamp"))
            .withColumn("discount_price", F.col("discount_price").cast("decimal(10,2)")))


def test_streaks_open_closed_and_leading(spark):
    rows = [("Z", "s", "p", f"2026-01-0{d} 10:00:00", 10.0, ok) for d, ok in
            [(1, False), (2, False), (3, True), (4, False), (5, True), (6, False), (7, False)]]
    rows.append(("Z", "t", "p", "2026-01-01 10:00:00", 10.0, True))
    got = sorted((r.started_at.day, r.last_out_at.day, r.ended_at.day if r.ended_at else None,
                  r.observations)
                 for r in movements.stockout_streaks(_history(spark, rows)).collect())
    assert got == [(1, 2, 3, 2), (4, 4, 5, 1), (6, 7, None, 2)]


def test_price_changes_skip_missing_prices(spark):
    rows = [("Z", "s", "p", "2026-01-01 10:00:00", 10.0, True),
            ("Z", "s", "p", "2026-01-02 10:00:00", None, True),
            ("Z", "s", "p", "2026-01-03 10:00:00", 10.0, True),
            ("Z", "s", "p", "2026-01-04 10:00:00", 12.5, True),
            ("Z", "s", "q", "2026-01-04 10:00:00", 99.0, True)]
    got = [(r.old_price, r.new_price, r.change)
           for r in movements.price_change_log(_history(spark, rows)).collect()]
    assert got == [(10.0, 12.5, 2.5)]
