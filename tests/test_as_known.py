"""Prices as known at many times, against a reference query and against single points in time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfsignals import schemas
from shelfsignals.operators import as_known
from shelfsignals.operators import history as hist
from shelfsignals.plans import signals
from shelfsignals.sources.tables import read_table

from .conftest import data_root
from .oracle import assert_matches, duck


@pytest.mark.parametrize("scale_name", ["sf0.01", "odd"])
def test_matches_reference_query(spark, scale_name):
    root = data_root(scale_name)
    assert_matches(signals.prices_as_known(spark, root), duck(root), as_known.PRICES_AS_KNOWN_SQL)


def test_later_versions_and_late_rows(spark):
    """Made-up history of one listing: hour observed, hour written, price."""
    day = dt.datetime(2026, 1, 1)

    def at(hour):
        return day + dt.timedelta(hours=hour)
    rows = [(1, 1, 10), (1, 30, 11), (5, 50, None), (26, 26, 12), (26, 60, 13), (26, 60, 9)]
    frame = spark.createDataFrame([(at(o), at(w), "Z", "s", "p", price) for o, w, price in rows],
                                  "observed_at timestamp, effective_at timestamp, platform_name string, store_id string, "
                                  "product_id string, discount_price int")
    history = frame.select(*[F.col(f.name).cast(f.dataType) if f.name in frame.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields])
    hours = [0, 1, 1, 25, 26, 55, 60, 500]
    asked = spark.createDataFrame([(at(h), "Z", "s", "p") for h in hours] + [(at(5), "Z", "s", "other")],
                                  "t timestamp, platform_name string, store_id string, product_id string")
    got = as_known.last_known(asked, history, "t").orderBy("product_id", "t").collect()
    assert [r.known_price and int(r.known_price) for r in got] == [None, None, 10, 10, 10, 12, 12, 9, 9]
    assert got[0].known_observed_at is None


def test_equals_point_in_time_at_every_time(spark):
    history = read_table(spark, data_root("odd"), "history")
    listings = history.select(*as_known.LISTING).distinct()
    times = [dt.datetime(2026, 9, 1), dt.datetime(2026, 10, 15, 18), dt.datetime(2027, 1, 1)]
    asked = listings.join(F.broadcast(spark.createDataFrame([(t,) for t in times], "t timestamp")))
    got = {(r.t, r.platform_name, r.store_id, r.product_id): (r.known_observed_at, r.known_price)
           for r in as_known.last_known(asked, history, "t").where("known_observed_at is not null").collect()}
    want = {}
    for t in times:
        known = hist.point_in_time(history, t.isoformat(sep=" ")).where(F.col("observed_at") <= F.lit(t))
        for r in known.groupBy(*as_known.LISTING).agg(F.max(F.struct("observed_at", "discount_price")).alias("last")).collect():
            want[t, r.platform_name, r.store_id, r.product_id] = tuple(r["last"])
    assert got == want
