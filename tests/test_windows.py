"""Window steps of the signals against plain pandas on random series, plus edge cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfsignals.operators import indices, stockouts, spreads
from shelfsignals.sources import tiers


def _series(spark, values):
    start = dt.date(2026, 1, 1)
    rows = [(start + dt.timedelta(days=2 * i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "observed_date date, x double")


def _col(df, name):
    return [r[name] for r in df.orderBy("observed_date").collect()]


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fill_drift_volatility_match_pandas(spark, seed):
    rng = np.random.default_rng(seed)
    values = [None if rng.random() < 0.3 else float(rng.integers(1, 200)) for _ in range(25)]
    df = _series(spark, values)
    filled = indices.fill_gaps(df, ["x"], [])
    want_fill = pd.Series(values, dtype="float64").ffill().bfill().fillna(0.0)
    got_fill = _col(filled, "x")
    assert all(_close(g, w) for g, w in zip(got_fill, want_fill))
    drifted = filled.withColumn("d", indices.relative_change("x", []))
    want_drift = want_fill.pct_change().fillna(0.0)
    got_drift = _col(drifted, "d")
    assert all(_close(g, w) for g, w in zip(got_drift, want_drift))
    from pyspark.sql import Window
    w = Window.orderBy("observed_date").rowsBetween(-6, 0)
    vol = drifted.withColumn("v", F.coalesce(F.stddev_samp("d").over(w), F.lit(0.0)))
    want_vol = want_drift.rolling(window=7, min_periods=1).std().fillna(0.0)
    assert all(_close(g, w) for g, w in zip(_col(vol, "v"), want_vol))


def test_fill_edge_case(spark):
    df = indices.fill_gaps(_series(spark, [None, 10, None, 12]), ["x"], [])
    assert _col(df, "x") == [10.0, 10.0, 10.0, 12.0]


def test_drift_zero_rules(spark):
    df = _series(spark, [0, 0, 5, 10, 0])
    got = _col(df.withColumn("d", indices.relative_change("x", [])), "d")
    assert got == [0.0, 0.0, None, 1.0, -1.0]


def test_volatility_edge_case(spark):
    from pyspark.sql import Window
    df = _series(spark, [0.0, 0.1, -0.1])
    w = Window.orderBy("observed_date").rowsBetween(-6, 0)
    got = _col(df.withColumn("v", F.coalesce(F.stddev_samp("x").over(w), F.lit(0.0))), "v")
    assert [round(v, 6) for v in got] == [0.0, 0.070711, 0.1]


@pytest.mark.parametrize("seed", [4, 5])
def test_velocity_matches_pandas(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for zone in ("A", "B"):
        for i in range(20):
            if rng.random() < 0.8:
                rows.append((dt.date(2026, 1, 1) + dt.timedelta(days=i), zone,
                             float(rng.integers(0, 100))))
    df = spark.createDataFrame(rows, "observed_date date, zone string, sr double")
    got = {(r.zone, r.observed_date): (r.svv, r.svv_ema)
           for r in stockouts.stockout_velocity(df).collect()}
    pdf = pd.DataFrame(rows, columns=["observed_date", "zone", "sr"]).sort_values(
        ["zone", "observed_date"])
    pdf["svv"] = pdf.groupby("zone")["sr"].diff().fillna(0.0)
    pdf["ema"] = pdf.groupby("zone")["svv"].transform(lambda s: s.ewm(span=3, adjust=False).mean())
    for r in pdf.itertuples():
        svv, ema = got[(r.zone, r.observed_date)]
        assert _close(svv, r.svv) and _close(ema, r.ema)


def test_velocity_edge_case(spark):
    rows = [(dt.date(2026, 1, d), "Z", sr) for d, sr in ((1, 0.0), (2, 50.0), (4, 25.0),
                                                         (9, 25.0))]
    df = spark.createDataFrame(rows, "observed_date date, zone string, sr double")
    out = stockouts.stockout_velocity(df).orderBy("observed_date").collect()
    assert [r.svv for r in out] == [0.0, 50.0, -25.0, 0.0]
    assert [r.svv_ema for r in out] == [0.0, 25.0, 0.0, 0.0]


def test_spread_ties_take_first_city(spark):
    rows = [("p", "b", "Bangalore", 100.0), ("p", "b", "Mumbai", 120.0),
            ("p", "b", "Delhi-NCR", 120.0), ("q", "b", "Mumbai", 50.0),
            ("q", "b", "Delhi-NCR", 50.0), ("r", "b", "Bangalore", 10.0),
            ("s", "b", "Mumbai", 10.0), ("s", "b", "Other", 5.0), ("t", "b", "Mumbai", 0.0),
            ("t", "b", "Bangalore", 7.0)]
    df = spark.createDataFrame(rows, "product_name string, brand_name string, city string, "
                                     "price double")
    out = {r.product_name: r for r in spreads.regional_spreads(df).collect()}
    assert set(out) == {"p", "q"}
    assert out["p"].dearest_city == "Mumbai" and out["p"].cheapest_city == "Bangalore"
    assert abs(out["p"].spread_pct - 20.0) < 1e-12
    assert out["q"].cheapest_city == "Mumbai" and out["q"].dearest_city == "Mumbai"
    alerts = spreads.spread_alerts(spreads.regional_spreads(df)).collect()
    assert [r.product_name for r in alerts] == ["p"]


def test_cutoff_row_stays_hot_and_hot_wins(spark):
    cut = tiers.cutoff_of(tiers.DEFAULT_AS_OF)
    schema = ("timestamp timestamp, store_id string, parent_ticker string, platform_name string, "
              "product_id string, product_name string, listed_price decimal(10,2), "
              "discount_price decimal(10,2), category string, brand_name string, "
              "stock_status boolean")
    at_cut = dt.datetime.fromisoformat(cut)
    before = at_cut - dt.timedelta(microseconds=1)
    hot = spark.createDataFrame(
        [(at_cut, "s", None, "Z", "p", "n", None, Decimal(10), None, None, True),
         (before, "s", None, "Z", "p", "n", None, Decimal(11), None, None, True)], schema)
    cold = spark.createDataFrame(
        [(at_cut, "s", None, "Z", "p", "n", None, Decimal(99), None, None, True)], schema)
    window = tiers.hot_window(hot)
    assert [r.observed_at for r in window.collect()] == [at_cut]
    fed = tiers.federate(window, tiers.cold_archive(cold)).collect()
    assert len(fed) == 1 and int(fed[0].discount_price) == 10
