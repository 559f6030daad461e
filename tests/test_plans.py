"""Physical plans: Python runs only in extraction, joins are equi-joins, filters reach the scan."""

from __future__ import annotations

import pytest

from shelfsignals.plans import geo, signals, storage, validation

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [signals.brand_stockouts, signals.staples_index,
                                 signals.regional_spreads, signals.stockout_velocity,
                                 validation.split_quarantine, validation.price_outliers,
                                 storage.federate_tiers, geo.near_hotspot,
                                 ])
def test_no_python_outside_extraction(spark, job):
    plan = _plan(job(spark, data_root("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [geo.near_hotspot, geo.density_filter])
def test_spatial_joins_are_equi_joins(spark, job):
    plan = _plan(job(spark, data_root("sf0.01")))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_hot_window_filter_is_pushed_to_the_scan(spark):
    df = storage.scan_hot_window(spark, data_root("sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(validation.check_price_bounds(spark, data_root("sf0.01")))
    read = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read and all("brand_name" not in line and "category" not in line for line in read)
    plan = _plan(geo.near_hotspot(spark, data_root("sf0.01")))
    assert "source" not in "".join(line for line in plan.split("\n") if "scan_points" in line)


#: Signals that read current history and must hold no more than a shuffle partition in a task.
SORTED_AFTER_DEALING = [
    signals.run_metrics, signals.stockout_velocity, signals.zone_stockouts, validation.outlier_baseline,
    signals.point_in_time, signals.latest_tickers, signals.scan_history, signals.brand_stockout_report,
    signals.brand_stockouts, signals.city_brand_stockouts, signals.city_inflation_index]


@pytest.mark.parametrize("job", SORTED_AFTER_DEALING)
def test_history_is_dealt_by_key_before_it_is_sorted(spark, job):
    plan = _plan(job(spark, data_root("sf0.01"))).split("== Initial Plan ==")[0]
    scan = plan.rindex("Scan parquet")
    dealt = plan.rindex("Exchange", 0, scan)
    assert "Sort" not in plan[dealt:scan], plan
