"""Spatial screening against reference queries and a brute-force distance check."""

from __future__ import annotations

import math

import pytest

from shelfsignals.operators import geo as geo_ops
from shelfsignals.plans import geo

from .conftest import data_root
from .oracle import assert_matches, duck

CASES = {
    "near_hotspot": (geo.near_hotspot, geo.NEAR_HOTSPOT_SQL),
    "density_filter": (geo.density_filter, geo.DENSITY_FILTER_SQL),
    "grid_reduction": (geo.grid_reduction, geo.GRID_REDUCTION_SQL),
    "scan_grid": (geo.scan_grid, geo.SCAN_GRID_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_root(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_query(spark, scale, name):
    root, con = scale
    job, sql = CASES[name]
    assert_matches(job(spark, root), con, sql)


def test_grid_join_equals_brute_force(spark):
    # Points on a fine lattice around two hotspots, including ones exactly at the radius.
    spots = [("c", "a", 12.90, 77.50), ("c", "b", 0.0, 0.0)]
    pts = []
    pid = 0
    for lat0, lng0 in ((12.90, 77.50), (0.0, 0.0)):
        for i in range(-8, 9):
            for j in range(-8, 9):
                pid += 1
                pts.append((pid, "t", lat0 + i * 0.01, lng0 + j * 0.01, None, None))
    pts.append((pid + 1, "t", None, None, 0.05, 0.0))
    pts.append((pid + 2, "t", None, 3.0, None, None))
    hs = spark.createDataFrame(spots, "city string, name string, lat double, lng double")
    ps = spark.createDataFrame(pts, "point_id long, source string, latitude double, "
                                    "longitude double, lat double, lng double")
    got = {r.point_id for r in geo_ops.near_hotspot(ps, hs).collect()}
    want = set()
    for p in pts:
        lat = p[2] if p[2] is not None else p[4]
        lng = p[3] if p[3] is not None else p[5]
        if lat is None or lng is None:
            continue
        if any(math.sqrt((lat - s[2]) ** 2 + (lng - s[3]) ** 2) <= 0.05 for s in spots):
            want.add(p[0])
    assert got == want
    assert pid + 1 in got
