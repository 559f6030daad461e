"""Spatial jobs: screen candidate scan points and build the fetch plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsignals.operators import geo
from shelfsignals.sources.tables import read_table


def near_hotspot(spark: SparkSession, root: str) -> DataFrame:
    """Scan points within 0.05 degrees of a dark-store hotspot."""
    return geo.near_hotspot(read_table(spark, root, "scan_points"),
                            read_table(spark, root, "hotspots"))


def density_filter(spark: SparkSession, root: str) -> DataFrame:
    """Scan points in raster cells with enough population (or no raster entry)."""
    return geo.density_filter(read_table(spark, root, "scan_points"),
                              read_table(spark, root, "density"))


def grid_reduction(spark: SparkSession, root: str) -> DataFrame:
    """Points kept and percent removed by each spatial filter."""
    points = read_table(spark, root, "scan_points")
    return geo.grid_reduction(points, {"near_hotspot": near_hotspot(spark, root),
                                       "density_filter": density_filter(spark, root)})


def scan_grid(spark: SparkSession, root: str) -> DataFrame:
    """The fetch plan of one run: every zone with every platform."""
    return geo.scan_grid(read_table(spark, root, "zones"), read_table(spark, root, "hotspots"))


# Reference queries (DuckDB dialect).
_COORDS = """coords AS (
  SELECT point_id, coalesce(latitude, lat) AS lat, coalesce(longitude, lng) AS lng
  FROM scan_points
  WHERE coalesce(latitude, lat) IS NOT NULL AND coalesce(longitude, lng) IS NOT NULL)"""

NEAR_HOTSPOT_SQL = f"""WITH {_COORDS}
SELECT point_id, lat, lng FROM coords p
WHERE EXISTS (SELECT 1 FROM hotspots h
              WHERE sqrt((p.lat - h.lat) * (p.lat - h.lat) + (p.lng - h.lng) * (p.lng - h.lng))
                    <= 0.05)"""

DENSITY_FILTER_SQL = f"""WITH {_COORDS}
SELECT p.point_id, p.lat, p.lng FROM coords p
LEFT JOIN density d
  ON d.cell_x = CAST(floor(p.lng * 100) AS BIGINT) AND d.cell_y = CAST(floor(p.lat * 100) AS BIGINT)
WHERE d.density IS NULL OR (NOT isnan(d.density) AND d.density >= 500)"""

GRID_REDUCTION_SQL = f"""WITH given AS (SELECT count(*) AS n FROM scan_points),
kept AS (
  SELECT 'near_hotspot' AS method, count(*) AS k FROM ({NEAR_HOTSPOT_SQL})
  UNION ALL
  SELECT 'density_filter' AS method, count(*) AS k FROM ({DENSITY_FILTER_SQL}))
SELECT method, n AS points_given, k AS points_kept,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * (1 - k / n) END AS pct_removed
FROM kept, given"""

SCAN_GRID_SQL = """WITH plan AS (
  SELECT zone, name, city, latitude, longitude FROM zones
  UNION ALL
  SELECT name AS zone, name, city, lat AS latitude, lng AS longitude FROM hotspots
  WHERE NOT EXISTS (SELECT 1 FROM zones))
SELECT zone, platform_name, name, city, latitude, longitude
FROM plan, (VALUES ('Zepto'), ('Blinkit'), ('Swiggy Instamart')) AS p(platform_name)"""
