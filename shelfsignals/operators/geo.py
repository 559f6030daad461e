"""Spatial screening of candidate scan points and the per-run fetch plan.

The hotspot test is a distance join. Instead of pairing every point with
every hotspot, both sides are keyed by a grid cell twice as wide as the
radius: a hotspot is copied into its 3x3 cell neighbourhood, a point keeps
its own cell, and the equi-join on the cell only meets hotspots that can be
within range. The exact distance test then runs on those candidates. This
holds however large either side grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Storefront platforms scanned in every zone.
PLATFORMS = ("Zepto", "Blinkit", "Swiggy Instamart")
HOTSPOT_RADIUS = 0.05
DENSITY_THRESHOLD = 500.0
# Raster cells per degree of the density table.
DENSITY_CELLS_PER_DEGREE = 100


def coordinates(points: DataFrame) -> DataFrame:
    """``point_id, lat, lng`` from either naming of the pair; rows missing one are dropped.

    0 is a valid coordinate.
    """
    return (points.select("point_id",
                          F.coalesce(F.col("latitude"), F.col("lat")).alias("lat"),
                          F.coalesce(F.col("longitude"), F.col("lng")).alias("lng"))
            .where(F.col("lat").isNotNull() & F.col("lng").isNotNull()))


def _cell(c, size: float):
    return F.floor(c / F.lit(size)).cast("long")


def near_hotspot(points: DataFrame, hotspots: DataFrame,
                 radius: float = HOTSPOT_RADIUS) -> DataFrame:
    """Points within ``radius`` degrees (planar, inclusive) of at least one hotspot."""
    size = 2.0 * radius
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spots = (hotspots.select(F.col("lat").alias("h_lat"), F.col("lng").alias("h_lng"))
             .withColumn("dx", F.explode(offsets))
             .withColumn("dy", F.explode(offsets))
             .select("h_lat", "h_lng",
                     (_cell(F.col("h_lat"), size) + F.col("dy")).alias("cell_y"),
                     (_cell(F.col("h_lng"), size) + F.col("dx")).alias("cell_x")))
    pts = coordinates(points).withColumn("cell_y", _cell(F.col("lat"), size)).withColumn(
        "cell_x", _cell(F.col("lng"), size))
    dist = F.sqrt((pts.lat - spots.h_lat) * (pts.lat - spots.h_lat)
                  + (pts.lng - spots.h_lng) * (pts.lng - spots.h_lng))
    cond = ((pts.cell_x == spots.cell_x) & (pts.cell_y == spots.cell_y)
            & (dist <= F.lit(radius)))
    return pts.join(spots, cond, "left_semi").select("point_id", "lat", "lng")


def density_filter(points: DataFrame, density: DataFrame,
                   threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Points whose raster cell is dense enough, or whose cell has no entry.

    A NaN density fails the test.
    """
    per_degree = float(DENSITY_CELLS_PER_DEGREE)
    pts = (coordinates(points)
           .withColumn("cell_x", F.floor(F.col("lng") * per_degree).cast("long"))
           .withColumn("cell_y", F.floor(F.col("lat") * per_degree).cast("long")))
    cells = density.select("cell_x", "cell_y", "density").dropDuplicates(["cell_x", "cell_y"])
    joined = pts.join(cells, ["cell_x", "cell_y"], "left")
    dense = ~F.isnan(F.col("density")) & (F.col("density") >= F.lit(threshold))
    return (joined.where(F.col("density").isNull() | dense)
            .select("point_id", "lat", "lng"))


def grid_reduction(points: DataFrame, kept_by_method: dict) -> DataFrame:
    """Per method: points given, points kept and the percent removed."""
    given = points.select(F.count(F.lit(1))).scalar()
    rows = None
    for method, kept in kept_by_method.items():
        part = (kept.agg(F.count(F.lit(1)).alias("points_kept"))
                .withColumn("method", F.lit(method)))
        rows = part if rows is None else rows.unionByName(part)
    out = rows.withColumn("points_given", given)
    pct = F.when(F.col("points_given") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.col("points_kept") / F.col("points_given")))
    return out.select("method", "points_given", "points_kept", pct.alias("pct_removed"))


def scan_grid(zones: DataFrame, hotspots: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Every zone paired with every platform; hotspots stand in when there are no zones."""
    from_zones = zones.select("zone", "name", "city", "latitude", "longitude")
    from_hotspots = (hotspots.select(F.col("name").alias("zone"), "name", "city",
                                     F.col("lat").alias("latitude"),
                                     F.col("lng").alias("longitude"))
                     .where(~zones.exists()))
    plan = from_zones.unionByName(from_hotspots)
    return (plan.withColumn("platform_name", F.explode(F.array(*[F.lit(p) for p in platforms])))
            .select("zone", "platform_name", "name", "city", "latitude", "longitude"))
