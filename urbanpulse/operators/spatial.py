"""Radius join: every (left, right) pair of points within a distance on a sphere.

A bare distance predicate plans as a nested-loop join. Here both sides get
grid-cell keys instead: a cell is at least the search radius high and, in its
latitude band, wide,
so every partner of a left point lies in its own cell or one of the eight
around it. Left points are expanded to those nine cells, right points keep
their one cell, and the equi-join on the cell key is a hash or sort-merge
join that Spark shuffles by cell; the exact haversine test then filters the
candidates. Each pair is met exactly once. Dense cells are split by adaptive
execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.geo import (DEFAULT_EARTH_RADIUS_M, cell_height_deg, cell_width_deg,
                                      haversine_m)


def radius_join(left: DataFrame, right: DataFrame, radius_m: float,
                left_lat: str = "latitude", left_lon: str = "longitude",
                right_lat: str = "latitude", right_lon: str = "longitude",
                earth_radius_m: float = DEFAULT_EARTH_RADIUS_M,
                distance_col: str = "distance_m") -> DataFrame:
    """Inner join of ``left`` and ``right`` rows whose points lie within ``radius_m``.

    Column names of the two sides must not clash apart from the coordinates,
    which are taken from the left side under their names and from the right
    side as ``__r_lat`` / ``__r_lon`` (dropped from the result). Rows without
    a location, or with an impossible one, never match. Not valid across the
    antimeridian.
    """
    def located(lat, lon):
        return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)

    l = left.where(located(left_lat, left_lon))
    r = (right.where(located(right_lat, right_lon))
         .withColumnRenamed(right_lat, "__r_lat").withColumnRenamed(right_lon, "__r_lon"))
    height = cell_height_deg(radius_m, earth_radius_m)
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    l_cells = (l.withColumn("__off", F.explode(offsets))
               .withColumn("__cy", F.floor(F.col(left_lat) / height) + F.col("__off.dy"))
               .withColumn("__cx", F.floor(F.col(left_lon) / cell_width_deg(F.col("__cy"), height))
                           + F.col("__off.dx"))
               .drop("__off"))
    r_cells = (r.withColumn("__rcy", F.floor(F.col("__r_lat") / height))
               .withColumn("__rcx", F.floor(F.col("__r_lon")
                                            / cell_width_deg(F.col("__rcy"), height))))
    cond = (F.col("__cy") == F.col("__rcy")) & (F.col("__cx") == F.col("__rcx"))
    joined = l_cells.join(r_cells, cond, "inner")
    dist = haversine_m(F.col(left_lat), F.col(left_lon), F.col("__r_lat"), F.col("__r_lon"),
                       earth_radius_m)
    return (joined.withColumn(distance_col, dist)
            .where(F.col(distance_col) <= radius_m)
            .drop("__cy", "__cx", "__rcy", "__rcx", "__r_lat", "__r_lon"))
