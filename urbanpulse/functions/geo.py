"""Geographic column expressions: inverse UTM projection and great-circle distance.

The inverse projection is the third-order Krüger series for the transverse
Mercator projection (as published by Karney, 2011), written as Spark column
arithmetic so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

# Sphere radius used for proximity searches, in metres.
DEFAULT_EARTH_RADIUS_M = 6378100.0


def utm_central_meridian(zone: int) -> float:
    """Central meridian of a UTM zone, in degrees."""
    return -183.0 + 6.0 * zone


def utm_to_lonlat(x: Column, y: Column, zone: int = 30,
                  northern: bool = True) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees from UTM easting ``x`` and northing ``y``.

    NULL when either coordinate is NULL or 0 (0 marks an unknown position).
    """
    n = WGS84_F / (2 - WGS84_F)
    big_a = WGS84_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    beta = [n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96,
            n ** 2 / 48 + n ** 3 / 15,
            17 * n ** 3 / 480]
    delta = [2 * n - 2 * n ** 2 / 3 - 2 * n ** 3,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5,
             56 * n ** 3 / 15]
    false_northing = 0.0 if northern else UTM_FALSE_NORTHING_SOUTH
    known = x.isNotNull() & y.isNotNull() & (x != 0) & (y != 0)
    xi = (y - F.lit(false_northing)) / F.lit(UTM_SCALE * big_a)
    eta = (x - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_SCALE * big_a)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    lam = F.atan(F.sinh(eta_p) / F.cos(xi_p))
    lon = F.lit(utm_central_meridian(zone)) + F.degrees(lam)
    lat = F.degrees(phi)
    return F.when(known, lon), F.when(known, lat)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = DEFAULT_EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere of ``radius_m``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cell_height_deg(radius_m: float, earth_radius_m: float = DEFAULT_EARTH_RADIUS_M) -> float:
    """Height in degrees of latitude bands no lower than the search radius."""
    return math.degrees(radius_m / earth_radius_m)


def cell_width_deg(band: Column, height_deg: float) -> Column:
    """Width in degrees of the cells of a latitude band (``floor(latitude / height_deg)``), no
    narrower than the search radius anywhere in the band; near a pole one cell goes all round."""
    farthest = F.greatest(F.abs(band), F.abs(band + 1)) * height_deg + height_deg
    ratio = F.lit(math.sin(math.radians(height_deg))) / F.cos(F.radians(farthest))
    return F.when((farthest < 89.9) & (ratio < 1), F.degrees(F.asin(ratio))).otherwise(360.0)
