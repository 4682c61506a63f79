"""Geometry as Column arithmetic: Web Mercator projection and ellipsoidal step distance.

Everything here is a plain Spark expression, so it stays inside whole-stage
code generation and needs no Python on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (metres) and flattening.
EARTH_A = 6378137.0
EARTH_F = 1.0 / 298.257223563


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mercator_x(lon) -> Column:
    """EPSG:3857 easting in metres; null when the longitude is null."""
    return F.lit(EARTH_A) * F.radians(_col(lon))


def mercator_y(lat) -> Column:
    """EPSG:3857 northing in metres; null when the latitude is null or at or beyond a pole."""
    lat = _col(lat)
    y = F.lit(EARTH_A) * F.log(F.tan(F.lit(math.pi / 4.0) + F.radians(lat) / 2.0))
    return F.when(F.abs(lat) < 90.0, y)


def with_mercator(df, lon="X_LON", lat="Y_LAT", x="X", y="Y"):
    """Add projected ``X``/``Y``, null unless both degrees are present and the latitude is valid."""
    ok = F.col(lon).isNotNull() & F.col(lat).isNotNull() & (F.abs(F.col(lat)) < 90.0)
    return df.withColumns(
        {x: F.when(ok, mercator_x(lon)), y: F.when(ok, mercator_y(lat))}
    )


def andoyer_distance(lon1, lat1, lon2, lat2) -> Column:
    """Ellipsoidal distance in metres (Andoyer-Lambert first-order form); equal points give 0.

    Inputs are degrees. The formula is the published one from Meeus,
    Astronomical Algorithms, with WGS84 constants.
    """
    r = math.pi / 180.0
    p1, p2 = _col(lat1) * r, _col(lat2) * r
    l1, l2 = _col(lon1) * r, _col(lon2) * r
    f_ = (p1 + p2) / 2.0
    g_ = (p1 - p2) / 2.0
    l_ = (l1 - l2) / 2.0
    sg, cg = F.pow(F.sin(g_), 2), F.pow(F.cos(g_), 2)
    sf, cf = F.pow(F.sin(f_), 2), F.pow(F.cos(f_), 2)
    sl, cl = F.pow(F.sin(l_), 2), F.pow(F.cos(l_), 2)
    s = sg * cl + cf * sl
    c = cg * cl + sf * sl
    w = F.atan(F.sqrt(s / c))
    rr = F.sqrt(s * c) / w
    d = (
        F.lit(2.0 * EARTH_A) * w
        * (
            F.lit(1.0)
            + F.lit(EARTH_F) * (3.0 * rr - 1.0) / (2.0 * c) * sf * cg
            - F.lit(EARTH_F) * (3.0 * rr + 1.0) / (2.0 * s) * cf * sg
        )
    )
    same = (_col(lat1) == _col(lat2)) & (_col(lon1) == _col(lon2))
    return F.when(same, F.lit(0.0)).otherwise(d)


def ieee_divide(num: Column, den: Column) -> Column:
    """Division with IEEE results instead of ANSI errors: 0/0 is NaN, x/0 is +-Infinity."""
    return (
        F.when(den != 0, num / den)
        .when(num == 0, F.lit(float("nan")))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
