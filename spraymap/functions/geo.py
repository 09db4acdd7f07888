"""Column functions on coordinates: validity, rounding, tiles and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square web-map (Web Mercator) projection, in degrees.
MERCATOR_MAX_LATITUDE = 85.0511287798

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_coordinate(x: Column | str) -> Column:
    """True when a coordinate is present: not NULL and not NaN. Zero is valid."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c)


def is_located(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """True when both coordinates are present."""
    return is_coordinate(lat) & is_coordinate(lon)


def round_coordinate(x: Column | str, digits: int = 4) -> Column:
    """Round half away from zero on the shortest decimal form of the double."""
    return F.round(_col(x), digits)


def print_coordinate(x: Column | str, digits: int = 4) -> Column:
    """Print a rounded coordinate without exponent or trailing zeros: 8.0 -> '8'."""
    fixed = _col(x).cast(f"decimal(38,{digits})").cast("string")
    return F.regexp_replace(fixed, r"\.?0{1,%d}$" % digits, "")


def tile_x(lon: Column | str, z: int | Column) -> Column:
    """Web-map tile column of a longitude at zoom z."""
    scale = F.pow(F.lit(2.0), z if isinstance(z, Column) else F.lit(z))
    return F.floor((_col(lon) + 180.0) / 360.0 * scale)


def tile_y(lat: Column | str, z: int | Column) -> Column:
    """Web-map tile row of a latitude at zoom z."""
    scale = F.pow(F.lit(2.0), z if isinstance(z, Column) else F.lit(z))
    p = F.radians(_col(lat))
    merc = F.log(F.tan(p) + F.lit(1.0) / F.cos(p))
    return F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / 2.0 * scale)


def in_tile_range(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Located and inside the square web-map: |lat| <= 85.0511287798, -180 <= lon < 180."""
    la, lo = _col(lat), _col(lon)
    return (
        is_located(la, lo)
        & la.between(-MERCATOR_MAX_LATITUDE, MERCATOR_MAX_LATITUDE)
        & (lo >= -180.0)
        & (lo < 180.0)
    )


def tile_north(y: Column | str, z: int) -> Column:
    """Latitude of the northern edge of tile row y at zoom z, in degrees."""
    n = float(2**z)
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - 2.0 * _col(y) / n))))


def tile_west(x: Column | str, z: int) -> Column:
    """Longitude of the western edge of tile column x at zoom z, in degrees."""
    return _col(x) / float(2**z) * 360.0 - 180.0


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def strictly_inside(
    lat: Column | str,
    lon: Column | str,
    north: Column | str | float | None,
    south: Column | str | float | None,
    east: Column | str | float | None,
    west: Column | str | float | None,
) -> Column:
    """Strictly inside a box: edge points are out, longitude does not wrap.

    A NULL edge makes the comparison NULL, which a filter treats as false, and
    an inverted box can hold no point. NaN sorts above every number in Spark, so
    NaN edges and coordinates are excluded explicitly.
    """

    def edge(v):
        if isinstance(v, (Column, str)):
            return _col(v)
        return F.lit(v).cast("double")

    la, lo = _col(lat), _col(lon)
    n, s, e, w = edge(north), edge(south), edge(east), edge(west)
    return (
        (la < n) & (la > s) & (lo < e) & (lo > w)
        & ~F.isnan(la) & ~F.isnan(lo) & ~F.isnan(n) & ~F.isnan(e)
    )


def valid_box(north, south, east, west) -> Column:
    """Box with four present edges, south < north and west < east."""
    n, s, e, w = (_col(c) for c in (north, south, east, west))
    return is_coordinate(n) & is_coordinate(s) & is_coordinate(e) & is_coordinate(w) & (s < n) & (w < e)
