"""Geospatial expressions: points, bounding boxes, great-circle distances and grid cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.functions.parsing import as_column

# The Earth's mean radius (GRS 80) and the supported units for a search radius.
EARTH_RADIUS_M = 6_371_008.7714
METRES_PER_UNIT = {"miles": 1_609.344, "km": 1_000.0, "m": 1.0}
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

CELL_DEGREES = 0.01

# Distances are compared in millimetres, so a point this far outside the radius may still match.
_RADIUS_TOLERANCE_M = 0.01

_Z_ORDER_BITS = 30


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box with exclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def contains(self, lat: Column | str, lon: Column | str) -> Column:
        """Check whether a point is strictly inside the box. Null coordinates can yield null."""
        lat, lon = as_column(lat), as_column(lon)
        return (
            (lat > self.min_lat)
            & (lat < self.max_lat)
            & (lon > self.min_lon)
            & (lon < self.max_lon)
        )


SERVICE_AREA = Box(min_lat=40.0, max_lat=41.0, min_lon=-74.0, max_lon=-73.0)


def to_metres(length: float, unit: str) -> float:
    """Convert a length in ``miles``, ``km`` or ``m`` to metres."""
    if unit not in METRES_PER_UNIT:
        raise ValueError(f"unit must be one of {sorted(METRES_PER_UNIT)}, not {unit!r}")
    return length * METRES_PER_UNIT[unit]


def point(lat: Column | str, lon: Column | str) -> Column:
    """Build a ``struct<lat, lon>`` column from two coordinates."""
    return F.struct(as_column(lat).alias("lat"), as_column(lon).alias("lon"))


def lat_lon(location: str) -> tuple[Column, Column]:
    """Return the latitude and longitude of a point column."""
    return F.col(f"{location}.lat"), F.col(f"{location}.lon")


def snap_to_grid(location: str, grid_degrees: float) -> Column:
    """Snap a valid point to the nearest vertex of a grid with ``grid_degrees`` spacing."""
    lat, lon = (
        F.rint(coord / grid_degrees) * grid_degrees for coord in lat_lon(location)
    )
    return point(F.greatest(F.least(lat, F.lit(90.0)), F.lit(-90.0)), lon)


def is_valid_point(lat: Column | str, lon: Column | str) -> Column:
    """Check that both coordinates are in range. Supports Parquet predicate pushdown."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def distance_m(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance in metres using the haversine formula."""
    lat1, lon1, lat2, lon2 = (as_column(value) for value in (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Rounding can exceed 1 for antipodal points. ``least`` skips nulls, so null the bound too.
    upper_bound = F.when((lat1 + lon1 + lat2 + lon2).isNotNull(), 1.0)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, upper_bound)))


def to_millimetres(metres: Column | str) -> Column:
    """Convert metres to the nearest whole millimetre, the precision of all distance comparisons.

    This keeps radius boundary checks and ties from depending on floating-point error.
    """
    return F.rint(as_column(metres) * 1_000)


def circle_extent(lat: Column | str, radius_m: Column) -> tuple[Column, Column]:
    """Return a circle's latitude and longitude extent from its centre, in degrees.

    A circle that contains a pole spans every longitude, so its longitude extent is 180 degrees.
    """
    angle = F.least((radius_m + _RADIUS_TOLERANCE_M) / EARTH_RADIUS_M, F.lit(math.pi))
    lat_extent = F.degrees(angle)
    lon_extent = F.degrees(
        F.asin(F.least(F.sin(angle) / F.cos(F.radians(lat)), F.lit(1.0)))
    )
    return lat_extent, F.when(F.abs(lat) + lat_extent < 90, lon_extent).otherwise(180.0)


def cell_index(degrees: Column | str, cell_degrees: float = CELL_DEGREES) -> Column:
    """Return the grid cell index along one axis, rounding towards negative infinity."""
    return F.floor(as_column(degrees) / cell_degrees).cast("int")


def cell(
    lat: Column | str,
    lon: Column | str,
    prefix: str = "cell",
    cell_degrees: float = CELL_DEGREES,
) -> list[Column]:
    """Return a point's grid cell indices as the columns ``<prefix>_lat`` and ``<prefix>_lon``."""
    return [
        cell_index(lat, cell_degrees).alias(f"{prefix}_lat"),
        cell_index(lon, cell_degrees).alias(f"{prefix}_lon"),
    ]


def z_order(lat: Column, lon: Column) -> Column:
    """Return a valid point's Z-order (Morton) code, which largely preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(F.floor(fraction * 2**_Z_ORDER_BITS)), 4, 10).cast("long")

    return 2 * spread_bits((lat + 90) / 360) + spread_bits((lon + 180) / 360)
