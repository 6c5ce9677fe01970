"""Geographic coordinates and great-circle distances.

Distance searches use Earth-centered Cartesian coordinates in meters. A 3D grid has a uniform cell
size and no discontinuity at the poles or the antimeridian.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(lat: Column, long: Column) -> Column:
    """Check that the coordinates are in range. A latitude near 0 is treated as missing."""
    return F.abs(lat).between(1, 90) & (F.abs(long) <= 180)


def grid_cell(
    lat: Column, long: Column, cells_per_degree: int
) -> tuple[Column, Column]:
    """Return the point's ``cell_y`` and ``cell_x`` indices on a latitude/longitude grid."""
    y, x = (F.floor(degrees * cells_per_degree).cast("int") for degrees in (lat, long))
    return y.alias("cell_y"), x.alias("cell_x")


def distance_m(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Compute the great-circle distance in meters using the haversine formula."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2)
    long_term = F.sin(F.radians(long_b - long_a) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * long_term * long_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, long: Column) -> Column:
    """Convert the coordinates to an Earth-centered struct of ``x``, ``y`` and ``z`` in meters."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return F.struct(
        (xy_radius * F.cos(F.radians(long))).alias("x"),
        (xy_radius * F.sin(F.radians(long))).alias("y"),
        (EARTH_RADIUS_M * F.sin(F.radians(lat))).alias("z"),
    )
