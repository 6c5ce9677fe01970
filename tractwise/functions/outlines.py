"""GeoJSON geometries as nested arrays: polygon, ring, position, then ``[long, lat]``.

A polygon's first ring is its exterior and the others are holes. Rings need not be closed, and
winding order is ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.parsing import finite_or_null, null_unless, parse_json

_RINGS_TYPE = "array<array<array<double>>>"


def geometry_type(geojson: Column) -> Column:
    """Extract the GeoJSON ``type`` field without validating it."""
    return F.get_json_object(geojson, "$.type")


def parse_outline(geojson: Column) -> Column:
    """Parse a Polygon or MultiPolygon into an array of polygons, or null if it is invalid.

    A valid geometry has at least one polygon, each with at least one ring, each with at least four
    positions of two or more finite numbers.
    """

    def parse_coordinates(data_type: str) -> Column:
        return parse_json(geojson, f"struct<coordinates: {data_type}>")["coordinates"]

    geom_type = geometry_type(geojson)
    polygons = F.when(
        geom_type == "MultiPolygon", parse_coordinates(f"array<{_RINGS_TYPE}>")
    ).when(geom_type == "Polygon", F.array(parse_coordinates(_RINGS_TYPE)))
    return null_unless(polygons, lambda parsed: _is_valid_array(parsed, 1, _is_polygon))


def _is_valid_array(
    items: Column, min_size: int, is_valid: Callable[[Column], Column]
) -> Column:
    return (F.array_size(items) >= min_size) & F.forall(items, is_valid)


def _is_polygon(rings: Column) -> Column:
    return _is_valid_array(
        rings, 1, lambda ring: _is_valid_array(ring, 4, _is_position)
    )


def _is_position(numbers: Column) -> Column:
    return _is_valid_array(
        numbers, 2, lambda number: finite_or_null(number).isNotNull()
    )


def positions(polygons: Column) -> Column:
    """Flatten all rings into a single array of positions, in their original order."""
    return F.flatten(F.flatten(polygons))


def bounding_box(polygons: Column) -> dict[str, Column]:
    """Return ``min_long``, ``min_lat``, ``max_long`` and ``max_lat`` over all positions."""
    longs = F.transform(positions(polygons), lambda position: position[0])
    lats = F.transform(positions(polygons), lambda position: position[1])
    return {
        "min_long": F.array_min(longs),
        "min_lat": F.array_min(lats),
        "max_long": F.array_max(longs),
        "max_lat": F.array_max(lats),
    }


def close_rings(polygons: Column) -> Column:
    """Close every open ring by appending its first position."""

    def close_ring(ring: Column) -> Column:
        is_closed = ring[0] == F.element_at(ring, -1)
        return F.when(is_closed, ring).otherwise(F.concat(ring, F.array(ring[0])))

    return F.transform(polygons, lambda rings: F.transform(rings, close_ring))


def polygon_edges(polygons: Column) -> Column:
    """Return the edges of all rings as structs from (``x1``, ``y1``) to (``x2``, ``y2``)."""
    return F.flatten(F.transform(F.flatten(polygons), _ring_edges))


def _ring_edges(ring: Column) -> Column:
    def build_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % F.size(ring)]
        return F.struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        )

    return F.transform(ring, build_edge)


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Test point-in-polygon by ray casting (even-odd rule). Boundary points count as outside.

    The ray runs east, and edges it cannot intersect may be omitted. The test avoids division, so it
    is exact on vertices and on horizontal or vertical edges (Hormann and Agathos, "The point in
    polygon problem for arbitrary polygons", 2001).
    """

    def update_parity(inside: Column, edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            F.when(((y1 > y) & (y2 > y)) | ((y1 < y) & (y2 < y)), inside)
            .when(
                (cross_product == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)),
                None,
            )
            .when(((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1)), ~inside)
            .otherwise(inside)
        )

    return F.aggregate(edges, F.lit(False), update_parity).eqNullSafe(True)


def planar_area(polygons: Column) -> Column:
    """Compute the area in square degrees, subtracting each polygon's holes from its exterior."""

    def ring_area(ring: Column) -> Column:
        # Offset by the first position to preserve precision for small rings far from the origin.
        y_offset = ring[0][1]
        trapezoids = F.transform(
            _ring_edges(ring),
            lambda edge: (edge["x2"] - edge["x1"])
            * ((edge["y1"] - y_offset) + (edge["y2"] - y_offset)),
        )
        return F.abs(_total(trapezoids)) / 2

    def signed_area(ring: Column, index: Column) -> Column:
        return F.when(index == 0, 1).otherwise(-1) * ring_area(ring)

    return _total(
        F.transform(polygons, lambda rings: _total(F.transform(rings, signed_area)))
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
