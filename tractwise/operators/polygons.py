"""Point-in-polygon spatial join using a grid index.

Polygons are tessellated on a square grid. Interior cells match without an edge test; boundary
cells store only the edges that an eastward ray from the cell can intersect. Points are equi-joined
to their cell, so the cost per point does not grow with the number of polygons or vertices. Cells
at grid *level* ``n`` are ``2 ** n`` degrees wide.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tractwise.functions import outlines
from tractwise.operators.joins import lookup_join
from tractwise.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_CELL = 128
_BYTES_PER_EDGE = 48

# Polygons with at most this many edges are not subdivided; others span up to 2 ** _MAX_DEPTH cells.
_TARGET_EDGES_PER_CELL = 16
_MAX_DEPTH = 6

# Limits for sharing one grid level across a layer: how many levels finer than its preferred level a
# polygon may be tessellated, and how many polygons may be small enough to all fall into one cell.
_MAX_EXTRA_DEPTH = 3
_MAX_CROWDING = 64

_LEVEL_SENTINEL = 10_000


@dataclass(frozen=True)
class PolygonIndex:
    """A grid index over a boundary layer, reusable across joins with point DataFrames."""

    cells: DataFrame
    attributes: tuple[str, ...]
    levels: tuple[int, ...]
    extent: Row

    @classmethod
    def build(
        cls,
        boundaries: DataFrame,
        attributes: Sequence[str] | None = None,
        geometry: str = "the_geom",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "PolygonIndex":
        """Index the valid polygons with their ``attributes`` (default: all non-geometry columns).

        The index size is estimated after materialization. Joins broadcast the index up to
        ``max_broadcast_bytes`` and use a sort-merge join above that.
        """
        attributes = tuple(
            attributes or (c for c in boundaries.columns if c != geometry)
        )
        polygons = materialize(_compute_polygon_stats(boundaries, attributes, geometry))
        # Both columns are base-2 exponents, so there are few distinct combinations to collect.
        histogram = polygons.groupBy("_level", "_extent").count().dropna().collect()
        shared_level = _choose_shared_level(histogram)
        if shared_level is None:
            # Rounding up to even levels halves the number of cells each point has to probe.
            levels = {row["_level"] + row["_level"] % 2 for row in histogram}
            level = F.col("_level") + F.pmod("_level", F.lit(2))
        else:
            levels = {shared_level}
            level = F.lit(shared_level)
        cells = materialize(
            _tessellate(polygons.withColumn("_level", level), attributes)
        )
        extent = _extent(cells, attributes)
        join_strategy = "broadcast" if extent.bytes <= max_broadcast_bytes else "merge"
        return cls(cells.hint(join_strategy), attributes, (*sorted(levels),), extent)

    def join(self, points: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Left-join the attributes of the polygons that contain each row's ``long`` and ``lat``.

        Returns one row per match, or one row with null attributes for an unmatched point. Points on
        an edge, in a hole or with a missing coordinate do not match. ``on`` lists attributes shared
        with ``points`` to use as additional join keys, such as a layer name.
        """
        added_columns = [name for name in self.attributes if name not in on]
        points = points.drop(*added_columns)
        west, east, south, north, _ = self.extent
        in_bounds = F.col("long").between(west, east) & F.col("lat").between(
            south, north
        )
        # Null and zero coordinates never match but would all be shuffled to one task. Salt them
        # with a per-partition key that no polygon has to avoid skew.
        salt = F.when(in_bounds, 0).otherwise(F.spark_partition_id() + _LEVEL_SENTINEL)
        if len(self.levels) == 1:
            matched = self._probe(points, salt + self.levels[0], on, "left")
            return matched.select(*points.columns, *added_columns)
        join_keys = [*on, "long", "lat"]
        distinct_points = (
            points.filter(in_bounds).select(*join_keys).dropna().distinct()
        )
        matched = self._probe(
            distinct_points, F.explode(F.lit(list(self.levels))), on, "inner"
        )
        matched = matched.select(*join_keys, *added_columns, F.lit(0).alias("_salt"))
        salted = points.withColumn("_salt", salt)
        return lookup_join(salted, matched, [*join_keys, "_salt"]).drop("_salt")

    def _probe(
        self, points: DataFrame, level: Column, on: Sequence[str], how: str
    ) -> DataFrame:
        x, y = F.col("long"), F.col("lat")
        cell_size = F.pow(F.lit(2.0), "_point_level")
        cells = self.cells.withColumnsRenamed({name: f"_cell_{name}" for name in on})
        join_conditions = [
            F.floor(x / cell_size) == F.col("_column"),
            F.floor(y / cell_size) == F.col("_row"),
            F.col("_point_level") == F.col("_level"),
            *(F.col(name) == F.col(f"_cell_{name}") for name in on),
            x.between(F.col("_box.min_long"), F.col("_box.max_long")),
            y.between(F.col("_box.min_lat"), F.col("_box.max_lat")),
            F.col("_edges").isNull() | outlines.contains_point(F.col("_edges"), x, y),
        ]
        return points.withColumn("_point_level", level).join(
            cells, join_conditions, how
        )


def _compute_polygon_stats(
    boundaries: DataFrame, attributes: Sequence[str], geometry: str
) -> DataFrame:
    """Compute each polygon's edges, bounding box, extent level and preferred grid level."""
    polygons = F.col("_polygons")
    bbox = F.struct(
        *(value.alias(name) for name, value in outlines.bounding_box(polygons).items())
    )
    width = F.col("_box.max_long") - F.col("_box.min_long")
    height = F.col("_box.max_lat") - F.col("_box.min_lat")
    extent_level = F.when(
        (width > 0) & (height > 0), F.ceil(F.log2(F.greatest(width, height)))
    )
    edge_count = F.array_size("_edges")
    depth = F.when(edge_count <= _TARGET_EDGES_PER_CELL, 0).otherwise(
        F.least(F.ceil(F.log2(edge_count) / 2), F.lit(_MAX_DEPTH))
    )
    return (
        boundaries.select(
            *attributes, outlines.parse_outline(F.col(geometry)).alias("_polygons")
        )
        .select(
            *attributes,
            outlines.polygon_edges(polygons).alias("_edges"),
            bbox.alias("_box"),
        )
        .withColumns({"_extent": extent_level, "_level": extent_level - depth})
    )


def _choose_shared_level(histogram: Sequence[Row]) -> int | None:
    """Return the median grid level if it suits the whole layer (as for tracts), otherwise None.

    A shared level lets points be joined in a single pass. Layers with widely varying polygon sizes,
    such as house lots and campuses, have none, so each polygon is tessellated at its own level.
    """
    if not histogram:
        return 0
    histogram = sorted(histogram)
    running_totals = list(accumulate(row["count"] for row in histogram))
    level = next(
        row["_level"]
        for row, total in zip(histogram, running_totals)
        if 2 * total >= running_totals[-1]
    )
    small_polygon_count = sum(
        row["count"] for row in histogram if row["_extent"] < level - 1
    )
    extra_depth = histogram[-1]["_level"] - level
    return (
        level
        if small_polygon_count <= _MAX_CROWDING and extra_depth <= _MAX_EXTRA_DEPTH
        else None
    )


def _tessellate(polygons: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per polygon and intersecting cell, with null ``_edges`` for interior cells."""
    cell_size = F.pow(F.lit(2.0), "_level")
    south = F.col("_row") * cell_size
    west = F.col("_column") * cell_size

    def explode_cell_indices(min_field: str, max_field: str) -> Column:
        first, last = (
            F.floor(F.col(f"_box.{name}") / cell_size)
            for name in (min_field, max_field)
        )
        return F.explode(F.sequence(first, last))

    def overlaps(a: Column, b: Column, start: str, end: str) -> Column:
        return (F.greatest(a, b) >= F.col(start)) & (F.least(a, b) <= F.col(end))

    row_edges = F.filter(
        "_edges", lambda edge: overlaps(edge["y1"], edge["y2"], "_south", "_north")
    )
    is_boundary = F.exists(
        "_edges", lambda edge: overlaps(edge["x1"], edge["x2"], "_west", "_east")
    )
    eastward_edges = F.filter(
        "_edges", lambda edge: F.greatest(edge["x1"], edge["x2"]) >= F.col("_west")
    )
    return (
        polygons.withColumn("_row", explode_cell_indices("min_lat", "max_lat"))
        .withColumns({"_south": south, "_north": south + cell_size})
        .withColumn("_edges", row_edges)
        .withColumn("_column", explode_cell_indices("min_long", "max_long"))
        .withColumns({"_west": west, "_east": west + cell_size})
        .filter(
            is_boundary
            | outlines.contains_point(F.col("_edges"), F.col("_west"), F.col("_south"))
        )
        .withColumn("_edges", F.when(is_boundary, eastward_edges))
        .select(*attributes, "_level", "_column", "_row", "_box", "_edges")
    )


def _extent(cells: DataFrame, attributes: Sequence[str]) -> Row:
    """Return the index's west, east, south and north bounds and its estimated size in ``bytes``."""
    attribute_text = F.concat_ws(
        "", *(F.col(name).cast("string") for name in attributes)
    )
    edge_count = F.coalesce(F.array_size("_edges"), F.lit(0)).cast("bigint")
    cell_bytes = (
        _BYTES_PER_CELL + _BYTES_PER_EDGE * edge_count + F.octet_length(attribute_text)
    )
    agg_names = ("min", "max")
    bounds = (
        F.expr(f"{agg}(_box.{agg}_{axis})")
        for axis in ("long", "lat")
        for agg in agg_names
    )
    return cells.agg(
        *bounds, F.coalesce(F.sum(cell_bytes), F.lit(0)).alias("bytes")
    ).first()
