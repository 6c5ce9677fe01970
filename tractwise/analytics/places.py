"""Match requests to addresses and spatially join them to boundary layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions import outlines
from tractwise.functions.addresses import names_a_place
from tractwise.functions.sphere import grid_cell
from tractwise.operators.fuzzy import match_addresses
from tractwise.operators.geocoding import (
    address_positions,
    candidate_addresses,
    filter_valid_coordinates,
)
from tractwise.operators.polygons import PolygonIndex
from tractwise.operators.proximity import nearest_within
from tractwise.schema import REQUEST_ID, TRACT
from tractwise.workspace import materialize

KM_PER_DEGREE = 111.195


def summarize_geometries(
    boundaries: DataFrame, geometry_col: str = "the_geom"
) -> DataFrame:
    """Replace the geometry with a ``usable`` flag and, if valid, its type, size and bounding box."""
    polygons = F.col("_polygons")
    parsed = boundaries.withColumn(
        "_polygons", outlines.parse_outline(F.col(geometry_col))
    )
    summary_cols = {
        "usable": polygons.isNotNull(),
        "geometry_type": F.when(
            polygons.isNotNull(), outlines.geometry_type(F.col(geometry_col))
        ),
        "polygons": F.array_size(polygons),
        "holes": F.array_size(F.flatten(polygons)) - F.array_size(polygons),
        "positions": F.array_size(outlines.positions(polygons)),
    }
    return parsed.withColumns(summary_cols | outlines.bounding_box(polygons)).drop(
        "_polygons", geometry_col
    )


def spatial_join_layers(
    points: DataFrame, areas: DataFrame, layer_col: str = "layer"
) -> DataFrame:
    """Left join points to each layer of ``areas``: one row per containing area, or one with nulls."""
    layer_names = areas.agg(F.collect_set(layer_col)).scalar()
    points_by_layer = points.withColumn(layer_col, layer_names).withColumn(
        layer_col, F.explode(layer_col)
    )
    return PolygonIndex.build(areas).join(points_by_layer, on=[layer_col])


def count_containing_tracts(points: DataFrame, tract_index: PolygonIndex) -> DataFrame:
    """Add a ``tracts`` column counting the tracts that contain each point. Rows must be distinct."""
    return (
        tract_index.join(points)
        .groupBy(*points.columns)
        .agg(F.count(TRACT).alias("tracts"))
    )


def find_boundary_errors(
    latest_requests: DataFrame, tract_index: PolygonIndex, cells_per_degree: int = 128
) -> DataFrame:
    """Find grid cells with requests in zero or multiple tracts (gaps, overlaps, missing geometry)."""
    point_counts = count_containing_tracts(
        filter_valid_coordinates(latest_requests).groupBy("lat", "long").count(),
        tract_index,
    )
    cell_counts = point_counts.groupBy(
        *grid_cell(F.col("lat"), F.col("long"), cells_per_degree)
    ).agg(
        F.sum("count").alias("requests"),
        F.expr("sum(if(tracts = 0, count, 0))").alias("in_no_tract"),
        F.expr("sum(if(tracts > 1, count, 0))").alias("in_several"),
    )
    return cell_counts.filter("in_no_tract + in_several > 0")


def compute_tract_density(
    latest_requests: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Compute requests per km² for each tract with valid geometry, using a point-in-polygon join."""
    points = latest_requests.select("lat", "long")
    counts = PolygonIndex.build(boundaries, [TRACT]).join(points).groupBy(TRACT).count()
    polygons = F.col("polygons")
    bbox = outlines.bounding_box(polygons)
    longitude_scale = F.cos(F.radians((bbox["min_lat"] + bbox["max_lat"]) / 2))
    area_km2 = outlines.planar_area(polygons) * KM_PER_DEGREE**2 * longitude_scale
    parsed = boundaries.withColumn(
        "polygons", outlines.parse_outline(F.col("the_geom"))
    )
    areas = materialize(parsed.select(TRACT, area_km2.alias("area_km2"))).dropna()
    request_count = F.coalesce("count", F.lit(0))
    area = F.col("area_km2")
    return areas.join(counts, TRACT, "left").select(
        TRACT,
        request_count.alias("requests"),
        area,
        F.when(area > 0, request_count / area).alias("requests_per_km2"),
    )


def fuzzy_match_addresses(requests: DataFrame, address_points: DataFrame) -> DataFrame:
    """Find the closest known spelling of each address that needs geocoding and has no exact match."""
    geocode_lookup = address_positions(address_points)
    unmatched = candidate_addresses(requests).join(
        geocode_lookup, "address", "left_anti"
    )
    return match_addresses(materialize(unmatched.select("address")), address_points)


def find_nearest_addresses(
    latest_requests: DataFrame, address_points: DataFrame, radius_m: float = 200.0
) -> DataFrame:
    """Reverse geocode requests without a usable address to the nearest one within ``radius_m``."""
    has_address = names_a_place(F.col("address"))
    missing_address = materialize(
        filter_valid_coordinates(latest_requests)
        .filter(~has_address)
        .select(REQUEST_ID, "lat", "long")
    )
    known_addresses = filter_valid_coordinates(address_points).filter(has_address)
    targets = known_addresses.select(
        "point_id", F.col("address").alias("nearest_address"), "lat", "long"
    )
    return nearest_within(missing_address, targets, radius_m).drop("lat", "long")
