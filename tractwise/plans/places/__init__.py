"""Plans for geocoding, reverse geocoding and spatial joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.analytics import places
from tractwise.jobs.layers import import_layers
from tractwise.jobs.maintenance import retag_history
from tractwise.operators import geocoding
from tractwise.operators.columns import union_batches
from tractwise.operators.copies import get_latest_records
from tractwise.operators.polygons import PolygonIndex
from tractwise.operators.validation import parse_requests
from tractwise.plans import inputs
from tractwise.schema import BUSINESS_COLUMNS, REQUEST_ID, TRACT, UPDATED_AT
from tractwise.sources.pulls import RecordedService
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace, materialize


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the distinct addresses of feed requests that are missing coordinates."""
    snapshot = Snapshot(spark, data_dir)
    address_lookup_df = geocoding.address_positions(snapshot.table("address_points"))
    return geocoding.resolve_addresses(parse_requests(snapshot.feed), address_lookup_df)


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing coordinates of warehouse requests from the address lookup."""
    snapshot = Snapshot(spark, data_dir)
    address_lookup_df = geocoding.address_positions(snapshot.table("address_points"))
    requests_df = snapshot.warehouse.select(
        REQUEST_ID, UPDATED_AT, "address", "lat", "long"
    )
    return geocoding.repair_coordinates(requests_df, address_lookup_df)


def fuzzy_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode addresses the exact lookup misses due to case, spacing, unit numbers or typos."""
    snapshot = Snapshot(spark, data_dir)
    return places.fuzzy_match_addresses(
        snapshot.warehouse, snapshot.table("address_points")
    )


def nearest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known address within 200 metres for requests with only coordinates."""
    snapshot = Snapshot(spark, data_dir)
    latest_df = inputs.current(snapshot, "address", "lat", "long")
    return places.find_nearest_addresses(latest_df, snapshot.table("address_points"))


def parse_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity, size and bounding box of each geometry in every boundary layer."""
    snapshot = Snapshot(spark, data_dir)
    id_columns = {
        "tract_boundaries": TRACT,
        "area_layers": "area_id",
        "zoning_parcels": "parcel_id",
    }
    boundaries_df = union_batches(
        snapshot.table(table).select(
            F.lit(table).alias("source_table"),
            F.col(id_column).cast("string").alias("boundary_id"),
            "the_geom",
        )
        for table, id_column in id_columns.items()
    )
    return places.summarize_geometries(boundaries_df)


def attach_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed request to the tract and neighborhood that contain its point."""
    snapshot = Snapshot(spark, data_dir)
    points_df = parse_requests(snapshot.feed).select(
        REQUEST_ID, "fetched_at", "lat", "long"
    )
    return PolygonIndex.build(snapshot.tracts).join(points_df)


def area_layer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join lake rows to each additional boundary layer, such as police districts."""
    snapshot = Snapshot(spark, data_dir)
    points_df = snapshot.lake.select(REQUEST_ID, "landed_at", "lat", "long")
    return places.spatial_join_layers(points_df, snapshot.table("area_layers"))


def parcel_zoning_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each warehouse request to its parcel and zoning class."""
    snapshot = Snapshot(spark, data_dir)
    points_df = snapshot.warehouse.select(REQUEST_ID, "lat", "long")
    return PolygonIndex.build(snapshot.table("zoning_parcels")).join(points_df)


def tract_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request history retagged with current tracts and report the reassignments."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "retag")
    return retag_history(
        snapshot.warehouse, snapshot.tracts, work.table("retagged_requests")
    )


def tract_request_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per square kilometre by tract, so maps are not biased to large tracts."""
    snapshot = Snapshot(spark, data_dir)
    return places.compute_tract_density(
        inputs.current(snapshot, "lat", "long"), snapshot.tracts
    )


def boundary_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests whose coordinates match no tract or multiple tracts, by grid cell."""
    snapshot = Snapshot(spark, data_dir)
    tract_index = PolygonIndex.build(snapshot.tracts, [TRACT])
    return places.find_boundary_errors(
        inputs.current(snapshot, "lat", "long"), tract_index
    )


def boundary_layer_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store every boundary layer, then count requests by each layer attribute."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "layers")
    pulls_df = snapshot.table("service_pulls")
    service = RecordedService(snapshot.table("service_responses"))
    layers_df = pulls_df.filter("dataset != 'requests'").select("dataset").distinct()
    latest_df = materialize(
        get_latest_records(snapshot.warehouse, *BUSINESS_COLUMNS[1:])
    )
    return import_layers(
        work, pulls_df, service, [row.dataset for row in layers_df.collect()], latest_df
    )
