"""Spatial analysis of demand across administrative boundaries."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.analytics import demand
from tractwise.jobs.marts import add_calendar_columns
from tractwise.models.tract_types import cluster_tracts
from tractwise.plans import inputs
from tractwise.schema import DATE, REQUEST_ID, NEIGHBORHOOD, SERVICE_CATEGORY, TRACT
from tractwise.sources.snapshot import Snapshot


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of grid cells with at least twice the mean request count."""
    return demand.find_hotspot_regions(
        inputs.current(Snapshot(spark, data_dir), "lat", "long")
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster same-service requests within 50 metres and 24 hours into incidents."""
    snapshot = Snapshot(spark, data_dir)
    return demand.cluster_incidents(
        inputs.current(snapshot, "service_name", "lat", "long")
    )


def tract_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth weekly counts across neighboring tracts to reduce noise in maps of sparse data."""
    snapshot = Snapshot(spark, data_dir)
    return demand.smooth_weekly_counts(
        add_calendar_columns(snapshot.warehouse), snapshot.tracts
    )


def depot_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twelve crew depots at the centres of demand."""
    return demand.place_depots(inputs.current(Snapshot(spark, data_dir), "lat", "long"))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 200 request points per neighborhood, for a dot map."""
    snapshot = Snapshot(spark, data_dir)
    current_requests = snapshot.rules.apply(
        inputs.current(snapshot, "service_name", "lat", "long", NEIGHBORHOOD)
    )
    points = current_requests.select(
        REQUEST_ID, NEIGHBORHOOD, SERVICE_CATEGORY, DATE, "lat", "long"
    )
    return demand.sample_points(points)


def tract_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracts into four types by their service category distribution."""
    snapshot = Snapshot(spark, data_dir)
    return cluster_tracts(
        snapshot.rules.apply(inputs.current(snapshot, "service_name", TRACT))
    )
