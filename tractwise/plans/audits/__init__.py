"""Audits of load status, missed records and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.analytics import audits
from tractwise.operators.geocoding import address_positions
from tractwise.operators.polygons import PolygonIndex
from tractwise.operators.validation import parse_requests
from tractwise.plans import inputs
from tractwise.schema import TRACT
from tractwise.sources.snapshot import Snapshot


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's time cursor, the warehouse's id cursor and the backlog between them."""
    snapshot = Snapshot(spark, data_dir)
    return audits.get_load_status(snapshot.lake, snapshot.warehouse)


def missed_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving requests the time cursor skips, and the lookback needed to fetch them."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_missed_by_cursor(
        parse_requests(snapshot.feed), snapshot.lake, snapshot.warehouse
    )


def lake_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake requests that are missing or incomplete in the warehouse."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile_lake_with_warehouse(snapshot.lake, snapshot.warehouse)


def mart_additivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, how much summed mart counts overstate the true request count."""
    return audits.check_mart_additivity(
        inputs.staged_requests(Snapshot(spark, data_dir))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each warehouse column's missing values, cardinality, length and skew."""
    return audits.profile_columns(Snapshot(spark, data_dir).warehouse)


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by month and channel, how fetched requests are geolocated and how many are mapped."""
    snapshot = Snapshot(spark, data_dir)
    return audits.compute_location_coverage(
        parse_requests(snapshot.feed),
        address_positions(snapshot.table("address_points")),
        PolygonIndex.build(snapshot.tracts, [TRACT]),
    )


def uncategorized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service and agency names that match no category rule, and identify near matches."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_uncategorized_values(
        snapshot.warehouse, snapshot.table("category_rules")
    )
