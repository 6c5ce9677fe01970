"""Input DataFrames and working copies shared across plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.analytics.volumes import compute_daily_counts
from tractwise.jobs.ingest import IngestLocations
from tractwise.jobs.marts import build_mart, stage, add_calendar_columns
from tractwise.operators.copies import get_latest_records
from tractwise.schema import (
    BUSINESS_COLUMNS,
    NEIGHBORHOOD,
    REQUESTED_AT,
    SERVICE_CATEGORY,
)
from tractwise.sources import catalog, lake
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace

# Batch name for the snapshot rows that seed a working copy.
_SNAPSHOT_BATCH = "snapshot"


def staged_requests(snapshot: Snapshot) -> DataFrame:
    """Return all warehouse rows with calendar and category columns added."""
    return stage(snapshot.warehouse, snapshot.rules)


def cells(snapshot: Snapshot) -> DataFrame:
    """Build the daily geographic mart without writing it."""
    return build_mart(staged_requests(snapshot), "daily_by_geo")


def current(snapshot: Snapshot, *columns: str) -> DataFrame:
    """Return each request's latest record with its request time, calendar and given columns."""
    return add_calendar_columns(
        get_latest_records(snapshot.warehouse, REQUESTED_AT, *columns)
    )


def daily_neighborhood_counts(snapshot: Snapshot) -> DataFrame:
    """Count requests per neighborhood and calendar day, filling gaps with zero."""
    return compute_daily_counts(current(snapshot, NEIGHBORHOOD), NEIGHBORHOOD)


def daily_category_counts(snapshot: Snapshot) -> DataFrame:
    """Count requests per service category and calendar day, filling gaps with zero."""
    return compute_daily_counts(
        snapshot.rules.apply(current(snapshot, "service_name")), SERVICE_CATEGORY
    )


def ingest_locations(
    snapshot: Snapshot, work: Workspace, feed_table: str
) -> IngestLocations:
    """Return the locations for ingesting ``feed_table`` into the workspace's lake."""
    boundaries_path = snapshot.path("tract_boundaries")
    addresses_path = snapshot.path("address_points")
    return IngestLocations.within(
        work, snapshot.path(feed_table), boundaries_path, addresses_path
    )


def copy_lake(snapshot: Snapshot, locations: IngestLocations) -> None:
    """Seed the target lake with a copy of the snapshot's lake."""
    lake.write_batch(snapshot.lake, locations.lake, _SNAPSHOT_BATCH)


def copy_warehouse(snapshot: Snapshot, work: Workspace) -> str:
    """Copy the snapshot's warehouse into the workspace and return the table name."""
    table = work.table("request_warehouse")
    catalog.append_batch(snapshot.warehouse, table, _SNAPSHOT_BATCH)
    return table


def added_rows(working_copy_df: DataFrame) -> DataFrame:
    """Return the business columns of the rows added to a working copy after it was seeded."""
    return working_copy_df.filter(F.col(lake.BATCH_COLUMN) != _SNAPSHOT_BATCH).select(
        *BUSINESS_COLUMNS
    )


def named(df: DataFrame, work: Workspace, name: str) -> str:
    """Register a read-only input as a run-specific temp view, without copying; return its name."""
    view_name = f"{work.database}_{name}"
    df.createOrReplaceTempView(view_name)
    return view_name
