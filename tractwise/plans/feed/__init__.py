"""Read, inspect and validate the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.cursors import time_cursor
from tractwise.operators.numbering import page
from tractwise.operators.validation import (
    malformed_records,
    parse_requests,
    validate_pulls,
)
from tractwise.schema import (
    FEED_COLUMNS,
    REQUEST_ID,
    PAGE_TYPES,
    REQUESTED_AT,
    UPDATED_AT,
)
from tractwise.sources.feed import PagedFeed
from tractwise.sources.pulls import PAGE_SIZE, Fetched, RecordedService, fetch_pulls
from tractwise.sources.quarantine import quarantine
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace, materialize


def paged_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed records as strings. Corrupt pages are quarantined with their id."""
    entries = materialize(_open_paged_feed(spark, data_dir).entries())
    corrupt_pages = entries.filter("reason IS NOT NULL").select(*PAGE_TYPES, "reason")
    quarantine(corrupt_pages, Workspace.fresh(spark, "pages").path("broken_pages"))
    return entries.filter("reason IS NULL").select(
        "page_id", "record_no", *FEED_COLUMNS
    )


def filtered_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records at or after the lake's time cursor, pushing the filter down to the source."""
    return _open_paged_feed(spark, data_dir).records(
        since=time_cursor(Snapshot(spark, data_dir).lake)
    )


def api_filtered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of complete pulls that were filtered server-side by a time cursor."""
    fetched = _run_pulls(spark, data_dir, "dataset = 'requests' AND since IS NOT NULL")
    return PagedFeed(fetched.pages(F.lit(True))).records()


def pull_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every pull and report its page count, record count and completion status."""
    return _run_pulls(spark, data_dir, "true").pulls


def feed_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the feed's schema: the record keys, their value types and when they occur."""
    return _open_paged_feed(spark, data_dir).discover_schema()


def cast_request_types(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast valid records and quarantine malformed ones, which fail the job if ``strict`` is set."""
    records = Snapshot(spark, data_dir).feed
    quarantine(
        malformed_records(records), Workspace.fresh(spark, "typing").path("quarantine")
    )
    return parse_requests(records, strict)


def feed_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pull's malformed records by error type and flag if a strict load accepts it."""
    return validate_pulls(Snapshot(spark, data_dir).feed)


def request_page(
    spark: SparkSession, data_dir: str, offset: int = 0, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one warehouse page ordered by id; defaults to the first page, as in a test pull."""
    sort_columns = [
        REQUEST_ID,
        UPDATED_AT,
        REQUESTED_AT,
        "status_description",
        "service_name",
    ]
    return page(
        Snapshot(spark, data_dir).warehouse.select(*sort_columns),
        sort_columns,
        offset,
        page_size,
    )


def _open_paged_feed(spark: SparkSession, data_dir: str) -> PagedFeed:
    return PagedFeed.at(spark, Snapshot(spark, data_dir).path("feed_pages"))


def _run_pulls(spark: SparkSession, data_dir: str, condition: str) -> Fetched:
    snapshot = Snapshot(spark, data_dir)
    output_dir = Workspace.fresh(spark, "pulls").path("pulls")
    pulls = snapshot.table("service_pulls").filter(condition)
    return fetch_pulls(
        pulls, RecordedService(snapshot.table("service_responses")), output_dir
    )
