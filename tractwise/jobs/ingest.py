"""Daily incremental ingestion from the feed into the lake."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.concurrency import side_by_side
from tractwise.functions.dates import timestamp_ntz_literal
from tractwise.operators.cursors import is_since_cursor, time_cursor
from tractwise.operators.geocoding import (
    address_positions,
    candidate_addresses,
    repair_coordinates,
)
from tractwise.operators.joins import broadcast_if_few, lookup_join, rows_sharing_ids
from tractwise.operators.polygons import PolygonIndex
from tractwise.operators.validation import convert_types
from tractwise.schema import (
    BUSINESS_COLUMNS,
    FEED_COLUMNS,
    REQUEST_ID,
    LAKE_TYPES,
    TRACT_COLUMNS,
)
from tractwise.sources import catalog, files, lake
from tractwise.sources.feed import (
    PagedFeed,
    read_boundaries,
    read_entries,
    parse_tract_boundaries,
    add_reject_reasons,
)
from tractwise.sources.geocoder import GeocodingService
from tractwise.sources.pulls import PageService, fetch_pulls
from tractwise.sources.quarantine import quarantine
from tractwise.sources.snapshot import read_table
from tractwise.sources.spent_files import unspent_entries
from tractwise.workspace import Workspace, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestLocations:
    """Input and output locations for an ingest run.

    ``feed`` holds raw pages or fetched records, ``boundaries`` the tract boundaries, and
    ``addresses`` the optional address lookup table. The ``lake`` directory is registered in the
    catalog as ``lake_table``.
    """

    feed: str
    boundaries: str
    addresses: str | None
    lake: str
    lake_table: str
    quarantine: str

    @classmethod
    def within(
        cls,
        workspace: Workspace,
        feed: str,
        boundaries: str,
        addresses: str | None = None,
    ) -> "IngestLocations":
        """Create locations that write to the workspace's lake and quarantine directories."""
        outputs = (
            workspace.path("lake"),
            workspace.table("request_lake"),
            workspace.path("quarantine"),
        )
        return cls(feed, boundaries, addresses, *outputs)


@dataclass(frozen=True)
class IngestReport:
    """Summary of a single ingest run."""

    cursor: str | None
    batch: str
    landed_rows: int
    quarantined_rows: int


class Locator:
    """Fills in missing coordinates and assigns tracts. Reusable across batches."""

    def __init__(
        self,
        boundaries: DataFrame,
        addresses: str | None,
        geocoder: GeocodingService | None = None,
    ):
        address_points = read_table(
            boundaries.sparkSession, "address_points", addresses
        )
        self._tracts = PolygonIndex.build(boundaries, TRACT_COLUMNS)
        self._positions = address_positions(address_points)
        self._geocoder = geocoder

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        locations: IngestLocations,
        geocoder: GeocodingService | None = None,
    ) -> "Locator":
        """Create a locator from the boundaries and addresses stored at ``locations``."""
        return cls(
            read_boundaries(spark, locations.boundaries), locations.addresses, geocoder
        )

    def lake_rows(self, requests: DataFrame, landed_at: datetime) -> DataFrame:
        """Convert typed requests to lake rows, one per containing tract.

        A request with no matching tract gets one row with null tract columns. The geocoder is
        called only for addresses missing from the lookup table.
        """
        coordinates = self._positions
        if self._geocoder is not None:
            unmatched_addresses = candidate_addresses(requests).join(
                coordinates, "address", "left_anti"
            )
            coordinates = coordinates.unionByName(
                self._geocoder.positions(unmatched_addresses)
            )
        geocoded_df = repair_coordinates(requests.select(*FEED_COLUMNS), coordinates)
        tagged_df = self._tracts.join(geocoded_df)
        return tagged_df.select(
            *BUSINESS_COLUMNS, timestamp_ntz_literal(landed_at).alias("landed_at")
        )


def exclude_existing_ids(requests: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the requests whose id is not in ``existing_df``.

    ``existing_df`` is scanned once, no matter how often the result is evaluated. The requests are
    shuffled only if there are too many matching ids to broadcast.
    """
    existing_ids = broadcast_if_few(
        rows_sharing_ids(existing_df.select(REQUEST_ID), requests).distinct()
    )
    return lookup_join(requests, existing_ids, [REQUEST_ID], "left_anti")


def ingest(
    spark: SparkSession,
    locations: IngestLocations,
    run_time: datetime | None = None,
    lookback_days: int = 0,
    strict: bool = False,
    geocoder: GeocodingService | None = None,
) -> IngestReport:
    """Write new feed requests as one batch, named after the run time, and register the lake table.

    A request is new if it was made at or after the lake's time cursor minus ``lookback_days`` and
    its id is not yet in the lake. A missing or empty lake triggers a full load. Corrupt pages and
    malformed records are quarantined; with ``strict`` they also fail the run before anything is
    written to the lake.

    The cursor is computed from committed batches, and an uncommitted batch left by an interrupted
    run is overwritten. Rerunning with the run time of a committed batch writes no more rows. Feed
    files behind the cursor are recorded under ``<quarantine>.spent`` and skipped on later runs.
    """
    run_time = run_time or lake.get_current_run_time()
    existing_df = lake.read_batches(spark, locations.lake)
    cursor = time_cursor(existing_df, lookback_days)
    if cursor is not None and datetime.fromisoformat(cursor) > run_time:
        _warn_on_skipped_records(
            read_entries(spark, locations.feed), existing_df, cursor
        )

    def validate_feed() -> tuple[DataFrame, int]:
        manifest_path = f"{locations.quarantine.rstrip('/')}.spent"
        with unspent_entries(
            spark, locations.feed, cursor, manifest_path, all_rejects=strict
        ) as entries:
            return _screen(entries, locations.quarantine, strict)

    (requests, quarantined_rows), locator = side_by_side(
        spark, [validate_feed, partial(Locator.at, spark, locations, geocoder)]
    )
    batch, landed_rows = _land_new_requests(
        requests, locator, locations.lake, locations.lake_table, run_time
    )
    report = IngestReport(cursor, batch, landed_rows, quarantined_rows)
    log.info("%s", report)
    return report


def ingest_from_services(
    workspace: Workspace,
    pulls: DataFrame,
    service: PageService,
    geocoder: GeocodingService | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
    requests_dataset: str = "requests",
    tracts_dataset: str = "tracts",
) -> tuple[IngestReport, DataFrame]:
    """Fetch requests and tracts, and write the new requests to the workspace's lake.

    Filtering happens server-side, so no cursor is used. Requests come from all complete pulls and
    tracts from the latest one; without tracts, no requests are written. Retrying an interrupted
    call fetches only the missing pages and addresses. Returns the report and the incomplete pulls.
    """
    selected_pulls = pulls.filter(
        F.col("dataset").isin(requests_dataset, tracts_dataset)
    )
    fetched = fetch_pulls(selected_pulls, service, workspace.path("pulls"))
    request_pages = fetched.pages(F.col("dataset") == requests_dataset)
    tract_pages = fetched.latest(tracts_dataset)
    boundaries = parse_tract_boundaries(
        request_pages.limit(0) if tract_pages is None else tract_pages
    )

    def validate_feed() -> tuple[DataFrame, int]:
        entries = materialize(add_reject_reasons(PagedFeed(request_pages).entries()))
        return _screen(entries, workspace.path("quarantine"), strict)

    (requests, quarantined_rows), locator = side_by_side(
        workspace.spark, [validate_feed, partial(Locator, boundaries, None, geocoder)]
    )
    if tract_pages is None:
        log.warning("No pull of %s is complete, so no request lands.", tracts_dataset)
        requests = requests.limit(0)
    target = workspace.path("lake"), workspace.table("request_lake")
    batch, landed_rows = _land_new_requests(
        requests, locator, *target, run_time or lake.get_current_run_time()
    )
    report = IngestReport(None, batch, landed_rows, quarantined_rows)
    log.info("%s", report)
    return report, fetched.pulls.filter("NOT complete")


def _screen(
    entries: DataFrame, quarantine_path: str, strict: bool
) -> tuple[DataFrame, int]:
    """Quarantine invalid entries. Return the typed valid records and the count of new rejects."""
    rejected_df = entries.filter("reason IS NOT NULL")
    quarantined_rows = quarantine(rejected_df, quarantine_path)
    if strict and not rejected_df.isEmpty():
        raise ValueError(f"The feed has malformed input; see {quarantine_path}.")
    return convert_types(entries.filter("reason IS NULL")), quarantined_rows


def _land_new_requests(
    requests: DataFrame,
    locator: Locator,
    lake_path: str,
    table: str,
    run_time: datetime,
) -> tuple[str, int]:
    """Write requests with new ids and register the lake. Return the batch name and rows written."""
    spark, landed_rows = requests.sparkSession, 0
    uncommitted_batches = filter(
        lake.is_run_name, lake.list_uncommitted_batches(spark, lake_path)
    )
    batch = next(uncommitted_batches, lake.format_batch_name(run_time))
    if not lake.has_batch(spark, lake_path, batch):
        if files.list_data_entries(spark, lake_path):
            requests = exclude_existing_ids(
                requests, lake.read_batches(spark, lake_path)
            )
        lake.write_batch(locator.lake_rows(requests, run_time), lake_path, batch)
        landed_rows = lake.count_batch_rows(spark, lake_path, batch)
    catalog.register_folder(spark, table, lake_path, LAKE_TYPES)
    return batch, landed_rows


def _warn_on_skipped_records(
    entries: DataFrame, existing_df: DataFrame, cursor: str
) -> None:
    """Log how many new requests are skipped because the cursor is in the future.

    A single future-dated request advances the cursor past all correctly dated ones.
    """
    before_cursor_df = convert_types(
        entries.filter(F.col("reason").isNull() & ~is_since_cursor(cursor))
    )
    skipped_count = (
        exclude_existing_ids(before_cursor_df, existing_df)
        .select(REQUEST_ID)
        .distinct()
        .count()
    )
    log.warning(
        "The time cursor %s lies in the future and skips %d unknown requests. "
        "The streaming ingest lands them.",
        cursor,
        skipped_count,
    )
