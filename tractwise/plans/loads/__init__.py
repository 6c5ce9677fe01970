"""Plans that run the scheduled loads against working copies of the lake and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.jobs.daily import run_daily_pipeline
from tractwise.jobs.ingest import ingest, ingest_from_services
from tractwise.jobs.maintenance import CurrentRequests, compact_lake
from tractwise.jobs.sync import sync
from tractwise.operators.cursors import after_id, id_cursor
from tractwise.operators.numbering import add_batch_numbers
from tractwise.plans import inputs
from tractwise.schema import REQUEST_ID, STATUS_COLUMNS
from tractwise.sources.geocoder import RecordedGeocoder
from tractwise.sources.pulls import RecordedService
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest of feed pages and return the rows added to the lake."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "ingest")
    locations = inputs.ingest_locations(snapshot, work, "feed_pages")
    inputs.copy_lake(snapshot, locations)
    ingest(spark, locations)
    return inputs.added_rows(spark.table(locations.lake_table))


def initial_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty lake from all fetched records and return its rows."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "backfill")
    locations = inputs.ingest_locations(snapshot, work, "request_feed")
    ingest(spark, locations)
    return inputs.added_rows(spark.table(locations.lake_table))


def service_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch requests and tracts, geocode missing coordinates, and return the ingested rows."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "services")
    inputs.copy_lake(
        snapshot, inputs.ingest_locations(snapshot, work, "service_responses")
    )
    service = RecordedService(snapshot.table("service_responses"))
    geocoder = RecordedGeocoder(
        snapshot.table("geocoder_responses"), work.path("geocoder")
    )
    ingest_from_services(work, snapshot.table("service_pulls"), service, geocoder)
    return inputs.added_rows(spark.table(work.table("request_lake")))


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the distinct lake rows above the ID cursor to the warehouse and return them."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "sync")
    warehouse_table = inputs.copy_warehouse(snapshot, work)
    sync(spark, inputs.named(snapshot.lake, work, "lake"), warehouse_table)
    return inputs.added_rows(spark.table(warehouse_table))


def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, sync and the mart rebuild in order, and return the daily geographic mart."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "day")
    locations = inputs.ingest_locations(snapshot, work, "request_feed")
    inputs.copy_lake(snapshot, locations)
    run_daily_pipeline(
        spark,
        locations,
        inputs.copy_warehouse(snapshot, work),
        work.database,
        snapshot.rules,
    )
    return spark.table(work.table("daily_by_geo"))


def numbered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the lake rows pending sync and assign them to transfer batches of 1,000."""
    snapshot = Snapshot(spark, data_dir)
    sort_columns = [REQUEST_ID, "landed_at"]
    return add_batch_numbers(
        after_id(snapshot.lake, id_cursor(snapshot.warehouse)).select(*sort_columns),
        sort_columns,
    )


def request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's changes into a table with one current row per request and return it."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "upsert")
    table = CurrentRequests(spark, work.path("current_requests"))
    table.start_from(snapshot.warehouse)
    table.merge(snapshot.feed, work.path("quarantine"))
    return table.rows().select(REQUEST_ID, *STATUS_COLUMNS, "action")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into one deduplicated table partitioned by month and return it."""
    output_path = Workspace.fresh(spark, "compaction").path("compacted")
    return compact_lake(
        spark, Snapshot(spark, data_dir).path("request_lake"), output_path
    )
