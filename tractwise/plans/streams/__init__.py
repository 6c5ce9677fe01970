"""Plans that run the streaming jobs until all files in the data directory are processed."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans import inputs
from tractwise.sources.snapshot import Snapshot
from tractwise.streaming import alerts, live_tables, loads
from tractwise.streaming.arrivals import FileStreamSource
from tractwise.workspace import Workspace


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed pages into the lake, including late records, and return the added rows."""
    snapshot, work, source = _start(spark, data_dir, "feed_pages")
    locations = inputs.ingest_locations(snapshot, work, "feed_pages")
    inputs.copy_lake(snapshot, locations)
    loads.ingest_stream(source, locations)
    return inputs.added_rows(spark.table(locations.lake_table))


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the lake rows missing from the warehouse, including late-arriving IDs."""
    snapshot, work, source = _start(spark, data_dir, "request_lake")
    warehouse_table = inputs.copy_warehouse(snapshot, work)
    loads.sync_stream(source, warehouse_table)
    return inputs.added_rows(spark.table(warehouse_table))


def stream_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the citywide daily mart directly from the feed."""
    snapshot, work, source = _start(spark, data_dir, "request_feed")
    output_path = work.path("daily_total")
    return live_tables.maintain_daily_total(
        source, snapshot.rules, output_path, work.path("quarantine")
    )


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current status row per request as new, duplicate and stale records arrive."""
    _, work, source = _start(spark, data_dir, "request_feed")
    return live_tables.maintain_current_status(
        source, work.path("status"), work.path("quarantine")
    )


def stream_tract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per tract over a 24-hour window that slides every six hours."""
    _, work, source = _start(spark, data_dir, "request_lake")
    return live_tables.maintain_tract_load(source, work.path("tract_load"))


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a neighborhood exceeds twice its baseline volume, logging each once."""
    snapshot, work, source = _start(spark, data_dir, "request_lake")
    return alerts.detect_surges(
        source, inputs.daily_neighborhood_counts(snapshot), work.path("alerts")
    )


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of new requests and their arrival delay for each feed pull."""
    _, work, source = _start(spark, data_dir, "request_feed")
    return live_tables.maintain_feed_lateness(source, work.path("lateness"))


def _start(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Snapshot, Workspace, FileStreamSource]:
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "stream")
    return (
        snapshot,
        work,
        FileStreamSource(spark, snapshot.path(table), work.path("checkpoint")),
    )
