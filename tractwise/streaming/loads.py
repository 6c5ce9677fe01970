"""Streaming versions of the lake ingest and the warehouse sync.

Neither uses a cursor, so late records and records with lower ids are loaded too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.jobs.ingest import IngestLocations, Locator, exclude_existing_ids
from tractwise.operators.columns import conform_to_schema, create_local_dataframe
from tractwise.operators.copies import fingerprint
from tractwise.operators.joins import rows_sharing_ids
from tractwise.operators.validation import TYPED_COLUMNS, convert_types
from tractwise.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_TYPES,
    FEED_COLUMNS,
    REQUEST_ID,
    LAKE_TYPES,
)
from tractwise.sources import catalog, files, lake
from tractwise.sources.feed import PagedFeed, add_reject_reasons
from tractwise.sources.geocoder import GeocodingService
from tractwise.streaming.arrivals import (
    FileStreamSource,
    StreamSink,
    deduplicate_stream,
)
from tractwise.workspace import materialize


def ingest_stream(
    source: FileStreamSource,
    locations: IngestLocations,
    geocoder: GeocodingService | None = None,
) -> None:
    """Clean, repair and geotag the records of incoming pages and write them to the lake.

    Exact duplicates are written once, however far apart they arrive; the state store holds a digest
    of each record. All distinct versions of an id are written, unless the lake already had that id
    when the stream first started.
    """
    spark = source.spark
    initial_ids = _get_initial_lake_ids(source, locations.lake)
    entries = add_reject_reasons(PagedFeed(source.read("feed_pages")).entries())
    # Key rejects by their position in the feed so that deduplication keeps all of them.
    digest = F.when(F.col("reason").isNull(), fingerprint(FEED_COLUMNS)).otherwise(
        fingerprint(["page_id", "record_no", "fetched_at"])
    )
    typed_entries = convert_types(
        entries.withColumn("as_fetched", F.struct(*TYPED_COLUMNS))
    )
    deduplicated = deduplicate_stream(
        typed_entries.withColumn("digest", digest), ["digest"]
    )
    locator = Locator.at(spark, locations, geocoder)

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = materialize(batch_df)
        raw_columns = {name: F.col("as_fetched")[name] for name in TYPED_COLUMNS}
        rejects = (
            batch_df.filter("reason IS NOT NULL")
            .withColumns(raw_columns)
            .select(*entries.columns)
        )
        lake.write_batch(rejects.hint("rebalance"), locations.quarantine, batch_name)
        if lake.has_batch(spark, locations.lake, batch_name):
            return
        requests = exclude_existing_ids(batch_df.filter("reason IS NULL"), initial_ids)
        lake.write_batch(
            locator.lake_rows(requests, lake.get_current_run_time()),
            locations.lake,
            batch_name,
        )

    source.process(landing=StreamSink(deduplicated, ingest_batch))
    catalog.register_folder(spark, locations.lake_table, locations.lake, LAKE_TYPES)


def sync_stream(source: FileStreamSource, warehouse_table: str) -> None:
    """Append the distinct rows of incoming lake files that are not already in the warehouse.

    Rows are deduplicated against the warehouse itself, so the stream is stateless. Only warehouse
    rows with ids in the current micro-batch are compared, and new files are sorted by id so that
    later batches can skip most of their Parquet pages.
    """
    spark = source.spark
    if not catalog.discover_table(spark, warehouse_table):
        catalog.append_batch(
            create_local_dataframe(spark, [], BUSINESS_TYPES), warehouse_table, "first"
        )

    def append_new_rows(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = materialize(batch_df)
        warehouse_df = catalog.open_table(spark, warehouse_table)
        if lake.BATCH_COLUMN in warehouse_df.columns:
            # A replay overwrites its own batch, so do not treat that batch's rows as existing.
            warehouse_df = warehouse_df.filter(F.col(lake.BATCH_COLUMN) != batch_name)
        existing = conform_to_schema(
            rows_sharing_ids(warehouse_df, batch_df)
        ).withColumn("is_new", F.lit(False))
        combined = batch_df.withColumn("is_new", F.lit(True)).unionByName(existing)
        deduplicated = combined.groupBy(*BUSINESS_COLUMNS).agg(
            F.bool_and("is_new").alias("is_new")
        )
        new_rows = (
            deduplicated.filter("is_new")
            .drop("is_new")
            .sortWithinPartitions(REQUEST_ID)
        )
        catalog.append_batch(new_rows, warehouse_table, batch_name)

    lake_df = source.read("request_lake").select(*BUSINESS_COLUMNS)
    source.process(appending=StreamSink(lake_df, append_new_rows))
    spark.catalog.refreshTable(warehouse_table)


def _get_initial_lake_ids(source: FileStreamSource, lake_folder: str) -> DataFrame:
    """Return the snapshot of lake ids saved in the checkpoint folder before the stream first ran.

    Ids that other loads write later must be excluded, or the result would depend on load order.
    """
    spark = source.spark
    folder = f"{source.checkpoint}/known_ids"
    if not files.exists(spark, f"{folder}/_SAVED"):
        ids = lake.read_batches(spark, lake_folder).select(REQUEST_ID)
        lake.write_batch(ids.sortWithinPartitions(REQUEST_ID), folder, "start")
        files.touch(spark, f"{folder}/_SAVED")
    return lake.read_batches(spark, folder, {REQUEST_ID: "bigint"})
