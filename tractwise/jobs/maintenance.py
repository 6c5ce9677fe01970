"""Maintenance jobs for historical data: compaction, tract reassignment and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.dates import month_end_date, request_date
from tractwise.operators.copies import get_latest_records
from tractwise.operators.joins import rows_sharing_ids
from tractwise.operators.polygons import PolygonIndex
from tractwise.operators.validation import malformed_records, parse_requests
from tractwise.schema import (
    BUSINESS_COLUMNS,
    FEED_COLUMNS,
    FEED_TYPES,
    REQUEST_ID,
    MONTH,
    REQUESTED_AT,
    TRACT,
    TRACT_COLUMNS,
    UPDATED_AT,
)
from tractwise.sources import catalog, files
from tractwise.sources.lake import replace_partitions
from tractwise.sources.merge import MergedTable
from tractwise.sources.quarantine import quarantine
from tractwise.sources.snapshot import read_table
from tractwise.workspace import materialize


def compact_lake(spark: SparkSession, lake_path: str, target_path: str) -> DataFrame:
    """Deduplicate the lake and write it to ``target_path``, partitioned by request month.

    Duplicate rows collapse into one, with ``first_landed_at`` and their count in ``copies``. The
    lake is not modified, and a rerun overwrites each month's partition. Returns the written table.
    """
    if files.paths_overlap(spark, lake_path, target_path):
        raise ValueError("The compacted table must lie apart from the lake.")
    deduplicated_df = (
        read_table(spark, "request_lake", lake_path)
        .groupBy(*BUSINESS_COLUMNS)
        .agg(
            month_end_date(request_date(F.col(REQUESTED_AT))).alias(MONTH),
            F.min("landed_at").alias("first_landed_at"),
            F.count("*").alias("copies"),
        )
    )
    # Sort by id so that id cursor filters can skip most row groups.
    sorted_df = deduplicated_df.hint("rebalance", MONTH).sortWithinPartitions(
        MONTH, REQUEST_ID
    )
    replace_partitions(sorted_df, target_path, MONTH)
    return (
        spark.read.schema(deduplicated_df.schema)
        .parquet(target_path)
        .select(*deduplicated_df.columns)
    )


def retag_history(warehouse: DataFrame, boundaries: DataFrame, table: str) -> DataFrame:
    """Reassign tracts using the current boundaries, write a new table and report the changes.

    The report has one row per pair of stored and current tract, including nulls on either side.
    """
    previous_tract_col = f"{catalog.UNLISTED_MARKER}former_tract"
    index = PolygonIndex.build(boundaries, TRACT_COLUMNS)
    retagged_df = index.join(warehouse.withColumn(previous_tract_col, F.col(TRACT)))
    saved_df = catalog.replace_table(
        retagged_df.select(*BUSINESS_COLUMNS, previous_tract_col), table
    )
    tract_pair = F.col(previous_tract_col).alias("stored_tractce"), F.col(TRACT).alias(
        "current_tractce"
    )
    transitions = saved_df.groupBy(*tract_pair).agg(
        F.count("*").alias("row_count"), F.count_distinct(REQUEST_ID).alias("requests")
    )
    return transitions.withColumn(
        "moved", ~F.col("stored_tractce").eqNullSafe(F.col("current_tractce"))
    )


class CurrentRequests:
    """A current-state table with one row per request, upserted as requests are closed or edited.

    ``action`` records how a row was last written: ``kept`` (from the initial history load),
    ``inserted`` or ``updated``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergedTable(
            spark, folder, FEED_TYPES | {"action": "string"}, keys=(REQUEST_ID,)
        )

    def rows(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._table.read()

    def start_from(self, history: DataFrame) -> None:
        """Seed the table with the latest version of each request in ``history``."""
        self._upsert(history, action_if_new="kept")

    def merge(self, records: DataFrame, quarantine_path: str) -> None:
        """Upsert fetched records and quarantine the malformed ones."""
        quarantine(malformed_records(records), quarantine_path)
        self._upsert(parse_requests(records), action_if_new="inserted")

    def _upsert(self, requests: DataFrame, action_if_new: str) -> None:
        """Insert new requests, and update existing ones only from a strictly newer version."""
        changes_df = get_latest_records(requests, *FEED_COLUMNS[1:])
        if self._table.is_empty():
            self._table.merge(changes_df.withColumn("action", F.lit(action_if_new)))
            return
        changes_df = materialize(changes_df)
        existing_df = rows_sharing_ids(self._table.read(), changes_df).select(
            REQUEST_ID, F.struct(UPDATED_AT).alias("stored")
        )
        is_new = F.col("stored").isNull()
        # Compare as structs so that a null timestamp sorts before any other value.
        is_more_recent = F.struct(UPDATED_AT) > F.col("stored")
        upserts_df = changes_df.join(existing_df, REQUEST_ID, "left").filter(
            is_new | is_more_recent
        )
        action = F.when(is_new, action_if_new).otherwise("updated")
        self._table.merge(upserts_df.withColumn("action", action))
