"""Incremental load from the lake into the warehouse, using an id cursor as the high-water mark.

Ids at or below the cursor are skipped even if they are missing from the warehouse. The
reconciliation report lists these requests, and the streaming sync loads them.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.columns import conform_to_schema
from tractwise.operators.cursors import after_id, id_cursor
from tractwise.sources import catalog
from tractwise.sources.database import Database
from tractwise.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Summary of a sync run. ``pending_rows`` includes duplicates; ``appended_rows`` does not."""

    cursor: int | None
    pending_rows: int
    appended_rows: int


def sync(spark: SparkSession, lake_table: str, warehouse_table: str) -> SyncReport:
    """Append distinct lake rows above the warehouse's maximum id, creating the table if needed.

    Rows become visible only once the whole batch is written. The batch is named after the cursor,
    so a retry overwrites any partial output from an interrupted run.
    """
    table_exists = catalog.discover_table(spark, warehouse_table)
    cursor = id_cursor(spark.table(warehouse_table)) if table_exists else None
    pending_df = _read_pending_rows(spark, lake_table, cursor)
    batch = "first" if cursor is None else f"after-{cursor}"
    catalog.append_batch(pending_df.distinct(), warehouse_table, batch)
    appended_df = after_id(spark.table(warehouse_table), cursor)
    return _build_report(cursor, pending_df.count(), appended_df.count())


def sync_database(
    spark: SparkSession, lake_table: str, database: Database, table: str
) -> SyncReport:
    """Run the same incremental load as :func:`sync` into a relational database table."""
    database.create(_read_pending_rows(spark, lake_table, None), table)
    cursor = database.highest(table)
    pending_df = _read_pending_rows(spark, lake_table, cursor)
    appended_rows = database.append(materialize(pending_df.distinct()), table)
    return _build_report(cursor, pending_df.count(), appended_rows)


def _read_pending_rows(
    spark: SparkSession, lake_table: str, cursor: int | None
) -> DataFrame:
    return conform_to_schema(after_id(catalog.open_table(spark, lake_table), cursor))


def _build_report(
    cursor: int | None, pending_rows: int, appended_rows: int
) -> SyncReport:
    report = SyncReport(cursor, pending_rows, appended_rows)
    log.info("%s", report)
    return report
