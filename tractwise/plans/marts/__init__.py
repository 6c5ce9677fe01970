"""Plans for the staging model and the materialized request count marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.jobs import marts
from tractwise.operators.columns import conform_to_schema, union_batches
from tractwise.operators.cursors import after_id, id_cursor
from tractwise.plans import inputs
from tractwise.schema import (
    AGENCY_CATEGORY,
    REQUEST_COUNT,
    DATE,
    NEIGHBORHOOD,
    SERVICE_CATEGORY,
    TRACT,
    WEEK,
    WEEKDAY,
)
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace


def stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar and category columns to all warehouse rows and register the staging view."""
    snapshot = Snapshot(spark, data_dir)
    return marts.stage(snapshot.warehouse, snapshot.rules, marts.STAGING_VIEW)


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return distinct request counts by day, service category and agency category."""
    return _rebuild_marts(spark, data_dir, "daily_total")["daily_total"]


def daily_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return distinct request counts by day, tract, neighborhood and categories."""
    return _rebuild_marts(spark, data_dir, "daily_by_geo")["daily_by_geo"]


def weekly_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return distinct request counts by week, tract, neighborhood and categories."""
    return _rebuild_marts(spark, data_dir, "weekly_by_geo")["weekly_by_geo"]


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three marts and return the union of their stored rows."""
    return _union_marts(_rebuild_marts(spark, data_dir, *marts.MARTS))


def incremental_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily geographic mart, then recompute only dates affected by pending lake rows."""
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "mart_update")
    database = work.open_database()
    rules = snapshot.rules
    pre_sync_view = inputs.named(snapshot.warehouse, work, "before_sync")
    marts.refresh_marts(
        spark, pre_sync_view, database, rules, ["daily_by_geo"], by_date=True
    )
    pending_df = conform_to_schema(
        after_id(snapshot.lake, id_cursor(snapshot.warehouse))
    )
    post_sync_view = inputs.named(
        snapshot.warehouse.unionByName(pending_df), work, "after_sync"
    )
    return marts.update_mart(spark, post_sync_view, database, rules, pending_df)


def _rebuild_marts(
    spark: SparkSession, data_dir: str, *mart_names: str
) -> dict[str, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    work = Workspace.fresh(spark, "marts")
    warehouse_view = inputs.named(snapshot.warehouse, work, "warehouse")
    return marts.refresh_marts(
        spark, warehouse_view, work.open_database(), snapshot.rules, mart_names
    )


def _union_marts(marts_by_name: dict[str, DataFrame]) -> DataFrame:
    period_renames = dict.fromkeys((DATE, WEEK), "period_date")
    combined_df = union_batches(
        mart_df.withColumn("mart", F.lit(name)).withColumnsRenamed(period_renames)
        for name, mart_df in marts_by_name.items()
    )
    key_columns = (
        "period_date",
        TRACT,
        NEIGHBORHOOD,
        SERVICE_CATEGORY,
        AGENCY_CATEGORY,
    )
    return combined_df.select("mart", *key_columns, WEEKDAY, REQUEST_COUNT)
