"""Plans for request volumes by area and over time."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.analytics import sketches, volumes
from tractwise.jobs.marts import add_calendar_columns
from tractwise.plans import inputs
from tractwise.schema import NEIGHBORHOOD
from tractwise.sources.catalog import replace_table
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested services per neighborhood and month."""
    snapshot = Snapshot(spark, data_dir)
    return volumes.get_top_services(
        inputs.current(snapshot, "service_name", NEIGHBORHOOD)
    )


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week change by neighborhood and service category, including empty weeks."""
    return volumes.compute_weekly_change(
        inputs.staged_requests(Snapshot(spark, data_dir))
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact distinct counts by tract, neighborhood and city, monthly and for all time."""
    return volumes.rollup_area_counts(
        add_calendar_columns(Snapshot(spark, data_dir).warehouse)
    )


def surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a neighborhood's volume is far above its trailing four-week baseline."""
    return volumes.detect_surge_days(
        inputs.daily_neighborhood_counts(Snapshot(spark, data_dir))
    )


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that each account for more than 0.2% of all requests."""
    return volumes.find_frequent_addresses(
        inputs.current(Snapshot(spark, data_dir), "address")
    )


def approx_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requests and addresses per neighborhood from stored daily sketches."""
    sketches_df = sketches.build_daily_sketches(
        add_calendar_columns(Snapshot(spark, data_dir).warehouse)
    )
    table = Workspace.fresh(spark, "sketches").table("daily_area_summaries")
    return sketches.estimate_months(replace_table(sketches_df, table))
