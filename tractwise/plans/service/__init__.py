"""Plans for agency service metrics: resolution times, backlog, repeat reports and handoffs."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.analytics import service
from tractwise.operators.columns import union_batches
from tractwise.operators.validation import parse_requests
from tractwise.plans import inputs
from tractwise.schema import NEIGHBORHOOD
from tractwise.sources.snapshot import Snapshot


def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agency resolution times by month and service category."""
    requests_df = _read_resolution_inputs(
        spark, data_dir, "agency_responsible", "service_name"
    )
    return service.compute_resolution_times(requests_df)


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate resolution time quantiles by neighborhood and service category."""
    requests_df = _read_resolution_inputs(spark, data_dir, "service_name", NEIGHBORHOOD)
    return service.approx_resolution_quantiles(requests_df)


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requests per agency category at the end of each day."""
    return service.compute_open_backlog(
        _read_resolution_inputs(spark, data_dir, "agency_responsible")
    )


def repeat_report_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports by service and address to separate distinct problems from repeats."""
    snapshot = Snapshot(spark, data_dir)
    return service.sessionize_reports(
        inputs.current(snapshot, "service_name", "address")
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's status and responsible agency history from the lake and the feed."""
    snapshot = Snapshot(spark, data_dir)
    return service.build_status_history(
        union_batches([snapshot.lake, parse_requests(snapshot.feed)])
    )


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request handoffs for each pair of source and destination agencies."""
    return service.count_agency_handoffs(status_history(spark, data_dir))


def _read_resolution_inputs(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.rules.apply(inputs.current(snapshot, "closed_date", *columns))
