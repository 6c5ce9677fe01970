"""The end-to-end daily pipeline: feed to lake, lake to warehouse, warehouse to marts."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tractwise.jobs.ingest import IngestLocations, IngestReport, ingest
from tractwise.jobs.marts import refresh_marts
from tractwise.jobs.sync import SyncReport, sync
from tractwise.operators.categories import CategoryRules
from tractwise.sources.geocoder import GeocodingService

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunReport:
    """Row counts for each pipeline stage."""

    ingest: IngestReport
    sync: SyncReport
    mart_rows: dict[str, int]


def run_daily_pipeline(
    spark: SparkSession,
    locations: IngestLocations,
    warehouse_table: str,
    mart_database: str,
    rules: CategoryRules,
    run_time: datetime | None = None,
    lookback_days: int = 0,
    strict: bool = False,
    geocoder: GeocodingService | None = None,
) -> DailyRunReport:
    """Run ingest, sync and the mart refresh in order. The last four arguments go to :func:`ingest`.

    Each stage derives its progress from the stored data, so repeating the same call resumes an
    interrupted run.
    """
    ingest_report = ingest(spark, locations, run_time, lookback_days, strict, geocoder)
    sync_report = sync(spark, locations.lake_table, warehouse_table)
    marts = refresh_marts(spark, warehouse_table, mart_database, rules)
    report = DailyRunReport(
        ingest_report, sync_report, {name: df.count() for name, df in marts.items()}
    )
    log.info("%s", report)
    return report
