"""Quarantine rejected input for inspection, unchanged and with its reject reason."""

import logging
import uuid

from pyspark.sql import DataFrame

from tractwise.sources import files, lake

log = logging.getLogger(__name__)


def quarantine(rejects: DataFrame, folder: str) -> int:
    """Append the rejects not already in ``folder`` as one batch and return their count.

    This is idempotent: reprocessing the same bad input does not quarantine it again.
    """
    spark = rejects.sparkSession
    if files.exists(spark, folder):
        existing = lake.read_batches(spark, folder, dict(rejects.dtypes))
        rejects = rejects.exceptAll(existing.drop(lake.BATCH_COLUMN))
    batch_name = (
        f"{lake.format_batch_name(lake.get_current_run_time())}_{uuid.uuid4().hex[:8]}"
    )
    lake.write_batch(rejects.hint("rebalance"), folder, batch_name)
    count = lake.count_batch_rows(spark, folder, batch_name)
    log.info("Set %d rejects aside in %s", count, folder)
    return count
