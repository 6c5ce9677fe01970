"""Alert once when a neighborhood's daily request count surges above its weekday baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.dates import request_date
from tractwise.schema import DATE, NEIGHBORHOOD, REQUESTED_AT
from tractwise.sources import lake
from tractwise.sources.merge import MergedTable
from tractwise.streaming.arrivals import FileStreamSource, StreamSink
from tractwise.streaming.live_tables import count_distinct_requests
from tractwise.workspace import materialize

ALERT_TYPES = {
    NEIGHBORHOOD: "string",
    DATE: "date",
    "requests": "bigint",
    "usual": "double",
}
_ALERT_KEYS = [NEIGHBORHOOD, DATE]


def detect_surges(
    source: FileStreamSource,
    history: DataFrame,
    folder: str,
    factor: int = 2,
    min_requests: int = 3,
) -> DataFrame:
    """Detect surges by comparing streamed lake rows with the past daily counts in ``history``.

    When a day first exceeds ``factor`` times its weekday average with at least ``min_requests``
    requests, that micro-batch appends an alert to ``log`` with the count at that point. The
    returned ``surges`` table is kept up to date with the latest count.
    """
    spark = source.spark
    baselines = materialize(
        history.groupBy(NEIGHBORHOOD, F.weekday(DATE).alias("weekday")).agg(
            F.sum("requests").alias("total"), F.count("*").alias("days")
        )
    )
    requests_df = source.read("request_lake").withColumn(
        DATE, request_date(F.col(REQUESTED_AT))
    )
    counts = count_distinct_requests(
        requests_df.dropna(subset=_ALERT_KEYS), _ALERT_KEYS, "requests"
    )
    surges = MergedTable(spark, f"{folder}/surges", ALERT_TYPES, _ALERT_KEYS)
    log_folder = f"{folder}/log"

    def write_alerts(batch_df: DataFrame, batch_name: str) -> None:
        requests = F.col("requests")
        total = F.col("total")
        days = F.col("days")
        is_surge = (requests >= min_requests) & (requests * days > factor * total)
        alert_log = lake.read_batches(spark, log_folder, ALERT_TYPES)
        logged_keys = alert_log.filter(F.col(lake.BATCH_COLUMN) != batch_name).select(
            *_ALERT_KEYS, F.lit(True).alias("logged")
        )
        surge_updates = materialize(
            materialize(batch_df)
            .withColumn("weekday", F.weekday(DATE))
            .join(baselines, [NEIGHBORHOOD, "weekday"], "left")
            .join(logged_keys, _ALERT_KEYS, "left")
            .fillna({"total": 0, "days": 1, "logged": False})
            .filter(is_surge | F.col("logged"))
            .withColumn("usual", total / days)
        )
        new_alerts = surge_updates.filter("NOT logged").select(*ALERT_TYPES)
        lake.write_batch(new_alerts.hint("rebalance"), log_folder, batch_name)
        surges.merge(surge_updates)

    source.process(alerts=StreamSink(counts, write_alerts))
    return surges.read()
