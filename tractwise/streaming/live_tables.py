"""Tables that streaming queries update after each micro-batch.

Running aggregates are kept in the state store, and each query emits the new totals for the keys
that changed. These are upserted into the table, so replaying a batch is idempotent. Other jobs read
these tables through ``MergedTable.at``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.dates import hours_between, request_date, weekday_name
from tractwise.jobs.marts import MARTS
from tractwise.operators.categories import CategoryRules
from tractwise.operators.copies import latest_record_agg
from tractwise.operators.joins import rows_sharing_ids
from tractwise.operators.validation import convert_types
from tractwise.schema import (
    AGENCY_CATEGORY,
    REQUEST_COUNT,
    DATE,
    REQUEST_ID,
    REQUESTED_AT,
    SERVICE_CATEGORY,
    STATUS_COLUMNS,
    TRACT,
    WEEKDAY,
)
from tractwise.sources.feed import MALFORMED_PAGE_REASON
from tractwise.sources.merge import MergedTable
from tractwise.streaming.arrivals import (
    FileStreamSource,
    StreamSink,
    deduplicate_stream,
    build_quarantine_sink,
)
from tractwise.workspace import materialize

ID_BLOCK, IDS_PER_BLOCK = "id_block", 1 << 16


def count_distinct_requests(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the exact distinct id count per group. Streams do not support ``count_distinct``."""
    deduplicated = deduplicate_stream(df.select(*keys, REQUEST_ID), [*keys, REQUEST_ID])
    return deduplicated.groupBy(*keys).agg(F.count("*").alias(output_col))


def maintain_daily_total(
    source: FileStreamSource, rules: CategoryRules, folder: str, quarantine_folder: str
) -> DataFrame:
    """Update and return the city-wide daily mart from fetched pages or records."""
    entries = source.entries()
    requests = rules.apply(convert_types(entries.filter("reason IS NULL")))
    dated_requests = requests.withColumn(DATE, request_date(F.col(REQUESTED_AT)))
    keys = [DATE, SERVICE_CATEGORY, AGENCY_CATEGORY]
    weekday = weekday_name(F.col(DATE))
    counts = count_distinct_requests(dated_requests, keys, REQUEST_COUNT).withColumn(
        WEEKDAY, weekday
    )
    mart = counts.select(*MARTS["daily_total"], REQUEST_COUNT)
    return _maintain_table(
        source,
        mart,
        folder,
        keys,
        rejects=build_quarantine_sink(entries, quarantine_folder),
    )


def maintain_current_status(
    source: FileStreamSource, folder: str, quarantine_folder: str
) -> DataFrame:
    """Update and return a table with one row per request and the status of its latest record."""
    entries = source.entries()
    aggregates = {
        "records": F.count("*"),
        "first_fetched_at": F.min("fetched_at"),
        "last_fetched_at": F.max("fetched_at"),
    }
    status = (
        convert_types(entries.filter("reason IS NULL"))
        .groupBy(REQUEST_ID)
        .agg(
            latest_record_agg(STATUS_COLUMNS).alias("copy"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(REQUEST_ID, *(f"copy.{name}" for name in STATUS_COLUMNS), *aggregates)
    )
    return _maintain_table(
        source,
        status,
        folder,
        [REQUEST_ID],
        rejects=build_quarantine_sink(entries, quarantine_folder),
    )


def maintain_tract_load(
    source: FileStreamSource,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Update and return distinct request counts per tract and sliding window of request time."""
    windowed_requests = (
        source.read("request_lake")
        .dropna(subset=[REQUESTED_AT, TRACT])
        .select(
            REQUEST_ID, TRACT, F.window(REQUESTED_AT, window_duration, slide_duration)
        )
        .selectExpr(
            REQUEST_ID,
            TRACT,
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )
    counts = count_distinct_requests(
        windowed_requests, [TRACT, "window_start", "window_end"], "requests"
    )
    return _maintain_table(source, counts, folder, ["window_start", TRACT])


def maintain_feed_lateness(
    source: FileStreamSource, folder: str, late_hours: float = 48
) -> DataFrame:
    """Update and return each pull's count of new requests and their lateness metrics.

    When an older pull arrives out of order, requests are reattributed to it and the metrics of
    newer pulls decrease. To support this, ``sightings`` stores the pulls each request appeared in,
    ``blocks`` the partial aggregates per block of ids, and ``pulls`` their totals. A micro-batch
    recomputes only the affected blocks, which are bounded in size, and upserts only the pulls in
    those blocks.
    """
    records = source.entries().filter(
        ~F.col("reason").eqNullSafe(MALFORMED_PAGE_REASON)
    )
    # Malformed records are counted under a null id, in a separate block.
    requests = convert_types(
        records.withColumn(
            REQUEST_ID, F.when(F.col("reason").isNull(), F.col(REQUEST_ID))
        )
    )
    updates = (
        requests.groupBy(REQUEST_ID, "fetched_at")
        .agg(F.count("*").alias("records"), F.min(REQUESTED_AT).alias(REQUESTED_AT))
        .withColumn(ID_BLOCK, F.expr(f"coalesce({REQUEST_ID} DIV {IDS_PER_BLOCK}, -1)"))
    )

    def open_table(name: str, template_df: DataFrame, *keys: str) -> MergedTable:
        return MergedTable(
            source.spark, f"{folder}/{name}", dict(template_df.dtypes), keys
        )

    request_pulls = open_table("sightings", updates, ID_BLOCK, REQUEST_ID, "fetched_at")
    block_metrics = open_table(
        "blocks",
        _aggregate_block_metrics(request_pulls.read(), late_hours),
        "fetched_at",
        ID_BLOCK,
    )
    pull_metrics = open_table(
        "pulls", _aggregate_pull_metrics(block_metrics.read()), "fetched_at"
    )

    def upsert_batch(batch_df: DataFrame, _batch_name: str) -> None:
        batch_df = materialize(batch_df)
        request_pulls.merge(batch_df)
        affected_rows = rows_sharing_ids(request_pulls.read(), batch_df, key=ID_BLOCK)
        updated_metrics = materialize(
            _aggregate_block_metrics(affected_rows, late_hours)
        )
        block_metrics.merge(updated_metrics)
        pull_metrics.merge(
            _aggregate_pull_metrics(block_metrics.read()).join(
                updated_metrics, "fetched_at", "left_semi"
            )
        )

    source.process(table=StreamSink(updates, upsert_batch))
    return pull_metrics.read()


def _aggregate_block_metrics(request_pulls: DataFrame, late_hours: float) -> DataFrame:
    # The input has at most one row per request and pull.
    first_fetched_at = F.min("fetched_at").over(Window.partitionBy(REQUEST_ID))
    is_new = F.col(REQUEST_ID).isNotNull() & (F.col("fetched_at") == first_fetched_at)
    delay_hours = F.when(
        F.col("is_new"), hours_between(F.col(REQUESTED_AT), F.col("fetched_at"))
    )
    return (
        request_pulls.withColumn("is_new", is_new)
        .groupBy(ID_BLOCK, "fetched_at")
        .agg(
            F.sum("records").alias("records"),
            F.sum(
                F.when(F.col(REQUEST_ID).isNull(), F.col("records")).otherwise(0)
            ).alias("malformed"),
            F.count_if("is_new").alias("new_requests"),
            F.count_if(delay_hours > late_hours).alias("late_requests"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def _aggregate_pull_metrics(block_metrics: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("records", "malformed", "new_requests", "late_requests")
    )
    max_delay = F.max("max_delay_hours").alias("max_delay_hours")
    return block_metrics.groupBy("fetched_at").agg(*sums, max_delay)


def _maintain_table(
    source: FileStreamSource,
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    **extra_sinks: StreamSink,
) -> DataFrame:
    table = MergedTable(source.spark, folder, dict(df.dtypes), keys)
    source.process(
        table=StreamSink(df, lambda batch_df, _: table.merge(batch_df)), **extra_sinks
    )
    return table.read()
