"""Read incoming Parquet files as a stream and process all available data in micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tractwise.operators.columns import conform_to_schema
from tractwise.schema import to_ddl
from tractwise.sources.feed import PagedFeed, has_raw_pages, add_reject_reasons
from tractwise.sources.lake import write_batch
from tractwise.sources.snapshot import TABLES

# State grows with the number of requests, so keep it on disk in RocksDB with changelog
# checkpointing, unless the session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSink:
    """A streaming DataFrame and the handler for its new or updated rows.

    The handler receives each micro-batch with a unique name that stays the same when the batch is
    replayed after a restart. The handler must be idempotent.
    """

    rows: DataFrame
    handle: Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A ``source`` path of incoming files and the ``checkpoint`` that tracks the processed ones."""

    spark: SparkSession
    source: str
    checkpoint: str
    files_per_batch: int = 10_000

    def read(self, table: str) -> DataFrame:
        """Read the source recursively as a stream with the named table's schema."""
        parent, _, name = self.source.rstrip("/").rpartition("/")
        # A stream cannot read a single file path, but a glob can match either a file or a folder.
        pattern = f"{parent}/{{{name}}}" if name.endswith(".parquet") else self.source
        reader = self.spark.readStream.schema(to_ddl(TABLES[table])).options(
            maxFilesPerTrigger=self.files_per_batch,
            # By default, Spark skips files more than a week older than the newest one.
            maxFileAge="36500d",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        return conform_to_schema(reader.parquet(pattern), TABLES[table])

    def entries(self) -> DataFrame:
        """Stream feed entries from either raw pages or records, with reject reasons added."""
        if has_raw_pages(self.spark, self.source):
            return add_reject_reasons(PagedFeed(self.read("feed_pages")).entries())
        return add_reject_reasons(self.read("request_feed"))

    def process(self, **sinks: StreamSink) -> None:
        """Run one query per named sink concurrently over all available data, then stop."""
        queries = []
        try:
            with _apply_default_settings(self.spark, STATE_STORE_SETTINGS):
                queries.extend(self._start(name, sink) for name, sink in sinks.items())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, name: str, sink: StreamSink) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            sink.handle(batch_df, f"stream-{query_id}-{batch_id:08d}")

        return (
            sink.rows.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start(checkpointLocation=f"{self.checkpoint}/{name}")
        )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key in a stream, no matter how late its duplicates arrive.

    Unlike an aggregation, streaming ``dropDuplicates`` shuffles every row. Deduplicating on the map
    side first prevents a hot key from overloading the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def build_quarantine_sink(entries: DataFrame, folder: str) -> StreamSink:
    """Build a sink that quarantines malformed pages and records with their reject reason."""
    rejects = entries.filter("reason IS NOT NULL")
    return StreamSink(
        rejects, lambda batch_df, batch_name: write_batch(batch_df, folder, batch_name)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    A streaming query keeps the settings it started with, even after the context exits.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
