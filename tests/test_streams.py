"""Test that streaming results match batch results for any arrival order and after batch replays."""

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import add_parquet_file, page, record, request, count_rows
from tests.comparison import connect_duckdb
from tractwise.plans import inputs
from tractwise.plans.statements import load_all_statements
from tractwise.schema import DATE, REQUEST_ID, NEIGHBORHOOD
from tractwise.sources.feed import read_entries
from tractwise.sources.snapshot import Snapshot
from tractwise.streaming import alerts, live_tables, loads
from tractwise.streaming.arrivals import FileStreamSource, StreamSink
from tractwise.workspace import Workspace


class SimulatedCrash(FileStreamSource):
    """Stream source that fails after processing a batch but before its commit, forcing a replay."""

    def process(self, **sinks: StreamSink) -> None:
        def with_failure(sink: StreamSink) -> StreamSink:
            def handle_then_fail(batch_df, batch):
                sink.handle(batch_df, batch)
                raise InterruptedError("stopped for the test")

            return StreamSink(sink.rows, handle_then_fail)

        super().process(**{name: with_failure(sink) for name, sink in sinks.items()})


class StreamJobRunner:
    """Expose each streaming job as a method that can be rerun against the same workspace."""

    def __init__(self, data: Snapshot, workspace: Workspace):
        self.data, self.work = data, workspace
        self.folders = workspace.path("table"), workspace.path("quarantine")

    def stream_ingest(self, stream):
        locations = inputs.ingest_locations(self.data, self.work, "feed_pages")
        inputs.copy_lake(self.data, locations)
        loads.ingest_stream(stream, locations)
        return inputs.added_rows(stream.spark.table(locations.lake_table))

    def stream_sync(self, stream):
        warehouse_table = inputs.copy_warehouse(self.data, self.work)
        loads.sync_stream(stream, warehouse_table)
        return inputs.added_rows(stream.spark.table(warehouse_table))

    def stream_daily_total(self, stream):
        return live_tables.maintain_daily_total(stream, self.data.rules, *self.folders)

    def stream_current_status(self, stream):
        return live_tables.maintain_current_status(stream, *self.folders)

    def stream_tract_load(self, stream):
        return live_tables.maintain_tract_load(stream, self.folders[0])

    def stream_feed_lateness(self, stream):
        return live_tables.maintain_feed_lateness(stream, self.folders[0])

    def stream_surge_alerts(self, stream):
        return alerts.detect_surges(
            stream, inputs.daily_neighborhood_counts(self.data), self.folders[0]
        )


STREAM_SOURCES = {
    "stream_ingest": "feed_pages",
    "stream_sync": "request_lake",
    "stream_daily_total": "request_feed",
    "stream_current_status": "request_feed",
    "stream_tract_load": "request_lake",
    "stream_feed_lateness": "request_feed",
    "stream_surge_alerts": "request_lake",
}


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Run each job on three shuffled files, with a crash, two restarts and a final no-input run."""
    input_root = tmp_path_factory.mktemp("arrivals")

    def run_job(name: str):
        workspace = Workspace.fresh(spark, "test")
        source_table = STREAM_SOURCES[name]
        job = getattr(StreamJobRunner(Snapshot(spark, awkward_dir), workspace), name)
        stream = FileStreamSource(
            spark,
            str(input_root / name),
            workspace.path("checkpoint"),
            files_per_batch=1,
        )
        rows = pq.read_table(f"{awkward_dir}/{source_table}.parquet").to_pylist()
        random.Random(7).shuffle(rows)
        add_parquet_file(stream.source, source_table, rows[0::3])
        job(stream)
        add_parquet_file(stream.source, source_table, rows[1::3])
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(SimulatedCrash(**vars(stream)))
        add_parquet_file(stream.source, source_table, rows[2::3])
        job(stream)
        return workspace, job(stream)

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in STREAM_SOURCES}


@pytest.mark.parametrize(
    "name", ["stream_ingest", "stream_daily_total", "stream_current_status"]
)
def test_rejected_records_are_quarantined_exactly_once_and_unchanged(
    spark, finished, awkward_dir, name
):
    workspace, _ = finished[name].result()
    rejected = read_entries(
        spark, f"{awkward_dir}/{STREAM_SOURCES[name]}.parquet"
    ).dropna(subset="reason")
    assert count_rows(
        spark.read.parquet(workspace.path("quarantine")), *rejected.columns
    ) == count_rows(rejected)


def test_surge_is_logged_once_in_batch_that_crosses_threshold(spark, finished):
    workspace, surges = finished["stream_surge_alerts"].result()
    alert_log = spark.read.parquet(workspace.path("table", "log"))
    assert count_rows(alert_log, NEIGHBORHOOD, DATE) == count_rows(
        surges, NEIGHBORHOOD, DATE
    )
    assert len(count_rows(alert_log, "batch_name")) == 3


def test_new_checkpoint_preserves_previously_ingested_rows(spark, work, locations):
    for run_number in (1, 2):
        add_parquet_file(
            locations.feed, "feed_pages", [page(run_number, [record(run_number)])]
        )
        loads.ingest_stream(
            FileStreamSource(
                spark, locations.feed, work.path(f"checkpoint{run_number}")
            ),
            locations,
        )
    assert count_rows(spark.table(locations.lake_table), REQUEST_ID) == {1: 1, 2: 1}


@pytest.mark.parametrize("batch_load_first", [True, False])
def test_other_loads_do_not_affect_output_of_started_stream(
    spark, work, locations, batch_load_first
):
    stream = FileStreamSource(spark, locations.feed, work.path("checkpoint"))
    add_parquet_file(locations.feed, "feed_pages", [page(1, [record(1)])])
    loads.ingest_stream(stream, locations)
    if batch_load_first:
        add_parquet_file(
            f"{locations.lake}/batch_name=other", "request_lake", [request(2)]
        )
    ungeocoded_json = (
        '[{"service_request_id":2,"lat":0.0001,"long":0.0001,"address":"1 OAK ST"}]'
    )
    add_parquet_file(locations.feed, "feed_pages", [page(2, ungeocoded_json)])
    loads.ingest_stream(stream, locations)
    streamed = spark.table(locations.lake_table).filter("batch_name != 'other'")
    assert count_rows(streamed, REQUEST_ID, "lat") == {(1, None): 1, (2, 40.5): 1}


def test_file_with_old_modification_time_is_processed(spark, work, tmp_path):
    stream = FileStreamSource(spark, str(tmp_path), work.path("checkpoint"))
    add_parquet_file(tmp_path / "recent", "request_lake", [request(2)])
    loads.sync_stream(stream, work.table("warehouse"))
    add_parquet_file(tmp_path / "restored", "request_lake", [request(1)])
    for path in (tmp_path / "restored").iterdir():
        os.utime(path, (1e9, 1e9))
    loads.sync_stream(stream, work.table("warehouse"))
    assert count_rows(spark.table(work.table("warehouse")), REQUEST_ID) == {1: 1, 2: 1}


def test_alerted_day_keeps_updating_after_baseline_rises(spark, work, tmp_path):
    stream = FileStreamSource(spark, str(tmp_path), work.path("checkpoint"))
    for request_ids, baseline in [((1, 2, 3), 1), ((4,), 50)]:
        rows = [
            request(request_id, "2024-06-08", **{NEIGHBORHOOD: "Hill"})
            for request_id in request_ids
        ]
        add_parquet_file(tmp_path, "request_lake", rows)
        history = spark.sql(f"SELECT 'Hill', DATE '2024-06-01', {baseline}L")
        history = history.toDF(NEIGHBORHOOD, DATE, "requests")
        surges = alerts.detect_surges(stream, history, work.path("alerts"))
    assert count_rows(surges, "requests") == {4: 1}
    assert count_rows(spark.read.parquet(work.path("alerts", "log")), "requests") == {
        3: 1
    }
