"""Tests for batch job input selection, idempotency and recovery from interrupted runs."""

import os
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    add_parquet_file,
    at,
    page,
    physical_plan,
    record,
    request,
    count_rows,
    table,
)
from tractwise.jobs import daily, marts
from tractwise.jobs.dashboard import DashboardView, refresh_dashboard
from tractwise.jobs.ingest import ingest
from tractwise.jobs.maintenance import CurrentRequests, compact_lake, retag_history
from tractwise.jobs.sync import SyncReport, sync, sync_database
from tractwise.operators.categories import CategoryRules
from tractwise.plans import dashboard, inputs
from tractwise.schema import (
    BUSINESS_COLUMNS,
    REQUEST_COUNT,
    DATE,
    REQUEST_ID,
    NEIGHBORHOOD,
    TRACT,
)
from tractwise.sources import catalog, lake
from tractwise.sources.geocoder import Geocoder
from tractwise.sources.snapshot import Snapshot

NOON = "2024-06-01T12:00:00"


def stop(*_arguments, **_options):
    raise InterruptedError


def test_ingest_loads_new_ids_at_or_after_cursor(spark, locations):
    add_parquet_file(
        locations.lake, "request_lake", [request(1, "2024-06-01 12:00:00.9")]
    )
    zero_coords_record = record(2, NOON, lat="0", long="0", address="1 OAK ST")
    records = [
        record(1, "2024-06-02T00:00:00"),
        zero_coords_record,
        zero_coords_record,
        record(3, "2024-06-01T11:59:59"),
    ]
    add_parquet_file(
        locations.feed,
        "feed_pages",
        [page(1, [*records, record(4), record("x")]), page(2, "[")],
    )

    report = ingest(spark, locations, at("2024-06-02 03:00"))
    assert (report.cursor, report.landed_rows, report.quarantined_rows) == (NOON, 2, 2)
    assert Path(locations.lake, "batch_name=2024-06-02_03-00-00").is_dir()
    for run_time in ("2024-06-02 03:00", "2024-06-03 03:00"):
        assert ingest(spark, locations, at(run_time)).landed_rows == 0
    assert count_rows(spark.table(locations.lake_table), REQUEST_ID, "lat", TRACT) == {
        (1, None, None): 1,
        (2, 40.5, "01"): 2,
    }
    assert count_rows(
        spark.read.parquet(locations.quarantine), "page_id", REQUEST_ID, "body"
    ) == {
        (1, "x", None): 1,
        (2, None, "["): 1,
    }
    assert ingest(spark, locations, at("2024-06-04"), lookback_days=1).landed_rows == 1


@pytest.mark.parametrize("layout", ["feed_pages", "request_feed"])
def test_ingest_skips_processed_files_unless_reprocessing_is_needed(
    spark, locations, layout
):
    locations = replace(locations, feed=f"{locations.feed}/a pull+100%")

    def add_feed_file(*records: dict) -> Path:
        existing_files = set(Path(locations.feed).glob("*"))
        rows = [page(1, list(records))] if layout == "feed_pages" else list(records)
        return (
            set(Path(add_parquet_file(locations.feed, layout, rows)).glob("*"))
            - existing_files
        ).pop()

    def overwrite_preserving_mtime(path: Path, content: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    add_parquet_file(locations.lake, "request_lake", [request(1, NOON)])
    old_file = add_feed_file(record(2, "2024-06-01T11:00:00"), record("x"))
    assert ingest(spark, locations, at("2024-06-02")).quarantined_rows == 1

    # Corrupt everything except the Parquet footer, so the load fails if it reads the rows.
    content = old_file.read_bytes()
    footer_size = pq.read_metadata(old_file).serialized_size + 8
    overwrite_preserving_mtime(
        old_file, content[-footer_size:].rjust(len(content), b"\0")
    )
    add_feed_file(record(3, NOON))
    assert ingest(spark, locations, at("2024-06-03")).landed_rows == 1
    overwrite_preserving_mtime(old_file, content)

    with pytest.raises(ValueError, match="malformed"):
        ingest(spark, locations, at("2024-06-04"), strict=True)
    assert ingest(spark, locations, at("2024-06-05"), lookback_days=1).landed_rows == 1
    add_feed_file(record(4, NOON)).replace(old_file)
    ingest(spark, locations, at("2024-06-06"))
    assert count_rows(spark.table(locations.lake_table), REQUEST_ID) == dict.fromkeys(
        [1, 2, 3, 4], 1
    )


@pytest.fixture
def stopping_half_way(monkeypatch):
    """Return a context manager that simulates a partial write to an object store.

    A request batch writes only the row with the highest ID before it is interrupted.
    """
    replace_partitions = lake.replace_partitions

    def write_partial_batch(df, path, partition_column):
        if "reason" in df.columns:
            return replace_partitions(df, path, partition_column)
        replace_partitions(
            df.orderBy(F.desc(REQUEST_ID)).limit(1), path, partition_column
        )
        raise InterruptedError

    @contextmanager
    def simulate_partial_write():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(lake, "replace_partitions", write_partial_batch)
            yield

    return simulate_partial_write


def test_partial_batch_does_not_advance_ingest_or_sync_cursor(
    spark, work, locations, stopping_half_way
):
    add_parquet_file(
        locations.feed,
        "request_feed",
        [record(1, NOON), record(2, "2024-06-02T00:00:00")],
    )
    with stopping_half_way():
        ingest(spark, locations, at("2024-06-03"))
    assert lake.read_batches(spark, locations.lake).count() == 0
    assert ingest(spark, locations, at("2024-06-04")).batch == "2024-06-03_00-00-00"
    assert count_rows(spark.read.parquet(locations.lake), REQUEST_ID) == {1: 1, 2: 1}

    warehouse = work.table("warehouse")
    with stopping_half_way():
        sync(spark, locations.lake_table, warehouse)
    assert sync(spark, locations.lake_table, warehouse) == SyncReport(None, 2, 2)


def test_ingest_repairs_near_zero_numeric_coordinates(spark, locations):
    body = '[{"service_request_id":2,"lat":0.0001,"long":0.0001,"address":"1 OAK ST"}]'
    add_parquet_file(locations.feed, "feed_pages", [page(1, body)])
    assert ingest(spark, locations).quarantined_rows == 0
    assert count_rows(spark.table(locations.lake_table), REQUEST_ID, "lat", TRACT) == {
        (2, 40.5, "01"): 1
    }


def test_future_cursor_logs_skipped_request_count(spark, locations, caplog):
    add_parquet_file(locations.lake, "request_lake", [request(1, "2099-01-01")])
    add_parquet_file(
        locations.feed,
        "request_feed",
        [record(request_id, NOON) for request_id in (1, 2, 2, 3)],
    )
    assert ingest(spark, locations, at("2024-06-02")).landed_rows == 0
    assert "skips 2 unknown requests" in caplog.text


def test_strict_ingest_writes_nothing_for_malformed_feed(spark, locations):
    add_parquet_file(
        locations.feed, "request_feed", [record(1, NOON), record(2, "noon")]
    )
    with pytest.raises(ValueError, match="malformed"):
        ingest(spark, locations, strict=True)
    assert not Path(locations.lake).exists()


def test_ingest_geocodes_only_addresses_missing_from_lookup(spark, locations, tmp_path):
    records = [record(n, NOON, lat="0", address=f"{n} OAK ST") for n in (1, 2)]
    add_parquet_file(locations.feed, "request_feed", records)
    ingest(
        spark,
        locations,
        geocoder=Geocoder(lambda _: (40.25, -99.25), str(tmp_path / "answers"), 99),
    )
    assert count_rows(spark.table(locations.lake_table), REQUEST_ID, "lat") == {
        (1, 40.5): 1,
        (2, 40.25): 1,
    }


@pytest.mark.parametrize(
    ("module", "step"),
    [(catalog, "register_folder"), (daily, "sync"), (catalog, "replace_table")],
)
def test_daily_pipeline_rerun_recovers_from_failure_in_any_stage(
    spark, work, locations, monkeypatch, module, step
):
    add_parquet_file(
        locations.feed,
        "request_feed",
        [record(1, NOON), record(1, NOON), record(2), record("")],
    )
    warehouse = work.table("warehouse")
    rules = CategoryRules.standard(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, stop)
        daily.run_daily_pipeline(
            spark, locations, warehouse, work.database, rules, at("2024-06-02")
        )
    report = daily.run_daily_pipeline(
        spark, locations, warehouse, work.database, rules, at("2024-06-03")
    )
    assert count_rows(spark.table(locations.lake_table), REQUEST_ID) == {1: 2, 2: 1}
    assert count_rows(spark.table(warehouse), REQUEST_ID) == {1: 1, 2: 1}
    assert spark.read.parquet(locations.quarantine).count() == 1
    assert report.mart_rows == dict.fromkeys(marts.MARTS, 2)


@pytest.fixture
def lake_of(spark, work):
    return lambda *rows: inputs.named(
        table(spark, "request_lake", list(rows)), work, "lake"
    )


def test_sync_creates_warehouse_then_loads_incrementally(spark, work, lake_of):
    warehouse = work.table("warehouse")
    assert sync(spark, lake_of(), warehouse) == SyncReport(None, 0, 0)
    duplicates = [request(5, lat=float("nan")), request(5, landed_at=at("2024-02-02"))]
    assert sync(
        spark, lake_of(*duplicates, request(5, source="")), warehouse
    ) == SyncReport(None, 3, 2)
    updated_lake = lake_of(request(4), request(5, source="web"), request(6))
    assert sync(spark, updated_lake, warehouse) == SyncReport(5, 1, 1)
    assert sync(spark, updated_lake, warehouse) == SyncReport(6, 0, 0)
    assert count_rows(spark.table(warehouse), REQUEST_ID) == {5: 2, 6: 1}


def test_sync_interrupted_after_write_does_not_duplicate_rows(
    spark, work, lake_of, monkeypatch
):
    warehouse = work.table("warehouse")
    sync(spark, lake_of(request(1)), warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "register_folder", stop)
        sync(spark, lake_of(request(2)), warehouse)
    sync(spark, lake_of(request(2), request(3)), warehouse)
    assert count_rows(spark.table(warehouse), REQUEST_ID) == {1: 1, 2: 1, 3: 1}


def test_sync_appends_to_externally_created_table(spark, work, lake_of):
    table(spark, "request_warehouse", [request(1)]).write.saveAsTable(
        work.table("theirs"), "orc"
    )
    assert sync(
        spark, lake_of(request(1), request(2)), work.table("theirs")
    ) == SyncReport(1, 1, 1)


def test_refresh_writes_only_selected_marts(spark, work, lake_of):
    warehouse = lake_of(request(1, NOON))
    rules = CategoryRules.standard(spark)
    marts.refresh_marts(
        spark, warehouse, work.open_database(), rules, ["weekly_by_geo"]
    )
    tables_df = spark.sql(f"SHOW TABLES IN {work.database}").filter("NOT isTemporary")
    assert count_rows(tables_df, "tableName") == {"weekly_by_geo": 1}
    assert spark.table(marts.STAGING_VIEW).count() == 1
    with pytest.raises(ValueError, match="monthly"):
        marts.refresh_marts(spark, warehouse, work.database, rules, ["monthly"])
    with pytest.raises(ValueError, match="not stored by date"):
        marts.update_mart(
            spark,
            warehouse,
            work.database,
            rules,
            spark.table(warehouse),
            "weekly_by_geo",
        )


def test_mart_update_rewrites_only_affected_date_partitions(spark, work, lake_of):
    rules = CategoryRules.standard(spark)
    database = work.open_database()
    old_rows = [request(1, "2024-05-01"), request(2, "2024-05-02"), request(3)]
    new_rows = [request(4, "2024-05-02"), request(5), request(6, "2024-05-03")]
    initial_marts = marts.refresh_marts(
        spark, lake_of(*old_rows), database, rules, ["daily_by_geo"], True
    )
    file_col = F.input_file_name().alias("file")
    unchanged_files = count_rows(
        initial_marts["daily_by_geo"].filter(f"{DATE} = '2024-05-01'").select(file_col)
    )
    for _ in range(2):
        new_df = table(spark, "request_lake", new_rows)
        mart_df = marts.update_mart(
            spark, lake_of(*old_rows, *new_rows), database, rules, new_df
        )
        assert count_rows(mart_df, DATE, REQUEST_COUNT, "refreshed") == Counter(
            [(date(2024, 5, 1), 1, False), (date(2024, 5, 2), 2, True)]
            + [(date(2024, 5, 3), 1, True), (None, 2, True)]
        )
    assert (
        count_rows(mart_df.filter("NOT refreshed").select(file_col)) == unchanged_files
    )


def test_upsert_replaces_rows_only_with_strictly_newer_versions(spark, tmp_path):
    current_requests = CurrentRequests(spark, str(tmp_path / "current"))
    history = [request(n, updated=NOON, status_notes="old") for n in (1, 2, 3)] + [
        request(4)
    ]
    current_requests.start_from(table(spark, "request_warehouse", history))
    updates = {1: f"{NOON}.000001", 2: NOON, 3: None, 4: NOON, 5: None, "x": NOON}
    changes_df = table(
        spark,
        "request_feed",
        [record(n, updated_datetime=t) for n, t in updates.items()],
    )
    for _ in range(2):
        current_requests.merge(changes_df, str(tmp_path / "quarantine"))
        assert count_rows(
            current_requests.rows(), REQUEST_ID, "status_notes", "action"
        ) == Counter(
            [(1, None, "updated"), (2, "old", "kept"), (3, "old", "kept")]
            + [(4, None, "updated"), (5, None, "inserted")]
        )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


@pytest.mark.parametrize("target", ["lake", "lake/compacted", "."])
def test_compaction_rejects_target_overlapping_lake(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart from the lake"):
        compact_lake(spark, str(tmp_path / "lake"), str(tmp_path / target))


def test_retag_history_writes_current_tracts(spark, work, locations):
    stale_tags = {TRACT: "99", NEIGHBORHOOD: "Gone"}
    history_df = table(
        spark,
        "request_warehouse",
        [request(1, lat=40.5, long=-99.5, **stale_tags), request(2, **stale_tags)],
    )
    changes_df = retag_history(
        history_df, spark.read.parquet(locations.boundaries), work.table("retagged")
    )
    assert "Join" not in physical_plan(changes_df)
    retagged_df = spark.table(work.table("retagged"))
    assert tuple(retagged_df.columns) == BUSINESS_COLUMNS
    assert count_rows(retagged_df, REQUEST_ID, TRACT, NEIGHBORHOOD) == {
        (1, "01", "Hill"): 1,
        (2, None, None): 1,
    }


def test_dashboard_applies_category_filter_to_every_dataset(
    spark, work, sample_dir, tmp_path
):
    snapshot = Snapshot(spark, sample_dir)
    category = "weather_related"
    marts.refresh_marts(
        spark,
        inputs.named(snapshot.warehouse, work, "all"),
        work.open_database(),
        snapshot.rules,
    )
    selection = DashboardView(
        category, NEIGHBORHOOD, NEIGHBORHOOD, 7, ["3"]
    ).as_selection(spark)
    report_df = refresh_dashboard(
        spark, work.database, snapshot.tracts, selection, str(tmp_path)
    )
    datasets = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in count_rows(report_df, "dataset")
    }
    assert set(datasets) == {"map", "trend", "ranking", "weekday", "pickers"}

    expected_map_df = dashboard.choropleth_neighborhoods(spark, sample_dir).filter(
        F.col("category") == category
    )
    assert count_rows(datasets["map"], *expected_map_df.columns) == count_rows(
        expected_map_df
    )
    selected_totals = set(
        count_rows(
            expected_map_df.filter("object_id = '3'"), NEIGHBORHOOD, "sum_requests"
        )
    )
    assert (
        set(
            count_rows(
                datasets["trend"]
                .groupBy("slice_value")
                .agg(F.sum("agg_value").alias("n"))
            )
        )
        == selected_totals
    )
    assert selected_totals and selected_totals < set(
        count_rows(datasets["ranking"], "area", "sum_requests")
    )
    assert datasets["weekday"].agg(F.count(category), F.count("other")).first() == (
        7,
        0,
    )
    assert [path.name for path in (tmp_path / "features").glob("*=*")] == [
        f"category={category}"
    ]


@pytest.mark.parametrize(
    "options", [{"area_level": "x"}, {"trend_slice": "x"}, {"window_size": 0}]
)
def test_dashboard_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        DashboardView(**options)
