"""Tests that run CLI commands in sequence against one home directory, as a scheduler would."""

import sys
import uuid
from types import SimpleNamespace

import pytest

from tests.builders import add_parquet_file, page, record, count_rows
from tractwise.cli import build_parser
from tractwise.schema import REQUEST_COUNT, REQUEST_ID, TRACT
from tractwise.sources.merge import MergedTable

HOME_DIR_NAME = "città 100%"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses a new database per command to simulate an empty catalog."""

    def run_command(*argv: str) -> None:
        common_args = [
            "--home",
            str(tmp_path / HOME_DIR_NAME),
            "--database",
            f"cli_{uuid.uuid4().hex}",
        ]
        args = build_parser().parse_args([*argv, *common_args])
        args.run(spark, args)

    return run_command


def geolocated_record(request_id: int, day: int) -> dict:
    return record(request_id, f"2024-06-{day:02}T12:00:00", lat="40.5", long="-99.5")


def test_batch_commands_end_to_end(spark, run, locations, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / HOME_DIR_NAME / name))

    input_args = ("--feed", locations.feed, "--boundaries", locations.boundaries)
    add_parquet_file(
        locations.feed,
        "feed_pages",
        [page(1, [geolocated_record(1, 1), geolocated_record(1, 1)])],
    )
    run("daily", *input_args)
    run("marts", "--by-date")
    add_parquet_file(
        locations.feed,
        "feed_pages",
        [page(2, [geolocated_record(2, 1), geolocated_record(3, 2)])],
    )
    run("ingest", *input_args, "--run-time", "2024-06-03T03:00")
    run("sync")
    run("marts", "--after-id", "1")
    assert count_rows(
        read_output("tables/daily_total.versions/00000002"), REQUEST_COUNT
    ) == {2: 1, 1: 1}
    run(
        "dashboard",
        *input_args[2:],
        "--clicked",
        "0",
        "--out",
        str(tmp_path / HOME_DIR_NAME / "dashboard"),
    )
    assert count_rows(read_output("dashboard/map"), TRACT, "sum_requests") == {
        ("01", 3): 1
    }
    run("compact")
    assert count_rows(read_output("compacted"), REQUEST_ID, "copies") == {
        (1, 2): 1,
        (2, 1): 1,
        (3, 1): 1,
    }


def test_streaming_commands_end_to_end(spark, run, locations, tmp_path):
    records = [geolocated_record(9, 5), geolocated_record(1, 1)]
    add_parquet_file(locations.feed, "feed_pages", [page(1, records)])
    run("stream-ingest", "--feed", locations.feed, "--boundaries", locations.boundaries)
    run("stream-sync")
    run("watch-lake")
    run("watch-feed", "--feed", locations.feed)
    expected_counts = {
        "tables/request_warehouse": 2,
        "live/tract_load": 8,
        "live/status": 2,
        "live/lateness/pulls": 1,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{HOME_DIR_NAME}/{name}").count()
        for name in expected_counts
    } == expected_counts
    add_parquet_file(
        locations.feed, "feed_pages", [page(2, [geolocated_record(1, 1)]), page(3, "[")]
    )
    run("watch-feed", "--feed", locations.feed)
    run("compact")
    status_df = MergedTable.at(spark, f"{tmp_path}/{HOME_DIR_NAME}/live/status").read()
    assert count_rows(status_df, REQUEST_ID, "records") == {(1, 2): 1, (9, 1): 1}
    assert all("-base/" in path for path in status_df.inputFiles())


def test_daily_run_calls_geocoder_and_saved_models_score_new_requests(
    spark, run, locations, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        sys.modules, "made_up", SimpleNamespace(lookup=lambda _: (40.25, -99.25))
    )
    add_parquet_file(
        locations.feed,
        "feed_pages",
        [page(1, [geolocated_record(1, 1) | {"lat": "0", "address": "x"}])],
    )
    input_args = ("--feed", locations.feed, "--boundaries", locations.boundaries)
    run(
        "daily",
        *input_args,
        "--strict",
        "--geocoder",
        "made_up:lookup",
        "--calls-per-second",
        "99",
    )
    lake_df = spark.read.parquet(f"{tmp_path}/{HOME_DIR_NAME}/lake")
    assert count_rows(lake_df, "lat", TRACT) == {(40.25, "01"): 1}
    run("train", "--models", str(tmp_path / "models"))
    add_parquet_file(
        locations.feed,
        "feed_pages",
        [page(2, [geolocated_record(2, 2), geolocated_record(2, 2)])],
    )
    run("score", "--feed", locations.feed, "--models", str(tmp_path / "models"))
    scores_df = spark.read.parquet(
        f"{tmp_path}/{HOME_DIR_NAME}/tables/request_scores.versions/00000001"
    )
    assert count_rows(scores_df, REQUEST_ID, "predicted_agency", "predicted_hours") == {
        (2, "other", None): 1
    }


def test_report_is_written_to_output_path(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "out")
    args = build_parser().parse_args(
        ["report", "load_cursors", "--data", sample_dir, "--out", output_path]
    )
    args.run(spark, args)
    assert spark.read.parquet(output_path).count() == 1


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", "--help"])
    assert "daily_by_geo" in capsys.readouterr().out
