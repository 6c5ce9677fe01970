"""Tests for loads from recorded API responses, checked against a sequential Python replay."""

import json
import re
from collections import Counter, defaultdict
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    box,
    page,
    physical_plan,
    polygon,
    record,
    request,
    count_rows,
    table,
    write_data_dir,
)
from tests.comparison import connect_duckdb, diff_tables, query
from tractwise.jobs.ingest import ingest_from_services
from tractwise.jobs.layers import import_layers, get_layer_table_name
from tractwise.plans import feed, loads, places
from tractwise.plans.statements import load_all_statements
from tractwise.schema import FEED_COLUMNS, REQUEST_ID, TRACT
from tractwise.sources import lake
from tractwise.sources.geocoder import RecordedGeocoder
from tractwise.sources.pulls import RecordedService
from tractwise.workspace import materialize


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def to_json_text(value: object, nested: bool = False) -> str | None:
    if isinstance(value, dict):
        entries = (
            f"{to_json_text(key, True)}:{to_json_text(item, True)}"
            for key, item in value.items()
        )
        return "{" + ",".join(entries) + "}"
    if isinstance(value, list):
        return "[" + ",".join(to_json_text(item, True) for item in value) + "]"
    if isinstance(value, RawJsonNumber) or not nested and isinstance(value, str | None):
        return value
    return json.dumps(value, ensure_ascii=False)


def records_in(response: dict) -> list[dict] | None:
    try:
        body = json.loads(
            response["body"], parse_int=RawJsonNumber, parse_float=RawJsonNumber
        )
    except ValueError:
        return None
    if (
        response["status"] == 200
        and isinstance(body, list)
        and all(type(r) is dict for r in body)
    ):
        return [{key: to_json_text(value) for key, value in r.items()} for r in body]
    return None


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def pulls(sample_dir) -> list[dict]:
    """Return all pulls, oldest first, each with its fetched ``records`` and a ``complete`` flag."""
    responses = defaultdict(list)
    for row in sorted(
        stored(sample_dir, "service_responses"), key=lambda r: r["response_id"]
    ):
        responses[row["pull_id"], row["row_filter"], row["page_offset"]].append(row)
    pull_rows = stored(sample_dir, "service_pulls")
    pull_rows.sort(key=lambda pull: (pull["fetched_at"], pull["pull_id"]))
    for pull in pull_rows:
        row_filter = (
            f"requested_datetime >= '{pull['since']:%Y-%m-%dT%H:%M:%S}'"
            if pull["since"]
            else ""
        )
        pull["records"] = []
        for offset in count(0, max(pull["page_size"] or 0, 0) or 40_000):
            attempts = map(
                records_in, responses[pull["pull_id"], row_filter, offset][:3]
            )
            records = next(
                (attempt for attempt in attempts if attempt is not None), None
            )
            if not records:
                pull["complete"] = records is not None
                break
            pull["records"] += records
    return pull_rows


def test_pulls_match_sequential_pagination(spark, sample_dir, pulls):
    expected = Counter((p["pull_id"], p["complete"], len(p["records"])) for p in pulls)
    assert {p["complete"] for p in pulls} == {True, False}
    status_df = feed.pull_status(spark, sample_dir)
    assert count_rows(status_df, "pull_id", "complete", "records") == expected
    filtered_pulls = [
        p for p in pulls if p["complete"] and p["since"] and p["dataset"] == "requests"
    ]
    assert count_rows(
        feed.api_filtered_scan(spark, sample_dir), *FEED_COLUMNS
    ) == Counter(
        tuple(map(r.get, FEED_COLUMNS)) for p in filtered_pulls for r in p["records"]
    )


def test_service_load_matches_backfill_of_same_responses(
    spark, sample_dir, pulls, tmp_path
):
    first_geocodes = {}
    for row in sorted(
        stored(sample_dir, "geocoder_responses"), key=lambda r: r["response_id"]
    ):
        best_match = (
            row["places"][0] if row["status"] == 200 and row["places"] else None
        )
        first_geocodes.setdefault(row["address"], best_match)
    existing_ids = {str(row[REQUEST_ID]) for row in stored(sample_dir, "request_lake")}
    complete_pulls = [p for p in pulls if p["complete"]]
    records = [
        r for p in complete_pulls if p["dataset"] == "requests" for r in p["records"]
    ]
    backfill_dir = write_data_dir(
        tmp_path,
        request_feed=[
            r
            for r in records
            if (r.get(REQUEST_ID) or "").lstrip("0") not in existing_ids
        ],
        tract_boundaries=[p for p in complete_pulls if p["dataset"] == "tracts"][-1][
            "records"
        ],
        address_points=[
            {"point_id": 1, "address": a, **p} for a, p in first_geocodes.items() if p
        ],
    )
    expected = (
        connect_duckdb(backfill_dir)
        .sql(load_all_statements()["initial_backfill"])
        .to_arrow_table()
    )
    assert expected.num_rows > 500
    assert (
        diff_tables(loads.service_to_lake(spark, sample_dir).toArrow(), expected) == []
    )


def make_recorded_pulls(spark, *bodies_by_dataset: tuple[str, list]):
    """Build synthetic pulls with a page size of 1 and a service that replays the bodies in order."""
    pull_rows, responses = [], []
    for pull_id, (dataset, bodies) in enumerate(bodies_by_dataset):
        pull = {"pull_id": pull_id, "dataset": dataset, "fetched_at": at("2024-06-01")}
        pull_rows.append(pull | {"page_size": 1})
        for offset, body in enumerate(bodies):
            call = {
                "pull_id": pull_id,
                "row_filter": "",
                "page_offset": offset,
                "status": 200,
            }
            responses.append(
                call | {"response_id": len(responses), "body": page(0, body)["body"]}
            )
    service = RecordedService(
        table(spark, "service_responses", responses), first_wave=2
    )
    return table(spark, "service_pulls", pull_rows), service


SQUARE = json.loads(polygon(box(-100, 40, -99, 41)))


def test_ingests_only_complete_pulls_exactly_once(spark, work):
    zero_lat_record = record(1, lat="0", address="1 OAK ST")
    request_pulls = [
        ("requests", [[zero_lat_record], [record("x")], []]),
        ("requests", [[record(2)], "[{"]),
    ]
    place = {"lat": 40.5, "long": -99.5}
    responses = [
        {"response_id": 1, "address": "1 OAK ST", "status": 200, "places": [place]}
    ]
    geocoder = RecordedGeocoder(
        table(spark, "geocoder_responses", responses), work.path("geocoder")
    )
    tract_page = [{TRACT: "01", "the_geom": SQUARE}]
    daily_runs = [
        (1, [tract_page], 0),
        (2, [tract_page, []], 1),
        (3, [tract_page, []], 0),
    ]
    for day, tract_pages, landed in daily_runs:
        pulls_df, service = make_recorded_pulls(
            spark, *request_pulls, ("tracts", tract_pages)
        )
        run_time = at(f"2024-06-0{day}")
        report, incomplete_df = ingest_from_services(
            work, pulls_df, service, geocoder, run_time
        )
        assert (report.landed_rows, report.quarantined_rows) == (landed, int(day == 1))
    assert count_rows(incomplete_df, "pull_id") == {1: 1}
    landed = count_rows(
        spark.table(work.table("request_lake")), REQUEST_ID, TRACT, lake.BATCH_COLUMN
    )
    assert landed == {(1, "01", "2024-06-02_00-00-00"): 1}


def test_recorded_geocoder_retries_error_with_next_response(spark, work):
    place = {"lat": 40.5, "long": -99.5}
    calls = [(1, "a", 500, [place]), (2, "a", 200, [place])]
    calls += [(3, "b", 200, [None, place]), (4, "b", 200, [place])]
    rows = [
        dict(zip(("response_id", "address", "status", "places"), call))
        for call in calls
    ]
    geocoder = RecordedGeocoder(
        table(spark, "geocoder_responses", rows), work.path("geocoder")
    )
    addresses_df = spark.sql("VALUES 'a', 'b', 'c'").toDF("address")
    for outcome in ("error", "found"):
        actual = count_rows(geocoder.resolve(addresses_df), "address", "outcome")
        assert set(actual) == {("a", outcome), ("b", "miss"), ("c", "miss")}


def test_layer_preserves_attributes_and_is_not_overwritten_by_incomplete_pull(
    spark, work
):
    square_area = {"shape": SQUARE, "lat": "n"}
    areas = [square_area | {"a. b": 1.5}, square_area | {"LAT": "x"}, {"@id": 1}]
    requests_df = table(
        spark, "request_warehouse", [request(1, lat=40.5, long=-99.5), request(2)]
    )
    pulls_df, service = make_recorded_pulls(
        spark, ("fire-zones", [areas, []]), ("fire-zones", [areas[:1]])
    )
    report_df = import_layers(
        work, pulls_df, service, ["fire-zones"], requests_df, geometry="shape"
    )
    assert set(count_rows(report_df.filter("attribute != 'LAT'").drop("dataset"))) == {
        ("lat", "n", 2, 2, 1),
        ("lat", None, 1, 0, 0),
        ("a. b", "1.5", 1, 1, 1),
        ("a. b", None, 2, 1, 1),
    }
    incomplete_df = pulls_df.filter("pull_id = 1")
    assert import_layers(
        work, incomplete_df, service, ["fire-zones"], requests_df
    ).isEmpty()
    layer_df = spark.table(work.table(get_layer_table_name("fire-zones")))
    assert (layer_df.columns, layer_df.count()) == (["shape", "LAT", "a. b", "lat_"], 3)
    tagged_df = spark.table(
        work.table(f"requests_in_{get_layer_table_name('fire-zones')}")
    )
    assert count_rows(tagged_df, REQUEST_ID, "lat", "area.lat") == {
        (1, 40.5, "n"): 2,
        (2, None, None): 1,
    }


def test_counts_distinct_requests_per_value_without_shuffling_on_id_and_attribute(
    spark, work
):
    wide_polygon, distant_polygon = (
        json.loads(polygon(box(west, 40, west + 2, 41))) for west in (-100, -90)
    )
    areas = [{"the_geom": SQUARE, "use": "park", "name": "a"}] * 2
    areas += [
        {"the_geom": wide_polygon, "use": "park"},
        {"the_geom": distant_polygon, "use": "port", "name": "a"},
    ]
    areas += [{"use": "none"}]
    id_longitudes = [
        (1, -99.5),
        (1, -99.5),
        (2, -99.5),
        (3, -98.5),
        (3, -89.5),
        (4, -89.5),
        (5, None),
    ]
    rows = [
        request(request_id, lat=40.5, long=long)
        for request_id, long in [*id_longitudes, (None, -99.5)]
    ]
    requests_df = table(spark, "request_warehouse", rows)
    pulls_df, service = make_recorded_pulls(
        spark, ("zones", [areas, []]), ("blank", [[]])
    )
    with patch(
        "tractwise.jobs.layers.materialize", wraps=materialize
    ) as materialize_spy:
        report_df = import_layers(
            work, pulls_df, service, ["zones", "blank"], requests_df
        )

    plans = [physical_plan(call.args[0]) for call in materialize_spy.call_args_list]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", "".join([*plans, physical_plan(report_df)])
    )
    assert {"attribute" in key for key in shuffle_keys if REQUEST_ID in key} == {False}
    assert set(
        count_rows(report_df, "attribute", "attribute_value", "areas", "requests")
    ) == {
        ("use", "park", 3, 3),
        ("use", "port", 1, 2),
        ("use", "none", 1, 0),
        ("name", "a", 3, 4),
        ("name", None, 2, 3),
    }
    tagged_df = spark.table(work.table(f"requests_in_{get_layer_table_name('zones')}"))
    assert tagged_df.columns == [*requests_df.columns, "area"]
