"""Test remote service clients with stubbed network calls."""

import json
import re
import time
import uuid
from collections import Counter
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.builders import at, box, polygon, count_rows
from tractwise.jobs.ingest import ingest
from tractwise.operators.columns import create_local_dataframe
from tractwise.schema import REQUEST_ID, REQUESTED_AT, TRACT
from tractwise.sources import geocoder as geocoder_module
from tractwise.sources.feed import PagedFeed, read_boundaries
from tractwise.sources.geocoder import Geocoder
from tractwise.sources.lake import write_batch
from tractwise.sources.open_data import OpenDataset, fetch_pages, fetch_first_page


def dataset(
    records: list[dict], fail_from: int = 10**9, fail_before: int = 0
) -> OpenDataset:
    def fake_transport(request):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        offset = int(query["$offset"])
        matching = records
        if "$where" in query:
            column, lower_bound = re.fullmatch(
                r"(\w+) >= '(.*)'", query["$where"]
            ).groups()
            matching = [row for row in records if row[column] >= lower_bound]
        page = matching[offset : offset + int(query["$limit"])]
        return (
            json.dumps(page)
            if fail_before <= offset < fail_from
            else "<html>timed out</html>"
        )

    return OpenDataset(
        "city.invalid", "abcd", page_size=3, retry_seconds=0, transport=fake_transport
    )


def test_request_includes_order_filter_and_credentials():
    # Dummy credentials.
    source = OpenDataset(
        "city.invalid", "abcd", token="hush-token", login=("ann", "hush")
    )
    request = source.request(2, "requested_datetime >= '2024-06-01T10:00:05'")
    assert request.full_url.startswith("https://city.invalid/resource/abcd.json?")
    assert dict(parse_qsl(urlsplit(request.full_url).query)) == {
        "$order": ":id",
        "$limit": "40000",
        "$offset": "80000",
        "$where": "requested_datetime >= '2024-06-01T10:00:05'",
    }
    expected = {"X-app-token": "hush-token", "Authorization": "Basic YW5uOmh1c2g="}
    assert request.unredirected_hdrs == expected
    assert "hush" not in repr(source) + request.full_url


@pytest.mark.parametrize(("status", "calls"), [(503, 4), (429, 4), (403, 1)])
def test_only_transient_errors_are_retried(status, calls):
    sent_requests = []

    def failing_transport(request):
        sent_requests.append(request)
        raise HTTPError(request.full_url, status, "refused", None, None)

    with pytest.raises(ConnectionError, match=f"HTTP status {status}"):
        OpenDataset(
            "city.invalid", "abcd", retry_seconds=0, transport=failing_transport
        ).page(0)
    assert len(sent_requests) == calls


@pytest.mark.parametrize("count", [0, 12, 31])
def test_pagination_continues_until_empty_page(spark, tmp_path, count):
    source = dataset([{REQUEST_ID: str(request_id)} for request_id in range(count)])
    pages = fetch_pages(spark, source, str(tmp_path), connections=2)
    records = sorted(
        PagedFeed(pages).records().select("page_id", "record_no", REQUEST_ID).collect()
    )
    assert [row[REQUEST_ID] for row in records] == [
        str(request_id) for request_id in range(count)
    ]


BACKDATED_RECORDS = [
    {REQUEST_ID: str(n), REQUESTED_AT: f"2024-06-0{day}T00:00:00"}
    for n, day in enumerate("189234")
]


def test_time_cursor_is_applied_server_side(spark, tmp_path):
    pages = fetch_pages(
        spark, dataset(BACKDATED_RECORDS), str(tmp_path), "2024-06-04T00:00:00", 2
    )
    assert count_rows(PagedFeed(pages).records(), REQUEST_ID) == {
        "1": 1,
        "2": 1,
        "5": 1,
    }


def test_first_page_preview_does_not_cause_ingest_to_skip_records(spark, locations):
    assert (
        PagedFeed(fetch_first_page(spark, dataset(BACKDATED_RECORDS))).records().count()
        == 3
    )
    Path(locations.feed).mkdir()
    assert ingest(spark, locations, at("2024-07-01")).landed_rows == 0
    fetch_pages(spark, dataset(BACKDATED_RECORDS), locations.feed, connections=3)
    assert ingest(spark, locations, at("2024-07-02")).landed_rows == len(
        BACKDATED_RECORDS
    )


def test_resumed_fetch_requests_only_missing_pages(spark, tmp_path):
    records = [{REQUEST_ID: str(request_id)} for request_id in range(20)]
    with pytest.raises(ConnectionError, match="page 3"):
        fetch_pages(spark, dataset(records, fail_from=9), str(tmp_path), connections=2)
    pages = fetch_pages(
        spark, dataset(records, fail_before=9), str(tmp_path), connections=2
    )
    assert count_rows(PagedFeed(pages).records(), REQUEST_ID) == Counter(
        map(str, range(20))
    )


def test_failed_fetch_commits_nothing_and_completed_fetch_is_not_repeated(
    spark, tmp_path
):
    def run_fetch(fail_from: int):
        source = dataset([{REQUEST_ID: "1"}] * 8, fail_from)
        return fetch_pages(
            spark, source, str(tmp_path), connections=2, run_time=at("2024-06-01")
        )

    with pytest.raises(Exception, match="Could not fetch page"):
        run_fetch(fail_from=6)
    assert not list(tmp_path.rglob("*.parquet"))
    assert run_fetch(fail_from=99).count() == run_fetch(fail_from=0).count() == 3


def test_read_boundaries_uses_latest_fetch(spark, tmp_path):
    geometry = json.loads(polygon(box(0, 0, 1, 1)))
    for run_date, tract_code in [("2024-06-01", "01"), ("2024-06-02", "02")]:
        source = dataset([{TRACT: tract_code, "the_geom": geometry}])
        fetch_pages(spark, source, str(tmp_path), connections=2, run_time=at(run_date))
    (tract,) = read_boundaries(spark, str(tmp_path)).collect()
    assert (tract[TRACT], json.loads(tract.the_geom)) == ("02", geometry)


@pytest.fixture
def service(tmp_path):
    """Return a fake geocoder that logs each call to a file, and a function to read the logs."""
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def lookup(address):
        Path(call_log_dir, uuid.uuid4().hex).write_text(
            json.dumps([time.time(), address])
        )
        if address == "error":
            raise TimeoutError
        return {"miss": None, "nowhere": (0, 0)}.get(address, (41.5, -99.0))

    return lookup, lambda: sorted(
        json.loads(path.read_text()) for path in call_log_dir.iterdir()
    )


def addresses(spark, *values):
    return create_local_dataframe(
        spark, [(address,) for address in values], {"address": "string"}
    )


def test_geocoder_caches_results_and_retries_only_errors(spark, tmp_path, service):
    lookup, get_calls = service
    for _ in range(2):
        geocoder = Geocoder(lookup, str(tmp_path / "answers"), calls_per_second=1_000)
        assert count_rows(
            geocoder.resolve(addresses(spark, "1 OAK ST", "miss", "nowhere", "error"))
        ) == {
            ("1 OAK ST", "found", 41.5, -99.0): 1,
            ("miss", "miss", None, None): 1,
            ("nowhere", "miss", None, None): 1,
            ("error", "error", None, None): 1,
        }
    assert Counter(a for _, a in get_calls()) == {
        "1 OAK ST": 1,
        "miss": 1,
        "nowhere": 1,
        "error": 2,
    }


def test_geocoder_rate_limit_applies_across_connections(spark, tmp_path, service):
    lookup, get_calls = service
    geocoder = Geocoder(
        lookup, str(tmp_path / "answers"), calls_per_second=20, connections=3
    )
    geocoder.resolve(addresses(spark, *map(str, range(33))))
    assert get_calls()[-1][0] - get_calls()[0][0] >= 30 / 20 - 0.05


def test_interrupted_geocoder_resumes_from_cached_results(
    spark, tmp_path, service, monkeypatch
):
    def write_then_interrupt(*args):
        write_batch(*args)
        raise InterruptedError

    lookup, get_calls = service
    geocoder = Geocoder(
        lookup, str(tmp_path / "answers"), calls_per_second=1_000, calls_per_save=10
    )
    addresses_df = addresses(spark, *map(str, range(20)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(geocoder_module, "write_batch", write_then_interrupt)
        geocoder.resolve(addresses_df)
    assert 0 < len(get_calls()) < 20
    assert geocoder.positions(addresses_df).count() == len(get_calls()) == 20
