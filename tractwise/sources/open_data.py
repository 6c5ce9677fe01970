"""Fetch a dataset from a remote open-data service into a folder of raw pages."""

import json
import logging
import time
import zlib
from base64 import b64encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.columns import create_local_dataframe
from tractwise.schema import PAGE_TYPES, to_ddl
from tractwise.sources import files, lake
from tractwise.sources.pulls import RESPONSE_TYPES, PAGE_SIZE, fetch_pulls
from tractwise.sources.snapshot import TABLES

log = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 300
_TOO_MANY_REQUESTS = 429
_PUBLISHED = "_PUBLISHED"


def http_get(request: Request) -> str:
    """Send the request with certificate verification enabled and return the response body."""
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode("utf-8")


@dataclass(frozen=True)
class OpenDataset:
    """A remote JSON dataset paginated with ``$limit``, ``$offset`` and ``$order``.

    ``order`` must be a unique sort key, or pages could overlap. ``login`` is a
    ``(username, password)`` pair.
    """

    site: str
    dataset: str
    token: str | None = field(default=None, repr=False)
    login: tuple[str, str] | None = field(default=None, repr=False)
    order: str = ":id"
    page_size: int = PAGE_SIZE
    attempts: int = 4
    retry_seconds: float = 2.0
    transport: Callable[[Request], str] = field(default=http_get, repr=False)

    def request(self, page_no: int, where: str | None = None) -> Request:
        """Build the request for a zero-based page. Credentials are not forwarded on redirects."""
        offset = page_no * self.page_size
        query = {"$order": self.order, "$limit": self.page_size, "$offset": offset}
        if where:
            query["$where"] = where
        path = f"resource/{quote(self.dataset)}.json"
        request = Request(f"https://{self.site}/{path}?{urlencode(query)}")
        if self.token:
            request.add_unredirected_header("X-App-Token", self.token)
        if self.login:
            encoded = b64encode(":".join(self.login).encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {encoded}")
        return request

    def page(self, page_no: int, where: str | None = None) -> tuple[str, int]:
        """Return a page's body and record count, retrying transient errors with backoff."""
        for attempt in range(self.attempts):
            time.sleep(self.retry_seconds * (2**attempt - 1))
            try:
                body = self.transport(self.request(page_no, where))
                records = json.loads(body)
                if isinstance(records, list) and all(
                    isinstance(r, dict) for r in records
                ):
                    return body, len(records)
                last_error = "the answer is not a JSON array of objects"
            except HTTPError as error:
                last_error = f"HTTP status {error.code}"
                if error.code < 500 and error.code != _TOO_MANY_REQUESTS:
                    break
            except (OSError, HTTPException, ValueError) as error:
                last_error = type(error).__name__
        raise ConnectionError(
            f"Could not fetch page {page_no} of {self.dataset}: {last_error}."
        )


@dataclass(frozen=True)
class RemoteService:
    """A page service that fetches any dataset on ``source``'s site from the executors.

    ``connections`` limits the number of concurrent requests.
    """

    source: OpenDataset
    connections: int = 8

    def __post_init__(self):
        if self.connections < 1:
            raise ValueError("A pull needs at least one connection.")

    @property
    def first_wave(self) -> int:
        """The initial batch size: one page per connection."""
        return self.connections

    @property
    def largest_wave(self) -> int:
        """The maximum batch size, which caps a pull's pages lost on interruption or overfetched."""
        return 8 * self.connections

    def answer(self, page_requests: DataFrame) -> DataFrame:
        """Return the page for each successful request. Failures are logged on the executor."""
        return page_requests.repartition(self.connections).mapInArrow(
            self._fetch, to_ddl(RESPONSE_TYPES)
        )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            source = replace(
                self.source, dataset=row["dataset"], page_size=row["page_size"]
            )
            try:
                row["body"], row["records"] = source.page(
                    row["page_no"], row["row_filter"]
                )
            except ConnectionError as error:
                log.warning("%s", error)
            else:
                yield pa.record_batch({name: [row[name]] for name in RESPONSE_TYPES})


def fetch_pages(
    spark: SparkSession,
    source: OpenDataset,
    folder: str,
    since: str | None = None,
    connections: int = 8,
    run_time: datetime | None = None,
) -> DataFrame:
    """Fetch pages until one is empty, write them as one batch, and return the stored pages.

    The time cursor ``since`` limits the pull to requests made at or after that time. Pages are
    staged under ``<folder>.pulls`` and published to ``folder`` only once the pull is complete. An
    incomplete pull raises ``ConnectionError``, and the next call for the same records fetches only
    the missing pages.
    """
    pull_key = (source.site, source.dataset, source.order, source.page_size, since)
    staging_folder = (
        f"{folder.rstrip('/')}.pulls/{zlib.crc32(repr(pull_key).encode()):08x}"
    )
    batch_name = max(files.list_data_entries(spark, staging_folder), default=None)
    if batch_name is None or files.exists(
        spark, f"{staging_folder}/{batch_name}/{_PUBLISHED}"
    ):
        batch_name = lake.format_batch_name(run_time or lake.get_current_run_time())

    if not lake.has_batch(spark, folder, batch_name):
        started_at = lake.parse_batch_name(batch_name)
        pull_id = int((started_at - datetime(1970, 1, 1)).total_seconds())
        cursor = since and datetime.fromisoformat(since)
        pull = (pull_id, source.dataset, started_at, cursor, source.page_size)
        pulls = create_local_dataframe(spark, [pull], TABLES["service_pulls"])
        fetched = fetch_pulls(
            pulls, RemoteService(source, connections), f"{staging_folder}/{batch_name}"
        )
        if not (pull_status := fetched.pulls.first()).complete:
            raise ConnectionError(
                f"Could not fetch page {pull_status.pages} of {source.dataset}."
            )
        lake.write_batch(
            fetched.pages(F.lit(True)).select(*PAGE_TYPES), folder, batch_name
        )
    files.touch(spark, f"{staging_folder}/{batch_name}/{_PUBLISHED}")
    return lake.read_batches(
        spark, lake.get_batch_path(folder, batch_name), PAGE_TYPES
    ).drop(lake.BATCH_COLUMN)


def fetch_first_page(spark: SparkSession, source: OpenDataset) -> DataFrame:
    """Fetch one page as a test. It is not stored, so no load can mistake it for a complete pull."""
    return create_local_dataframe(
        spark, [(0, lake.get_current_run_time(), source.page(0)[0])], PAGE_TYPES
    )
