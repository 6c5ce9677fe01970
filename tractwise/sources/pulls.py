"""Run any number of pulls against a paginated service in resumable batches.

A *pull* is a job that fetches one ``dataset``. It has a ``pull_id``, a ``fetched_at`` timestamp, an
optional earliest request time ``since``, and a ``page_size``. It is *complete* once every page up
to the first empty one is stored. A partial pull would advance the time cursor past records that
were never fetched, so only complete pulls are passed downstream.
"""

import logging
import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.dates import cursor_text
from tractwise.operators.joins import broadcast_if_few
from tractwise.schema import REQUESTED_AT
from tractwise.sources import lake
from tractwise.sources.feed import count_page_records
from tractwise.workspace import materialize

log = logging.getLogger(__name__)

PAGE_SIZE = 40_000
RESPONSE_TYPES = {
    "pull_id": "bigint",
    "page_no": "bigint",
    "body": "string",
    "records": "bigint",
}
_PAGE_IDS_PER_PULL = 10**8


class PageService(Protocol):
    """Interface for fetching pages in batches.

    ``first_wave`` and ``largest_wave`` are the initial and maximum batch sizes, in pages per pull.
    """

    first_wave: int
    largest_wave: int

    def answer(self, page_requests: DataFrame) -> DataFrame:
        """Return a ``RESPONSE_TYPES`` row for each request that succeeds, including on a retry.

        Each request has ``pull_id``, ``page_no``, ``dataset``, ``row_filter`` and ``page_size``.
        """


@dataclass(frozen=True)
class RecordedService:
    """A page service that replays recorded responses, so a load can be rerun offline.

    Of the first ``attempts`` responses to a request, the earliest with a valid page is used.
    """

    responses: DataFrame
    attempts: int = 3
    first_wave: int = 256
    largest_wave: int = 65_536

    def answer(self, page_requests: DataFrame) -> DataFrame:
        """Return the recorded page for each request that has one."""
        join_keys = ["pull_id", "row_filter", "page_offset"]
        with_offsets = page_requests.withColumn(
            "page_offset", F.col("page_no") * F.col("page_size")
        )
        attempt = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy("response_id")
        )
        page = F.min_by(F.struct("body", "records"), "response_id").alias("page")
        return (
            self.responses.join(with_offsets, join_keys)
            .withColumn("attempt", attempt)
            .filter((F.col("attempt") <= self.attempts) & (F.col("status") == 200))
            # Wrap the count in explode so the filter below does not evaluate it a second time.
            .withColumn(
                "records", F.explode(F.array(count_page_records(F.col("body"))))
            )
            .filter("records IS NOT NULL")
            .groupBy(*join_keys, "page_no")
            .agg(page)
            .select("pull_id", "page_no", "page.*")
        )


@dataclass(frozen=True)
class Fetched:
    """The stored responses and each pull's progress: ``pages``, ``records`` and ``complete``."""

    pulls: DataFrame
    answers: DataFrame

    def pages(self, condition: Column) -> DataFrame:
        """Return the pages of complete pulls matching ``condition``, each with its ``pull_id``."""
        pulls = self.pulls.filter(F.col("complete") & condition)
        page_id = F.try_add(
            F.try_multiply("pull_id", F.lit(_PAGE_IDS_PER_PULL)), "page_no"
        )
        return (
            self.answers.join(broadcast_if_few(pulls, pulls.count()), "pull_id")
            .filter("page_no < pages")
            .select("pull_id", page_id.alias("page_id"), "fetched_at", "body")
        )

    def latest(self, dataset: str) -> DataFrame | None:
        """Return the pages of a dataset's latest complete pull, or ``None`` if there is none."""
        complete_pulls = self.pulls.filter(
            F.col("complete") & (F.col("dataset") == dataset)
        )
        latest_pull = complete_pulls.orderBy(
            F.desc("fetched_at"), F.desc("pull_id")
        ).first()
        return latest_pull and self.pages(F.col("pull_id") == latest_pull.pull_id)


def fetch_pulls(pulls: DataFrame, service: PageService, folder: str) -> Fetched:
    """Fetch the pages missing from ``folder`` for all pulls at once, writing each batch there.

    The batch size doubles up to the service's maximum. A pull completes at its first empty page or
    stops at a page that could not be fetched; calling again resumes from that page.
    """
    since_filter = F.concat(
        F.lit(f"{REQUESTED_AT} >= '"), cursor_text(F.col("since")), F.lit("'")
    )
    pull_params = pulls.select(
        "pull_id",
        "dataset",
        "fetched_at",
        F.coalesce(since_filter, F.lit("")).alias("row_filter"),
        F.when(F.col("page_size") >= 1, F.col("page_size"))
        .otherwise(PAGE_SIZE)
        .alias("page_size"),
    )
    next_page, batch_size = 0, service.first_wave
    while True:
        responses = lake.read_batches(pulls.sparkSession, folder, RESPONSE_TYPES).drop(
            lake.BATCH_COLUMN
        )
        progress = materialize(_compute_pull_progress(pull_params, responses))
        active_pulls = progress.filter(
            ~F.col("complete") & (F.col("pages") >= next_page)
        )
        if active_pulls.isEmpty():
            break
        page_requests = (
            active_pulls.selectExpr(
                "*",
                f"explode(sequence({next_page}L, {next_page + batch_size - 1}L)) AS page_no",
            )
            .join(
                responses.select("pull_id", "page_no"),
                ["pull_id", "page_no"],
                "left_anti",
            )
            .select("pull_id", "page_no", "dataset", "row_filter", "page_size")
        )
        lake.write_batch(service.answer(page_requests), folder, uuid.uuid4().hex)
        next_page = next_page + batch_size
        batch_size = min(2 * batch_size, service.largest_wave)

    if incomplete_pulls := progress.filter("NOT complete").orderBy("pull_id").take(20):
        log.warning(
            "Unfinished pulls include %s.", [pull.pull_id for pull in incomplete_pulls]
        )
    return Fetched(progress, responses)


def _compute_pull_progress(pulls: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each pull's pages and records up to its first missing or empty page."""
    page_window = Window.partitionBy("pull_id").orderBy("page_no")
    prior_nonempty_pages = F.count_if(F.col("records") > 0).over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    progress = (
        responses.select(
            "pull_id", "page_no", "records", prior_nonempty_pages.alias("filled_before")
        )
        .filter("page_no = filled_before")
        .groupBy("pull_id")
        .agg(
            F.count_if(F.col("records") > 0).alias("pages"),
            F.sum("records").alias("records"),
            F.bool_or(F.col("records") == 0).alias("complete"),
        )
    )
    defaults = {"pages": 0, "records": 0, "complete": False}
    return pulls.join(progress, "pull_id", "left").fillna(defaults)
