"""Geocode addresses through a caller-supplied service, with rate limiting and caching."""

import math
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.parsing import nan_to_null
from tractwise.schema import to_ddl
from tractwise.sources import files
from tractwise.sources.lake import BATCH_COLUMN, read_batches, write_batch
from tractwise.workspace import materialize, get_shared_folder

FOUND, MISS, ERROR = "found", "miss", "error"
RESULT_TYPES = {
    "address": "string",
    "outcome": "string",
    "lat": "double",
    "long": "double",
}


class GeocodingService(ABC):
    """Base class for geocoders that cache their results in ``answers_folder`` across runs."""

    answers_folder: str

    def resolve(self, addresses: DataFrame) -> DataFrame:
        """Add ``outcome``, ``lat`` and ``long`` to rows with distinct ``address`` values.

        ``FOUND`` and ``MISS`` are final. Errors never fail the job and are retried on the next run.
        """

        def read_cache() -> DataFrame:
            spark = addresses.sparkSession
            return read_batches(spark, self.answers_folder, RESULT_TYPES).drop(
                BATCH_COLUMN
            )

        is_final = F.col("outcome") != ERROR
        history_df = (
            read_cache()
            .groupBy("address")
            .agg(F.count("*").alias("calls"), F.bool_or(is_final).alias("settled"))
        )
        status_df = addresses.select("address").join(history_df, "address", "left")
        for results_df in self._answers(
            status_df.where("settled IS NOT TRUE").fillna({"calls": 0})
        ):
            write_batch(results_df, self.answers_folder, uuid.uuid4().hex)
        resolved_df = read_cache().where(is_final).dropDuplicates(["address"])
        return addresses.join(resolved_df, "address", "left").fillna({"outcome": ERROR})

    def positions(self, addresses: DataFrame) -> DataFrame:
        """Return ``address``, ``lat`` and ``long`` for the successfully geocoded addresses."""
        results_df = self.resolve(addresses)
        return results_df.where(F.col("outcome") == FOUND).select(
            "address", "lat", "long"
        )

    @abstractmethod
    def _answers(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        """Geocode each ``address`` once, yielding batches of results to cache.

        The ``calls`` column holds the number of previous attempts for the address.
        """


@dataclass(frozen=True)
class RecordedGeocoder(GeocodingService):
    """Geocoder that replays each address's recorded responses in order, then repeats the last.

    The first entry in a response's ``places`` is used, provided it has both coordinates.
    """

    responses: DataFrame
    answers_folder: str

    def _answers(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        attempt_no = F.row_number().over(
            Window.partitionBy("address").orderBy("response_id")
        )
        place = F.get("places", 0)
        lat = nan_to_null(place["lat"])
        long = nan_to_null(place["long"])
        outcome = (
            F.when(F.col("response_id").isNull(), MISS)
            .when((F.col("status") != 200) | F.col("places").isNull(), ERROR)
            .when(lat.isNotNull() & long.isNotNull(), FOUND)
            .otherwise(MISS)
        )
        coordinates = (
            F.when(outcome == FOUND, place[name]).alias(name)
            for name in ("lat", "long")
        )
        yield (
            pending_df.join(self.responses, "address", "left")
            .withColumn("turn", attempt_no)
            .where("turn <= calls + 1")
            .groupBy("address")
            .agg(
                F.max_by(
                    F.struct(outcome.alias("outcome"), *coordinates), "turn"
                ).alias("answer")
            )
            .select("address", "answer.*")
        )


@dataclass(frozen=True)
class Geocoder(GeocodingService):
    """Caching geocoder around a function that maps an address to ``(lat, long)`` or ``None``.

    ``lookup`` runs on executors and must be picklable. It is called from ``connections`` tasks,
    with a combined rate limit of ``calls_per_second``. Results are saved about every
    ``calls_per_save`` calls, which bounds the calls repeated after an interrupted run.
    """

    lookup: Callable[[str], tuple[float, float] | None] = field(repr=False)
    answers_folder: str
    calls_per_second: float = 1.0
    connections: int = 1
    calls_per_save: int = 10_000

    def _answers(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        spark = pending_df.sparkSession
        pending_df = materialize(pending_df.select("address"))
        num_buckets = max(math.ceil(pending_df.count() / self.calls_per_save), 1)
        bucketed_df = pending_df.withColumn(
            "save", F.pmod(F.xxhash64("address"), F.lit(num_buckets))
        )
        with files.scratch_folder(spark, get_shared_folder(spark)) as staging_folder:
            bucketed_df.repartition("save").write.parquet(
                staging_folder, partitionBy="save"
            )
            for name in files.list_data_entries(spark, staging_folder):
                bucket_df = spark.read.schema(pending_df.schema).parquet(
                    f"{staging_folder}/{name}"
                )
                yield bucket_df.repartition(self.connections).mapInPandas(
                    self._ask, to_ddl(RESULT_TYPES)
                )

    def _ask(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        min_interval = self.connections / self.calls_per_second
        last_call_time = time.monotonic()
        for batch in batches:
            results = []
            for address in batch["address"]:
                time.sleep(max(0.0, last_call_time + min_interval - time.monotonic()))
                last_call_time = time.monotonic()
                results.append((address, *self._answer(address)))
            yield pd.DataFrame(results, columns=list(RESULT_TYPES))

    def _answer(self, address: str) -> tuple[str, float | None, float | None]:
        try:
            coordinates = self.lookup(address)
            if coordinates is None:
                return MISS, None, None
            lat, long = map(float, coordinates)
        except Exception:
            return ERROR, None, None
        is_valid = 1 <= abs(lat) <= 90 and abs(long) <= 180
        return (FOUND, lat, long) if is_valid else (MISS, None, None)
