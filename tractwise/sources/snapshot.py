"""Read input tables from a data folder, each stored as a ``<name>.parquet`` file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.categories import RULE_TYPES, CategoryRules
from tractwise.operators.columns import conform_to_schema, create_local_dataframe
from tractwise.schema import (
    BUSINESS_TYPES,
    LAKE_TYPES,
    NEIGHBORHOOD,
    PAGE_TYPES,
    RECORD_TYPES,
    TRACT_COLUMNS,
    WEATHER_MEASURES,
    to_ddl,
)
from tractwise.sources import lake

TABLES = {
    "feed_pages": PAGE_TYPES,
    "request_feed": RECORD_TYPES,
    "request_lake": LAKE_TYPES,
    "request_warehouse": BUSINESS_TYPES,
    "address_points": {
        "point_id": "bigint",
        "address": "string",
        "lat": "double",
        "long": "double",
    },
    "tract_boundaries": dict.fromkeys((*TRACT_COLUMNS, "the_geom"), "string"),
    "area_layers": {
        "area_id": "bigint",
        "layer": "string",
        "area_name": "string",
        "the_geom": "string",
    },
    "zoning_parcels": {"parcel_id": "bigint", "zoning": "string", "the_geom": "string"},
    "category_rules": RULE_TYPES,
    "weather_reports": {
        "report_id": "bigint",
        "weather_date": "date",
        "kind": "string",
        "issued_at": "timestamp_ntz",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
    },
    "map_selections": {
        "selection_id": "bigint",
        "category": "string",
        "area_level": "string",
        "trend_slice": "string",
        "window_size": "int",
        "object_ids": "array<string>",
    },
    "bucket_files": {"file_name": "string", "content": "string"},
    "service_pulls": {
        "pull_id": "bigint",
        "dataset": "string",
        "fetched_at": "timestamp_ntz",
        "since": "timestamp_ntz",
        "page_size": "int",
    },
    "service_responses": {
        "response_id": "bigint",
        "pull_id": "bigint",
        "row_filter": "string",
        "page_offset": "bigint",
        "status": "int",
        "body": "string",
    },
    "geocoder_responses": {
        "response_id": "bigint",
        "address": "string",
        "status": "int",
        "places": "array<struct<lat: double, long: double, kind: string>>",
    },
    "social_posts": {
        "post_id": "bigint",
        "posted_at": "timestamp_ntz",
        NEIGHBORHOOD: "string",
        "repost_of": "bigint",
        "text": "string",
    },
}


def read_table(spark: SparkSession, name: str, location: str | None) -> DataFrame:
    """Read Parquet with the named table's schema, converting NaN to null.

    Return an empty DataFrame if ``location`` is ``None``.
    """
    column_types = TABLES[name]
    if location is None:
        return create_local_dataframe(spark, [], column_types)
    if lake.list_uncommitted_batches(spark, location):
        return lake.read_batches(spark, location, column_types).drop(lake.BATCH_COLUMN)
    return conform_to_schema(
        spark.read.schema(to_ddl(column_types)).parquet(
            location, recursiveFileLookup=True
        ),
        column_types,
    )


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables of a data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return read_table(self.spark, name, self.path(name))

    @property
    def feed(self) -> DataFrame:
        """The raw feed records, with values as unparsed strings."""
        return self.table("request_feed")

    @property
    def lake(self) -> DataFrame:
        """The requests ingested into the lake."""
        return self.table("request_lake")

    @property
    def warehouse(self) -> DataFrame:
        """The request history in the warehouse."""
        return self.table("request_warehouse")

    @property
    def tracts(self) -> DataFrame:
        """The current tract boundaries."""
        return self.table("tract_boundaries")

    @property
    def rules(self) -> CategoryRules:
        """The category rules."""
        return CategoryRules(self.table("category_rules"))
