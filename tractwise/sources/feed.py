"""Read the paginated JSON feed.

Each page has a ``page_id``, a ``fetched_at`` timestamp and a ``body``, which should be a JSON array
with one object per record. A page with any other body is malformed and yields no records.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.parsing import null_unless, evaluate_once, parse_json
from tractwise.operators.cursors import is_since_cursor
from tractwise.operators.validation import (
    METADATA_MARKER,
    is_malformed,
    rejection_reason,
)
from tractwise.schema import FEED_COLUMNS
from tractwise.sources import files
from tractwise.sources.snapshot import TABLES, read_table
from tractwise.workspace import materialize

MALFORMED_PAGE_REASON = "broken page: not a JSON array of objects"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Captures the text up to the next number that the JSON parser would reformat, then that number.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Matches the end of any such number. This pre-check is much cheaper than tokenizing strings.
_LOSSY_NUMBER_SUFFIX_PATTERN = r"[.eE+-]\d++\s*+[,\]}]"
# The first character of each JSON type, after every string has been prefixed with "s".
_JSON_TYPE_PATTERNS = {
    "array": r"\[",
    "boolean": "[tf]",
    "number": "[-0-9]",
    "object": r"\{",
    "string": "s",
}


@dataclass(frozen=True)
class PagedFeed:
    """Parser that turns batch or streaming pages into records with the given string ``columns``.

    JSON strings yield their text. Other values yield compact JSON, with the original number
    formatting preserved. Missing keys become null and undeclared keys are dropped.
    """

    pages: DataFrame
    columns: Sequence[str] = FEED_COLUMNS

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "PagedFeed":
        """Load the request pages stored at a location."""
        return cls(read_table(spark, "feed_pages", location))

    def records(self, since: str | None = None) -> DataFrame:
        """Return one row per record, with its ``page_id`` and 1-based ``record_no`` in the page.

        If ``since`` (``yyyy-MM-ddTHH:mm:ss``) is given, only records requested at or after that
        time are returned.
        """
        exploded_df = self.pages.select(
            "page_id", F.posexplode(self._parsed()).alias("index", "record")
        )
        records_df = exploded_df.select(
            "page_id", (F.col("index") + 1).alias("record_no"), "record.*"
        )
        return records_df.filter(is_since_cursor(since))

    def broken_pages(self) -> DataFrame:
        """Return the pages that cannot be parsed, with a ``reason``."""
        return self.pages.filter(self._parsed().isNull()).withColumn(
            "reason", F.lit(MALFORMED_PAGE_REASON)
        )

    def entries(self) -> DataFrame:
        """Return records and malformed pages in one pass. Only the latter have a ``reason``."""
        pages_df = self.pages.withColumn("records", self._parsed())
        is_malformed_page = F.col("records").isNull()
        exploded_df = pages_df.select(
            "page_id",
            "fetched_at",
            "records",
            F.when(is_malformed_page, F.col("body")).alias("body"),
            F.when(is_malformed_page, MALFORMED_PAGE_REASON).alias("reason"),
        ).select("*", F.posexplode_outer("records").alias("index", "record"))
        record_no = (F.col("index") + 1).alias("record_no")
        return exploded_df.filter("index IS NOT NULL OR reason IS NOT NULL").select(
            "page_id", record_no, "fetched_at", "record.*", "body", "reason"
        )

    def discover_schema(self) -> DataFrame:
        """Profile each observed key: its counts, JSON types, and first and last seen times."""
        tagged_body = F.regexp_replace("body", _JSON_STRING_PATTERN, '"s$1"')
        records_df = self.pages.select(
            "fetched_at",
            F.explode(_parse_objects(tagged_body, "map<string, string>")).alias(
                "record"
            ),
        )
        # Duplicate keys within a record are counted once, using the last value.
        keys = F.reverse(F.map_keys("record"))
        values = F.reverse(F.map_values("record"))
        last_value = F.element_at(
            "values", F.array_position("keys", F.col("key")).cast("int")
        )
        fields_df = (
            records_df.select("fetched_at", keys.alias("keys"), values.alias("values"))
            .withColumn("key", F.explode(F.array_distinct("keys")))
            .withColumns(
                {"column_name": F.substr("key", F.lit(2)), "value": last_value}
            )
        )
        json_types = (
            F.when(F.bool_or(F.left("value", F.lit(1)).rlike(pattern)), json_type)
            for json_type, pattern in _JSON_TYPE_PATTERNS.items()
        )
        column_name = F.col("column_name")
        return fields_df.groupBy(column_name).agg(
            F.count("*").alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.concat_ws(",", *json_types).alias("kinds"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            column_name.contains(METADATA_MARKER).alias("dropped"),
            column_name.isin(*self.columns).alias("declared"),
        )

    def _parsed(self) -> Column:
        fields_ddl = ", ".join(f"`{name}`: string" for name in self.columns)

        def map_fields(record: Column, func: Callable[[Column], Column]) -> Column:
            return F.struct(*(func(record[name]).alias(name) for name in self.columns))

        return _parse_objects_lossless(
            F.col("body"), f"struct<{fields_ddl}>", map_fields
        )


def explode_records_as_maps(pages_df: DataFrame) -> DataFrame:
    """Return one row per record, with all its keys and string values in the ``record`` map."""

    def map_values(record: Column, func: Callable[[Column], Column]) -> Column:
        return F.transform_values(record, lambda _, value: func(value))

    records = _parse_objects_lossless(F.col("body"), "map<string, string>", map_values)
    return pages_df.select(F.explode(records).alias("record"))


def count_page_records(body: Column) -> Column:
    """Return the number of records in a page, or null if the page is malformed."""
    return F.array_size(_parse_objects(body, "struct<any_key: string>")).cast("bigint")


def _parse_objects(body: Column, element_type: str) -> Column:
    return null_unless(
        parse_json(body, f"array<{element_type}>"),
        lambda items: F.forall(items, F.isnotnull),
    )


def _parse_objects_lossless(
    body: Column, element_type: str, map_values: Callable[..., Column]
) -> Column:
    """Parse like ``_parse_objects``, but without reformatting ``0.0001`` as ``1.0E-4``.

    Such numbers pass through the parser as strings prefixed with a sentinel, a hash of the body.
    """

    def parse_with_sentinel(sentinel: Column) -> Column:
        quoted_body = F.regexp_replace(
            body, _LOSSY_NUMBER_PATTERN, F.concat(F.lit('$1"'), sentinel, F.lit('$2"'))
        )
        sentinel_pattern = F.concat(F.lit('"'), sentinel, F.lit('([^"]*)"|^'), sentinel)

        def strip_sentinel(value: Column) -> Column:
            stripped = F.regexp_replace(value, sentinel_pattern, "$1")
            return F.when(value.contains(sentinel), stripped).otherwise(value)

        def parse_records(text: Column) -> Column:
            records = _parse_objects(text, element_type)
            restored = F.transform(
                records, lambda record: map_values(record, strip_sentinel)
            )
            return F.when(text == body, records).otherwise(restored)

        return evaluate_once(
            F.when(body.rlike(_LOSSY_NUMBER_SUFFIX_PATTERN), quoted_body).otherwise(
                body
            ),
            parse_records,
        )

    return evaluate_once(
        F.concat(F.lit("#"), F.hex(F.xxhash64(body))), parse_with_sentinel
    )


def add_reject_reasons(entries_df: DataFrame) -> DataFrame:
    """Set ``reason`` on malformed records too, so it is null if and only if a row is loadable."""
    reason = F.when(is_malformed(), rejection_reason())
    if "reason" in entries_df.columns:
        reason = F.coalesce("reason", reason)
    return entries_df.withColumn("reason", reason)


def read_entries(
    spark: SparkSession, location: str, since: str | None = None
) -> DataFrame:
    """Read the raw pages or records fetched to a location, and add rejection reasons.

    Well-formed records from before ``since`` are filtered out. The result is materialized, so the
    location is read and validated only once.
    """
    return materialize(scan_entries(spark, location, since))


def scan_entries(
    spark: SparkSession, location: str, since: str | None = None
) -> DataFrame:
    """Return the rows of ``read_entries`` lazily, so file filters are pushed down to the scan."""
    if has_raw_pages(spark, location):
        entries_df = PagedFeed.at(spark, location).entries()
    else:
        entries_df = read_table(spark, "request_feed", location)
    return add_reject_reasons(entries_df).filter(
        is_since_cursor(since) | F.col("reason").isNotNull()
    )


def read_boundaries(spark: SparkSession, location: str) -> DataFrame:
    """Read tract boundaries from a table, or from the most recent fetch of raw pages."""
    if not has_raw_pages(spark, location):
        return read_table(spark, "tract_boundaries", location)
    pages_df = read_table(spark, "feed_pages", location)
    latest_df = pages_df.filter(
        F.col("fetched_at") == pages_df.agg(F.max("fetched_at")).scalar()
    )
    return parse_tract_boundaries(latest_df)


def parse_tract_boundaries(pages_df: DataFrame) -> DataFrame:
    """Parse raw pages into tract boundary records."""
    columns = tuple(TABLES["tract_boundaries"])
    return PagedFeed(pages_df, columns).records().select(*columns)


def has_raw_pages(spark: SparkSession, location: str) -> bool:
    """Return whether a location holds raw pages rather than records. True if it is empty."""
    if not files.list_data_entries(spark, location):
        return True
    return "body" in spark.read.parquet(location, recursiveFileLookup=True).columns
