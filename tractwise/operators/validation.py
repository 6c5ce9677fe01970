"""Validate raw feed records, whose columns are all strings, and cast them to their target types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.parsing import (
    nan_to_null,
    parse_code,
    parse_decimal,
    parse_time,
)
from tractwise.operators.columns import drop_columns_like
from tractwise.schema import FEED_TYPES, REQUEST_ID, REQUESTED_AT, UPDATED_AT

# The feed adds its own metadata fields, whose names contain this character.
METADATA_MARKER = "@"

TIME_COLUMNS = (REQUESTED_AT, UPDATED_AT)
COORDINATE_COLUMNS = ("lat", "long")
TYPED_COLUMNS = (REQUEST_ID, *TIME_COLUMNS, *COORDINATE_COLUMNS)


def is_malformed(*columns: str) -> Column:
    """Return whether any of ``columns`` (default: all ``TYPED_COLUMNS``) fails to parse.

    The id is required. Timestamps may be null, and coordinates may be null or ``NaN``.
    """
    failed = F.lit(False)
    for name in columns or TYPED_COLUMNS:
        raw_value = F.col(name)
        if name == REQUEST_ID:
            failed |= parse_code(raw_value).isNull()
        elif name in TIME_COLUMNS:
            failed |= raw_value.isNotNull() & parse_time(raw_value).isNull()
        else:
            failed |= (
                raw_value.isNotNull()
                & (raw_value != "NaN")
                & parse_decimal(raw_value).isNull()
            )
    return failed


def rejection_reason() -> Column:
    """Build a message listing a record's invalid columns, such as ``malformed: lat, long``."""
    invalid_columns = (F.when(is_malformed(name), name) for name in TYPED_COLUMNS)
    return F.concat(F.lit("malformed: "), F.concat_ws(", ", *invalid_columns))


def parse_requests(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records with the id, timestamps and coordinates cast to their types.

    Metadata columns are dropped and all others pass through. With ``strict``, a malformed record
    fails the job; otherwise it is filtered out and available from :func:`malformed_records`.
    """
    is_valid = ~is_malformed()
    if strict:
        message = F.concat_ws(
            " ", F.lit("Record"), REQUEST_ID, F.lit("is"), rejection_reason()
        )
        is_valid = F.when(is_valid, True).otherwise(
            F.raise_error(message).cast("boolean")
        )
    return convert_types(drop_columns_like(records, METADATA_MARKER).filter(is_valid))


def convert_types(records: DataFrame) -> DataFrame:
    """Cast the id, timestamps and coordinates of already validated records."""
    casts = {name: F.col(name).try_cast(FEED_TYPES[name]) for name in TYPED_COLUMNS}
    casts |= {name: nan_to_null(casts[name]) for name in COORDINATE_COLUMNS}
    return records.withColumns(casts)


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the raw records that :func:`parse_requests` rejects, with a ``reason`` column."""
    return records.filter(is_malformed()).withColumn("reason", rejection_reason())


def validate_pulls(records: DataFrame) -> DataFrame:
    """Count each pull's malformed records by error type and flag if a strict load accepts it."""
    counts = records.groupBy("fetched_at").agg(
        F.count("*").alias("records"),
        F.count_if(is_malformed(REQUEST_ID)).alias("bad_ids"),
        F.count_if(is_malformed(*TIME_COLUMNS)).alias("bad_times"),
        F.count_if(is_malformed(*COORDINATE_COLUMNS)).alias("bad_coordinates"),
        F.count_if(is_malformed()).alias("malformed"),
    )
    return counts.withColumn("accepted", F.col("malformed") == 0)
