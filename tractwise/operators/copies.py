"""Deduplicate and compare the versions of a request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.dates import hours_between
from tractwise.functions.parsing import parse_time
from tractwise.operators.joins import lookup_join
from tractwise.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_TYPES,
    REQUEST_ID,
    REQUESTED_AT,
    UPDATED_AT,
)

# Keep the latest update; break ties by the greatest values in column order. Nulls sort lowest.
_PRECEDENCE_COLUMNS = (
    UPDATED_AT,
    *(name for name in BUSINESS_COLUMNS if name not in (REQUEST_ID, UPDATED_AT)),
)
_MAX_SHORT_TIE_BREAKERS = 6
_BITMAP_WORDS = 1 << 21


def latest_record_agg(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns a struct containing ``columns`` of an id's latest record."""
    return F.max(F.struct(*_ordering_columns(columns)))


def get_latest_records(requests: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest record for each id. NaNs must already be converted to null.

    Uses an aggregate rather than a window so that map-side partial aggregation prevents skew, even
    for an id with millions of duplicates. Tie-breaker columns, which include long text fields, are
    shuffled only for the few ids that have ties.
    """

    def deduplicate_with_tie_breakers(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(REQUEST_ID).agg(
            latest_record_agg(columns).alias("copy")
        )
        return deduplicated.select(REQUEST_ID, *(f"copy.{name}" for name in columns))

    if len(set(_ordering_columns(columns)) - set(columns)) <= _MAX_SHORT_TIE_BREAKERS:
        return deduplicate_with_tie_breakers(requests)
    # An id's latest records have identical values if their max and min hashes are equal.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    values = F.struct(*columns).alias("copy")
    latest = requests.groupBy(REQUEST_ID).agg(
        F.max(F.struct(UPDATED_AT, row_hash.alias("digest"), values)).alias("top"),
        F.max(F.struct(UPDATED_AT, F.bitwise_not(row_hash).alias("digest"))).alias(
            "bottom"
        ),
    )
    hashes_match = F.col("top.digest") == F.bitwise_not("bottom.digest")
    tied_ids = latest.filter(~hashes_match).select(REQUEST_ID)
    resolved = lookup_join(
        deduplicate_with_tie_breakers(_prefilter_by_ids(requests, tied_ids)),
        tied_ids,
        [REQUEST_ID],
        "left_semi",
    )
    return (
        latest.filter(hashes_match)
        .select(REQUEST_ID, "top.copy.*")
        .unionByName(resolved)
    )


def _ordering_columns(columns: Sequence[str]) -> Sequence[str]:
    """Return the precedence columns up to the last one requested; the rest cannot affect results."""
    return _PRECEDENCE_COLUMNS[
        : max(_PRECEDENCE_COLUMNS.index(name) for name in columns) + 1
    ]


def _prefilter_by_ids(requests: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``requests`` to ``ids`` without shuffling it, allowing some false positives.

    The ids are hashed into a fixed-size bitmap, which is safe to broadcast for any number of ids.
    """
    word_index = F.expr(f"pmod(xxhash64({REQUEST_ID}) >> 6, {_BITMAP_WORDS}) AS _word")
    bit_mask = F.expr(f"1L << int(xxhash64({REQUEST_ID}) & 63)")
    bitmap = ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = requests.select("*", word_index).join(F.broadcast(bitmap), "_word")
    return joined.filter(F.col("_bits").bitwiseAND(bit_mask) != 0)


def fingerprint(columns: Sequence[str] = BUSINESS_COLUMNS) -> Column:
    """Hash the full column values with SHA-256 to compare records without shuffling long text."""
    # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
    values = [
        (
            (F.col(name) + 0.0).alias(name)
            if BUSINESS_TYPES.get(name) == "double"
            else name
        )
        for name in columns
    ]
    serialized = F.to_json(
        F.struct(*values), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return F.unhex(F.sha2(serialized, 256))


def close_time() -> Column:
    """Return the parsed ``closed_date``, or null if it is invalid or precedes the request time."""
    closed_at = parse_time(F.col("closed_date"))
    return F.when(closed_at >= F.col(REQUESTED_AT), closed_at)


def hours_to_close() -> Column:
    """Return the hours from request time to close time, or null if there is no valid close time."""
    return hours_between(F.col(REQUESTED_AT), close_time())
