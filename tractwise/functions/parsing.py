"""Strict parsing of strings into numbers, timestamps and JSON values.

Spark's casts trim whitespace and accept signs, exponents and partial dates. These parsers require
a full match of the expected format and return null otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_PATTERN = r"\A[0-9]{1,18}\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_code(text: Column, strict: bool = False) -> Column:
    """Parse an id or tract code of 1 to 18 digits. With ``strict``, raise on malformed input."""
    value = F.when(text.rlike(CODE_PATTERN), text.try_cast("bigint"))
    if strict:
        return value.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit("Not numeric: "), text))
        )
    return value


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional minus sign and fractional part as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp with up to six fractional digits."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_json(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, or return null unless it is exactly one complete JSON value.

    ``from_json`` alone ignores trailing content and coerces an object to a single-element array. To
    reject both, the text is parsed as the first value of a two-entry wrapper object. The second key
    is the text's own MD5 hash, so the input cannot forge it to close the wrapper early.
    """

    def parse_wrapped(value: Column) -> Column:
        wrapped_json = F.concat(
            F.lit('{"":'), value, F.lit(',"'), F.md5(value), F.lit('":null}')
        )
        entries = F.from_json(
            wrapped_json, f"map<string, {data_type}>", _STRICT_JSON_OPTIONS
        )
        expected_keys = F.array(F.lit(""), F.md5(value))
        return null_unless(entries, lambda parsed: F.map_keys(parsed) == expected_keys)[
            ""
        ]

    return evaluate_once(text, parse_wrapped)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, else null. ``value`` is evaluated once."""
    return F.get(F.filter(F.array(value), predicate), 0)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every other number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)
