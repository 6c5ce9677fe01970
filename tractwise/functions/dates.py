"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) values.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(time: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret a ``datetime`` as local time."""
    return F.lit(None if time is None else str(time)).cast("timestamp_ntz")


def request_date(time: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return time.cast("date")


def weekday_index(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(date))


def weekday_index_of_name(name: Column) -> Column:
    """Map a weekday name to 1 (``Monday``) through 7 (``Sunday``), or null if unrecognized."""
    return F.nullif(F.array_position(F.lit(list(WEEKDAY_NAMES)), name), F.lit(0)).cast(
        "int"
    )


def weekday_label(name: Column) -> Column:
    """Return a label that sorts in weekday order, such as ``1 - Monday``."""
    return F.concat(weekday_index_of_name(name).cast("string"), F.lit(" - "), name)


def week_end_date(date: Column) -> Column:
    """Return the Sunday on or after the date."""
    return F.date_add(date, 6 - F.weekday(date))


def month_end_date(date: Column) -> Column:
    """Return the last day of the date's month."""
    return F.last_day(date)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal, assuming 24-hour days."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def time_bucket(time: Column, bucket_width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. Adjacent buckets differ by 1."""
    elapsed = time - F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.lit(bucket_width))


def cursor_text(time: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-ddTHH:mm:ss``, truncating fractional seconds."""
    return F.translate(_truncate_to_seconds(time), " ", "T")


def batch_name(time: Column) -> Column:
    """Format the timestamp as path-safe ``yyyy-MM-dd_HH-mm-ss``, truncating fractional seconds."""
    return F.translate(_truncate_to_seconds(time), " :", "_-")


def _truncate_to_seconds(time: Column) -> Column:
    return F.substring_index(time.cast("string"), ".", 1)
