"""Time and id cursors (high-water marks) for incremental loads.

Both are derived from the stored data, so there is no separate state to get out of sync.
An empty table has no cursor, in which case all records are treated as new.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.dates import cursor_text, timestamp_ntz_literal
from tractwise.functions.parsing import parse_time
from tractwise.schema import REQUEST_ID, REQUESTED_AT


def time_cursor(lake: DataFrame, lookback_days: int = 0) -> str | None:
    """Return the latest request time minus ``lookback_days``, as ``yyyy-MM-ddTHH:mm:ss``."""
    cursor_time = F.max(REQUESTED_AT) - F.make_dt_interval(F.lit(lookback_days))
    return lake.agg(cursor_text(cursor_time)).first()[0]


def id_cursor(warehouse: DataFrame) -> int | None:
    """Return the highest stored request id."""
    return warehouse.agg(F.max(REQUEST_ID)).first()[0]


def is_since_cursor(cursor: str | None) -> Column:
    """Build a predicate for raw, unparsed records requested at or after the time cursor."""
    if cursor is None:
        return F.lit(True)
    return parse_time(F.col(REQUESTED_AT)) >= timestamp_ntz_literal(cursor)


def after_id(df: DataFrame, cursor: int | None) -> DataFrame:
    """Filter to ids strictly greater than the cursor. The predicate is pushed down to the scan."""
    return df if cursor is None else df.filter(F.col(REQUEST_ID) > cursor)
