"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.schema import REQUEST_ID
from tractwise.workspace import materialize

# A million short keys produce a hash table of a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
# Maximum id ranges pushed down to a scan, and the number of equal-width buckets used to build them.
_SCAN_RANGES, _STRETCHES = 32, 4_096


def broadcast_if_few(
    keys: DataFrame, count: int | None = None, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Hint a broadcast join for a narrow table, or a sort-merge join above ``limit`` rows.

    ``count`` is an upper bound on the row count. If omitted, the table is materialized and counted,
    because the planner's estimates are unreliable after an aggregate or a generator.
    """
    if count is None:
        keys = materialize(keys)
        count = keys.count()
    return keys.hint("broadcast" if count <= limit else "merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on the shared ``keys`` columns using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled for
    the join itself. A regular join to an aggregate on the same keys reuses the aggregate's shuffle,
    leaving the skewed key in one task. A null-safe join always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def rows_sharing_ids(
    table: DataFrame,
    batch: DataFrame,
    max_broadcast: int = MAX_BROADCAST_KEYS,
    key: str = REQUEST_ID,
) -> DataFrame:
    """Semi-join a large stored table to ``batch`` on the integer column ``key``.

    Ids increase over time, so filtering on the batch's id ranges lets the scan skip most files; a
    late-arriving id only adds one more range. For a small batch, the ids are broadcast and the
    table is not shuffled. ``batch`` is read three times.
    """
    id_count, min_id, max_id = batch.agg(F.count(key), F.min(key), F.max(key)).first()
    if id_count == 0:
        return table.limit(0)
    bucket = F.expr(f"{key} DIV {(max_id - min_id) // _STRETCHES + 1}L")
    bucket_bounds = batch.groupBy(bucket).agg(F.min(key), F.max(key)).dropna()
    id_ranges = sorted(row[1:] for row in bucket_bounds.collect())
    range_filter = " OR ".join(
        f"{key} BETWEEN {low}L AND {high}L" for low, high in _merge_ranges(id_ranges)
    )
    ids = broadcast_if_few(batch.select(key).distinct(), id_count, max_broadcast)
    return lookup_join(table.filter(range_filter), ids, [key], "left_semi")


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_SCAN_RANGES`` ranges, keeping only the widest gaps."""
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _SCAN_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[0::2], bounds[1::2]))
