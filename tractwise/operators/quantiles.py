"""Quantiles for groups of any size. Spark's ``percentile`` holds a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.operators.joins import broadcast_if_few, lookup_join

# Values in the same bucket differ by about 0.1%.
_BUCKETS_PER_DOUBLING = 1_000


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a non-null value, and one column per ``quantiles`` entry.

    ``histogram`` holds each value's frequency per group in ``count_column``; it is read twice. For
    a group's n sorted values, quantile p is the value at zero-based rank p * (n - 1), interpolated
    linearly.

    Values are first counted in narrow log-scale buckets. The counts identify the buckets that
    contain the target ranks, and only those are sorted.
    """
    value = F.col(value_column)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_DOUBLING)
    counts = histogram.filter(value.isNotNull()).select(
        *keys, value_column, F.col(count_column).alias("_times"), bucket.alias("_slot")
    )

    group_window = Window.partitionBy(*keys)
    positions = {
        name: probability * (F.col("_total") - 1)
        for name, probability in quantiles.items()
    }
    ranks = F.array(
        *(
            round_func(position)
            for position in positions.values()
            for round_func in (F.floor, F.ceil)
        )
    )
    target_buckets = broadcast_if_few(
        counts.groupBy(*keys, "_slot")
        .agg(F.sum("_times").alias("_size"))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn(
            "_start",
            F.sum("_size").over(group_window.orderBy("_slot")) - F.col("_size"),
        )
        .filter(F.exists(ranks, lambda rank: _contains_rank("_start", "_size", rank)))
    )

    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(value_column)
    ranked = lookup_join(counts, target_buckets, [*keys, "_slot"], "inner").withColumn(
        "_rank", F.col("_start") + F.sum("_times").over(bucket_window) - F.col("_times")
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(
            F.when(_contains_rank("_rank", "_times", F.floor(position)), value)
        )
        upper = F.max(
            F.when(_contains_rank("_rank", "_times", F.ceil(position)), value)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def binned_quantiles(
    value: Column, probabilities: Sequence[float], bin_width: float = 0.01
) -> Column:
    """Aggregate the quantiles of a narrow-range value, rounded to the nearest ``bin_width``.

    Keeps one count per bin. Unlike a sketch, the result does not depend on row order.
    """
    return F.percentile(F.rint(value / bin_width) * bin_width, list(probabilities))


def _contains_rank(start_column: str, length_column: str, rank: Column) -> Column:
    return (rank >= F.col(start_column)) & (
        rank < F.col(start_column) + F.col(length_column)
    )
