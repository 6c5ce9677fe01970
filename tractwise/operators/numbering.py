"""Assign global row numbers without moving all rows into a single partition."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.workspace import materialize

_SKETCH_ACCURACY = 10_000
_QUANTILE_FRACTIONS = [2.0**exponent for exponent in range(-11, 0)]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_num"
) -> DataFrame:
    """Add a 1-based row number, sorted ascending by ``order_by`` with nulls first.

    Rows are range-partitioned, numbered within each partition, and offset by the row counts of the
    preceding partitions. Identical rows can span several partitions, which avoids skew.
    """
    order_by = [*order_by, *(column for column in df.columns if column not in order_by)]
    # Sort first so that tie-breaker ids are deterministic across task retries.
    partitioned = materialize(
        df.sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
        .repartitionByRange(*order_by, "_place")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return partitioned.select((F.col("_place") + offset).alias(output_col), *df.columns)


def add_batch_numbers(
    df: DataFrame, order_by: Sequence[str], size: int = 1_000
) -> DataFrame:
    """Add a 1-based ``row_num`` and a 0-based ``batch_no`` for batches of ``size`` rows."""
    if size < 1:
        raise ValueError("A batch holds at least one row.")
    batch_no = F.expr(f"(row_num - 1) DIV {size:d}").alias("batch_no")
    return add_row_numbers(df, order_by).select("row_num", batch_no, *df.columns)


def page(df: DataFrame, order_by: Sequence[str], offset: int, size: int) -> DataFrame:
    """Return ``size`` rows after skipping ``offset``, with their global row number as ``position``.

    The first sort column must be an integer. Its approximate quantiles, which have bounded error,
    give an upper bound for the page, so only rows up to that bound need to be sorted.
    """
    if offset < 0 or size < 0:
        raise ValueError("The offset and size of a page cannot be negative.")
    sort_key = F.col(order_by[0])
    count, quantiles = df.agg(
        F.count(sort_key),
        F.percentile_approx(sort_key, _QUANTILE_FRACTIONS, _SKETCH_ACCURACY),
    ).first()
    for fraction, quantile in zip(_QUANTILE_FRACTIONS, quantiles or ()):
        if (fraction - 2 / _SKETCH_ACCURACY) * count > offset + size:
            # Pad the bound: the sketch stores doubles, which lose precision on very large integers.
            df = df.filter(
                sort_key.isNull()
                | (sort_key <= min(quantile + int(math.ulp(quantile)), 2**63 - 1))
            )
            break
    numbered = add_row_numbers(df, order_by, "position")
    return numbered.filter(F.col("position").between(offset + 1, offset + size))
