"""Approximate distinct counts for any period from compact daily sketches.

Exact daily distinct counts are not additive across days, but HyperLogLog sketches can be merged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.dates import month_end_date
from tractwise.schema import DATE, REQUEST_ID, MONTH, NEIGHBORHOOD

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(requests: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of ids and addresses per neighborhood and day."""
    return (
        requests.dropna(subset=[NEIGHBORHOOD, DATE])
        .groupBy(NEIGHBORHOOD, DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(REQUEST_ID, _HLL_LG_CONFIG_K).alias("ids"),
            # HLL sketches ignore empty strings, so append a suffix to count empty addresses too.
            F.hll_sketch_agg(F.concat("address", F.lit(".")), _HLL_LG_CONFIG_K).alias(
                "addresses"
            ),
        )
    )


def estimate_period(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct counts per neighborhood from ``start_date`` to ``end_date``, inclusive."""
    in_period = daily_sketches.filter(F.col(DATE).between(start_date, end_date))
    return in_period.groupBy(NEIGHBORHOOD).agg(*_estimate_columns())


def estimate_months(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct counts per neighborhood, plus an all-time rollup with a null month."""
    by_month = daily_sketches.withColumn(MONTH, month_end_date(F.col(DATE)))
    grouping_sets = [[NEIGHBORHOOD, MONTH], [NEIGHBORHOOD]]
    return by_month.groupingSets(grouping_sets, NEIGHBORHOOD, MONTH).agg(
        *_estimate_columns()
    )


def _estimate_columns() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_requests"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("approx_addresses"),
    ]
