"""Time series and seasonal profiles aggregated from mart counts.

Days without requests have no row and are not treated as zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.analytics.choices import (
    CATEGORY,
    explode_category_choices,
    unpivot_columns,
)
from tractwise.functions.dates import weekday_index_of_name, weekday_label
from tractwise.operators.categories import SERVICE_CATEGORIES
from tractwise.operators.series import (
    VALUE_COLUMN,
    aggregate,
    moving_average,
    pivot_wide,
    z_score,
)
from tractwise.schema import (
    AGENCY_CATEGORY,
    REQUEST_COUNT,
    DATE,
    NEIGHBORHOOD,
    SERVICE_CATEGORY,
    TRACT,
    WEEKDAY,
)

TREND_SLICES = (AGENCY_CATEGORY, NEIGHBORHOOD, SERVICE_CATEGORY)


def build_trend_lines(
    geo_mart: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute daily totals and moving averages for every category choice and slice dimension."""
    series_keys = [CATEGORY, "trend_slice", "slice_value"]
    slices = unpivot_columns(TREND_SLICES, "trend_slice", "slice_value")
    sliced = explode_category_choices(geo_mart).select(
        CATEGORY, slices, DATE, REQUEST_COUNT
    )
    moving_avgs = {
        f"{VALUE_COLUMN}_ma_{size}": moving_average(series_keys, size)
        for size in window_sizes
    }
    return aggregate(sliced, [*series_keys, DATE], "sum", REQUEST_COUNT).withColumns(
        moving_avgs
    )


def compute_weekday_profile(
    daily_mart: DataFrame,
    categories: Sequence[str] = SERVICE_CATEGORIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a weekday-by-category matrix of mean daily volume, as z-scores within each category."""
    series_keys = [*by, SERVICE_CATEGORY]
    per_date = aggregate(
        daily_mart, [*series_keys, DATE, WEEKDAY], "sum", REQUEST_COUNT
    )
    scores = aggregate(
        per_date, [*series_keys, WEEKDAY], "mean", VALUE_COLUMN
    ).withColumns(
        {"map_index": weekday_label(F.col(WEEKDAY)), "z_score": z_score(series_keys)}
    )
    return pivot_wide(
        scores, [*by, "map_index"], SERVICE_CATEGORY, "z_score", categories
    )


def compute_month_weekday_means(geo_mart: DataFrame) -> DataFrame:
    """Compute each neighborhood's mean daily volume by month of the year and weekday."""
    per_date = aggregate(geo_mart, [NEIGHBORHOOD, DATE, WEEKDAY], "sum", REQUEST_COUNT)
    dow_index = weekday_index_of_name(F.col(WEEKDAY)).alias("dow_index")
    return per_date.groupBy(
        NEIGHBORHOOD, F.month(DATE).alias("month"), dow_index, WEEKDAY
    ).agg(
        F.count("*").alias("days"),
        F.sum(VALUE_COLUMN).alias("sum_requests"),
        F.avg(VALUE_COLUMN).alias("mean_requests"),
    )


def standardize_series(geo_mart: DataFrame, area_col: str = TRACT) -> DataFrame:
    """Return each area's daily volume and z-score, so areas of different sizes are comparable."""
    return aggregate(geo_mart, [area_col, DATE], "sum", REQUEST_COUNT).withColumn(
        "z_score", z_score([area_col])
    )


def pivot_categories(
    mart: DataFrame, categories: Sequence[str] = SERVICE_CATEGORIES
) -> DataFrame:
    """Pivot a mart to wide format, with one count column per service category."""
    index_cols = [
        name
        for name in mart.columns
        if name not in (SERVICE_CATEGORY, WEEKDAY, REQUEST_COUNT)
    ]
    return pivot_wide(mart, index_cols, SERVICE_CATEGORY, REQUEST_COUNT, categories)
