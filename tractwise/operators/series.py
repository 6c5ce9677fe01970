"""Aggregate, smooth, scale and reshape count series.

These windows run over pre-aggregated data: a series has one row per date, regardless of the
underlying request volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.schema import DATE
from tractwise.workspace import materialize

VALUE_COLUMN = "agg_value"
_MAX_FRAME_ROWS = 1 << 40


def aggregate(df: DataFrame, keys: Sequence[str], how: str, measure: str) -> DataFrame:
    """Return the ``sum`` or ``mean`` of a measure as ``agg_value``, dropping rows with null keys.

    Null values are ignored; an all-null group has a sum of 0 and a null mean.
    """
    agg_exprs = {"sum": F.coalesce(F.sum(measure), F.lit(0)), "mean": F.avg(measure)}
    if how not in agg_exprs:
        raise ValueError(f"Unknown aggregate {how!r}; choose 'sum' or 'mean'.")
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(agg_exprs[how].alias(VALUE_COLUMN))
    )


def moving_average(
    keys: Sequence[str],
    window_size: int | Column,
    value_column: str = VALUE_COLUMN,
    order_by: str = DATE,
) -> Column:
    """Average the last ``window_size`` rows of each series; null until that many values exist.

    The window spans rows, not days: date gaps are not filled. ``window_size`` may be a column with
    one positive value per series.
    """
    series_window = Window.partitionBy(*keys).orderBy(order_by)
    if isinstance(window_size, Column):
        # Frame bounds must be constant, so scale row numbers to fit ``window_size`` rows per frame.
        scaled_row_number = F.row_number().over(series_window) * F.ceil(
            F.lit(_MAX_FRAME_ROWS) / window_size
        )
        frame = (
            Window.partitionBy(*keys)
            .orderBy(scaled_row_number)
            .rangeBetween(1 - _MAX_FRAME_ROWS, 0)
        )
    elif window_size < 1:
        raise ValueError("A moving average spans at least one row.")
    else:
        frame = series_window.rowsBetween(1 - window_size, 0)
    return F.when(
        F.count(value_column).over(frame) == window_size,
        F.avg(value_column).over(frame),
    )


def z_score(keys: Sequence[str], value_column: str = VALUE_COLUMN) -> Column:
    """Standardize each series using its population standard deviation; 0 for a constant series."""
    series_window = Window.partitionBy(*keys)
    has_variance = F.min(value_column).over(series_window) < F.max(value_column).over(
        series_window
    )
    deviation = F.col(value_column) - F.avg(value_column).over(series_window)
    scaled = F.try_divide(deviation, F.stddev_pop(value_column).over(series_window))
    return F.when(has_variance, scaled).when(F.col(value_column).isNotNull(), 0.0)


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    pivot_column: str,
    value_column: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per label, without aggregating values.

    Missing cells are null, and duplicate rows for a cell fail the job.
    """

    def pivot_label(label: str) -> Column:
        matches_label = F.col(pivot_column) == label
        duplicate_error = F.raise_error(
            f"More than one {value_column} for {pivot_column} = {label!r} in one row."
        )
        cell_value = F.max(F.when(matches_label, F.col(value_column)))
        return (
            F.when(F.count_if(matches_label) > 1, duplicate_error)
            .otherwise(cell_value)
            .alias(label)
        )

    return df.groupBy(*index).agg(*map(pivot_label, labels))


def fill_calendar(
    counts: DataFrame,
    keys: Sequence[str],
    date_column: str,
    value_column: str,
    step_days: int = 1,
) -> DataFrame:
    """Zero-fill the missing dates of every series over the input's full date range.

    Rows with a null key extend the date range but do not form a series.
    """
    counts = materialize(counts)
    calendar = counts.agg(
        F.sequence(
            F.min(date_column), F.max(date_column), F.expr(f"INTERVAL {step_days} DAY")
        )
    )
    series = (
        counts.select(*keys)
        .dropna()
        .distinct()
        .withColumn(date_column, calendar.scalar())
    )
    date_spine = series.withColumn(date_column, F.explode(date_column))
    return date_spine.join(counts, [*keys, date_column], "left").fillna(
        0, [value_column]
    )
