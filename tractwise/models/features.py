"""Features and naive baselines for request volume forecasts.

``counts`` must have ``requests`` for every value of ``key`` and every calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.analytics.choices import unpivot_columns
from tractwise.functions.dates import weekday_index
from tractwise.models.evaluation import rmse
from tractwise.schema import DATE, WEATHER_MEASURES


def lag_days(column: str, key: str, days: int) -> Column:
    """Return the series' value ``days`` days earlier, or null if there is too little history."""
    return F.lag(column, days).over(Window.partitionBy(key).orderBy(DATE))


def trailing_mean(column: str | Column, key: str, days: int) -> Column:
    """Return the series' mean over the previous ``days`` days, or null for a partial window."""
    window = Window.partitionBy(key).orderBy(DATE).rowsBetween(-days, -1)
    return F.when(F.count("*").over(window) == days, F.avg(column).over(window))


def build_forecast_features(
    counts: DataFrame, key: str, weather_forecasts: DataFrame
) -> DataFrame:
    """Add lag, calendar and weather features, using only data known before each day begins."""
    history = counts.withColumns(
        {
            "lag_1": lag_days("requests", key, 1),
            "lag_7": lag_days("requests", key, 7),
            "mean_28": trailing_mean("requests", key, 28),
            "dow_index": weekday_index(F.col(DATE)),
            "month": F.month(DATE),
        }
    )
    return history.join(weather_forecasts, DATE, "left").select(
        *history.columns, *WEATHER_MEASURES
    )


def backtest_baseline_forecasts(counts: DataFrame, key: str) -> DataFrame:
    """Compute errors for two same-weekday baselines: last week's value and the four-week mean."""
    weekly_lags = [lag_days("requests", key, days) for days in (7, 14, 21, 28)]
    baselines = {
        "last_week": weekly_lags[0].cast("double"),
        "four_week_mean": sum(weekly_lags) / len(weekly_lags),
    }
    error = F.col("forecast") - F.col("requests")
    return (
        counts.withColumns(baselines)
        .dropna(subset=list(baselines))
        .select(key, "requests", unpivot_columns(list(baselines), "method", "forecast"))
        .groupBy(key, "method")
        .agg(
            F.count("*").alias("days"),
            F.avg(F.abs(error)).alias("mae"),
            rmse(error).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )
