"""Daily weather and its relationship to request volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.analytics.choices import unpivot_columns
from tractwise.functions.dates import weekday_index
from tractwise.functions.parsing import finite_or_null
from tractwise.operators.regression import fit_series
from tractwise.schema import DATE, WEATHER_MEASURES


def get_latest_observations(reports_df: DataFrame) -> DataFrame:
    """Return the latest observation for each date, so corrections supersede earlier reports."""
    return _get_latest_reports(reports_df.filter("kind = 'observed'"))


def get_latest_forecasts(reports_df: DataFrame) -> DataFrame:
    """Return the latest forecast for each date, among those issued before that date."""
    issued_in_advance = F.col("issued_at").cast("date") < F.col("weather_date")
    return _get_latest_reports(
        reports_df.filter("kind = 'forecast'").filter(issued_in_advance)
    )


def _get_latest_reports(reports_df: DataFrame) -> DataFrame:
    latest_report = F.max_by(
        F.struct(*WEATHER_MEASURES), F.struct("issued_at", "report_id")
    )
    per_date_df = reports_df.groupBy(F.col("weather_date").alias(DATE)).agg(
        latest_report.alias("report")
    )
    return per_date_df.select(DATE, "report.*")


def compute_weather_correlation(
    counts_df: DataFrame,
    key: str,
    weather_df: DataFrame,
    lags: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Compute the Pearson correlation of daily counts with each weather measure at each lag."""
    pairs_df = (
        counts_df.withColumn("lag_days", F.explode(F.lit(list(lags))))
        .withColumn(DATE, F.date_sub(DATE, "lag_days"))
        .join(weather_df, DATE, "left")
        .select(
            key,
            unpivot_columns(WEATHER_MEASURES, "measure", "value"),
            "lag_days",
            "requests",
        )
    )
    value = finite_or_null(F.col("value"))
    count = F.when(value.isNotNull(), F.col("requests"))
    both_vary = (F.min(value) < F.max(value)) & (F.min(count) < F.max(count))
    pearson = F.try_divide(
        F.covar_pop(value, count), F.stddev_pop(value) * F.stddev_pop(count)
    )
    return pairs_df.groupBy(key, "measure", "lag_days").agg(
        F.count(value).alias("days"), F.when(both_vary, pearson).alias("correlation")
    )


def estimate_weather_effects(
    counts_df: DataFrame, key: str, weather_df: DataFrame
) -> DataFrame:
    """Regress daily requests on precipitation (mm), temperature (C) and a weekend flag, per key."""
    features = {
        "per_mm": F.col("precipitation_mm"),
        "per_degree": F.col("temperature_c"),
        "weekend_effect": (weekday_index(F.col(DATE)) >= 6).cast("double"),
    }
    training_df = counts_df.join(weather_df, DATE, "left").withColumn(
        "features", F.array(*features.values())
    )
    coefficients = (
        F.col("weights")[index].alias(name) for index, name in enumerate(features)
    )
    return fit_series(training_df, key, "requests").select(
        key, "days", "intercept", *coefficients, "r_squared"
    )
