"""Multi-week forecasts based on each series' own history.

Small areas have too few requests for stable estimates, so both models pool data across areas.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.dates import week_end_date
from tractwise.operators.quantiles import binned_quantiles
from tractwise.operators.series import fill_calendar
from tractwise.schema import DATE, WEEK
from tractwise.workspace import materialize

_LEVEL_HALF_LIFE_DAYS = 21
# Request count at which an area's own estimate and the citywide estimate have equal weight.
_POOLING_REQUESTS = 1_000

_QUANTILES = {"low": 0.1, "forecast": 0.5, "high": 0.9}
_LEVEL_WEEKS = 8
_MIN_LEVEL_WEEKS = 4
# Number of backtest errors at which the empirical and normal quantiles have equal weight.
_POOLING_ERRORS = 30


def daily_forecast(
    counts: DataFrame, key: str, holdout_days: int = 28, future_days: int = 14
) -> DataFrame:
    """Forecast the last ``holdout_days`` from earlier days, and future days from the full history.

    A forecast is the product of the area's long-run mean, a weekday factor and the drift of the
    recent level. Both factors are shrunk towards their citywide values. ``baseline`` is the area's
    unweighted mean for the weekday. A series shorter than ``2 * holdout_days`` produces no rows.
    """
    series_window = Window.partitionBy(key)
    stages = F.array(
        F.struct(F.lit("holdout"), F.lit(holdout_days), F.lit(holdout_days)),
        F.struct(F.lit("future"), F.lit(0), F.lit(future_days)),
    )
    decay_weight = F.pow(0.5, F.datediff("origin", DATE) / _LEVEL_HALF_LIFE_DAYS)
    weekday_stats = (
        counts.withColumns(
            {
                "last": F.max(DATE).over(series_window),
                "days": F.count("*").over(series_window),
            }
        )
        .filter(F.col("days") >= 2 * holdout_days)
        .select("*", F.inline(stages).alias("stage", "hidden", "horizon"))
        .withColumn("origin", F.date_sub("last", "hidden"))
        .filter(F.col(DATE) <= F.col("origin"))
        .groupBy(key, "stage", "origin", "horizon", F.weekday(DATE).alias("weekday"))
        .agg(
            F.avg("requests").alias("baseline"),
            F.sum("requests").alias("seen"),
            (F.sum(decay_weight * F.col("requests")) / F.sum(decay_weight)).alias(
                "recent"
            ),
            F.sum(decay_weight * F.col("requests")).alias("seen_recently"),
        )
    )

    # These window partitions hold only seven rows per area.
    area_window = Window.partitionBy("stage", key)
    city_window = Window.partitionBy("stage")
    level = F.avg("baseline").over(area_window)
    city_weekday_mean = F.avg("baseline").over(Window.partitionBy("stage", "weekday"))
    weekday_factor = _shrink_to_pooled(
        own=F.try_divide("baseline", level),
        pooled=F.try_divide(city_weekday_mean, F.avg("baseline").over(city_window)),
        requests=F.sum("seen").over(area_window) / 7,
    )
    drift = _shrink_to_pooled(
        own=F.try_divide(F.avg("recent").over(area_window), level),
        pooled=F.try_divide(
            F.avg("recent").over(city_window), F.avg("baseline").over(city_window)
        ),
        requests=F.sum("seen_recently").over(area_window),
    )
    forecast_dates = F.sequence(
        F.date_add("origin", 1), F.date_add("origin", "horizon")
    )
    return (
        weekday_stats.withColumn("forecast", level * weekday_factor * drift)
        .withColumn(DATE, F.explode(forecast_dates))
        .filter(F.weekday(DATE) == F.col("weekday"))
        .join(counts, [key, DATE], "left")
        .withColumnsRenamed({DATE: "forecast_date", "requests": "actual"})
        .select(key, "forecast_date", "stage", "actual", "forecast", "baseline")
    )


def _shrink_to_pooled(own: Column, pooled: Column, requests: Column) -> Column:
    weight = requests / (requests + _POOLING_REQUESTS)
    return F.coalesce(weight * own + (1 - weight) * pooled, F.lit(1.0))


def full_week_counts(requests: DataFrame, key: str) -> DataFrame:
    """Count requests per ``key`` and week, zero-filling gaps and excluding partial weeks."""
    counts = materialize(
        requests.dropna(subset=DATE)
        .groupBy(key, week_end_date(F.col(DATE)).alias(WEEK))
        .agg(
            F.count("*").alias("requests"),
            F.min(DATE).alias("first"),
            F.max(DATE).alias("last"),
        )
    )
    date_range = counts.agg(F.min("first"), F.max("last")).first()
    first_date, last_date = (F.lit(day).cast("date") for day in date_range)
    weekly_counts = fill_calendar(
        counts.drop("first", "last"), [key], WEEK, "requests", step_days=7
    )
    return weekly_counts.filter(
        F.col(WEEK).between(F.date_add(first_date, 6), last_date)
    )


def weekly_range_forecast(
    weekly_counts: DataFrame, key: str, horizon: int = 4
) -> DataFrame:
    """Forecast the last ``horizon`` weeks from earlier weeks, with an 80% prediction interval.

    The level is a moving average of the latest weeks. The interval comes from its backtest errors
    at the same lead time, pooled over areas of similar volume and scaled by the square root of the
    level. With few errors, the quantiles shrink towards those of the normal distribution. A series
    shorter than ``3 * horizon`` weeks produces no rows.
    """
    series_window = Window.partitionBy(key)
    ordered_window = series_window.orderBy(WEEK)
    level_window = ordered_window.rowsBetween(1 - _LEVEL_WEEKS, 0)
    future_actuals = F.array(
        *(
            F.lead("requests", lead).over(ordered_window)
            for lead in range(1, horizon + 1)
        )
    )
    level = F.col("level")
    scale = F.sqrt(F.col("level") + 0.25)
    backtests = (
        weekly_counts.withColumns(
            {
                "week_no": F.row_number().over(ordered_window),
                "weeks": F.count("*").over(series_window),
                "level": F.avg("requests").over(level_window),
                "ahead": future_actuals,
            }
        )
        .filter(F.col("weeks") >= 3 * horizon)
        .filter(F.col("week_no") >= min(_MIN_LEVEL_WEEKS, horizon))
        .select("*", F.posexplode("ahead").alias("lead", "actual"))
        .withColumns(
            {"lead": F.col("lead") + 1, "volume": F.floor(F.log(4.0, level + 0.25))}
        )
    )
    origin = F.col("weeks") - horizon
    scaled_error = (F.col("actual") - level) / scale
    error_quantiles = (
        backtests.filter(F.col("week_no") + F.col("lead") <= origin)
        .groupBy("lead", "volume")
        .agg(
            binned_quantiles(scaled_error, list(_QUANTILES.values())).alias("errors"),
            F.count("*").alias("n"),
        )
    )

    def forecast_quantile(index: int, probability: float) -> Column:
        z_score = NormalDist().inv_cdf(probability)
        weight = F.col("n") / (F.col("n") + _POOLING_ERRORS)
        blended_error = z_score + F.coalesce(
            weight * (F.col("errors")[index] - z_score), F.lit(0.0)
        )
        return F.greatest(F.rint(level + blended_error * scale), F.lit(0.0))

    return (
        backtests.filter(F.col("week_no") == origin)
        .join(error_quantiles, ["lead", "volume"], "left")
        .select(
            key,
            F.date_add(WEEK, 7 * F.col("lead")).alias(WEEK),
            "actual",
            *(
                forecast_quantile(i, p).alias(name)
                for i, (name, p) in enumerate(_QUANTILES.items())
            ),
        )
    )
