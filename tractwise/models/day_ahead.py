"""Day-ahead request forecasts from recent history, the weather forecast and optional signals.

Each series has its own ridge regression. Weekday and weather effects are scaled by the recent
level, so a model stays valid as volume grows. The fitted model is a small table of weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.dates import request_date
from tractwise.functions.parsing import finite_or_null
from tractwise.models.features import lag_days, build_forecast_features, trailing_mean
from tractwise.operators.regression import fit_series, linear_prediction
from tractwise.schema import DATE
from tractwise.workspace import materialize

_RIDGE_PENALTY = 5.0


def build_model_inputs(
    counts: DataFrame,
    key: str,
    weather_forecasts: DataFrame,
    signals: Sequence[str] = (),
) -> DataFrame:
    """Add the ``features`` array. ``signals`` lists extra columns known before each day begins.

    To forecast tomorrow, include a row for it in ``counts`` with null ``requests``.
    """
    rain = finite_or_null(F.col("precipitation_mm"))
    temperature = finite_or_null(F.col("temperature_c"))
    mean_rain = F.coalesce(trailing_mean(rain, key, 28), F.lit(0.0))
    daily_features = build_forecast_features(
        counts, key, weather_forecasts
    ).withColumns(
        {
            "extra_rain": F.coalesce(rain - mean_rain, F.lit(0.0)),
            "extra_warmth": F.coalesce(
                temperature - trailing_mean(temperature, key, 28), F.lit(0.0)
            ),
        }
    )
    level = F.col("mean_28")
    multiplicative_effects = [
        *((F.col("dow_index") == index).cast("double") for index in range(1, 8)),
        F.col("extra_rain"),
        lag_days("extra_rain", key, 1),
        F.col("extra_warmth"),
    ]
    features = F.array(
        *(level * effect for effect in multiplicative_effects),
        F.col("lag_1") - level,
        trailing_mean("requests", key, 7) - level,
        *signals,
    )
    return daily_features.withColumn("features", features)


def fit(inputs: DataFrame, key: str) -> DataFrame:
    """Fit one model per series on each day's deviation from its trailing 28-day mean."""
    deviations = inputs.withColumn("departure", F.col("requests") - F.col("mean_28"))
    return fit_series(deviations, key, "departure", _RIDGE_PENALTY)


def predict(inputs: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Add ``forecast``, falling back to the recent level for a series with no model or history."""
    level = F.coalesce("mean_28", "lag_1", F.lit(0.0))
    forecast = F.greatest(
        level + F.coalesce(finite_or_null(linear_prediction()), F.lit(0.0)), F.lit(0.0)
    )
    with_weights = inputs.join(model.select(key, "intercept", "weights"), key, "left")
    return with_weights.select(*inputs.columns, forecast.alias("forecast"))


def holdout_forecast(
    inputs: DataFrame, key: str, model_dir: str, holdout_days: int = 56
) -> DataFrame:
    """Fit on the days before the holdout, save the model, and forecast each holdout day with it.

    ``model_dir`` must not exist yet. ``baseline`` is the training mean for the weekday. A series
    shorter than ``2 * holdout_days`` produces no rows.
    """
    series_window = Window.partitionBy(key)
    is_training = F.datediff(F.max(DATE).over(series_window), DATE) >= holdout_days
    weekday_mean = F.avg(F.when(F.col("trains"), F.col("requests")))
    dataset = materialize(
        inputs.withColumns(
            {"trains": is_training, "calendar_days": F.count("*").over(series_window)}
        )
        .filter(F.col("calendar_days") >= 2 * holdout_days)
        .withColumn("baseline", weekday_mean.over(Window.partitionBy(key, "dow_index")))
    )
    model = fit(dataset.filter("trains"), key)
    model.write.parquet(model_dir)
    saved_model = inputs.sparkSession.read.schema(model.schema).parquet(model_dir)
    return (
        predict(dataset.filter("NOT trains"), saved_model, key)
        .withColumnsRenamed({DATE: "forecast_date", "requests": "actual"})
        .select(
            key, "forecast_date", "actual", "precipitation_mm", "forecast", "baseline"
        )
    )


def forecast_with_posts(
    counts: DataFrame,
    key: str,
    weather_forecasts: DataFrame,
    posts: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Return holdout forecasts with and without social media post volume as a feature.

    ``posts`` has one row per post, with ``posted_at`` and the area ``key``, which is nullable and
    matched case-insensitively. The signals are the deviations of the previous day's area and
    citywide post counts from their trailing means.
    """
    join_key = F.lower(key).alias("tag")
    grouped_posts = posts.groupBy(
        join_key, request_date(F.col("posted_at")).alias(DATE)
    )
    area_posts = materialize(grouped_posts.agg(F.count("*").alias("posts")))
    city_posts = area_posts.groupBy(DATE).agg(F.sum("posts").alias("city_posts"))
    volume_cols = ["posts", "city_posts"]
    signals = {
        f"extra_{c}": lag_days(c, key, 1) - trailing_mean(c, key, 28)
        for c in volume_cols
    }
    counts_with_signals = (
        counts.select("*", join_key)
        .join(area_posts, ["tag", DATE], "left")
        .join(city_posts, DATE, "left")
        .fillna(0, volume_cols)
        .withColumns(signals)
    )

    def run_variant(signal_cols: Sequence[str], variant: str) -> DataFrame:
        inputs = build_model_inputs(
            counts_with_signals, key, weather_forecasts, signal_cols
        )
        return holdout_forecast(inputs, key, f"{model_dir}/{variant}")

    without_posts = run_variant([], "without_posts").select(
        key, "forecast_date", F.col("forecast").alias("forecast_without_posts")
    )
    return run_variant(list(signals), "with_posts").join(
        without_posts, [key, "forecast_date"]
    )
