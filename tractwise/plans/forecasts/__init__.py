"""Plans for weather effects, request volume forecasts and per-request predictions.

Plans that accept ``work`` save their model in that workspace and their holdout metrics in its
``scores`` directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.analytics import weather
from tractwise.jobs.scoring import score_requests, train_models
from tractwise.models import day_ahead, features, resolution, routing, seasonal
from tractwise.models.evaluation import forecast_errors, report_scores, split_last_days
from tractwise.operators.copies import hours_to_close
from tractwise.plans import inputs
from tractwise.schema import (
    AGENCY_CATEGORY,
    DATE,
    REQUEST_ID,
    NEIGHBORHOOD,
    SERVICE_CATEGORY,
    TRACT,
)
from tractwise.sources.catalog import replace_table
from tractwise.sources.feed import read_entries
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace, materialize

_HOLDOUT_DAYS = 56


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each service category's daily volume with the weather at lags of 0 to 2 days."""
    snapshot = Snapshot(spark, data_dir)
    observations_df = weather.get_latest_observations(snapshot.table("weather_reports"))
    return weather.compute_weather_correlation(
        inputs.daily_category_counts(snapshot), SERVICE_CATEGORY, observations_df
    )


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each neighborhood's extra requests per mm of rain, per degree and on weekends."""
    snapshot = Snapshot(spark, data_dir)
    observations_df = weather.get_latest_observations(snapshot.table("weather_reports"))
    return weather.estimate_weather_effects(
        inputs.daily_neighborhood_counts(snapshot), NEIGHBORHOOD, observations_df
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, calendar and day-ahead weather features for daily neighborhood counts."""
    snapshot = Snapshot(spark, data_dir)
    weather_df = weather.get_latest_forecasts(snapshot.table("weather_reports"))
    return features.build_forecast_features(
        inputs.daily_neighborhood_counts(snapshot), NEIGHBORHOOD, weather_df
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest two naive week-ahead forecasts to get baseline errors for the trained models."""
    counts_df = inputs.daily_neighborhood_counts(Snapshot(spark, data_dir))
    return features.backtest_baseline_forecasts(counts_df, NEIGHBORHOOD)


def neighborhood_forecast(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write and return each neighborhood's two-week forecast and four-week backtest."""
    snapshot = Snapshot(spark, data_dir)
    work = work or Workspace.fresh(spark, "forecast")
    forecasts_df = seasonal.daily_forecast(
        inputs.daily_neighborhood_counts(snapshot), NEIGHBORHOOD
    )
    stored_df = replace_table(forecasts_df, work.table("neighborhood_forecast"))
    report_scores(
        forecast_errors(stored_df, "forecast", "baseline"), work.path("scores")
    )
    return stored_df.drop("baseline")


def weather_aware_forecast(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Save a day-ahead model and forecast the last eight weeks for each service category."""
    snapshot = Snapshot(spark, data_dir)
    work = work or Workspace.fresh(spark, "day_ahead")
    weather_df = weather.get_latest_forecasts(snapshot.table("weather_reports"))
    features_df = day_ahead.build_model_inputs(
        inputs.daily_category_counts(snapshot), SERVICE_CATEGORY, weather_df
    )
    forecasts_df = day_ahead.holdout_forecast(
        features_df, SERVICE_CATEGORY, work.path("model")
    )
    report_scores(
        forecast_errors(forecasts_df, "forecast", "baseline"), work.path("scores")
    )
    return forecasts_df.drop("baseline")


def social_signal_forecast(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Return day-ahead neighborhood forecasts with and without social media post volume.

    Posts are deduplicated by ID, and reposts are excluded.
    """
    snapshot = Snapshot(spark, data_dir)
    work = work or Workspace.fresh(spark, "social")
    grouped_posts = (
        snapshot.table("social_posts").filter("repost_of IS NULL").groupBy("post_id")
    )
    posts_df = grouped_posts.agg(
        *(F.min(name).alias(name) for name in ("posted_at", NEIGHBORHOOD))
    )
    weather_df = weather.get_latest_forecasts(snapshot.table("weather_reports"))
    counts_df = inputs.daily_neighborhood_counts(snapshot)
    model_path = work.path("model")
    forecasts_df = day_ahead.forecast_with_posts(
        counts_df, NEIGHBORHOOD, weather_df, posts_df, model_path
    )
    errors = forecast_errors(
        forecasts_df, "forecast", "forecast_without_posts", "baseline"
    )
    report_scores(errors, work.path("scores"))
    return forecasts_df


def tract_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tract's last four full weeks from prior weeks, with an 80% interval."""
    weekly_counts_df = seasonal.full_week_counts(
        inputs.current(Snapshot(spark, data_dir), TRACT), TRACT
    )
    return seasonal.weekly_range_forecast(weekly_counts_df, TRACT)


def resolution_time_model(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Save a model on intake features and predict hours to close for the last eight weeks."""
    snapshot = Snapshot(spark, data_dir)
    work = work or Workspace.fresh(spark, "resolution")
    latest_df = inputs.current(snapshot, "closed_date", *resolution.INPUT_COLUMNS)
    requests_df = latest_df.select(
        REQUEST_ID,
        DATE,
        *resolution.INPUT_COLUMNS,
        hours_to_close().alias("actual_hours"),
    )
    train_df, holdout_df = split_last_days(materialize(requests_df), _HOLDOUT_DAYS)
    model_df = replace_table(
        resolution.fit(train_df), work.table("resolution_time_model")
    )
    predictions_df = materialize(resolution.predict(holdout_df, model_df))
    report_scores(
        resolution.mean_absolute_log_errors(predictions_df), work.path("scores")
    )
    return predictions_df.select(REQUEST_ID, "actual_hours", "predicted_hours")


def agency_routing_model(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Predict the agency category of the last eight weeks' requests from their text alone."""
    snapshot = Snapshot(spark, data_dir)
    work = work or Workspace.fresh(spark, "routing")
    latest_df = snapshot.rules.apply(
        inputs.current(snapshot, "agency_responsible", routing.TEXT_COLUMN)
    )
    requests_df = materialize(
        latest_df.select(REQUEST_ID, DATE, AGENCY_CATEGORY, routing.TEXT_COLUMN)
    )
    train_df, holdout_df = split_last_days(requests_df, _HOLDOUT_DAYS)
    if (model := routing.fit(train_df)) is not None:
        model.save(work.path("model"))
    predictions_df = routing.predict(holdout_df, model)
    report_scores(routing.compute_accuracy(predictions_df), work.path("scores"))
    actual_agency = F.col(AGENCY_CATEGORY).alias("actual_agency")
    return predictions_df.select(
        REQUEST_ID, actual_agency, "predicted_agency", "confidence"
    )


def score_new_requests(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Train, save and reload both request models, then score requests not in the warehouse."""
    snapshot = Snapshot(spark, data_dir)
    work = work or Workspace.fresh(spark, "scoring")
    rules = snapshot.rules
    model_path = work.path("model")
    train_models(snapshot.warehouse, rules, model_path)
    entries_df = read_entries(spark, snapshot.path("request_feed"))
    outputs = work.table("request_scores"), work.path("quarantine")
    return score_requests(
        entries_df, rules, model_path, *outputs, known=snapshot.warehouse
    )
