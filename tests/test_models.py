"""Tests that models outperform naive baselines on the holdout period without data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.builders import count_rows
from tests.comparison import query
from tractwise.models import day_ahead, resolution, routing, seasonal, tract_types
from tractwise.models.evaluation import forecast_errors
from tractwise.models.tract_types import cluster_tracts
from tractwise.operators.columns import create_local_dataframe
from tractwise.plans import demand, forecasts
from tractwise.schema import (
    AGENCY_CATEGORY,
    DATE,
    REQUEST_ID,
    SERVICE_CATEGORY,
    TRACT,
    WEATHER_MEASURES,
    WEEK,
)


@pytest.fixture(scope="module")
def current(large_dir):
    return query(large_dir, f"FROM current_requests WHERE {DATE} IS NOT NULL")


def split(
    requests_pdf: pd.DataFrame, holdout_days: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_holdout = requests_pdf[DATE] > requests_pdf[DATE].max() - timedelta(holdout_days)
    return requests_pdf[~is_holdout], requests_pdf[is_holdout]


def relative_rmse(
    forecast_pdf: pd.DataFrame, requests_pdf: pd.DataFrame, key: str, holdout_days: int
) -> float:
    """Return the forecast RMSE divided by the RMSE of a per-weekday training mean baseline."""
    counts = pd.crosstab(pd.to_datetime(requests_pdf[DATE]), requests_pdf[key]).asfreq(
        "D", fill_value=0
    )
    training = counts[:-holdout_days]
    actual = counts[-holdout_days:]
    baseline = training.groupby(training.index.weekday).mean().loc[actual.index.weekday]
    wide_pdf = forecast_pdf.pivot(index="forecast_date", columns=key)
    assert list(wide_pdf.index) == list(actual.index.date)
    assert np.array_equal(wide_pdf["actual"], actual)
    errors = [
        np.linalg.norm(pred.to_numpy(float) - actual.to_numpy())
        for pred in (wide_pdf["forecast"], baseline)
    ]
    return errors[0] / errors[1]


def make_daily_series(spark, num_days: int, count_expr: str):
    """Build daily counts for one area; ``count_expr`` is a SQL expression over the day index ``id``."""
    date_expr = f"DATE '2024-01-01' + int(id) AS {DATE}"
    return spark.range(num_days).selectExpr(
        "'a' AS area", date_expr, f"bigint({count_expr}) AS requests"
    )


def empty_weather_df(spark):
    return create_local_dataframe(
        spark, [], {DATE: "date", **dict.fromkeys(WEATHER_MEASURES, "double")}
    )


def test_holdout_forecast_has_no_data_leakage(spark):
    forecast_df = seasonal.daily_forecast(
        make_daily_series(spark, 56, "if(id < 28, 4, 400)"), "area"
    )
    assert list(
        count_rows(
            forecast_df.where("stage = 'holdout'").select(
                F.round("forecast", 9).alias("f")
            )
        )
    ) == [4]
    assert forecast_df.where("stage = 'future' AND forecast > 200").count() == 14
    assert (
        seasonal.daily_forecast(make_daily_series(spark, 55, "4"), "area").count() == 0
    )


def test_saved_day_ahead_model_forecasts_next_day_without_weather(spark, tmp_path):
    def build_inputs(num_days: int, last_count: str):
        counts_df = make_daily_series(
            spark,
            num_days,
            f"if(id = {num_days - 1}, {last_count}, if(id % 7 = 0, 30, 10))",
        )
        return day_ahead.build_model_inputs(counts_df, "area", empty_weather_df(spark))

    assert (
        day_ahead.holdout_forecast(
            build_inputs(111, "10"), "area", f"{tmp_path}/short"
        ).count()
        == 0
    )
    forecast_df = day_ahead.holdout_forecast(
        build_inputs(210, "9000"), "area", f"{tmp_path}/model"
    )
    assert forecast_df.where("actual = 9000").first().forecast == pytest.approx(
        10, abs=1
    )
    next_day_df = build_inputs(211, "NULL").where("requests IS NULL")
    model_df = spark.read.parquet(f"{tmp_path}/model")
    assert day_ahead.predict(
        next_day_df, model_df, "area"
    ).first().forecast == pytest.approx(30, abs=2)


def test_posts_as_leading_indicator_improve_forecast(spark, tmp_path):
    counts_df = make_daily_series(spark, 200, "20 + 3 * pmod(hash(id - 1), 9)")
    posts_df = make_daily_series(spark, 200, "pmod(hash(id), 9)").selectExpr(
        "area",
        f"explode(array_repeat(CAST({DATE} AS timestamp_ntz), int(requests))) AS posted_at",
    )
    forecast_df = day_ahead.forecast_with_posts(
        counts_df, "area", empty_weather_df(spark), posts_df, str(tmp_path)
    )
    scored_count, rmse_with_posts, rmse_without_posts = forecast_errors(
        forecast_df, "forecast", "forecast_without_posts"
    ).first()
    assert scored_count == 56
    assert rmse_with_posts < 0.3 * rmse_without_posts


def test_weekly_range_forecast_requires_twelve_full_weeks(spark):
    def run_forecast(date_range: str):
        requests_df = make_daily_series(spark, 90, "1").where(
            f"{DATE} BETWEEN {date_range}"
        )
        return seasonal.weekly_range_forecast(
            seasonal.full_week_counts(requests_df, "area"), "area"
        )

    forecast_df = run_forecast("'2024-01-01' AND '2024-03-26'")
    assert count_rows(forecast_df, WEEK, "actual", "forecast") == {
        (date(2024, 3, d), 7, 7): 1 for d in (3, 10, 17, 24)
    }
    assert run_forecast("'2024-01-02' AND '2024-03-26'").count() == 0


def test_prediction_interval_narrows_with_more_history_for_constant_series(spark):
    def interval_width(num_weeks: int) -> float:
        week_end_expr = f"date_add(DATE '2024-01-07', int(7 * id)) AS {WEEK}"
        constant_df = spark.range(num_weeks).selectExpr(
            "'a' AS area", week_end_expr, "10000L AS requests"
        )
        first_row = (
            seasonal.weekly_range_forecast(constant_df, "area").orderBy(WEEK).first()
        )
        return first_row.high - first_row.low

    assert 2 * 129 > interval_width(12) > interval_width(24) > interval_width(60) > 0


def test_resolution_model_predicts_global_median_for_unseen_services_and_null_if_untrained(
    spark,
):
    schema = {
        **dict.fromkeys(resolution.INPUT_COLUMNS, "string"),
        "actual_hours": "double",
    }
    training_df = create_local_dataframe(
        spark, [("a", None, None, hours) for hours in (1.0, 3.0, 9.0, None)], schema
    )
    unseen_df = create_local_dataframe(
        spark, [("new", "x", "y", None), (None, None, None, 99.0)], schema
    )
    predictions_df = resolution.predict(unseen_df, resolution.fit(training_df))
    assert [row.predicted_hours for row in predictions_df.collect()] == pytest.approx(
        [3, 3]
    )
    untrained_predictions_df = resolution.predict(
        unseen_df, resolution.fit(training_df.limit(0))
    )
    assert count_rows(untrained_predictions_df, "predicted_hours") == {None: 2}


def test_saved_routing_model_handles_long_empty_and_unseen_text(spark, tmp_path):
    schema = {routing.TEXT_COLUMN: "string", AGENCY_CATEGORY: "string"}
    training_df = create_local_dataframe(
        spark, [("Broken lamp", "puc"), *[("litter", "dpw")] * 2, (None, "dpw")], schema
    )
    routing.fit(training_df).save(str(tmp_path / "model"))
    test_rows = [
        ("so " * 20_000 + "LAMP", "puc"),
        (None, "dpw"),
        ("", "dpw"),
        ("unheard", "dpw"),
    ]
    predictions_df = routing.predict(
        create_local_dataframe(spark, test_rows, schema),
        PipelineModel.load(str(tmp_path / "model")),
    )
    assert routing.compute_accuracy(predictions_df).first() == (4, 1.0, 0.75)


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_few_distinct_profiles_each_get_own_cluster(spark, profiles):
    category_expr = f"if(id DIV 12 < id % {profiles}, 'other', 'health_related') AS {SERVICE_CATEGORY}"
    clusters_df = cluster_tracts(
        spark.range(120).selectExpr(f"string(id % 12) AS {TRACT}", category_expr)
    )
    assert len(count_rows(clusters_df, "other_share", "cluster_no")) == profiles
    assert set(count_rows(clusters_df, "cluster_no")) == set(range(profiles))


def test_clustering_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(tract_types, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        demand.tract_profile_clusters(spark, sample_dir)


@pytest.mark.parametrize(
    "plan",
    [
        forecasts.neighborhood_forecast,
        forecasts.weather_aware_forecast,
        forecasts.social_signal_forecast,
        forecasts.resolution_time_model,
        forecasts.agency_routing_model,
    ],
)
def test_saved_metrics_match_holdout_predictions(spark, sample_dir, work, plan):
    holdout_pdf = plan(spark, sample_dir, work).toPandas()
    (report,) = spark.read.json(work.path("scores")).collect()
    if "forecast" in holdout_pdf:
        errors = (holdout_pdf["forecast"] - holdout_pdf["actual"]) ** 2
        reported_error = report.forecast_rmse**2
    elif "actual_hours" in holdout_pdf:
        errors = (
            np.log1p(holdout_pdf["predicted_hours"])
            - np.log1p(holdout_pdf["actual_hours"])
        ).abs()
        reported_error = report.model_log_error
    else:
        errors = holdout_pdf["predicted_agency"] != holdout_pdf["actual_agency"]
        reported_error = 1 - report.model_accuracy
    assert report.scored == errors.count() > 0 and reported_error == pytest.approx(
        errors.mean()
    )


def test_posts_improve_the_forecast(spark, large_dir, work):
    forecast_pdf = forecasts.social_signal_forecast(spark, large_dir, work).toPandas()
    assert forecast_pdf["forecast_date"].nunique() == 56
    assert (forecast_pdf[["forecast", "forecast_without_posts"]] >= 0).all(axis=None)
    (report,) = spark.read.json(work.path("scores")).collect()
    assert report.forecast_rmse < report.forecast_without_posts_rmse


def test_saved_models_beat_naive_baselines_on_new_requests(spark, large_dir, work):
    scores_pdf = forecasts.score_new_requests(spark, large_dir, work).toPandas()
    new_ids_sql = f"SELECT {REQUEST_ID} FROM typed_feed EXCEPT SELECT {REQUEST_ID} FROM request_warehouse"
    assert sorted(scores_pdf[REQUEST_ID]) == sorted(
        query(large_dir, new_ids_sql)[REQUEST_ID]
    )
    assert (scores_pdf["predicted_hours"] >= 0).all() and scores_pdf[
        "confidence"
    ].between(0, 1).all()
    log_actual = np.log1p(scores_pdf["actual_hours"])
    log_mae = (np.log1p(scores_pdf["predicted_hours"]) - log_actual).abs().mean()
    assert log_mae <= 0.75 * (log_actual - log_actual.median()).abs().mean()
    accuracy = (scores_pdf["predicted_agency"] == scores_pdf["actual_agency"]).mean()
    assert (
        accuracy
        >= scores_pdf["actual_agency"].value_counts(normalize=True).max() + 0.25
    )
    assert (
        spark.read.parquet(work.path("quarantine")).where("reason IS NOT NULL").count()
        > 0
    )
