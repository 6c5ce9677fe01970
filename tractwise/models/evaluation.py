"""Holdout splits, error metrics and score reporting."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.operators.columns import create_local_dataframe
from tractwise.schema import DATE

log = logging.getLogger(__name__)


def split_last_days(requests: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split dated requests into a training set and a holdout set of the last ``days`` days."""
    latest_date: date | None = requests.agg(F.max(DATE)).first()[0]
    age_days = F.datediff(F.lit(latest_date).cast("date"), DATE)
    return requests.filter(age_days >= days), requests.filter(age_days < days)


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def forecast_errors(forecasts: DataFrame, *forecast_cols: str) -> DataFrame:
    """Return one row with the RMSE of each forecast column, over rows with non-null ``actual``."""
    errors = (
        rmse(F.col(name) - F.col("actual")).alias(f"{name}_rmse")
        for name in forecast_cols
    )
    return forecasts.agg(F.count("actual").alias("scored"), *errors)


def report_scores(scores: DataFrame, output_dir: str) -> dict[str, float | None]:
    """Log one row of holdout scores, write it as JSON to a new directory, and return it."""
    row = scores.first()
    log.info("Holdout scores in %s: %s", output_dir, row.asDict())
    create_local_dataframe(scores.sparkSession, [row], dict(scores.dtypes)).write.json(
        output_dir
    )
    return row.asDict()
