"""Predict at intake how many hours a request will take to close.

The model is a table of median log resolution times for a hierarchy of request groups. A prediction
starts at the overall median and is adjusted towards the median of each finer group, weighted by
that group's sample size (partial pooling). Unseen values fall back to the parent group's estimate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import lookup_join
from tractwise.operators.quantiles import exact_quantiles
from tractwise.schema import NEIGHBORHOOD
from tractwise.workspace import materialize

# Ordered from coarse to fine. All of these are known at intake.
INPUT_COLUMNS = ("service_name", "service_subtype", NEIGHBORHOOD)
# Request count at which a group's own median and its parent's estimate have equal weight.
_POOLING_REQUESTS = 20


def fit(requests: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS) -> DataFrame:
    """Fit on requests with ``actual_hours``. Each row groups by the first ``depth`` inputs."""
    durations = requests.select(*input_cols, F.log1p("actual_hours").alias("log_hours"))
    grouping_sets = [
        [*input_cols[:depth], "log_hours"] for depth in range(len(input_cols) + 1)
    ]
    depth = sum(1 - F.grouping(name) for name in input_cols)
    histogram = materialize(
        durations.dropna(subset="log_hours")
        .groupingSets(grouping_sets, *input_cols, "log_hours")
        .agg(depth.alias("depth"), F.count("*").alias("times"))
    )
    group_cols = [*input_cols, "depth"]
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("times").alias("requests"))
    medians = exact_quantiles(
        histogram, group_cols, "log_hours", "times", {"median": 0.5}
    )
    return lookup_join(group_sizes, medians, group_cols)


def predict(
    requests: DataFrame, model: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS
) -> DataFrame:
    """Add ``predicted_hours`` and the overall median ``baseline_hours``; null if untrained."""
    overall_median = F.lit(
        model.filter("depth = 0").agg(F.max("median")).first()[0]
    ).cast("double")
    scored = requests.withColumn("_estimate", overall_median)
    for depth in range(1, len(input_cols) + 1):
        join_keys = input_cols[:depth]
        group_weight = F.col("requests") / (F.col("requests") + _POOLING_REQUESTS)
        group_stats = model.filter(F.col("depth") == depth).select(
            *join_keys, group_weight.alias("_trust"), F.col("median").alias("_median")
        )
        adjustment = F.col("_trust") * (F.col("_median") - F.col("_estimate"))
        estimate = (F.col("_estimate") + F.coalesce(adjustment, F.lit(0.0))).alias(
            "_estimate"
        )
        scored = lookup_join(scored, group_stats, join_keys).select(
            *requests.columns, estimate
        )
    output_cols = {
        "predicted_hours": F.expm1("_estimate"),
        "baseline_hours": F.expm1(overall_median),
    }
    return scored.withColumns(output_cols).drop("_estimate")


def mean_absolute_log_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of ln(1 + hours) for the model and baseline."""
    actual = F.log1p("actual_hours")
    return predictions.agg(
        F.count(actual).alias("scored"),
        F.avg(F.abs(F.log1p("predicted_hours") - actual)).alias("model_log_error"),
        F.avg(F.abs(F.log1p("baseline_hours") - actual)).alias("baseline_log_error"),
    )
