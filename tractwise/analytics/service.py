"""Service metrics: resolution times, backlog, repeat reports and status changes.

``latest_requests`` has one row per request, including its calendar and category columns.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.addresses import names_a_place, normalize_address
from tractwise.functions.dates import request_date
from tractwise.operators.copies import close_time, hours_to_close
from tractwise.operators.quantiles import exact_quantiles
from tractwise.operators.sequences import sessionize, build_validity_periods
from tractwise.operators.series import fill_calendar
from tractwise.schema import (
    AGENCY_CATEGORY,
    DATE,
    REQUEST_ID,
    MONTH,
    NEIGHBORHOOD,
    REQUESTED_AT,
    SERVICE_CATEGORY,
    UPDATED_AT,
)
from tractwise.workspace import materialize

STATE_COLUMNS = ("status_description", "agency_responsible")


def compute_resolution_times(latest_requests: DataFrame) -> DataFrame:
    """Compute the exact mean, median and p90 hours to close, by month, agency and service category."""
    group_cols = [MONTH, AGENCY_CATEGORY, SERVICE_CATEGORY]
    hours, frequency = F.col("hours"), F.col("count")
    duration_counts = materialize(
        latest_requests.dropna(subset=MONTH)
        .groupBy(*group_cols, hours_to_close().alias("hours"))
        .count()
    )
    closed_count = F.sum(F.when(hours.isNotNull(), frequency).otherwise(0))
    totals = duration_counts.groupBy(*group_cols).agg(
        F.sum(frequency).alias("requests"),
        closed_count.alias("closed_requests"),
        F.try_divide(F.sum(hours * frequency), closed_count).alias("mean_hours"),
    )
    probabilities = {"median_hours": 0.5, "p90_hours": 0.9}
    return totals.join(
        exact_quantiles(duration_counts, group_cols, "hours", "count", probabilities),
        group_cols,
        "left",
    )


def approx_resolution_quantiles(
    latest_requests: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantiles of hours to close by neighborhood and service category.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = (
        latest_requests.withColumn("hours", hours_to_close())
        .groupBy(NEIGHBORHOOD, SERVICE_CATEGORY)
        .agg(
            F.count("hours").alias("closed_requests"),
            F.percentile_approx("hours", list(probabilities.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .filter("closed_requests > 0")
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(probabilities)
    }
    return estimates.withColumns(quantile_cols).drop("quantiles")


def compute_open_backlog(latest_requests: DataFrame) -> DataFrame:
    """Compute daily opened, closed and end-of-day open counts for each agency category.

    Closure depends only on the close time, so a request with an invalid ``closed_date`` stays open.
    """
    calendar_col = "calendar_date"
    closed_on = request_date(close_time()).alias("closed_on")
    dated_requests = latest_requests.dropna(subset=DATE)
    interval_counts = materialize(
        dated_requests.groupBy(AGENCY_CATEGORY, DATE, closed_on).count()
    )

    def count_per_day(date_col: str, output_col: str) -> DataFrame:
        grouped = interval_counts.groupBy(
            AGENCY_CATEGORY, F.col(date_col).alias(calendar_col)
        )
        return grouped.agg(F.sum("count").alias(output_col))

    cumulative_window = Window.partitionBy(AGENCY_CATEGORY).orderBy(calendar_col)
    return (
        fill_calendar(
            count_per_day(DATE, "opened"), [AGENCY_CATEGORY], calendar_col, "opened"
        )
        .join(
            count_per_day("closed_on", "closed"),
            [AGENCY_CATEGORY, calendar_col],
            "left",
        )
        .fillna(0, ["closed"])
        .withColumn(
            "open_at_end",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
    )


def sessionize_reports(
    latest_requests: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize reports by address and service. Each session likely represents a single problem."""
    reports = (
        latest_requests.filter(names_a_place(F.col("address")))
        .dropna(subset=[REQUESTED_AT, "service_name"])
        .withColumn("place", normalize_address(F.col("address")))
        .filter(F.col("place") != "")
    )
    return sessionize(
        reports, ["place", "service_name"], REQUESTED_AT, REQUEST_ID, max_gap
    ).select(
        F.col("first_id").alias("first_request_id"),
        "place",
        "service_name",
        "started_at",
        "ended_at",
        F.col("events").alias("reports"),
    )


def build_status_history(request_versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status and agency from all its versions."""
    return build_validity_periods(
        request_versions, REQUEST_ID, UPDATED_AT, STATE_COLUMNS
    )


def count_agency_handoffs(history: DataFrame) -> DataFrame:
    """Count handoffs between each pair of agencies to reveal where requests are misrouted."""
    history = materialize(history.select(REQUEST_ID, "version", "agency_responsible"))
    from_versions = history.toDF(REQUEST_ID, "version", "from_agency")
    to_versions = history.withColumn("version", F.col("version") - 1).toDF(
        REQUEST_ID, "version", "to_agency"
    )
    return (
        from_versions.join(to_versions.hint("merge"), [REQUEST_ID, "version"])
        .filter("from_agency IS DISTINCT FROM to_agency")
        .groupBy("from_agency", "to_agency")
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct(REQUEST_ID).alias("requests"),
        )
    )
