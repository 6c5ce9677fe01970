"""Test reports that cannot be expressed in SQL against NumPy or their error bounds."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import count_rows
from tests.comparison import query
from tractwise.analytics import demand, sketches, weather
from tractwise.jobs.marts import add_calendar_columns
from tractwise.schema import DATE, REQUEST_ID, NEIGHBORHOOD
from tractwise.sources.snapshot import Snapshot


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_small_input_gets_one_depot_per_distinct_valid_point(spark):
    points = spark.sql("VALUES (40D, 6D), (40D, 6D), (41D, 5D), (0D, 0D)").toDF(
        "lat", "long"
    )
    assert count_rows(demand.place_depots(points)) == {
        (0, 41.0, 5.0, 1): 1,
        (1, 40.0, 6.0, 2): 1,
    }


@pytest.mark.parametrize(
    ("days", "rain", "count", "expected"),
    [
        (14, "id % 3", "5", (14, 5, 0, 0, 0, None)),
        (14, "0.1", "id", (14, *[None] * 5)),
        (14, "0.1 * id * id + 0.3", "id", (14, *[None] * 5)),
        (5, "id % 3", "id", (5, *[None] * 5)),
        (14, "NULL", "id", (0, *[None] * 5)),
    ],
    ids=[
        "constant count",
        "constant rain",
        "rain follows warmth",
        "no weekend",
        "no weather",
    ],
)
def test_weather_effects_are_null_unless_fit_is_unique(
    spark, days, rain, count, expected
):
    date_expr = f"DATE '2024-01-01' + int(id) AS {DATE}"
    counts = spark.range(days).selectExpr(
        "'a' AS area", date_expr, f"bigint({count}) AS requests"
    )
    observations = spark.range(days).selectExpr(
        date_expr,
        f"double({rain}) AS precipitation_mm",
        "double(id * id) AS temperature_c",
    )
    assert weather.estimate_weather_effects(counts, "area", observations).first()[
        1:
    ] == pytest.approx(expected)


def test_sketches_match_exact_counts_for_date_range_including_empty_addresses(
    spark, awkward_dir
):
    requests = add_calendar_columns(Snapshot(spark, awkward_dir).warehouse).dropna(
        subset=NEIGHBORHOOD
    )
    period = date(2024, 2, 10), date(2024, 3, 3)
    grouped = requests.filter(F.col(DATE).between(*period)).groupBy(NEIGHBORHOOD)
    assert count_rows(
        sketches.estimate_period(sketches.build_daily_sketches(requests), *period)
    ) == count_rows(
        grouped.agg(
            F.count("*"), F.count_distinct(REQUEST_ID), F.count_distinct("address")
        ).toDF(*"abcd")
    )


def test_sample_points_is_independent_of_row_order(spark):
    points = spark.range(500).selectExpr(
        f"id AS {REQUEST_ID}", "id % 2 AS area", "40D AS lat", "5D AS long"
    )
    samples = [
        demand.sample_points(df, 9, "area")
        for df in (points, points.orderBy(F.desc(REQUEST_ID)))
    ]
    assert count_rows(samples[0]) == count_rows(samples[1])
