"""Tests for column expressions using hand-picked inputs."""

import json
import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, box, multipolygon, polygon
from tractwise.functions import addresses, dates, outlines, parsing, sphere


@pytest.fixture
def evaluate(spark):
    """Return a helper that casts strings to a given type and evaluates an expression on each."""

    def run(expression, texts, data_type="string"):
        df = spark.range(1).select(F.explode(F.lit(list(texts)).cast("array<string>")))
        return [
            row[0]
            for row in df.select(expression(F.col("col").cast(data_type))).collect()
        ]

    return run


def test_weeks_run_monday_to_sunday_across_year_boundaries(evaluate):
    days = ["2024-01-01", "2024-01-07", "2024-12-31", None]
    assert evaluate(dates.weekday_name, days, "date") == [
        "Monday",
        "Sunday",
        "Tuesday",
        None,
    ]
    assert evaluate(dates.weekday_index, days, "date") == [1, 7, 2, None]
    sundays = [date(2024, 1, 7), date(2024, 1, 7), date(2025, 1, 5), None]
    assert evaluate(dates.week_end_date, days, "date") == sundays


def test_month_end_handles_leap_years(evaluate):
    month_ends = evaluate(dates.month_end_date, ["2024-02-10", "2023-02-10"], "date")
    assert month_ends == [date(2024, 2, 29), date(2023, 2, 28)]


def test_weekday_label_requires_full_weekday_name(evaluate):
    labels = evaluate(dates.weekday_label, ["Monday", "Sunday", "Mon", None])
    assert labels == ["1 - Monday", "7 - Sunday", None, None]


def test_timestamps_are_truncated_and_ignore_daylight_saving(evaluate):
    dst_gap_times = ["2024-03-10 02:30:59.999999"]
    assert evaluate(dates.cursor_text, dst_gap_times, "timestamp_ntz") == [
        "2024-03-10T02:30:59"
    ]
    assert evaluate(dates.batch_name, dst_gap_times, "timestamp_ntz") == [
        "2024-03-10_02-30-59"
    ]
    start = dates.timestamp_ntz_literal(at("2024-03-10 00:00:00"))
    end_times = ["2024-03-10 02:30:00", "2024-03-11 00:00:00.36"]
    hours = evaluate(
        lambda end: dates.hours_between(start, end), end_times, "timestamp_ntz"
    )
    assert hours == [2.5, pytest.approx(24.0001)]


def test_time_buckets_have_equal_width_across_unix_epoch(evaluate):
    timestamps = [
        "1969-12-30 23:59:59.999999",
        "1969-12-31 00:00:00",
        "1969-12-31 23:00",
        "1970-01-01",
    ]
    buckets = evaluate(
        lambda t: dates.time_bucket(t, timedelta(1)), timestamps, "timestamp_ntz"
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2]


def test_parse_code_accepts_only_ascii_digits(evaluate):
    assert evaluate(parsing.parse_code, ["010100", "9" * 18]) == [10100, 10**18 - 1]
    invalid_values = ["", " 1", "1\n", "-1", "+1", "1.0", "٥", "1" * 19, None]
    assert set(evaluate(parsing.parse_code, invalid_values)) == {None}


def test_strict_parse_code_raises_on_invalid_input_but_allows_null(evaluate):
    assert evaluate(
        lambda text: parsing.parse_code(text, strict=True), ["07", None]
    ) == [7, None]
    with pytest.raises(Exception, match="Not numeric: n/a"):
        evaluate(lambda text: parsing.parse_code(text, strict=True), ["n/a"])


def test_parse_time_rejects_invalid_or_incomplete_timestamps(evaluate):
    assert evaluate(parsing.parse_time, ["2024-02-29T23:59:59.5"]) == [
        at("2024-02-29 23:59:59.5")
    ]
    invalid_values = [
        "2023-02-29T00:00:00",
        "2024-01-01",
        "2024-01-01T00:00:60",
        "0000-01-01T00:00:00",
    ]
    assert set(evaluate(parsing.parse_time, invalid_values)) == {None}


def test_parse_json_requires_exactly_one_value(evaluate):
    texts = [" [1] ", "[1] [2]", "[1]]", "[1],[2]", "[1", "1", ""]
    parsed = evaluate(lambda text: parsing.parse_json(text, "array<int>"), texts)
    assert parsed == [[1]] + [None] * 6


def test_address_normalization_and_classification(evaluate):
    assert evaluate(addresses.plain_address, [" 12  élan   way , unit 4"]) == [
        "12 ÉLAN WAY"
    ]
    texts = ["12 OAK ST", "InterSection of A", "No Specific Address", None]
    assert evaluate(addresses.can_be_looked_up, texts) == [True, False, False, False]
    assert evaluate(addresses.names_a_place, texts) == [True, True, False, False]


def test_distance_handles_antimeridian_and_antipode(evaluate):
    def distance_from_antimeridian(longitude):
        return sphere.distance_m(F.lit(0.0), F.lit(180.0), F.lit(0.0), longitude)

    half_circumference = math.pi * sphere.EARTH_RADIUS_M
    distances = evaluate(distance_from_antimeridian, ["-179", "0", None], "double")
    assert distances == [
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        None,
    ]


def test_area_subtracts_holes_regardless_of_winding_order(evaluate):
    geometries = [
        polygon(box(0, 0, 4, 4), box(1, 1, 2, 2)),
        polygon(box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)[:4]),
        multipolygon([box(0, 0, 1, 1)], [box(5, 5, 7, 6)]),
    ]
    assert evaluate(
        lambda g: outlines.planar_area(outlines.parse_outline(g)), geometries
    ) == [15, 15, 3]


def test_coordinates_must_be_json_numbers(evaluate):
    ring = box(0, 0, 1, 1)
    geometries = [
        polygon(ring + [[0, value]]) for value in ("1", "NaN", float("nan"), True, [1])
    ]
    geometries.append(
        json.dumps({"type": "Polygon", "coordinates": json.dumps([ring])})
    )
    geometries.append(json.dumps({"type": "MultiPolygon", "coordinates": [ring]}))
    assert set(evaluate(outlines.parse_outline, geometries)) == {None}
