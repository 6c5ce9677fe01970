"""Tests for DataFrame operators, checked against plain Python results on small inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward_city
from tests.builders import at, record, request, count_rows, table
from tractwise.operators import series, validation
from tractwise.operators.categories import CategoryRules
from tractwise.operators.columns import (
    conform_to_schema,
    create_local_dataframe,
    union_batches,
)
from tractwise.operators.components import connected_components
from tractwise.operators.copies import get_latest_records, fingerprint
from tractwise.operators.fuzzy import match_addresses
from tractwise.operators.kmeans import run_kmeans
from tractwise.operators.numbering import add_batch_numbers, page
from tractwise.operators.quantiles import exact_quantiles
from tractwise.operators.sequences import sessionize, build_validity_periods
from tractwise.schema import (
    AGENCY_CATEGORY,
    BUSINESS_COLUMNS,
    DATE,
    REQUEST_ID,
    NEIGHBORHOOD,
    SERVICE_CATEGORY,
)
from tractwise.sources.snapshot import Snapshot


def test_conform_to_schema_orders_casts_and_fills_columns(spark):
    df = spark.sql(
        "SELECT double('nan') AS lat, '7' AS service_request_id, 1 AS row_num"
    )
    conformed_df = conform_to_schema(df)
    assert tuple(conformed_df.columns) == BUSINESS_COLUMNS
    assert count_rows(conformed_df, REQUEST_ID, "lat", "media_url") == {
        (7, None, None): 1
    }


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 3 AS c, 1 AS a")
    assert count_rows(union_batches([first_df, second_df, first_df])) == {
        (1, 2, None): 2,
        (1, None, 3): 1,
    }


def test_every_record_is_parsed_or_rejected_with_raw_values(spark):
    raw_df = table(
        spark,
        "request_feed",
        [
            record(1, "2024-06-30T10:00:00.25", lat="NaN"),
            record("x", long="1e3"),
            record(3, ""),
        ],
    ).withColumn(":@region.a", F.lit("4"))
    parsed_df = validation.parse_requests(raw_df)
    assert ":@region.a" not in parsed_df.columns
    assert count_rows(parsed_df, REQUEST_ID, "requested_datetime", "lat") == {
        (1, at("2024-06-30 10:00:00.25"), None): 1
    }
    assert count_rows(
        validation.malformed_records(raw_df), REQUEST_ID, "long", "reason"
    ) == {
        ("x", "1e3", "malformed: service_request_id, long"): 1,
        ("3", None, "malformed: requested_datetime"): 1,
    }


def test_strict_parsing_fails_even_if_malformed_column_is_pruned(spark):
    valid_df = table(spark, "request_feed", [record(1)])
    assert validation.parse_requests(valid_df, strict=True).count() == 1
    malformed_df = table(spark, "request_feed", [record(1), record(2, lat="north")])
    with pytest.raises(Exception, match="Record 2 is malformed: lat"):
        validation.parse_requests(malformed_df, strict=True).count()


def test_standard_rules_match_stored_rules_table(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    columns = (REQUEST_ID, SERVICE_CATEGORY, AGENCY_CATEGORY)
    standard_df = CategoryRules.standard(spark).apply(snapshot.warehouse)
    assert count_rows(standard_df, *columns) == count_rows(
        snapshot.rules.apply(snapshot.warehouse), *columns
    )


def test_joined_rules_match_inlined_rules(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    columns = (REQUEST_ID, SERVICE_CATEGORY, AGENCY_CATEGORY)
    joined_df = CategoryRules(snapshot.table("category_rules"), max_inline=3).apply(
        snapshot.warehouse
    )
    inlined_df = snapshot.rules.apply(snapshot.warehouse)
    assert joined_df.columns == inlined_df.columns
    assert count_rows(joined_df, *columns) == count_rows(inlined_df, *columns)


def test_latest_records_breaks_ties_on_full_text_of_unselected_column(spark):
    long_text = "x" * 30_000
    rows = [
        request(
            1,
            updated="2024-01-01",
            service_details=long_text + "b",
            **{NEIGHBORHOOD: "A"},
        ),
        request(
            1,
            updated="2024-01-01",
            service_details=long_text + "a",
            **{NEIGHBORHOOD: "Z"},
        ),
        request(1, service_details="z", **{NEIGHBORHOOD: "never updated"}),
        request(2, service_details="b", **{NEIGHBORHOOD: "A"}),
        request(2, service_details="a", source="A"),
    ]
    latest_df = get_latest_records(
        table(spark, "request_warehouse", rows), "source", NEIGHBORHOOD
    )
    assert count_rows(latest_df) == {(1, None, "A"): 1, (2, None, "A"): 1}


def test_fingerprint_is_unique_per_distinct_row(spark):
    df = conform_to_schema(
        table(spark, "request_lake", awkward_city.tables(2)["request_lake"])
    )
    assert df.select(fingerprint()).distinct().count() == df.distinct().count()


def test_row_numbers_are_consecutive_with_skewed_sort_key(spark):
    values = [5] * 700 + [None] * 10 + list(range(290))
    random.Random(0).shuffle(values)
    df = create_local_dataframe(
        spark, [(value,) for value in values], {"value": "bigint"}
    )
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    expected = Counter(
        (i + 1, i // 300, value) for i, value in enumerate(sorted_values)
    )
    assert count_rows(add_batch_numbers(df, ["value"], size=300)) == expected


@pytest.mark.parametrize("offset", [0, 7, 1_400, 2_995, 3_000])
def test_pagination_has_no_overlaps_or_gaps(spark, offset):
    base = 10**18 - 5_000
    df = spark.range(3_000, numPartitions=5).select(
        (F.col("id") * 7 % 3_000 + base).alias("key")
    )
    expected = Counter((n + 1, base + n) for n in range(offset, min(offset + 7, 3_000)))
    assert count_rows(page(df, ["key"], offset, 7)) == expected


def test_aggregate_drops_null_keys_and_ignores_null_values(spark):
    df = spark.sql(
        "VALUES ('a', 1), ('a', NULL), ('a', 4), ('b', NULL), (NULL, 9)"
    ).toDF("k", "v")
    assert count_rows(series.aggregate(df, ["k"], "sum", "v")) == {
        ("a", 5): 1,
        ("b", 0): 1,
    }
    assert count_rows(series.aggregate(df, ["k"], "mean", "v")) == {
        ("a", 2.5): 1,
        ("b", None): 1,
    }
    with pytest.raises(ValueError, match="median"):
        series.aggregate(df, ["k"], "median", "v")


@pytest.mark.parametrize("as_column", [False, True])
def test_moving_average_uses_row_based_window(spark, as_column):
    rows = [
        ("a", date(2024, 1, day), value)
        for day, value in [(6, 10), (1, 1), (5, 3), (2, 2)]
    ]
    df = create_local_dataframe(
        spark, rows, {"k": "string", DATE: "date", series.VALUE_COLUMN: "bigint"}
    )
    average_col = series.moving_average(["k"], F.lit(3) if as_column else 3)
    assert [row[1] for row in sorted(df.select(DATE, average_col).collect())] == [
        None,
        None,
        2,
        5,
    ]


def test_z_score_uses_population_stddev_and_preserves_nulls(spark):
    values = {"varied": [1, 2, 3], "flat": [0.1, 0.1, 0.1], "gap": [1, None, 3]}
    rows = [
        (k, i, v and float(v)) for k, vs in values.items() for i, v in enumerate(vs)
    ]
    df = create_local_dataframe(
        spark, rows, {"k": "string", "i": "int", series.VALUE_COLUMN: "double"}
    )
    scores = [
        row[2] for row in sorted(df.select("k", "i", series.z_score(["k"])).collect())
    ]
    assert scores == pytest.approx([0, 0, 0, -1, None, 1, -(1.5**0.5), 0, 1.5**0.5])


def test_pivot_leaves_missing_cells_null_and_rejects_duplicates(spark):
    df = spark.sql("VALUES (1, 'a', 5), (2, 'b', 6), (3, 'c', 7)").toDF("i", "c", "v")
    wide_df = series.pivot_wide(df, ["i"], "c", "v", ["a", "b"])
    assert count_rows(wide_df) == {(1, 5, None): 1, (2, None, 6): 1, (3, None, None): 1}
    with pytest.raises(Exception, match="More than one v"):
        series.pivot_wide(df.union(df), ["i"], "c", "v", ["a", "b"]).collect()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        None: [4.0],
        "pair": [0.0, 1e6],
        "signed": rng.normal(0, 50, 501).tolist(),
        "narrow": (72 + rng.integers(0, 40, 800) / 1e6).tolist(),
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("none", None)
    ]
    histogram_df = (
        create_local_dataframe(spark, rows, {"k": "string", "v": "double"})
        .groupBy("k", "v")
        .count()
    )
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual = {
        r[0]: r[1:]
        for r in exact_quantiles(histogram_df, ["k"], "v", "count", quantiles).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, list(quantiles.values())), rel=1e-13
        )


def test_session_ends_only_when_gap_exceeds_threshold(spark):
    times = [
        "2024-03-09 12:00",
        "2024-03-09 12:00",
        "2024-03-10 12:00",
        "2024-03-11 12:00:00.000001",
    ]
    rows = [("k", at(time), 9 - index) for index, time in enumerate(times)]
    events_df = create_local_dataframe(
        spark, rows, {"k": "string", "t": "timestamp_ntz", "id": "bigint"}
    )
    sessions_df = sessionize(events_df, ["k"], "t", "id", timedelta(hours=24))
    assert count_rows(sessions_df, "first_id", "events") == {(8, 3): 1, (6, 1): 1}


@pytest.mark.parametrize("stretch_minutes", [1, 7, 100_000])
def test_validity_periods_are_independent_of_time_bucket_size(spark, stretch_minutes):
    rng = random.Random(1)
    rows = []
    expected = Counter()
    for key in range(3):
        times = [
            at("2024-03-10") + timedelta(minutes=m)
            for m in sorted(rng.sample(range(200), 90))
        ]
        history = [
            (time, rng.choices(["a", "b", None], [6, 1, 1])[0]) for time in times
        ]
        rows += [(key, *entry) for entry in history * 2] + [
            (key, times[5], None),
            (key, None, "c"),
        ]
        starts = [next(run) for _, run in groupby(history, lambda entry: entry[1])]
        ends = [time for time, _ in starts[1:]] + [None]
        expected.update(
            (key, n + 1, s, t, end) for n, ((t, s), end) in enumerate(zip(starts, ends))
        )
    versions_df = create_local_dataframe(
        spark, rows, {"k": "bigint", "t": "timestamp_ntz", "s": "string"}
    )
    assert (
        count_rows(
            build_validity_periods(
                versions_df, "k", "t", ["s"], timedelta(minutes=stretch_minutes)
            )
        )
        == expected
    )


@pytest.mark.parametrize("last_edges", [0, 100, 10_000])
def test_connected_components_handles_chains_and_stars_spanning_many_tasks(
    spark, settings, last_edges
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "60"})
    nodes = random.Random(2).sample(range(-(2**62), 2**62 - 1), 500)
    chain = nodes[:250]
    star = nodes[250:]
    sorted_chain = list(range(100))
    edges = [
        *zip(chain, chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *((star[0], n) for n in star),
    ]
    edges_df = create_local_dataframe(
        spark, edges + edges[:9], {"a": "bigint", "b": "bigint"}
    )
    by_component = connected_components(edges_df, 1, last_edges).groupBy("component")
    members = [
        sorted(row[1]) for row in by_component.agg(F.collect_list("node")).collect()
    ]
    assert sorted(members) == sorted(map(sorted, (chain, star, sorted_chain)))


def reference_edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matching_agrees_with_brute_force(spark, max_edits):
    rng = random.Random(3)

    def random_street() -> str:
        return "".join(rng.choices("ABÑ", k=rng.randint(1, 9)))

    reference_addresses = [
        (point_id, str(point_id % 25), random_street()) for point_id in range(150)
    ]
    query_addresses = {(str(rng.randrange(26)), random_street()) for _ in range(1_500)}
    expected = Counter()
    for house_number, street in query_addresses:
        candidates = [
            (reference_edit_distance(street, s), point_id)
            for point_id, h, s in reference_addresses
            if h == house_number
        ]
        best_match = min(
            (c for c in candidates if c[0] <= max_edits), default=(None, None)
        )
        expected[f"{house_number} {street.lower()}", *best_match] += 1

    points = [
        {"point_id": n, "address": f"{h} {s}", "lat": 40, "long": 5}
        for n, h, s in reference_addresses
    ]
    addresses_df = create_local_dataframe(spark, list(expected), {"address": "string"})
    matches_df = match_addresses(
        addresses_df, table(spark, "address_points", points), max_edits
    )
    assert count_rows(matches_df, "address", "edits", "point_id") == expected


def test_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_cluster_centroid(spark):
    points_df = spark.sql("VALUES (1.0D, 3), (-3.0D, 1)").toDF("x", "weight")
    result = run_kmeans(points_df, ["x"], "weight", [(0.0,), (2.0,)], passes=5)
    assert (result.centres, result.weights) == ([(0.0,), (2.0,)], [4, 0])
