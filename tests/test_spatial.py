"""Test spatial joins and searches against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from tests.builders import at, box, multipolygon, physical_plan, polygon, count_rows
from tractwise.functions.sphere import EARTH_RADIUS_M
from tractwise.operators.columns import create_local_dataframe
from tractwise.operators.polygons import PolygonIndex
from tractwise.operators.proximity import cluster_events, nearest_within

POINT_SCHEMA = {"long": "double", "lat": "double"}
AREA_SCHEMA = {"area": "int", "the_geom": "string"}


def is_inside(x: float, y: float, rings: list) -> bool:
    """Return whether a point is strictly inside a polygon, using ray casting with exact fractions."""
    crossings = 0
    for ring in rings:
        for start, end in zip(ring, ring[1:] + ring[:1]):
            if not min(start[1], end[1]) <= y <= max(start[1], end[1]):
                continue
            x1, y1, x2, y2 = map(Fraction, (*start, *end))
            if y1 == y2:
                if min(x1, x2) <= x <= max(x1, x2):
                    return False
                continue
            intersection_x = x1 + (Fraction(y) - y1) * (x2 - x1) / (y2 - y1)
            if intersection_x == x:
                return False
            crossings += (y1 > y) != (y2 > y) and intersection_x > x
    return crossings % 2 == 1


def random_star_ring(
    rng: random.Random, x: float, y: float, radius: float, num_vertices: int
) -> list:
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [radius * rng.uniform(0.4, 1) for _ in angles]
    return [
        [x + r * math.cos(theta), y + r * math.sin(theta)]
        for theta, r in zip(angles, radii)
    ]


def layer(rng: random.Random, with_lots: bool) -> list[list]:
    polygons = [
        [box(-1, -1, 1, 1), box(-0.5, -0.25, 0.25, 0.5)],
        [box(0, 0, 2, 1)[::-1]],
    ]
    for num_vertices in (5, 40, 300):
        x, y = rng.uniform(-1, 1), rng.uniform(-1, 1)
        polygons.append(
            [
                random_star_ring(rng, x, y, 1, num_vertices),
                random_star_ring(rng, x, y, 0.2, 6),
            ]
        )
    for _ in range(100 if with_lots else 0):
        polygons.append(
            [random_star_ring(rng, rng.gauss(0, 1e-3), rng.gauss(0, 1e-3), 3e-4, 5)]
        )
    return polygons


@pytest.mark.parametrize("with_lots", [False, True])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 26])
def test_point_in_polygon_matches_exact_ray_casting(
    spark, with_lots, max_broadcast_bytes
):
    rng = random.Random(4)
    polygons = layer(rng, with_lots)
    points = [(x / 4, y / 4) for x in range(-6, 10) for y in range(-6, 7)]
    points += [
        (rng.gauss(0, sigma), rng.gauss(0, sigma))
        for sigma in (1, 1e-3)
        for _ in range(250)
    ]
    points += [tuple(ring[1]) for rings in polygons for ring in rings] + points[:50]
    expected = Counter()
    for x, y in points:
        areas = [area for area, rings in enumerate(polygons) if is_inside(x, y, rings)]
        expected.update((x, y, area) for area in areas or [None])

    areas = create_local_dataframe(
        spark, [(n, polygon(*rings)) for n, rings in enumerate(polygons)], AREA_SCHEMA
    )
    index = PolygonIndex.build(areas, max_broadcast_bytes=max_broadcast_bytes)
    assert (len(index.levels) > 1) == with_lots
    assert (
        count_rows(index.join(create_local_dataframe(spark, points, POINT_SCHEMA)))
        == expected
    )


def test_join_matches_all_multipolygon_parts_and_leaves_invalid_coordinates_unmatched(
    spark,
):
    geometry = multipolygon([box(-1, -1, 1, 1)], [box(100, 50, 100.001, 50.001)])
    areas = create_local_dataframe(
        spark, [(1, geometry), (2, "not an outline"), (3, None)], AREA_SCHEMA
    )
    unmatched_points = [
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, math.inf),
        (50.0, 25.0),
    ]
    points = create_local_dataframe(
        spark, [(0.0, 0.0), (100.0005, 50.0005), *unmatched_points], POINT_SCHEMA
    )
    assert count_rows(PolygonIndex.build(areas).join(points), "area") == {1: 2, None: 5}


def test_index_size_stays_bounded_with_global_polygon_and_small_lots(spark):
    lots = [polygon(box(n * 1e-4, 0, n * 1e-4 + 9e-5, 9e-5)) for n in range(200)]
    areas = create_local_dataframe(
        spark, list(enumerate([polygon(box(-180, -90, 180, 90)), *lots])), AREA_SCHEMA
    )
    index = PolygonIndex.build(areas)
    assert index.cells.count() <= 4 * 201
    assert count_rows(
        index.join(create_local_dataframe(spark, [(1.5e-4, 5e-5)], POINT_SCHEMA)),
        "area",
    ) == {0: 1, 2: 1}


def test_points_are_shuffled_only_when_index_exceeds_broadcast_limit(spark):
    areas = create_local_dataframe(spark, [(1, polygon(box(0, 0, 1, 1)))], AREA_SCHEMA)
    points = spark.range(10).selectExpr("id / 5 AS long", "id / 7 AS lat")
    assert "hashpartitioning" not in physical_plan(
        PolygonIndex.build(areas).join(points)
    )
    oversized_index = PolygonIndex.build(areas, max_broadcast_bytes=10)
    assert "Broadcast" not in physical_plan(oversized_index.join(points))


def random_clustered_points(
    rng: np.random.Generator, count: int, spreads_m: list[float]
) -> np.ndarray:
    """Generate (longitude, latitude) clusters in a town, on the antimeridian and near a pole."""
    centers = np.array([[-98.75, 41.25], [180.0, -16.5], [10.0, 89.99]])[
        rng.integers(0, 3, count)
    ]
    cluster_offsets_m = np.array([[0, 0], [51, 0], [0, 120], [49, 120]])[
        rng.integers(0, 4, count)
    ]
    offsets_m = cluster_offsets_m + rng.normal(size=(count, 2)) * rng.choice(
        spreads_m, (count, 1)
    )
    offsets_m[:, 0] /= np.cos(np.radians(centers[:, 1]))
    points = centers + np.degrees(offsets_m / EARTH_RADIUS_M)
    points[:, 0] = (points[:, 0] + 180) % 360 - 180
    return points


def haversine_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    (x1, y1), (x2, y2) = (
        np.radians(points).T[:, :, None],
        np.radians(targets).T[:, None, :],
    )
    haversine = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


@pytest.mark.parametrize("max_comparisons", [6, 10_000])
def test_nearest_within_matches_brute_force(spark, max_comparisons):
    rng = np.random.default_rng(5)
    targets = np.tile(random_clustered_points(rng, 400, [2, 60]), (2, 1))
    points = np.vstack([random_clustered_points(rng, 500, [2, 250]), targets[:20]])
    distances = haversine_distances(points, targets)
    expected = Counter(
        (n, int(d.argmin()) if d.min() <= 200 else None)
        for n, d in enumerate(distances)
    )
    assert any(target is None for _, target in expected)

    def create_points_df(coordinates: np.ndarray, id_column: str):
        return create_local_dataframe(
            spark,
            [(n, *p) for n, p in enumerate(coordinates)],
            {id_column: "int", **POINT_SCHEMA},
        )

    result = nearest_within(
        create_points_df(points, "n"),
        create_points_df(targets, "target"),
        200,
        max_comparisons,
    )
    assert count_rows(result, "n", "target") == expected


@pytest.mark.parametrize(
    ("spreads_m", "max_comparisons"),
    [([0, 0.6], 4), ([1, 12], 4), ([0, 0.6], 10_000), ([40], 256)],
)
def test_cluster_events_matches_brute_force(spark, spreads_m, max_comparisons):
    rng, count = np.random.default_rng(6), 1_200
    points = random_clustered_points(rng, count, spreads_m)
    kinds = rng.integers(0, 2, count)
    hours = 6 * rng.choice([0, 3, 7, 12, 13, 17, 30, 35], count)
    adjacency = (haversine_distances(points, points) <= 50) & (
        abs(hours[:, None] - hours) <= 24
    )
    adjacency &= kinds[:, None] == kinds
    labels = np.arange(count)
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, count).min(axis=1)
    ):
        labels = next_labels
    timestamps = np.array(
        [at("2024-03-09") + timedelta(hours=int(hour)) for hour in hours]
    )
    expected = Counter(
        (n, label, sum(labels == label), min(timestamps[labels == label]))
        for n, label in enumerate(labels)
    )

    rows = [(n, str(kinds[n]), timestamps[n], *points[n]) for n in range(count)]
    events = create_local_dataframe(
        spark,
        rows,
        {"id": "bigint", "kind": "string", "time": "timestamp_ntz", **POINT_SCHEMA},
    )
    assert (
        count_rows(cluster_events(events, 50, timedelta(hours=24), max_comparisons))
        == expected
    )
