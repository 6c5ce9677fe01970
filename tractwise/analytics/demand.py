"""Spatial demand analysis: hotspots, incident clustering, smoothing, depot placement and dot maps.

``latest_requests`` has one row per request.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions import outlines
from tractwise.functions.sphere import grid_cell
from tractwise.operators.columns import create_local_dataframe
from tractwise.operators.components import connected_components
from tractwise.operators.geocoding import filter_valid_coordinates
from tractwise.operators.joins import lookup_join
from tractwise.operators.kmeans import run_kmeans, init_centroids
from tractwise.operators.proximity import cluster_events
from tractwise.schema import REQUEST_ID, NEIGHBORHOOD, REQUESTED_AT, TRACT, WEEK
from tractwise.workspace import materialize

# Each iteration halves the smoothing error, so this is enough to converge to double precision.
_SMOOTHING_ITERATIONS = 80


def find_hotspot_regions(
    latest_requests: DataFrame, cells_per_degree: int = 128, factor: int = 2
) -> DataFrame:
    """Group adjacent grid cells with at least ``factor`` times the mean count into regions.

    A region is identified by its southernmost cell, with ties going to the westernmost.
    """
    cell_cols = grid_cell(F.col("lat"), F.col("long"), cells_per_degree)
    cell_counts = materialize(
        filter_valid_coordinates(latest_requests)
        .groupBy(*cell_cols)
        .agg(F.count("*").alias("requests"))
    )
    n_cells, n_requests = cell_counts.agg(F.count("*"), F.sum("requests")).first()
    threshold = -(-factor * n_requests // n_cells) if n_cells else 0
    row_stride = 1 << 32
    node_id = F.col("cell_y").cast("bigint") * row_stride + F.col("cell_x")
    dense_cells = cell_counts.where(F.col("requests") >= threshold).withColumn(
        "node", node_id
    )

    neighbor_offsets = (1, row_stride - 1, row_stride, row_stride + 1)
    neighbor_id = F.explode(
        F.array(*(F.col("node") + offset for offset in neighbor_offsets))
    )
    edges = dense_cells.select(F.col("node").alias("a"), neighbor_id.alias("b")).join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    labeled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    regions = labeled_cells.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("region_y"),
        F.min_by("cell_x", "node").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("requests").alias("region_requests"),
    )
    return lookup_join(labeled_cells, regions, ["component"]).drop("node", "component")


def cluster_incidents(
    latest_requests: DataFrame,
    radius_m: float = 50.0,
    max_gap: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Cluster same-service reports into incidents by transitive proximity in space and time."""
    reports = (
        filter_valid_coordinates(latest_requests)
        .select(REQUEST_ID, "service_name", REQUESTED_AT, "lat", "long")
        .dropna()
    )
    clusters = cluster_events(
        reports.toDF("id", "kind", "time", "lat", "long"), radius_m, max_gap
    )
    return clusters.toDF(REQUEST_ID, "incident_id", "incident_size", "started_at")


def find_tract_neighbors(boundaries: DataFrame) -> DataFrame:
    """Return each tract with its ``neighbors``, the tracts that share a boundary vertex with it."""
    vertex = F.explode(outlines.positions(outlines.parse_outline(F.col("the_geom"))))
    adjacency = (
        boundaries.select(TRACT, vertex.alias("position"))
        .groupBy(F.col("position")[0], F.col("position")[1])
        .agg(F.collect_set(TRACT).alias("meeting"))
        .select(F.explode("meeting").alias(TRACT), "meeting")
        .groupBy(TRACT)
        .agg(F.flatten(F.collect_set("meeting")).alias("met"))
    )
    other_tracts = F.array_except(F.coalesce("met", F.array()), F.array(TRACT))
    neighbors = F.array_sort(other_tracts).alias("neighbors")
    return boundaries.join(adjacency, TRACT, "left").select(TRACT, neighbors)


def smooth_weekly_counts(requests: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Smooth weekly tract counts by averaging each with the mean of its neighbors' smoothed values.

    Weeks are independent and are solved in parallel. Each weekly group has one row per tract in the
    boundary layer, regardless of request volume.
    """
    tract_weeks = requests.dropna(subset=WEEK).groupBy(TRACT, WEEK)
    counts = materialize(
        tract_weeks.agg(F.count_distinct(REQUEST_ID).alias("requests"))
    )
    weeks = counts.agg(F.collect_set(WEEK)).scalar()
    tract_week_grid = (
        find_tract_neighbors(boundaries)
        .withColumn(WEEK, weeks)
        .withColumn(WEEK, F.explode(WEEK))
        .join(counts, [TRACT, WEEK], "left")
        .fillna(0, ["requests"])
    )
    schema = (
        f"{TRACT} string, {WEEK} date, requests bigint, neighbors int, smoothed double"
    )
    return tract_week_grid.groupBy(WEEK).applyInPandas(_smooth_week, schema)


def _smooth_week(week: pd.DataFrame) -> pd.DataFrame:
    degree = week["neighbors"].map(len).to_numpy()
    tract_indices = np.repeat(np.arange(len(week)), degree)
    neighbor_indices = pd.Index(week[TRACT]).get_indexer(
        np.concatenate(week["neighbors"].to_list())
    )
    raw_counts = week["requests"].to_numpy(float)
    smoothed = raw_counts
    for _ in range(_SMOOTHING_ITERATIONS):
        neighbor_mean = np.bincount(
            tract_indices, smoothed[neighbor_indices], len(week)
        ) / np.maximum(degree, 1)
        smoothed = np.where(degree > 0, (raw_counts + neighbor_mean) / 2, raw_counts)
    return week.assign(neighbors=degree, smoothed=smoothed)


def place_depots(
    latest_requests: DataFrame, n_depots: int = 12, iterations: int = 20
) -> DataFrame:
    """Place depots at demand-weighted k-means centroids, initialized evenly from west to east."""
    coord_cols = ["long", "lat"]
    point_counts = materialize(
        filter_valid_coordinates(latest_requests).groupBy(*coord_cols).count()
    )
    clusters = run_kmeans(
        point_counts,
        coord_cols,
        "count",
        init_centroids(point_counts, coord_cols, n_depots),
        iterations,
    )
    rows = [
        (depot_no, lat, long, n_requests)
        for depot_no, ((long, lat), n_requests) in enumerate(
            zip(clusters.centres, clusters.weights)
        )
    ]
    schema = {
        "depot_no": "int",
        "lat": "double",
        "long": "double",
        "requests": "bigint",
    }
    return create_local_dataframe(latest_requests.sparkSession, rows, schema)


def sample_points(
    latest_requests: DataFrame, max_per_area: int = 200, area_col: str = NEIGHBORHOOD
) -> DataFrame:
    """Sample up to ``max_per_area`` geocoded requests per area, each with its sampling ``weight``.

    Selecting the lowest id hashes makes the sample deterministic. Each task applies the per-area
    limit locally before the shuffle.
    """
    points = materialize(filter_valid_coordinates(latest_requests))
    hash_rank = F.row_number().over(
        Window.partitionBy(area_col).orderBy(F.xxhash64(REQUEST_ID), REQUEST_ID)
    )
    sampled = (
        points.withColumn("draw", hash_rank)
        .where(F.col("draw") <= max_per_area)
        .drop("draw")
    )
    weight = F.greatest(F.count("*") / max_per_area, F.lit(1.0))
    return lookup_join(
        sampled, points.groupBy(area_col).agg(weight.alias("weight")), [area_col]
    )
