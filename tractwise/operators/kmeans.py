"""Lloyd's k-means with explicit initial centroids, for reproducible results.

Each iteration is one aggregation over the points; only the k centroids are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.numbering import add_row_numbers

Centroid = tuple[float, ...]


@dataclass(frozen=True)
class KMeansResult:
    """The final centroids, their weights in the last iteration, and whether the run converged."""

    centres: list[Centroid]
    weights: list[int]
    settled: bool


def init_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> list[Centroid]:
    """Select up to ``k`` points, evenly spaced in sort order. The input points must be distinct."""
    numbered = add_row_numbers(points.select(*features), features, "_number")
    num_points = numbered.count()
    k = min(k, num_points)
    row_numbers = [(2 * index + 1) * num_points // (2 * k) + 1 for index in range(k)]
    selected_rows = numbered.filter(F.col("_number").isin(row_numbers)).collect()
    return [tuple(row[1:]) for row in sorted(selected_rows)]


def assign(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the nearest centroid's index as ``centre`` (lowest on ties) and ``squared_distance``."""
    literals = ", ".join(f"{value!r}D" for centroid in centroids for value in centroid)

    def squared_distance_expr(index: int) -> str:
        start = index * len(features)
        deltas = (
            f"(`{name}` - _centres[{i}])" for i, name in enumerate(features, start)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = ", ".join(map(squared_distance_expr, range(len(centroids))))
    # explode() makes the centroids data rather than constants, so iterations reuse generated code.
    return (
        points.selectExpr("*", f"explode(array(array({literals}))) AS _centres")
        .selectExpr("*", f"array({distances}) AS _distances")
        .withColumn("squared_distance", F.array_min("_distances"))
        .withColumn(
            "centre", F.expr("int(array_position(_distances, squared_distance)) - 1")
        )
        .drop("_centres", "_distances")
    )


def run_kmeans(
    points: DataFrame,
    features: Sequence[str],
    weight_col: str,
    centroids: Sequence[Centroid],
    passes: int,
) -> KMeansResult:
    """Run weighted k-means until convergence, for at most ``passes`` iterations.

    The centroid of an empty cluster is left unchanged.
    """
    centroids, weights, converged = list(centroids), [0] * len(centroids), not centroids
    total_weight = F.sum(weight_col)
    means = [F.sum(F.col(name) * F.col(weight_col)) / total_weight for name in features]
    points = points.select(*features, weight_col).cache()
    try:
        for _ in range(passes if centroids else 0):
            cluster_stats = (
                assign(points, features, centroids)
                .groupBy("centre")
                .agg(total_weight, *means)
            )
            new_centroids, weights = list(centroids), [0] * len(centroids)
            for index, cluster_weight, *mean in cluster_stats.collect():
                new_centroids[index], weights[index] = tuple(mean), cluster_weight
            if converged := new_centroids == centroids:
                break
            centroids = new_centroids
    finally:
        points.unpersist()
    return KMeansResult(centroids, weights, converged)
