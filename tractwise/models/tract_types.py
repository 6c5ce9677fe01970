"""Cluster tracts by their mix of service categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.categories import SERVICE_CATEGORIES
from tractwise.operators.kmeans import Centroid, assign, run_kmeans
from tractwise.schema import SERVICE_CATEGORY, TRACT
from tractwise.workspace import materialize

_MAX_PASSES = 2_000
# Profiles within this squared distance are treated as equal.
_FLOAT_TOLERANCE = 1e-24


def cluster_tracts(
    requests: DataFrame,
    types: int = 4,
    min_requests: int = 10,
    categories: Sequence[str] = SERVICE_CATEGORIES,
) -> DataFrame:
    """Return category shares and a k-means ``cluster_no`` for each tract with enough requests.

    Tracts are weighted equally regardless of volume, and each is assigned to its nearest centroid.
    Raises ``RuntimeError`` if k-means does not converge, which rounding could cause in theory.
    """
    shares = {
        f"{c}_share": F.avg((F.col(SERVICE_CATEGORY) == c).cast("int"))
        for c in categories
    }
    profiles = materialize(
        requests.dropna(subset=TRACT)
        .groupBy(TRACT)
        .agg(
            F.count("*").alias("requests"),
            *(share.alias(name) for name, share in shares.items()),
        )
        .filter(F.col("requests") >= min_requests)
    )
    features, centroids = list(shares), []
    # Reseed the centroid of any cluster that ends up empty.
    while len(seeds := _seed_centroids(profiles, features, centroids, types)) > len(
        centroids
    ):
        result = run_kmeans(
            profiles.withColumn("one", F.lit(1)), features, "one", seeds, _MAX_PASSES
        )
        if not result.settled:
            raise RuntimeError(
                f"The tract types did not settle within {_MAX_PASSES} passes."
            )
        centroids = [
            centroid for centroid, size in zip(result.centres, result.weights) if size
        ]
    if not centroids:
        return profiles.withColumn("cluster_no", F.lit(0))
    cluster_no = F.col("centre").alias("cluster_no")
    return assign(profiles, features, centroids).select(*profiles.columns, cluster_no)


def _seed_centroids(
    profiles: DataFrame,
    features: list[str],
    centroids: list[Centroid],
    num_clusters: int,
) -> list[Centroid]:
    """Extend ``centroids`` to at most ``num_clusters`` using farthest-first initialization.

    Distance is weighted by volume, because the shares of a low-volume tract are mostly noise.
    """
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        ranked = profiles.orderBy(F.desc("requests"), TRACT)
        if centroids:
            distance = F.col("squared_distance")
            candidates = assign(profiles, features, centroids).filter(
                distance > _FLOAT_TOLERANCE
            )
            ranked = candidates.orderBy(F.desc(distance * F.col("requests")), TRACT)
        if (farthest := ranked.select(*features).first()) is None:
            break
        centroids.append(tuple(farthest))
    return centroids
