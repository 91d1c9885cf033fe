"""Cluster cities by their distribution of traffic event types and their exposure to rain."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.rain.matching import with_wet_flag
from eventimpact.scratch import materialize

NUM_CLUSTERS = 4
MIN_CITY_ROWS = 30
_MAX_ATTEMPTS = 10


def build_city_profiles(
    traffic: DataFrame, weather: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Build a ``profile`` for each city with enough rows: the share of each event type, then the share of wet rows."""
    predicates = [*(F.col("type") == name for name in types), F.col("wet")]
    return (
        with_wet_flag(traffic.filter("city IS NOT NULL"), weather)
        .groupBy("city")
        .agg(
            F.count("*").alias("events"),
            F.array(*map(F.count_if, predicates)).alias("parts"),
        )
        .filter(f"events >= {MIN_CITY_ROWS}")
        .selectExpr("city", "transform(parts, part -> part / events) AS profile")
    )


def cluster_cities(
    traffic: DataFrame,
    weather: DataFrame,
    types: Sequence[str],
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return each city's profile, k-means ``cluster_id`` and ``distance`` to the cluster centroid."""
    return cluster_profiles(
        materialize(build_city_profiles(traffic, weather, types), "profiles"),
        num_clusters,
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign rows to ``num_clusters`` non-empty clusters by ``profile``, or one per distinct profile if there are fewer."""
    centroids = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        centroids = [
            centroid.tolist()
            for centroid in _fit_kmeans(profiles, num_clusters).clusterCenters()
        ]

    squared_distance = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    return (
        profiles.withColumn(
            "centres", F.lit(sorted(centroids)).cast("array<array<double>>")
        )
        .withColumn(
            "distances",
            F.expr(f"transform(centres, centre -> sqrt({squared_distance}))"),
        )
        .selectExpr(
            *profiles.columns,
            "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster_id",
            "array_min(distances) AS distance",
        )
    )


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a different seed in the rare case that a cluster is empty."""
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=attempt, initSteps=2 + attempt, maxIter=1000, tol=1e-12
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts."
    )
