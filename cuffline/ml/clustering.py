"""K-means clustering of patients by mean blood pressure."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from cuffline.ml.classifier import SEED, as_vector, weighted_examples
from cuffline.storage import pin

FEATURE_COLUMNS = ("mean_sys", "mean_dia")

# Centroids have converged when none moves by more than this many mmHg.
TOLERANCE = 0.02

Centroid = tuple[float, float]


def cluster_patients(profiles_df: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Assign each patient to the nearest centroid. Clusters are numbered in ascending centroid order.

    No cluster is empty, so there are fewer than `num_clusters` only if there are fewer distinct points.
    """
    patients_df = pin(profiles_df.select("id_patient", *FEATURE_COLUMNS))
    with weighted_examples(patients_df, *FEATURE_COLUMNS) as points_df:
        centroids = [
            tuple(row)
            for row in points_df.select(*FEATURE_COLUMNS).take(num_clusters + 1)
        ]
        if len(centroids) > num_clusters:
            kmeans = KMeans(
                k=num_clusters,
                weightCol="weight",
                tol=TOLERANCE,
                maxIter=200,
                seed=SEED,
            )
            model = kmeans.fit(
                points_df.withColumn("features", as_vector(FEATURE_COLUMNS))
            )
            fitted_centroids = sorted(
                tuple(centroid.tolist()) for centroid in model.clusterCenters()
            )
            centroids = refine_centroids(points_df, fitted_centroids, num_clusters)
    return patients_df.withColumn(
        "nearest", _nearest_centroid(sorted(centroids) or [(0.0, 0.0)])
    ).select(
        "id_patient",
        *FEATURE_COLUMNS,
        "nearest.cluster",
        "nearest.centre_sys",
        "nearest.centre_dia",
    )


def refine_centroids(
    points_df: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Run Lloyd iterations until each centroid is the mean of its points and no cluster is empty.

    Spark's k-means guarantees neither, though one iteration usually confirms both. A missing or
    empty cluster is reinitialized at the point farthest from its assigned centroid.
    """
    weighted_means = [
        expr(f"sum(weight * {name}) / sum(weight)") for name in FEATURE_COLUMNS
    ]
    while True:
        assigned_df = points_df.withColumn("nearest", _nearest_centroid(centroids))
        cluster_means = sorted(
            assigned_df.groupBy("nearest.cluster").agg(*weighted_means).collect()
        )
        new_centroids = [tuple(row[1:]) for row in cluster_means]
        if len(new_centroids) < num_clusters:
            farthest = assigned_df.agg(
                F.max(struct("nearest.distance", *FEATURE_COLUMNS))
            ).first()[0]
            new_centroids.append(tuple(farthest[1:]))
        elif all(
            abs(a - b) <= TOLERANCE
            for pair in zip(centroids, new_centroids)
            for a, b in zip(*pair)
        ):
            return centroids
        centroids = sorted(new_centroids)


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    candidates = ", ".join(
        f"struct(pow(mean_sys - {x!r}D, 2) + pow(mean_dia - {y!r}D, 2) AS distance,"
        f" {cluster_id} AS cluster, {x!r}D AS centre_sys, {y!r}D AS centre_dia)"
        for cluster_id, (x, y) in enumerate(centroids)
    )
    return expr(f"array_min(array({candidates}))")
