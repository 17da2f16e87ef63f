"""K-Means labels of runs (MLlib), renumbered by ascending centroid of the first feature."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMEANS_FEATURES = ["dur_total", "stage_build", "stage_test", "stage_deploy", "fail_rate"]


def fit_centers(table: DataFrame, features: list[str] = KMEANS_FEATURES, k: int = 3, seed: int = 42,
                max_iter: int = 300) -> list[list[float]]:
    """Euclidean k-means on unscaled features (nulls as 0): the centroids, ascending by the first feature.

    Tolerance 0: fitting stops when no centroid moves or after ``max_iter``.
    """
    rows = table.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    vectors = VectorAssembler(inputCols=features, outputCol="_v").transform(rows).select("_v").persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_v",
                       predictionCol="_c").fit(vectors)
        return sorted(list(map(float, c)) for c in model.clusterCenters())
    finally:
        vectors.unpersist()


def nearest_center(centers: list[list[float]], features: list[str] = KMEANS_FEATURES) -> Column:
    """Number of the nearest centroid; ties go to the lower number."""
    values = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    dists = [sum((v - F.lit(x)) ** 2 for v, x in zip(values, c)) for c in centers]
    return (F.array_position(F.array(*dists), F.array_min(F.array(*dists))) - 1).cast("int")


def kmeans_clusters(table: DataFrame, features: list[str] = KMEANS_FEATURES, k: int = 3, seed: int = 42,
                    max_iter: int = 300, id_col: str = "run_id") -> DataFrame:
    """One row per run with its cluster number, in ascending order of the clusters' first feature."""
    centers = fit_centers(table, features, k, seed, max_iter)
    return table.select(id_col, nearest_center(centers, features).alias("cluster"))
