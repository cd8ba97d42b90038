"""Queries that cluster the business vectors with k-means."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators import kmeans, kmeans_tuning
from nichemap.operators.subsets import business_states
from nichemap.plans import clustering
from nichemap.sources.scratch import scratch_folder
from nichemap.sources.tables import read_points, read_table

_CLUSTERS_PER_STATE = 5
_METRIC_COLUMNS = ("silhouette", "davies_bouldin", "is_chosen", "centres")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=8, best of 10 initializations) and return labels and centroid distances."""
    points = read_points(spark, data_dir)
    return kmeans.assign_clusters(points, kmeans.fit_single_model(points)).drop(
        "vector"
    )


def kmeans_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=8), initialized from the first sampled vectors for reproducible labels."""
    return clustering.cluster_from_sampled_starts(
        spark, data_dir, scratch_folder(spark, "centres")
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elbow plot data: inertia, silhouette and Davies-Bouldin index for nine k values."""
    return kmeans_tuning.sweep(read_points(spark, data_dir)).scores.select(
        "k", "inertia", *_METRIC_COLUMNS
    )


def kmeans_tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid search scores for 48 combinations of dimensionality, scaling and k."""
    grid = kmeans_tuning.sweep(read_points(spark, data_dir), kmeans_tuning.TUNING_GRID)
    return grid.scores.select("n_dims", "scaling", "k", *_METRIC_COLUMNS)


def kmeans_silhouette_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot grid search silhouettes on k for a heat map, one row per scaling and dimensionality."""
    return kmeans_tuning.silhouettes_by_k(kmeans_tuning_grid(spark, data_dir))


def kmeans_trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=8), then refit without the 1% of businesses farthest from their centroids."""
    points = read_points(spark, data_dir)
    labels = kmeans_tuning.trim_and_refit(
        points, kmeans.fit_single_model(points)
    ).labels()
    return labels.select("business_id", "first_cluster", "first_distance", "cluster")


def kmeans_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=5) separately for each state, regardless of skew in state sizes."""
    states = business_states(read_table(spark, data_dir, "businesses"))
    points = read_points(spark, data_dir).join(states, "business_id")
    labels = kmeans_tuning.cluster_each_group(
        points, ["state_clean"], _CLUSTERS_PER_STATE
    )
    return labels.select("business_id", "state_clean", "k", "cluster", "distance")


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each business using the k with the best silhouette score."""
    return clustering.segment_by_kmeans(
        spark, data_dir, scratch_folder(spark, "kmeans")
    )


def kmeans_tuned_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each business using the best grid search model, refitted without outliers."""
    return clustering.tune_kmeans(
        spark, data_dir, scratch_folder(spark, "kmeans-tuned")
    )
