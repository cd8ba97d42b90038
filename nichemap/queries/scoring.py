"""Queries that compute clustering metrics, using primary categories as the baseline labels."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators import sampling, separation, silhouette
from nichemap.queries import inputs
from nichemap.sources.tables import read_points, read_table


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of 5,000 businesses used for silhouette scoring."""
    business_ids = read_table(spark, data_dir, "business_vectors").select("business_id")
    return sampling.seeded_sample(business_ids)


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sampled business's silhouette score by primary category, and the overall mean."""
    sample = sampling.seeded_sample(read_points(spark, data_dir))
    scores = silhouette.row_scores(inputs.with_category_label(sample, data_dir))
    return silhouette.with_mean_score(scores)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of every primary category, regardless of size."""
    return silhouette.estimate_per_label(_read_labelled_points(spark, data_dir))


def group_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia, scatter and Davies-Bouldin ratio of each primary category."""
    return separation.compute_davies_bouldin(_read_labelled_points(spark, data_dir))


def centroid_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's distance to its category centroid and flag the farthest 1%."""
    labelled_points = _read_labelled_points(spark, data_dir)
    distances = separation.centroid_distances(
        labelled_points, separation.centroids(labelled_points)
    )
    return separation.flag_outliers(distances)


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.with_category_label(read_points(spark, data_dir), data_dir)
