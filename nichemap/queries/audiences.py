"""Queries for the shared-reviewer graph, recommendations and rating predictions."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.plans import audiences, ratings
from nichemap.plans.preparation import ENRICHED
from nichemap.queries import inputs
from nichemap.sources.scratch import scratch_folder
from nichemap.sources.tables import write_table


def business_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of businesses in the region that share at least two reviewers."""
    folder = _materialize_reviews(spark, data_dir)
    return audiences.build_graph(spark, folder, folder)


def business_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's connected component, degree, PageRank and popularity rank."""
    folder = _materialize_reviews(spark, data_dir)
    audiences.build_graph(spark, folder, folder)
    return audiences.report_centrality(spark, folder, folder)


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's top 10 unvisited businesses, ranked by similarity to visited ones."""
    folder = _materialize_reviews(spark, data_dir)
    return audiences.recommend(spark, folder, folder)


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommendations and a popularity baseline on the last year's first-time visits."""
    folder = _materialize_reviews(spark, data_dir)
    return audiences.evaluate(spark, folder, folder).drop(
        "n_training_businesses", "split_date"
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its prediction from a factorisation fitted without the last year."""
    folder = _materialize_reviews(spark, data_dir)
    return ratings.predict_ratings(spark, folder, folder)


def _materialize_reviews(spark: SparkSession, data_dir: str) -> str:
    """Write the enriched review columns these jobs need to a scratch folder and return its path."""
    folder = scratch_folder(spark, "audiences")
    enriched = inputs.enriched_reviews(spark, data_dir)
    write_table(
        enriched.select("user_id", "business_id", "date", "review_stars"),
        folder,
        ENRICHED,
    )
    return folder
