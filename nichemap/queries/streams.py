"""Queries that replay a table through a streaming job and return the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators.numeric_features import NUMERIC_FEATURES
from nichemap.plans.preparation import ENRICHED
from nichemap.sources.scratch import scratch_folder
from nichemap.sources.tables import read_table
from nichemap.streaming import activity, reviews, segments
from nichemap.streaming.runner import replay_as_stream


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the region's reviews from a stream of raw lines."""
    lines, output_dir = _replay_table(spark, data_dir, "review_lines")
    reviews.ingest(
        lines, read_table(spark, data_dir, "businesses"), output_dir
    ).awaitTermination()
    return read_table(spark, output_dir, reviews.INGESTED_TABLE).drop("batch")


def stream_enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming reviews and append them to the enriched table."""
    stream, output_dir = _replay_table(spark, data_dir, "reviews")
    reviews.enrich(
        stream, *_read_lookup_tables(spark, data_dir), output_dir
    ).awaitTermination()
    return read_table(spark, output_dir, ENRICHED)


def stream_upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reviews and corrections, and return the latest version of each review."""
    lines, output_dir = _replay_table(spark, data_dir, "review_lines")
    reviews.upsert(lines, output_dir).awaitTermination()
    return reviews.get_latest_reviews_table(spark, output_dir).read()


def stream_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each business's 13 numeric features from a review stream."""
    stream, output_dir = _replay_table(spark, data_dir, "reviews")
    activity.track_features(
        stream, *_read_lookup_tables(spark, data_dir), output_dir
    ).awaitTermination()
    features = activity.get_features_table(spark, output_dir).read()
    return features.select("business_id", "n_reviews", *NUMERIC_FEATURES)


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each business reaches 8 reviews and each user reaches 5 in a review stream."""
    stream, output_dir = _replay_table(spark, data_dir, "reviews")
    activity.track_crossings(stream, output_dir).awaitTermination()
    return activity.read_threshold_crossings(spark, output_dir)


def stream_assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incoming vectors to saved segments, flagging those too far from every segment."""
    model_dir = scratch_folder(spark, "model")
    segments.save_model(spark, data_dir, model_dir)
    stream, output_dir = _replay_table(spark, data_dir, "business_vectors")
    segments.assign(stream, model_dir, output_dir).awaitTermination()
    return read_table(spark, output_dir, segments.LABELS_TABLE)


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight segment centroids in a single pass over micro-batches of vectors."""
    stream, output_dir = _replay_table(spark, data_dir, "business_vectors", n_batches=4)
    segments.learn_centres(stream, output_dir).awaitTermination()
    return segments.read_learned_centres(spark, output_dir)


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> tuple[DataFrame, str]:
    """Return a stream that replays a table, and a new output directory for the streaming job."""
    scratch_dir = scratch_folder(spark, "stream")
    stream = replay_as_stream(
        read_table(spark, data_dir, table_name), f"{scratch_dir}/arrivals", n_batches
    )
    return stream, f"{scratch_dir}/output"


def _read_lookup_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("businesses", "reviewers")]
