"""Assign streaming business vectors to saved segments, or learn segments incrementally."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from nichemap.kernels.arrow import to_matrix
from nichemap.kernels.lloyd import build_coreset
from nichemap.operators import kmeans
from nichemap.operators.separation import OUTLIER_SHARE, outlier_cutoff
from nichemap.plans.clustering import read_centres, read_input, write_centres
from nichemap.settings import NOISE_LABEL, SEED
from nichemap.sources import filesystem
from nichemap.sources.scratch import materialize
from nichemap.sources.tables import to_points, create_local_df
from nichemap.sources.versioned import VersionedTable
from nichemap.streaming.runner import append_to_table, for_each_batch

LABELS_TABLE = "assigned_segments"

_CUTOFF_FILE = "cutoff.json"

# Micro-clusters per segment used to summarize one batch and all batches so far, respectively.
_PER_BATCH, _REMEMBERED = 8, 32

# Each row is a segment, or a micro-cluster if its cluster column is null.
_MODEL_SCHEMA = "cluster int, centre array<double>, weight double, n_seen bigint"


def save_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    k: int = kmeans.K,
    seed: int = SEED,
    share: float = OUTLIER_SHARE,
) -> None:
    """Fit and save k-means centres, with the distance cutoff exceeded by ``share`` of businesses."""
    points, _ = read_input(spark, input_dir)
    model = kmeans.fit_from_sampled_starts(points, k, seed)
    distances = materialize(kmeans.assign_clusters(points, model).select("distance"))
    write_centres(spark, model.centres, output_dir)
    cutoff = outlier_cutoff(distances, share).first().asDict()
    filesystem.write_json(spark, f"{output_dir}/{_CUTOFF_FILE}", cutoff)


def assign(
    components: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Label a vector stream using a saved model. Outliers at or beyond its cutoff get -1."""
    spark = components.sparkSession
    cutoff = filesystem.read_json(spark, f"{model_dir}/{_CUTOFF_FILE}")["cutoff"]
    labels = kmeans.assign_clusters(
        to_points(components), read_centres(spark, model_dir)
    ).select(
        "business_id",
        col("cluster").alias("nearest_cluster"),
        "distance",
        when(col("distance") < cutoff, col("cluster"))
        .otherwise(NOISE_LABEL)
        .alias("cluster"),
    )
    return append_to_table(labels, output_dir, LABELS_TABLE, every)


def learn_centres(
    components: DataFrame,
    output_dir: str,
    k: int = kmeans.K,
    seed: int = SEED,
    every: str | None = None,
) -> StreamingQuery:
    """Learn ``k`` centres from a stream of vectors in a single pass.

    Updating only ``k`` centres would bias the result towards the first batch. Instead, each batch
    is summarized as a few dozen weighted micro-clusters. A bounded number of these is kept as
    state, and the centres are refitted to them after every batch (Guha et al. 2003).
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        model_table = _get_model_table(batch_df.sparkSession, output_dir)
        if model_table.has_version(batch_id):
            return
        point_cloud = kmeans.Cloud.of(to_points(batch_df), seed)
        configs = [
            kmeans.FitConfig(k * _PER_BATCH, group=group)
            for group in point_cloud.shapes
        ]
        fits = kmeans.fit_kmeans(point_cloud, configs, seed, n_starts=1)
        coresets = [(fit.means, fit.sizes) for fit in fits] + _load_model_state(
            model_table
        )
        model_df = create_local_df(
            batch_df.sparkSession, _build_model_rows(coresets, k, seed), _MODEL_SCHEMA
        )
        model_table.replace(batch_id, model_df.coalesce(1))

    return for_each_batch(components, process_batch, output_dir, every)


def read_learned_centres(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the centres from the last completed batch of :func:`learn_centres`."""
    model_df = _get_model_table(spark, output_dir).read()
    return model_df.dropna(subset="cluster").select("cluster", "centre", "n_seen")


def _get_model_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/model")


def _load_model_state(
    model_table: VersionedTable,
) -> list[tuple[np.ndarray, np.ndarray]]:
    if model_table.latest_version() is None:
        return []
    coreset = model_table.read().filter("cluster IS NULL").toArrow()
    return (
        [(to_matrix(coreset["centre"]), coreset["weight"].to_numpy())]
        if len(coreset)
        else []
    )


def _build_model_rows(
    coresets: list[tuple[np.ndarray, np.ndarray]], k: int, seed: int
) -> list[tuple]:
    if not coresets:
        return []
    means, weights = map(np.concatenate, zip(*coresets))
    # Round to single precision so that the means of duplicate vectors match across batches.
    means = means.astype(np.float32).astype(float)
    if len(means) > k * _REMEMBERED:
        means, weights = build_coreset(
            means, weights, k * _REMEMBERED, seed, n_starts=1
        )
    n_seen = int(weights.sum())
    segments = zip(*build_coreset(means, weights, k, seed, kmeans.N_STARTS))
    return [(cluster, *segment, n_seen) for cluster, segment in enumerate(segments)] + [
        (None, mean, weight, n_seen) for mean, weight in zip(means, weights)
    ]
