"""Jobs that cluster businesses on their component scores with k-means and DBSCAN.

The input folder must contain either the output of the reduction job, or the ``business_vectors``
and ``businesses`` tables.
"""

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from nichemap.kernels.arrow import to_matrix
from nichemap.operators import dbscan_tuning, kmeans, kmeans_tuning
from nichemap.operators.categories import (
    INDEX_COLUMNS,
    build_business_index,
    with_index,
)
from nichemap.operators.dbscan import Grid
from nichemap.operators.knees import k_distance_knees
from nichemap.operators.neighbours import k_distance_curve
from nichemap.operators.selection import silhouette_pivot
from nichemap.operators.separation import OUTLIER_SHARE
from nichemap.plans.reduction import MAP
from nichemap.session import run_concurrently
from nichemap.settings import SEED
from nichemap.sources import filesystem
from nichemap.sources.reports import write_report
from nichemap.sources.scratch import materialize
from nichemap.sources.tables import (
    read_points,
    read_table,
    create_local_df,
    table_path,
    write_table,
)

_log = logging.getLogger(__name__)

KMEANS_LABELS = "kmeans_labels"
DBSCAN_LABELS = "dbscan_labels"

KMEANS_SWEEP = "kmeans_sweep"
KMEANS_SWEEP_SCHEMA = (
    "k int, inertia double, silhouette double, davies_bouldin double, runtime_s double"
)
DBSCAN_SWEEP = "dbscan_sweep"
DBSCAN_SWEEP_SCHEMA = (
    "eps double, min_samples int, n_clusters bigint, n_noise bigint, noise_pct double, "
    "silhouette double, davies_bouldin double, runtime_s double"
)

_CENTRES = "centres"


def read_input(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the points to cluster and their business index."""
    if filesystem.exists(spark, table_path(folder, "combined")):
        index = read_table(spark, folder, MAP).select(*INDEX_COLUMNS)
        return read_points(spark, folder, "combined"), index
    return read_points(spark, folder), build_business_index(
        read_table(spark, folder, "businesses")
    )


def write_kmeans_sweep(scores: DataFrame, folder: str) -> None:
    """Write the k-means sweep report that the validation job reads."""
    write_report(
        scores.to(StructType.fromDDL(KMEANS_SWEEP_SCHEMA)), folder, KMEANS_SWEEP, ["k"]
    )


def write_dbscan_sweep(scores: DataFrame, folder: str) -> None:
    """Write the DBSCAN sweep report that the validation job reads."""
    sweep = scores.to(StructType.fromDDL(DBSCAN_SWEEP_SCHEMA))
    write_report(sweep, folder, DBSCAN_SWEEP, ["min_samples", "eps"])


def write_centres(spark: SparkSession, centres: np.ndarray, folder: str) -> None:
    """Write the k-means centres, one row per ``cluster``."""
    centres_df = create_local_df(
        spark, enumerate(centres), "cluster int, centre array<double>"
    )
    write_table(centres_df.coalesce(1), folder, _CENTRES)


def read_centres(spark: SparkSession, folder: str) -> kmeans.Model:
    """Load a k-means model from the centres saved by :func:`write_centres`."""
    centres_table = read_table(spark, folder, _CENTRES).toArrow().sort_by("cluster")
    return kmeans.Model.around(to_matrix(centres_table["centre"]))


def cluster_from_sampled_starts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    k: int = kmeans.K,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means from reproducibly sampled initial centres, and save the final centres."""
    points, _ = read_input(spark, input_dir)
    model = kmeans.fit_from_sampled_starts(points, k, seed)
    write_centres(spark, model.centres, output_dir)
    return kmeans.assign_clusters(points, model).drop("vector")


def segment_by_kmeans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = SEED,
    cluster_counts: Sequence[int] = kmeans_tuning.SWEEP_K,
) -> DataFrame:
    """Sweep k, write the scores, and label businesses using the model with the best silhouette."""
    points, index = read_input(spark, input_dir)
    sweep = _sweep_and_write(points, output_dir, cluster_counts, seed)
    best = sweep.best()
    labels = kmeans.assign_clusters(points, sweep.chosen()).select(
        "business_id",
        lit(best.k).alias("k"),
        lit(best.silhouette).cast("double").alias("silhouette"),
        col("cluster").alias("cluster_kmeans"),
    )
    return write_table(with_index(labels, index), output_dir, KMEANS_LABELS)


def tune_kmeans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = SEED,
    cluster_counts: Sequence[int] = kmeans_tuning.SWEEP_K,
    tuning_counts: Sequence[int] = kmeans_tuning.TUNING_K,
    widths: Sequence[int] = kmeans_tuning.TUNING_WIDTHS,
) -> DataFrame:
    """Tune dimensionality, scaling, k and outlier trimming, then overwrite the sweep and labels."""
    points, index = read_input(spark, input_dir)
    tuned = kmeans_tuning.tune(
        points, kmeans_tuning.tuning_grid(tuning_counts, widths), seed
    )
    labels = tuned.labels.withColumnRenamed("cluster", "cluster_kmeans")
    return run_concurrently(
        spark,
        lambda: write_table(with_index(labels, index), output_dir, KMEANS_LABELS),
        lambda: _sweep_and_write(tuned.winning_input, output_dir, cluster_counts, seed),
        lambda: _write_kmeans_tuning(tuned, output_dir, tuning_counts),
    )[0]


def _sweep_and_write(
    points: DataFrame, folder: str, cluster_counts: Sequence[int], seed: int
) -> kmeans_tuning.Sweep:
    sweep = kmeans_tuning.sweep(
        points, [kmeans.FitConfig(k) for k in cluster_counts], seed
    )
    write_kmeans_sweep(sweep.scores, folder)
    return sweep


def _write_kmeans_tuning(
    tuned: kmeans_tuning.Tuned, folder: str, cluster_counts: Sequence[int]
) -> None:
    param_cols = ["n_dims", "scaling", "k"]
    trials = tuned.tried.select(
        *param_cols, "outliers", "silhouette", "davies_bouldin", "runtime_s"
    )
    write_report(trials, folder, "kmeans_tuning", ["outliers", *param_cols])
    pivot = kmeans_tuning.silhouettes_by_k(tuned.grid, cluster_counts)
    write_report(pivot, folder, "kmeans_tuning_silhouettes", ["scaling", "n_dims"])


def suggest_radii(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_samples: Sequence[int] = dbscan_tuning.SWEEP.min_samples,
    share: float = OUTLIER_SHARE,
) -> DataFrame:
    """Write the ``eps`` at the knee of the k-distance curve for each ``min_samples`` value.

    The default ``eps`` grid assumes a specific vector scale. Use the knees to choose a grid for
    vectors on other scales.
    """
    points, _ = read_input(spark, input_dir)
    knees = materialize(k_distance_knees(points, min_samples, share))
    write_report(knees, output_dir, "k_distance_knees", ["min_samples"])
    return knees


def label_by_dbscan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = SEED,
    grid: Grid = dbscan_tuning.SWEEP,
) -> DataFrame:
    """Sweep the DBSCAN grid, write the scores, and label businesses using the selected setting."""
    points, index = read_input(spark, input_dir)
    clusters, scores = dbscan_tuning.sweep(points, grid, seed)
    selected_setting = dbscan_tuning.choose_setting(scores, grid)
    _, min_samples, eps = clusters.grid.settings[selected_setting]

    def write_labels() -> DataFrame:
        labels = clusters.assignments(selected_setting).select(
            "business_id",
            lit(eps).alias("eps"),
            lit(min_samples).alias("min_samples"),
            col("cluster").alias("cluster_dbscan"),
        )
        return write_table(with_index(labels, index), output_dir, DBSCAN_LABELS)

    return run_concurrently(
        spark, write_labels, lambda: write_dbscan_sweep(scores, output_dir)
    )[0]


def segment_by_dbscan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = SEED,
    eps: Sequence[float] = dbscan_tuning.SWEEP.eps,
    min_samples: Sequence[int] = dbscan_tuning.SWEEP.min_samples,
    curve_limit: float = math.inf,
) -> DataFrame:
    """Write the DBSCAN sweep, the selected labels, and a diagnostic k-distance curve.

    The curve is truncated at distance ``curve_limit``, which does not affect the sweep or labels.
    """
    points, _ = read_input(spark, input_dir)
    grid = Grid(tuple(eps), tuple(min_samples))

    def write_curve() -> None:
        write_table(
            k_distance_curve(points, within=curve_limit), output_dir, "k_distance_curve"
        )

    return run_concurrently(
        spark,
        lambda: label_by_dbscan(spark, input_dir, output_dir, seed, grid),
        write_curve,
    )[0]


def tune_dbscan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = SEED,
    eps: Sequence[float] = dbscan_tuning.TUNING_GRID.eps,
    min_samples: Sequence[int] = dbscan_tuning.TUNING_GRID.min_samples,
    widths: Sequence[int] = dbscan_tuning.TUNING_GRID.widths,
) -> DataFrame:
    """Grid-search DBSCAN and flag the best setting per dimensionality. No labels are written."""
    points, _ = read_input(spark, input_dir)
    grid = Grid(tuple(eps), tuple(min_samples), tuple(widths))
    _, scores = dbscan_tuning.sweep(points, grid, seed, sample_without_noise=True)
    scores = dbscan_tuning.flag_best_per_width(scores).drop("setting")
    param_cols = ["n_dims", "min_samples", "eps"]
    best = dbscan_tuning.best_per_width(scores)
    pivot = silhouette_pivot(scores, param_cols[:2], "eps", grid.eps)
    *_, unusable_widths = run_concurrently(
        spark,
        lambda: write_report(scores, output_dir, "dbscan_tuning", param_cols),
        lambda: write_report(
            pivot, output_dir, "dbscan_tuning_silhouettes", param_cols[:2]
        ),
        lambda: write_report(best, output_dir, "dbscan_best_per_width", param_cols[:1]),
        best.filter("NOT has_useful_setting").collect,
    )
    for row in unusable_widths:
        _log.warning("No useful density setting at %d components.", row.n_dims)
    return scores
