"""Dimensionality reduction jobs: component scores, a 2D embedding and a comparison report."""

import time
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nichemap.functions.vectors import as_components
from nichemap.operators import reduction_reports as reports
from nichemap.operators.encoding import MATRICES, as_dense
from nichemap.operators.groups import DEFAULT_GROUP
from nichemap.operators.joins import union_all
from nichemap.operators.reduction import (
    EMPTY_REDUCTION,
    SVD_AXES,
    Reduction,
    SvdSettings,
    principal_components,
    project_dense,
    project_sparse,
    truncated_svd,
)
from nichemap.operators.tsne import PERPLEXITY, tsne
from nichemap.plans.features import FEATURE_NAMES, INDEX, matrix_table
from nichemap.session import run_concurrently
from nichemap.settings import SEED
from nichemap.sources import filesystem
from nichemap.sources.reports import write_report
from nichemap.sources.scratch import materialize
from nichemap.sources.tables import to_points, read_table, create_local_df, write_table

MAP = "map"
LAYOUTS = ("pca", "tsne")

_METADATA = "reduction.json"
_DENSE_AXES = "dense_axes"

# Display name and method of each matrix in the comparison report.
_TITLES = {
    "dense": ("dense (PCA)", "PCA"),
    "text": ("text (SVD)", "TruncatedSVD"),
    "combined": ("combined (SVD)", "TruncatedSVD"),
}


class ReductionResult(NamedTuple):
    """A fitted reduction model, its component scores, and the fit time in seconds."""

    model: Reduction
    scores: DataFrame
    seconds: float


def reduce_matrix(
    name: str, matrix: DataFrame, settings: SvdSettings = SvdSettings()
) -> ReductionResult:
    """Reduce a stored matrix with PCA if it is named ``dense``, otherwise with truncated SVD."""
    start_time = time.perf_counter()
    if name == "dense":
        model = principal_components(as_dense(matrix))
        scores = project_dense(as_dense(matrix), model)
    else:
        model = truncated_svd(matrix, settings).get(DEFAULT_GROUP, EMPTY_REDUCTION)
        scores = project_sparse(matrix, {DEFAULT_GROUP: model}).drop("group")
    return ReductionResult(model, scores, time.perf_counter() - start_time)


def reduce_matrices(
    matrices: Mapping[str, DataFrame], settings: SvdSettings = SvdSettings()
) -> dict[str, ReductionResult]:
    """Reduce matrices concurrently, so one matrix's scan overlaps with another's decomposition."""
    tasks = [
        partial(reduce_matrix, name, matrix, settings)
        for name, matrix in matrices.items()
    ]
    return dict(
        zip(
            matrices,
            run_concurrently(next(iter(matrices.values())).sparkSession, *tasks),
        )
    )


def read_scores(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``business_id`` and the full score ``vector`` saved by :func:`reduce_features`."""
    return to_points(read_table(spark, folder, name), SVD_AXES)


def write_embedding(
    points: DataFrame,
    index: DataFrame,
    folder: str,
    layout: str = "pca",
    perplexity: float = PERPLEXITY,
) -> DataFrame:
    """Embed points in two dimensions, and write the coordinates with the index columns."""
    embed = {
        "pca": reports.principal_plane,
        "tsne": partial(tsne, perplexity=perplexity),
    }[layout]
    return write_table(reports.annotated_map(embed(points), index), folder, MAP)


def reduce_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = SEED,
    layout: str = "pca",
    perplexity: float = PERPLEXITY,
) -> None:
    """Write each matrix's scores (``c1`` to ``cN``) and metadata, and embed the combined matrix."""

    def write_scores(name: str) -> dict:
        matrix = read_table(spark, input_dir, matrix_table(name))
        model, scores, seconds = reduce_matrix(name, matrix, SvdSettings(seed=seed))
        wide_scores = scores.select(
            *as_components("vector", model.n_axes), "business_id"
        )
        saved_scores = write_table(wide_scores, output_dir, name)
        if name == "dense":
            write_table(reports.axes_table(spark, model.axes), output_dir, _DENSE_AXES)
        if name == "combined":
            index = read_table(spark, input_dir, INDEX)
            write_embedding(
                to_points(saved_scores), index, output_dir, layout, perplexity
            )
        return {
            "variance_ratios": model.variance_ratios.tolist(),
            "n_features_in": model.width,
            "runtime_s": seconds,
            "centre": model.centre.tolist() if model.centre.any() else [],
        }

    metadata = run_concurrently(
        spark, *[partial(write_scores, name) for name in MATRICES]
    )
    filesystem.write_json(
        spark, f"{output_dir}/{_METADATA}", dict(zip(MATRICES, metadata))
    )


def compare_reductions(
    spark: SparkSession, features_dir: str, reduced_dir: str, output_dir: str
) -> DataFrame:
    """Write each reduction's explained variance and reconstruction error, and the PCA loadings."""
    metadata = filesystem.read_json(spark, f"{reduced_dir}/{_METADATA}")
    feature_names = filesystem.read_json(spark, f"{features_dir}/{FEATURE_NAMES}")

    def compute_loss(name: str) -> DataFrame:
        matrix = read_table(spark, features_dir, matrix_table(name))
        scores = to_points(read_table(spark, reduced_dir, name), reports.REBUILT_FROM)
        losses = reports.row_losses(matrix, scores, metadata[name]["centre"])
        return reports.total_loss(losses).withColumn("matrix", lit(_TITLES[name][0]))

    def write_comparison() -> DataFrame:
        comparison = materialize(
            _build_comparison_table(
                spark, metadata, union_all(map(compute_loss, MATRICES))
            )
        )
        write_report(
            comparison, output_dir, "reduction_comparison", ["n_features_in", "matrix"]
        )
        return comparison

    def write_loadings() -> None:
        axes = read_table(spark, reduced_dir, _DENSE_AXES)
        loadings = reports.heaviest_features(
            axes, feature_names["numeric_temporal"] + feature_names["categorical"]
        )
        write_table(loadings, output_dir, "pca_loadings")

    return run_concurrently(spark, write_comparison, write_loadings)[0]


def _build_comparison_table(
    spark: SparkSession, metadata: Mapping[str, dict], losses: DataFrame
) -> DataFrame:
    fit_summary = create_local_df(
        spark,
        [
            (*_TITLES[n], m["n_features_in"], round(m["runtime_s"], 1))
            for n, m in metadata.items()
        ],
        "matrix string, method string, n_features_in int, runtime_s double",
    )
    ratios = {
        _TITLES[name][0]: meta["variance_ratios"] for name, meta in metadata.items()
    }
    explained_variance = reports.variance_kept(reports.variance_curves(spark, ratios))
    joined = fit_summary.join(explained_variance, "matrix", "left").join(
        losses, "matrix"
    )
    return joined.select(*joined.drop("runtime_s").columns, "runtime_s")
