"""Cluster compactness and separation metrics (Davies and Bouldin 1979).

The number of density-based clusters grows with the data, so centroids stay in DataFrames.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from nichemap.functions import vectors
from nichemap.kernels.arrow import (
    iter_chunk_slices,
    from_matrix,
    group_indices_by_key,
    split_batch_by_key,
    to_matrix,
    to_contiguous_array,
)
from nichemap.kernels.distances import pairwise_distances, squared_norms
from nichemap.operators.cells import Cells
from nichemap.operators.joins import join_group_summary, broadcast_if_small
from nichemap.operators.ranking import exact_quantiles
from nichemap.operators.tiles import compare_in_tiles
from nichemap.sources.scratch import materialize, spool

OUTLIER_SHARE = 0.01

_CENTROIDS_PER_BLOCK = 4_096


def centroids(labelled: DataFrame) -> DataFrame:
    """Return a materialized table with ``n_businesses`` and the mean vector of each ``label``."""
    size_row = labelled.select(size("vector")).first()
    vector_sum = vectors.elementwise_sum(
        "vector", size_row[0] if size_row else 1
    ).alias("total")
    totals = labelled.groupBy("label").agg(count("*").alias("n_businesses"), vector_sum)
    return materialize(_with_centroid(totals))


def centroid_distances(labelled: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Return each point's ``business_id``, ``label`` and ``distance`` to its cluster centroid."""
    distance = vectors.distance("vector", "centroid").alias("distance")
    with_centroid = labelled.join(broadcast_if_small(centroids_df), "label")
    return with_centroid.select("business_id", "label", distance)


def outlier_cutoff(distances: DataFrame, fraction: float = OUTLIER_SHARE) -> DataFrame:
    """Return the ``1 - fraction`` quantile of materialized distances as one ``cutoff`` row."""
    return exact_quantiles(distances, "distance", {"cutoff": 1 - fraction}).select(
        "cutoff"
    )


def flag_outliers(distances: DataFrame, fraction: float = OUTLIER_SHARE) -> DataFrame:
    """Add a global ``cutoff`` and an ``is_outlier`` flag for distances at or above it."""
    distances = materialize(distances)
    with_cutoff = join_group_summary(distances, outlier_cutoff(distances, fraction))
    return with_cutoff.withColumn("is_outlier", expr("distance >= cutoff"))


def compute_davies_bouldin(labelled: DataFrame) -> DataFrame:
    """Compute each cluster's size, inertia, scatter and worst ratio.

    ``davies_bouldin`` is the mean of the worst ratios.
    """
    labelled = materialize(labelled)
    centroids_df = centroids(labelled)
    dispersion = (
        centroid_distances(labelled, centroids_df)
        .groupBy("label")
        .agg(
            expr("sum(distance * distance) AS inertia"),
            avg("distance").alias("scatter"),
        )
    )
    clusters = materialize(
        centroids_df.join(dispersion, "label").withColumn("setting", lit(0))
    )
    ratios = materialize(worst_ratios(clusters))
    metrics = clusters.join(ratios, "label").select(
        "label", "n_businesses", "inertia", "scatter", "worst_ratio"
    )
    return join_group_summary(
        metrics, ratios.agg(avg("worst_ratio").alias("davies_bouldin"))
    )


def worst_ratios(
    clusters: DataFrame, block_rows: int = _CENTROIDS_PER_BLOCK
) -> DataFrame:
    """Return the highest Davies-Bouldin ratio per ``setting`` and ``label``.

    The ratio is null if the setting has only one cluster. ``clusters`` must be materialized and
    have ``centroid`` and ``scatter`` columns.

    Centroids are first compared within their own cell, which gives a lower bound on the ratio.
    Only centroids within (own scatter + maximum scatter) / lower bound can exceed it, so cells
    outside that radius are pruned.
    """
    counts = dict(clusters.groupBy("setting").count().collect())
    n_clusters = sum(counts.values())
    max_per_setting = max(counts.values(), default=0)
    cluster_id = concat_ws(" ", "setting", "label").alias("business_id")
    points = clusters.select(
        cluster_id, "setting", "label", "scatter", col("centroid").alias("vector")
    )
    if max_per_setting <= block_rows:
        return _compute_pairwise_worst_ratios(
            *[points.withColumn("cell", col("setting"))] * 2, block_rows
        )

    def with_cell_key(df: DataFrame, cell: Column) -> DataFrame:
        with_cell = df.withColumn("cell", cell).select("cell", *points.columns)
        return with_cell.withColumn(
            "cell", col("cell") * (max(counts) + 1) + col("setting")
        )

    cells = Cells.fit(points, n_clusters, n_clusters / max_per_setting * block_rows / 2)
    references = with_cell_key(spool(cells.place(points)), col("home"))
    local_ratios = _compute_pairwise_worst_ratios(references, references, block_rows)
    max_scatter = clusters.groupBy("setting").agg(F.max("scatter").alias("widest"))
    with_bounds = join_group_summary(
        points.join(local_ratios, ["setting", "label"]), max_scatter, ["setting"]
    )
    radius = try_divide(col("scatter") + col("widest"), "worst_ratio")
    routed = spool(cells.route(with_bounds, coalesce(radius, lit(np.inf))))
    return _compute_pairwise_worst_ratios(
        with_cell_key(routed, explode("visits")), references, block_rows
    )


def _compute_pairwise_worst_ratios(
    queries: DataFrame, references: DataFrame, block_rows: int
) -> DataFrame:
    def compare(
        queries: pa.RecordBatch, references: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        query_stats, reference_stats = (
            (to_matrix(batch["vector"]), batch["scatter"].to_numpy())
            for batch in (queries, references)
        )
        yield pa.record_batch(
            {
                "setting": queries["setting"],
                "label": queries["label"],
                "ratio": highest_ratios(*query_stats, *reference_stats),
                "n_met": np.full(len(queries), len(references)),
            }
        )

    schema = f"setting int, label {dict(queries.dtypes)['label']}, ratio double, n_met bigint"
    tile_shape = (block_rows, block_rows)
    ratios = compare_in_tiles(
        queries, references, compare, schema, "label", block_rows=tile_shape
    )
    worst_ratio = when(F.sum("n_met") > 1, F.max("ratio"))
    return ratios.groupBy("setting", "label").agg(worst_ratio.alias("worst_ratio"))


def highest_ratios(
    means: np.ndarray,
    scatters: np.ndarray,
    other_means: np.ndarray,
    other_scatters: np.ndarray,
) -> np.ndarray:
    """Return each cluster's maximum ratio of summed scatter to centroid distance.

    Pairs with coincident centroids have a ratio of 0.
    """
    max_ratios = np.empty(len(means))
    for chunk in iter_chunk_slices(len(means), len(other_means)):
        distances = pairwise_distances(means[chunk], other_means)
        scatter_sums = scatters[chunk, None] + other_scatters
        distances[distances <= 1e-12 * scatter_sums] = np.inf
        max_ratios[chunk] = (scatter_sums / distances).max(axis=1)
    return max_ratios


def compute_cluster_stats(points: DataFrame, dimensions: Sequence[int]) -> DataFrame:
    """Compute size, centroid and scatter per ``setting`` and ``label`` for many clusterings.

    ``points`` must be materialized and have a ``vector``, a list of ``labels`` and a ``block`` id
    that groups nearby rows. Setting ``i`` uses the first ``dimensions[i]`` components. Vectors are
    not replicated per setting: each block emits partial sums and receives only the centroids of
    the labels it contains.
    """

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in split_batch_by_key(batch, "block"):
                for setting, labels, offsets, matrix in _sorted_by_label(
                    rows, dimensions
                ):
                    yield pa.record_batch(
                        {
                            "block": np.full(len(labels), block),
                            "setting": np.full(len(labels), setting, dtype=np.int32),
                            "label": labels,
                            "n": np.diff(offsets, append=len(matrix)),
                            "total": from_matrix(np.add.reduceat(matrix, offsets)),
                        }
                    )

    def sum_distances(rows: pa.Table, block_centroids: pa.Table) -> pa.Table:
        block_centroids = block_centroids.sort_by(
            [("setting", "ascending"), ("label", "ascending")]
        )
        means = to_matrix(block_centroids["centroid"])
        distance_sums = [np.empty(0)]
        for _, labels, offsets, matrix in _sorted_by_label(rows, dimensions):
            setting_means = means[: len(labels), : matrix.shape[1]]
            means = means[len(labels) :]
            residuals = matrix - setting_means.repeat(
                np.diff(offsets, append=len(matrix)), axis=0
            )
            distance_sums.append(
                np.add.reduceat(np.sqrt(squared_norms(residuals)), offsets)
            )
        return block_centroids.select(["setting", "label"]).append_column(
            "length", [np.concatenate(distance_sums)]
        )

    keys = ["setting", "label"]
    rows = points.select("block", "vector", "labels")
    schema = "block bigint, setting int, label bigint, n bigint, total array<double>"
    partial_sums = materialize(rows.mapInArrow(sum_vectors, schema))
    totals = partial_sums.groupBy(*keys).agg(
        F.sum("n").alias("n_businesses"),
        vectors.elementwise_sum("total", max(dimensions)).alias("total"),
    )
    centroids_df = materialize(_with_centroid(totals))
    block_centroids = (
        partial_sums.select("block", *keys)
        .distinct()
        .join(centroids_df.hint("merge"), keys)
    )
    distance_sums = (
        rows.groupBy("block")
        .cogroup(block_centroids.groupBy("block"))
        .applyInArrow(sum_distances, "setting int, label bigint, length double")
        .groupBy(*keys)
        .agg(F.sum("length").alias("length"))
    )
    stats = centroids_df.join(distance_sums.hint("merge"), keys)
    return stats.selectExpr(
        *keys, "n_businesses", "centroid", "length / n_businesses AS scatter"
    )


def _sorted_by_label(
    rows: pa.Table | pa.RecordBatch, dimensions: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each setting with its sorted labels, their offsets and the vectors in label order."""
    label_lists = to_contiguous_array(rows["labels"])
    matrix = to_matrix(rows["vector"])
    row_indices = pc.list_parent_indices(label_lists).to_numpy()
    settings, labels = (field.to_numpy() for field in label_lists.flatten().flatten())
    for setting, indices in group_indices_by_key(settings):
        indices = indices[labels[indices].argsort(kind="stable")]
        unique_labels, offsets = np.unique(labels[indices], return_index=True)
        yield setting, unique_labels, offsets, matrix[
            row_indices[indices], : dimensions[setting]
        ]


def _with_centroid(totals: DataFrame) -> DataFrame:
    centroid = transform("total", lambda x: x / col("n_businesses"))
    return totals.withColumn("centroid", centroid).drop("total")
