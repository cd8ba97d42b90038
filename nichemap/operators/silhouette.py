"""Silhouette scores (Rousseeuw 1987) using Euclidean distance; Spark ML uses squared distance."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    try_divide,
    when,
)

from nichemap.kernels.arrow import (
    iter_chunk_slices,
    factorize,
    group_indices_by_key,
    to_matrix,
)
from nichemap.kernels.distances import pairwise_distances, squared_norms
from nichemap.operators.joins import join_group_summary, broadcast_if_small
from nichemap.operators.partials import add
from nichemap.operators.sampling import uniform_hash
from nichemap.operators.shelves import Blocks, Shelf
from nichemap.operators.tiles import compare_in_tiles
from nichemap.settings import SEED
from nichemap.sources.scratch import materialize

# Error bounds for the per-label and overall estimates, and the probability of exceeding them.
LABEL_ERROR = 0.05
MEAN_ERROR = 0.02
_FAILURE_PROBABILITY = 1e-4

_SCORED_PER_BLOCK = 2_048
_MEMBERS_PER_BATCH = 512
_LABELS_PER_BLOCK = 64
_DISTANCES_SCHEMA = "own_distance double, other_distance double"


def row_scores(sample: DataFrame) -> DataFrame:
    """Compute ``own_distance``, ``other_distance`` and ``score`` per ``business_id`` and ``label``.

    The sample must have a bounded number of rows per label. The number of labels is unrestricted,
    since rows are compared with them in tiles.
    """
    sample = materialize(
        sample.selectExpr("0 AS cell", "business_id", "label", "vector")
    )
    clusters = sample.groupBy("cell", "label").agg(
        F.min("business_id").alias("business_id"),
        collect_list("vector").alias("members"),
    )

    def compare(
        scored: pa.RecordBatch, cluster_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        labels = (
            pc.index_in(scored["label"], cluster_batch["label"])
            .fill_null(-1)
            .to_numpy()
        )
        members = [to_matrix(cluster.values) for cluster in cluster_batch["members"]]
        distances = _mean_distances(to_matrix(scored["vector"]), labels, members)
        yield pa.record_batch(
            {name: scored[name] for name in ("business_id", "label")} | distances
        )

    schema = (
        f"business_id string, label {dict(sample.dtypes)['label']}, {_DISTANCES_SCHEMA}"
    )
    block_rows = (_SCORED_PER_BLOCK, _LABELS_PER_BLOCK)
    return (
        compare_in_tiles(
            sample, clusters, compare, schema, "business_id", block_rows=block_rows
        )
        .groupBy("business_id", "label")
        .agg(*[F.min(name).alias(name) for name in ("own_distance", "other_distance")])
        .withColumn("score", _silhouette_score())
    )


def with_mean_score(scores: DataFrame) -> DataFrame:
    """Add a ``silhouette`` column with the mean score over all rows."""
    scores = materialize(scores)
    return join_group_summary(scores, scores.agg(avg("score").alias("silhouette")))


def mean_scores(samples: DataFrame, n_settings: int) -> dict[int, float | None]:
    """Return the mean silhouette per sampled ``setting``; ``None`` with fewer than two labels.

    Settings are scored in parallel, each within a single task, so each sample must be bounded.
    """

    def compute_distances(sample: pa.Table) -> pa.Table:
        matrix = to_matrix(sample["vector"])
        labels = factorize(sample["label"])
        members = [matrix[indices] for _, indices in group_indices_by_key(labels)]
        return pa.table(
            {"setting": sample["setting"]} | _mean_distances(matrix, labels, members)
        )

    n_tasks = min(
        max(n_settings, 1), samples.sparkSession.sparkContext.defaultParallelism
    )
    means = (
        samples.select("setting", "label", "vector")
        .repartitionById(n_tasks, "setting")
        .groupBy("setting")
        .applyInArrow(compute_distances, f"setting int, {_DISTANCES_SCHEMA}")
        .groupBy("setting")
        .agg(avg(_silhouette_score()))
    )
    return dict(means.collect())


def estimate_per_label(
    labelled: DataFrame,
    label_error: float = LABEL_ERROR,
    mean_error: float = MEAN_ERROR,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact ``n_businesses`` and estimated mean score (``est_silhouette``) per label.

    Only the rows to score are sampled. The sample size follows from the error bounds, so small
    labels are scored in full. Each score is exact, because it is computed against all rows.
    """
    labelled = materialize(labelled.select("business_id", "label", "vector"))
    sizes = materialize(labelled.groupBy("label").agg(count("*").alias("n_businesses")))
    with_sizes = labelled.join(broadcast_if_small(sizes), "label")
    min_fraction = _required_sample_size(mean_error) / max(labelled.count(), 1)
    fraction = greatest(
        _required_sample_size(label_error) / col("n_businesses"), lit(min_fraction)
    )
    scored = with_sizes.filter(uniform_hash(lit(seed), "business_id") <= fraction)

    label_type = dict(with_sizes.dtypes)["label"]
    schema = f"business_id string, label {label_type}, met {label_type}, n_met bigint, total double"
    members = Shelf.of(with_sizes, "label", "business_id")
    partial_sums = members.meet(
        scored.drop("n_businesses"), _relevant_distance_sums, schema, "business_id"
    )
    is_own_label = col("label") == col("met")
    mean_distance = try_divide("total", col("n_met") - is_own_label.cast("int"))
    estimates = (
        partial_sums.groupBy("business_id", "label", "met", "n_met")
        .agg(F.sum("total").alias("total"))
        .groupBy("business_id", "label")
        .agg(
            F.min(when(is_own_label, mean_distance)).alias("own_distance"),
            F.min(when(~is_own_label, mean_distance)).alias("other_distance"),
        )
        .groupBy("label")
        .agg(avg(_silhouette_score()).alias("est_silhouette"))
    )
    return sizes.join(estimates, "label")


def _required_sample_size(error: float) -> float:
    """Return the sample size given by Hoeffding's bound for a mean of values in [-1, 1]."""
    return 2 * math.log(2 / _FAILURE_PROBABILITY) / error**2


def _relevant_distance_sums(scored: pa.RecordBatch, blocks: Blocks) -> Blocks:
    """Yield each scored row's distance sums for the labels that can affect its score.

    Among labels fully contained in these blocks, only the row's own and the nearest other label are
    emitted. A label that spans several stripes emits a partial sum for every row.
    """
    all_indices = np.arange(len(scored))
    label_type = scored["label"].type

    def build_batch(
        indices: np.ndarray, labels: list, sizes: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        key_columns = scored.select(["business_id", "label"]).take(indices).columns
        names = ["business_id", "label", "met", "n_met", "total"]
        return pa.record_batch(
            [*key_columns, pa.array(labels, label_type), sizes, totals], names
        )

    # Rows with a duplicate id within a label are scored as one row by adding up their sums.
    _, key_codes = np.unique(
        factorize(scored["label"]).astype(np.int64) << 32
        | factorize(scored["business_id"].fill_null("")),
        return_inverse=True,
    )
    nearest_means = np.full(len(scored), np.inf)
    nearest_labels = np.full(len(scored), None)
    nearest_sizes = np.zeros(len(scored), np.int64)
    nearest_totals = np.zeros(len(scored))
    for label, size, n_seen, totals in _distance_sums_by_label(
        to_matrix(scored["vector"]), blocks
    ):
        is_own_label = pc.equal(scored["label"], pa.scalar(label, label_type)).to_numpy(
            zero_copy_only=False
        )
        if len(indices := all_indices[is_own_label] if n_seen == size else all_indices):
            yield build_batch(
                indices,
                [label] * len(indices),
                np.full(len(indices), size),
                totals[indices],
            )
        if n_seen == size:
            means = np.bincount(key_codes, totals)[key_codes] / size
            is_closer = ~is_own_label & (
                (nearest_sizes == 0) | np.isnan(nearest_means) | (means < nearest_means)
            )
            nearest_means[is_closer], nearest_labels[is_closer] = (
                means[is_closer],
                label,
            )
            nearest_sizes[is_closer], nearest_totals[is_closer] = (
                size,
                totals[is_closer],
            )
    indices = np.flatnonzero(nearest_sizes)
    yield build_batch(
        indices,
        nearest_labels[indices].tolist(),
        nearest_sizes[indices],
        nearest_totals[indices],
    )


def _distance_sums_by_label(matrix: np.ndarray, blocks: Blocks) -> Iterator[tuple]:
    """Yield (label, label size, run length, distance sum per row) for each contiguous label run."""
    for (label, size), chunks in groupby(
        _distance_sums_by_chunk(matrix, blocks), itemgetter(0, 1)
    ):
        yield label, size, *reduce(add, (chunk[2:] for chunk in chunks))


def _distance_sums_by_chunk(matrix: np.ndarray, blocks: Blocks) -> Iterator[tuple]:
    for block in blocks:
        for offset in range(0, len(block), _MEMBERS_PER_BATCH):
            members = block.slice(offset, _MEMBERS_PER_BATCH)
            starts = np.flatnonzero(np.diff(factorize(members["label"]), prepend=-1))
            member_vectors = to_matrix(members["vector"])
            totals = np.empty((len(matrix), len(starts)))
            for chunk in iter_chunk_slices(
                len(matrix), len(member_vectors), cells=1 << 17
            ):
                totals[chunk] = np.add.reduceat(
                    pairwise_distances(matrix[chunk], member_vectors), starts, axis=1
                )
            label_columns = (
                members[name].take(starts).to_pylist()
                for name in ("label", "n_businesses")
            )
            yield from zip(
                *label_columns, np.diff(starts, append=len(members)), totals.T
            )


def _silhouette_score() -> Column:
    """Return the score: null with no other label, 0 for a singleton or if both distances are 0."""
    own = col("own_distance")
    other = col("other_distance")
    ratio = try_divide(other - own, greatest(own, other))
    return when(other.isNotNull(), coalesce(ratio, lit(0.0)))


def _mean_distances(
    matrix: np.ndarray, labels: np.ndarray, clusters: Sequence[np.ndarray]
) -> dict[str, pa.Array]:
    """Compute each row's mean intra-cluster distance and mean nearest-cluster distance.

    ``labels[row]`` is the index of the row's own cluster. The mean distance to a cluster is bounded
    below by the distance to its centroid and above by the root mean squared distance. These bounds
    prune most clusters without computing distances to their rows.
    """
    centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    variances = np.array(
        [squared_norms(c - mean).mean() for c, mean in zip(clusters, centroids)]
    )
    is_candidate = np.empty((len(clusters), len(matrix)), dtype=bool)
    for chunk in iter_chunk_slices(len(matrix), len(clusters)):
        lower_bound = np.square(pairwise_distances(matrix[chunk], centroids))
        is_own_label = labels[chunk, None] == np.arange(len(clusters))
        upper_bound = np.where(is_own_label, np.inf, lower_bound + variances).min(
            axis=1, keepdims=True
        )
        is_candidate[:, chunk] = (
            is_own_label | (lower_bound <= upper_bound * (1 + 1e-8))
        ).T

    own = np.full(len(matrix), np.inf)
    other = np.full(len(matrix), np.inf)
    for label, cluster in enumerate(clusters):
        candidates = np.flatnonzero(is_candidate[label])
        for chunk in iter_chunk_slices(len(candidates), len(cluster)):
            indices = candidates[chunk]
            sums = pairwise_distances(matrix[indices], cluster).sum(axis=1)
            is_member = labels[indices] == label
            if len(cluster) > 1:
                own[indices[is_member]] = sums[is_member] / (len(cluster) - 1)
            other[indices[~is_member]] = np.minimum(
                other[indices[~is_member]], sums[~is_member] / len(cluster)
            )
    distances = {"own_distance": own, "other_distance": other}
    return {
        name: pa.array(means, mask=np.isinf(means)) for name, means in distances.items()
    }
