"""PCA for dense vectors and truncated SVD for sparse matrices.

Tasks compute partial matrix products over their rows, so the matrices that get factorized are
bounded by the feature count. Spark ML's PCA is not used because its scores are not centred.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when

from nichemap.functions.numbers import EPSILON
from nichemap.kernels.arrow import from_matrix, split_batch_by_key, to_matrix
from nichemap.kernels.moments import merge_moments, compute_moments
from nichemap.kernels.sparse import KrylovSpace, SparseRows
from nichemap.operators.groups import (
    DEFAULT_GROUP,
    SMALL_GROUP_ROWS,
    iter_group_batches,
    with_group,
)
from nichemap.operators.partials import Fold, fold_batches, repeated_folds
from nichemap.settings import SEED
from nichemap.sources.scratch import AppendableTable

PCA_AXES = 63
SVD_AXES = 200

_SCORES_SCHEMA = "group bigint, business_id string, vector array<double>"

# Each task returns a product the size of the probe matrix; it takes this many rows to amortize.
_MIN_ROWS_PER_TASK = 700
_MAX_ROWS_PER_TASK = 200_000

# Groups too large for one task are processed in batches of this size, sharing each pass.
_LARGE_GROUPS_PER_BATCH = 8


@dataclass(frozen=True)
class Reduction:
    """A fitted projection: subtract ``centre``, then project onto ``axes``.

    The columns of ``axes`` are orthonormal and sorted by descending energy.
    """

    axes: np.ndarray
    centre: np.ndarray
    # Per axis: the sum of squared scores and the explained variance ratio.
    energies: np.ndarray
    variance_ratios: np.ndarray

    @property
    def width(self) -> int:
        """The number of input features."""
        return self.axes.shape[0]

    @property
    def n_axes(self) -> int:
        """The number of output components."""
        return self.axes.shape[1]


EMPTY_REDUCTION = Reduction(np.empty((0, 0)), np.empty(0), np.empty(0), np.empty(0))


@dataclass(frozen=True)
class SvdSettings:
    """Truncated SVD settings.

    Iteration stops when a pass adds less than ``tolerance`` to the energy of the leading axes.
    """

    n_axes: int = SVD_AXES
    spare_axes: int = 10
    tolerance: float = 0.01
    seed: int = SEED


def principal_components(points: DataFrame, n_axes: int = PCA_AXES) -> Reduction:
    """Fit an exact PCA on the ``vector`` column of a materialized table in a single pass."""

    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        yield DEFAULT_GROUP, compute_moments(to_matrix(batch["vector"]))

    moments = fold_batches(points.select("vector"), summarize, merge_moments)
    if not moments:
        return EMPTY_REDUCTION
    n_rows, mean, scatter = moments[DEFAULT_GROUP]
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    top_k = slice(None, -min(n_axes, int(n_rows)) - 1, -1)
    eigenvalues = np.maximum(eigenvalues[top_k], 0)
    variance_ratios = _safe_ratios(eigenvalues, scatter.trace())
    return Reduction(
        _normalize_signs(eigenvectors[:, top_k]), mean, eigenvalues, variance_ratios
    )


def project_dense(points: DataFrame, reduction: Reduction) -> DataFrame:
    """Project dense points, returning ``business_id`` and the score ``vector``."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = to_matrix(batch["vector"]) - reduction.centre
            # Unlike BLAS, einsum gives the same result regardless of a row's position in the batch.
            scores = np.einsum("ij,jk->ik", centred, reduction.axes)
            scores[np.abs(scores) < EPSILON] = 0
            yield batch.set_column(1, "vector", from_matrix(scores))

    rows = points.select("business_id", "vector")
    return rows.mapInArrow(project, "business_id string, vector array<double>")


def truncated_svd(
    matrix: DataFrame, settings: SvdSettings = SvdSettings()
) -> dict[int, Reduction]:
    """Fit an uncentred truncated SVD for each ``group`` of a materialized sparse matrix.

    All groups share each pass over the data. Convergence takes about five passes.
    """
    matrix = with_group(matrix)
    shapes = matrix.groupBy("group").agg(count("*"), F.max("size")).collect()
    states = {
        group: _SvdState(n_rows, n_features, settings)
        for group, n_rows, n_features in shapes
    }
    partitioned = _repartition_by_group(
        matrix, {group: n_rows for group, n_rows, _ in shapes}
    )
    with repeated_folds(partitioned.select("group", "indices", "values")) as fold:
        while probes := {g: s.probe for g, s in states.items() if s.probe is not None}:
            for group, sums in _aggregate_group_sums(
                matrix.sparkSession, fold, probes
            ).items():
                states[group].absorb(*sums)
    return {group: state.result() for group, state in states.items()}


def project_sparse(matrix: DataFrame, reductions: Mapping[int, Reduction]) -> DataFrame:
    """Project sparse rows, returning ``group``, ``business_id`` and the score ``vector``."""
    return project_on_axes(
        matrix, {group: model.axes for group, model in reductions.items()}
    )


def project_on_axes(matrix: DataFrame, axes: Mapping[int, np.ndarray]) -> DataFrame:
    """Project sparse rows like :func:`project_sparse`, given only the axes of each group."""
    broadcast_axes = matrix.sparkSession.sparkContext.broadcast(axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, rows in split_batch_by_key(batch, "group"):
                yield _scores(rows, broadcast_axes.value[group])

    return with_group(matrix).mapInArrow(project, _SCORES_SCHEMA)


def svd_scores_per_group(
    matrix: DataFrame,
    groups: DataFrame,
    settings: SvdSettings,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Fit an SVD per group and project its rows, for any number of groups of any size.

    ``groups`` must come from :func:`nichemap.operators.groups.number_groups`, which numbers large
    groups first.
    """

    def fit_transform(rows: pa.Table) -> pa.Table:
        sparse_rows = SparseRows.of(rows)
        state = _SvdState(len(rows), rows["size"][0].as_py(), settings)
        while state.probe is not None:
            state.absorb(*_compute_partial_sums(sparse_rows, state.probe))
        axes = state.result().axes
        return pa.Table.from_batches(
            _scores(batch, axes) for batch in rows.to_batches()
        )

    n_large = groups.filter(col("n_rows") > small_group_rows).count()
    is_large = col("group") < n_large
    small_group_scores = (
        matrix.filter(~is_large)
        .groupBy("group")
        .applyInArrow(fit_transform, _SCORES_SCHEMA)
    )
    if not n_large:
        return small_group_scores
    large_group_scores = AppendableTable(matrix.sparkSession)
    for group_batch in iter_group_batches(
        matrix.filter(is_large), n_large, _LARGE_GROUPS_PER_BATCH
    ):
        large_group_scores.append(
            project_sparse(group_batch, truncated_svd(group_batch, settings))
        )
    return small_group_scores.unionByName(large_group_scores.read())


class _SvdState:
    """SVD solver state for one matrix, carried between passes."""

    def __init__(self, n_rows: int, n_features: int, settings: SvdSettings) -> None:
        n_axes = max(min(settings.n_axes, n_features - 1, n_rows), 0)
        block_size = n_axes + settings.spare_axes
        self._space = KrylovSpace(
            n_features, n_axes, block_size, settings.tolerance, settings.seed
        )
        self._n_rows = n_rows
        self._mean = np.zeros(n_features)
        self._energy = 0.0

    @property
    def probe(self) -> np.ndarray | None:
        return self._space.probe

    def absorb(
        self, gram_product: np.ndarray, column_sums: np.ndarray, energy: float
    ) -> None:
        self._mean, self._energy = column_sums / self._n_rows, energy
        self._space.absorb(gram_product, energy)

    def result(self) -> Reduction:
        axes, energies = self._space.leading()
        scatters = np.maximum(energies - self._n_rows * np.square(self._mean @ axes), 0)
        total = self._energy - self._n_rows * (self._mean @ self._mean)
        variance_ratios = _safe_ratios(
            scatters, total if total > 1e-12 * self._energy else 0.0
        )
        return Reduction(
            _normalize_signs(axes), np.zeros(len(axes)), energies, variance_ratios
        )


def _compute_partial_sums(
    rows: SparseRows, probe: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return ``X.T @ X @ probe``, the column sums and the sum of squares for a row block X."""
    column_sums = np.bincount(rows.indices, rows.values, len(probe))
    return rows.gram_product(probe), column_sums, rows.values @ rows.values


def _aggregate_group_sums(
    spark: SparkSession, fold: Fold, probes: Mapping[int, np.ndarray]
) -> dict[int, tuple]:
    """Aggregate each group's partial sums in one pass.

    The size of a broadcast probe depends only on the vocabulary limit and the number of axes.
    """
    broadcast_probes = spark.sparkContext.broadcast(probes)

    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        for group, rows in split_batch_by_key(batch, "group"):
            if group in broadcast_probes.value:
                yield group, _compute_partial_sums(
                    SparseRows.of(rows), broadcast_probes.value[group]
                )

    try:
        return fold(summarize)
    finally:
        broadcast_probes.destroy()


def _scores(rows: pa.RecordBatch, axes: np.ndarray) -> pa.RecordBatch:
    scores = from_matrix(SparseRows.of(rows) @ axes)
    columns = [rows["group"].cast(pa.int64()), rows["business_id"], scores]
    return pa.record_batch(columns, ["group", "business_id", "vector"])


def _repartition_by_group(
    matrix: DataFrame, group_sizes: Mapping[int, int]
) -> DataFrame:
    """Split each group evenly across its own partitions, with a deterministic row order."""
    if not group_sizes:
        return matrix
    rows_per_core = (
        sum(group_sizes.values()) / matrix.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_partition = min(max(rows_per_core, _MIN_ROWS_PER_TASK), _MAX_ROWS_PER_TASK)
    partition_exprs, n_partitions = [], 0
    for group, n_rows in sorted(group_sizes.items()):
        n_buckets = max(round(n_rows / rows_per_partition), 1)
        bucket = pmod(F.hash("business_id"), lit(n_buckets))
        partition_exprs.append(when(col("group") == group, n_partitions + bucket))
        n_partitions += n_buckets
    partitioned = matrix.repartitionById(n_partitions, coalesce(*partition_exprs))
    return partitioned.sortWithinPartitions("business_id")


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip each axis so that its largest-magnitude loading (the first, on ties) is positive."""
    if axes.size == 0:
        return axes
    is_max = np.abs(axes) >= np.abs(axes).max(axis=0) - 1e-12
    return np.ascontiguousarray(
        axes * np.sign(axes[is_max.argmax(axis=0), range(axes.shape[1])])
    )


def _safe_ratios(values: np.ndarray, total: float) -> np.ndarray:
    return values / total if total > 0 else np.zeros(len(values))
