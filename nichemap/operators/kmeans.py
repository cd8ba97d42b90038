"""K-means for many configurations and groups, batched into shared passes over the data.

A tuning grid has hundreds of fits, and one Spark ML job per fit would scan the data thousands of
times. Instead, a few passes sample and weight candidate centres from all rows (k-means||, Bahmani
et al. 2012). Each start is initialised by clustering these candidates. Every subsequent pass then
runs one iteration for all unconverged starts of all configurations.

Lloyd's algorithm converges slowly where clusters overlap, so each pass also evaluates a momentum
step in the direction of the last update. Each start takes the step with the lower inertia.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit, xxhash64
from pyspark.sql.types import StructType

from nichemap.kernels.arrow import split_batch_by_key, to_matrix
from nichemap.kernels.distances import (
    NearestCentreSearch,
    nearest_centre,
    squared_norms,
)
from nichemap.kernels.lloyd import (
    cluster_totals,
    sample_candidates,
    top_n_by_priority,
    init_centres,
)
from nichemap.kernels.moments import merge_moments, compute_moments
from nichemap.operators.groups import DEFAULT_GROUP, SMALL_GROUP_ROWS, with_group
from nichemap.operators.partials import (
    Fold,
    Merge,
    Summarize,
    fold_batches,
    repeated_folds,
)
from nichemap.operators.sampling import seeded_sample, uniform_hash
from nichemap.session import compute_num_partitions
from nichemap.settings import SEED
from nichemap.sources.scratch import materialize

K = 8
N_STARTS = 10
MAX_ITERATIONS = 300
SCALINGS = ("raw", "std")

# Each seeding pass samples this many candidates per cluster, subject to an overall minimum.
_SEEDING_PASSES = 3
_CANDIDATES_PER_CLUSTER = 8
_MIN_CANDIDATES = 200

# A start has converged when at most this fraction of rows is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.002

# The momentum step extrapolates each mean by this fraction of its last update.
_MOMENTUM = 0.8

# The workload (rows x centres) that justifies a task's overhead, and the max rows cached per task.
_WORK_PER_TASK = 200_000
_ROWS_PER_TASK = 200_000
_GROUPS_PER_TASK = 4


@dataclass(frozen=True)
class FitConfig:
    """Fit parameters: ``k`` clusters on a group's first ``n_dims`` components, raw or z-scored."""

    k: int
    n_dims: int | None = None
    scaling: str = "raw"
    group: int = DEFAULT_GROUP


@dataclass(frozen=True)
class Space:
    """A feature transform that selects the leading components, then shifts and scales them."""

    shift: np.ndarray
    scale: np.ndarray

    @classmethod
    def unchanged(cls, n_dims: int) -> "Space":
        """Return the identity transform on the first ``n_dims`` components."""
        return cls(np.zeros(n_dims), np.ones(n_dims))

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix[:, : len(self.shift)] - self.shift) / self.scale


@dataclass(frozen=True)
class Model:
    """A k-means model that assigns rows by ``centres`` and measures distances to ``means``."""

    space: Space
    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def around(cls, centres: np.ndarray) -> "Model":
        """Build a model for unscaled vectors that uses the centres as the cluster means."""
        return cls(Space.unchanged(centres.shape[1]), centres, centres)

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)


@dataclass(frozen=True)
class FitResult(Model):
    """A model with each cluster's size and average distance to its mean, computed on all rows."""

    sizes: np.ndarray
    scatters: np.ndarray
    inertia: float


@dataclass(frozen=True)
class GroupStats:
    """Row counts, mean and variance of one group's vectors."""

    n_rows: float
    n_distinct: int
    mean: np.ndarray
    variance: np.ndarray

    def space(self, setting: FitConfig) -> Space:
        """Return the feature transform for a configuration. Constant components get z-score 0."""
        mean = self.mean[: setting.n_dims]
        variance = self.variance[: setting.n_dims]
        if setting.scaling == "raw":
            return Space.unchanged(len(mean))
        return Space(mean, np.where(variance > 0, np.sqrt(variance), 1.0))

    def remoteness(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's squared distance from the mean, relative to the group average.

        Uses the larger of the raw and z-scored ratios, with a lower bound of 1.
        """
        has_variance = self.variance > 0
        if not has_variance.any():
            return np.ones(len(matrix))
        sq_diffs = np.square(matrix - self.mean)[:, has_variance]
        variance = self.variance[has_variance]
        raw = sq_diffs.sum(axis=1) / variance.sum()
        scaled = (sq_diffs / variance).mean(axis=1)
        return np.maximum(np.maximum(raw, scaled), 1.0)


@dataclass(frozen=True)
class Cloud:
    """Training data: deduplicated, weighted vectors and summary statistics for each group."""

    distinct: DataFrame
    shapes: Mapping[int, GroupStats]

    @classmethod
    def of(cls, points: DataFrame, seed: int = SEED) -> "Cloud":
        """Build training data from ``business_id``, ``vector`` and an optional ``group`` column."""
        id_hash = F.min(xxhash64("business_id"))
        draws = array(
            *[uniform_hash(id_hash, lit([seed, i])) for i in range(_SEEDING_PASSES)]
        )
        grouped = with_group(points).groupBy("group", "vector")
        weight = count("*").cast("double")
        distinct_df = materialize(
            grouped.agg(weight.alias("weight"), draws.alias("draws"))
        )
        return cls(
            distinct_df, _compute_group_stats(partial(fold_batches, distinct_df))
        )


def fit_kmeans(
    dataset: Cloud,
    settings: Sequence[FitConfig],
    seed: int = SEED,
    n_starts: int = N_STARTS,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> list[FitResult]:
    """Return the lowest-inertia fit from :func:`fit_all_starts` for each configuration.

    With multiple groups, each small group is fitted entirely within one task. Only its best fits
    are collected, rather than the cluster sums of every start after every iteration.
    """
    local_settings, distributed_settings = {}, {}
    for idx, setting in enumerate(settings):
        is_small = dataset.shapes[setting.group].n_distinct <= small_group_rows
        (
            local_settings
            if is_small and len(dataset.shapes) > 1
            else distributed_settings
        )[idx] = setting
    distributed_fits = fit_all_starts(
        dataset, list(distributed_settings.values()), seed, n_starts
    )
    fits = dict(zip(distributed_settings, map(_select_best_fit, distributed_fits)))
    if local_settings:
        fits |= _fit_within_tasks(dataset, local_settings, seed, n_starts)
    return [fits[idx] for idx in range(len(settings))]


def fit_all_starts(
    dataset: Cloud,
    settings: Sequence[FitConfig],
    seed: int = SEED,
    n_starts: int = N_STARTS,
) -> list[list[FitResult]]:
    """Return ``n_starts`` fits per configuration, each run to convergence on all rows.

    No cluster is empty. A fit has fewer than ``k`` clusters only if its feature space has fewer
    than ``k`` distinct vectors.
    """
    if not settings:
        return []
    spaces = [dataset.shapes[setting.group].space(setting) for setting in settings]
    with repeated_folds(_repartition_by_workload(dataset, settings, n_starts)) as fold:
        candidates = _weighted_candidates(fold, dataset.shapes, settings)
        starts = _choose_initial_centres(
            dataset.distinct.sparkSession, candidates, settings, seed, n_starts
        )
        return _run_lloyd(fold, settings, spaces, starts)


def fit_each_group(
    points: DataFrame, k: int = K, seed: int = SEED
) -> dict[int, FitResult]:
    """Fit one model per group on the unscaled vectors."""
    dataset = Cloud.of(points, seed)
    settings = [FitConfig(k, group=group) for group in dataset.shapes]
    return dict(zip(dataset.shapes, fit_kmeans(dataset, settings, seed)))


def fit_single_model(points: DataFrame, k: int = K, seed: int = SEED) -> Model:
    """Fit one model on all unscaled vectors. Empty input gives a model with no centres."""
    return fit_each_group(points, k, seed).get(
        DEFAULT_GROUP, Model.around(np.empty((0, 0)))
    )


def fit_from_sampled_starts(
    points: DataFrame, k: int = K, seed: int = SEED, tolerance: float = 1e-4
) -> Model:
    """Run standard Lloyd iterations from the first ``k`` sampled vectors, for reproducibility.

    Empty clusters keep their centres. Iteration stops when the sum of squared centre shifts is at
    most ``tolerance`` times the mean variance of the components.
    """
    starts = seeded_sample(points.select("business_id", "vector"), k, seed).toArrow()
    centres = to_matrix(starts.sort_by("position")["vector"])
    if len(centres) == 0:
        return Model.around(centres)
    with repeated_folds(
        with_group(points.select("vector", lit(1.0).alias("weight")))
    ) as fold:
        threshold = (
            tolerance * _compute_group_stats(fold)[DEFAULT_GROUP].variance.mean()
        )
        settings = [FitConfig(k)]
        spaces = [Space.unchanged(centres.shape[1])]
        for _ in range(MAX_ITERATIONS):
            prev_centres = centres
            totals = _aggregate_over_settings(
                fold, settings, spaces, {0: prev_centres[None]}, _sum_clusters_per_start
            )
            (sizes,), (sums,) = totals[0]
            centres = _compute_cluster_means(prev_centres, sizes, sums)
            if np.square(centres - prev_centres).sum() <= threshold:
                break
    return Model.around(centres)


def assign_clusters(
    points: DataFrame, models: Model | Mapping[int, Model]
) -> DataFrame:
    """Add ``cluster`` and ``distance`` columns using a single model or one model per ``group``.

    ``points`` may be a streaming DataFrame.
    """
    is_grouped = "group" in points.columns and isinstance(models, Mapping)
    models_by_group = models if isinstance(models, Mapping) else {DEFAULT_GROUP: models}

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, group_batch in (
                split_batch_by_key(batch, "group")
                if is_grouped
                else [(DEFAULT_GROUP, batch)]
            ):
                model = models_by_group[group]
                matrix = model.space(to_matrix(group_batch["vector"]))
                labels = nearest_centre(matrix, model.centres)
                distances = np.sqrt(squared_norms(matrix - model.means[labels]))
                labelled = group_batch.append_column(
                    "cluster", pa.array(labels, pa.int32())
                )
                yield labelled.append_column("distance", pa.array(distances))

    prediction_schema = StructType.fromDDL("cluster int, distance double")
    return points.mapInArrow(
        predict_batches, StructType([*points.schema, *prediction_schema])
    )


def _select_best_fit(fits: Sequence[FitResult]) -> FitResult:
    # Starts often find the same clusters in a different order; rounding error must not break ties.
    threshold = min(fit.inertia for fit in fits) * (1 + 1e-10)
    return next(fit for fit in fits if fit.inertia <= threshold)


def _fit_within_tasks(
    dataset: Cloud, settings: Mapping[int, FitConfig], seed: int, n_starts: int
) -> dict[int, FitResult]:
    """Fit each group within a single task and return the best fit by configuration index."""
    settings_by_group = defaultdict(dict)
    group_stats = dataset.shapes
    for idx, setting in settings.items():
        settings_by_group[setting.group][idx] = setting

    def fit_group(table: pa.Table) -> pa.Table:
        batch = pa.concat_batches(table.to_batches())
        group = table["group"][0].as_py()

        def fold(summarize: Summarize, _merge: Merge | None = None) -> dict[int, tuple]:
            return dict(summarize(batch))

        group_settings = list(settings_by_group[group].values())
        starts = {}
        for idx, candidates in enumerate(
            _weighted_candidates(fold, group_stats, group_settings)
        ):
            init_start = partial(_init_centres, candidates, group_settings[idx].k, seed)
            starts[idx] = np.stack(list(map(init_start, range(n_starts))))
        fits = _run_lloyd(
            fold,
            group_settings,
            list(map(group_stats[group].space, group_settings)),
            starts,
        )
        best_fits = [
            pickle.dumps(astuple(_select_best_fit(setting_fits)))
            for setting_fits in fits
        ]
        return pa.table({"number": list(settings_by_group[group]), "fit": best_fits})

    n_tasks = min(
        len(settings_by_group),
        compute_num_partitions(
            dataset.distinct.sparkSession, len(settings_by_group), _GROUPS_PER_TASK
        ),
    )
    vectors_df = dataset.distinct.filter(
        col("group").isin(*settings_by_group)
    ).repartition(n_tasks, "group")
    fits_df = vectors_df.groupBy("group").applyInArrow(
        fit_group, "number bigint, fit binary"
    )
    fit_fields = {idx: pickle.loads(payload) for idx, payload in fits_df.collect()}
    return {
        idx: FitResult(Space(*space), *rest)
        for idx, (space, *rest) in fit_fields.items()
    }


def _init_centres(
    candidates: tuple[np.ndarray, np.ndarray], k: int, seed: int, start: int
) -> np.ndarray:
    return init_centres(*candidates, k, np.random.default_rng([seed, start]))


def _compute_group_stats(fold: Fold) -> dict[int, GroupStats]:
    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        for group, group_batch in split_batch_by_key(batch, "group"):
            moments = compute_moments(
                to_matrix(group_batch["vector"]), group_batch["weight"].to_numpy()
            )
            yield group, (len(group_batch), moments)

    summaries = fold(summarize, lambda a, b: (a[0] + b[0], merge_moments(a[1], b[1])))
    return {
        group: GroupStats(n_rows, n_distinct, mean, scatter.diagonal() / n_rows)
        for group, (n_distinct, (n_rows, mean, scatter)) in sorted(summaries.items())
    }


def _repartition_by_workload(
    dataset: Cloud, settings: Sequence[FitConfig], n_starts: int
) -> DataFrame:
    """Repartition the distinct vectors to balance workload, minimising groups per partition."""
    work_by_group = defaultdict(float)
    for setting in settings:
        work_by_group[setting.group] += (
            dataset.shapes[setting.group].n_distinct * setting.k * n_starts
        )
    total_work = sum(work_by_group.values())
    n_rows = sum(dataset.shapes[group].n_distinct for group in work_by_group)
    max_tasks = compute_num_partitions(
        dataset.distinct.sparkSession, n_rows, _ROWS_PER_TASK
    )
    n_tasks = min(math.ceil(total_work / _WORK_PER_TASK), max_tasks)

    task_shares = np.array(list(work_by_group.values())) * n_tasks / total_work
    group_idx = array_position(lit(list(work_by_group)), col("group")).cast("int") - 1
    partition_id = (
        lit(task_shares.cumsum())[group_idx]
        - lit(task_shares)[group_idx] * col("draws")[0]
    )
    return dataset.distinct.filter(group_idx >= 0).repartitionById(
        n_tasks, partition_id.cast("int")
    )


def _weighted_candidates(
    fold: Fold, group_stats: Mapping[int, GroupStats], settings: Sequence[FitConfig]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Assign all rows to sampled candidates and return cluster means and sizes per configuration.

    Configurations that differ only in ``k`` share the candidates sampled for the largest ``k``.
    """
    max_k_settings = {
        replace(s, k=0): s for s in sorted(settings, key=lambda setting: setting.k)
    }
    seeding_settings = list(max_k_settings.values())
    spaces = [group_stats[setting.group].space(setting) for setting in seeding_settings]
    candidates = [
        space(group_stats[setting.group].mean[None])
        for setting, space in zip(seeding_settings, spaces)
    ]
    for pass_idx in range(_SEEDING_PASSES):
        sampled = _sample_candidates(
            fold, seeding_settings, spaces, candidates, pass_idx
        )
        candidates = [
            np.vstack([vectors, sampled[idx]]) for idx, vectors in enumerate(candidates)
        ]

    states = {idx: vectors[None] for idx, vectors in enumerate(candidates)}
    totals = _aggregate_over_settings(
        fold, seeding_settings, spaces, states, _sum_clusters_per_start
    )
    weighted = {}
    for idx, key in enumerate(max_k_settings):
        (sizes,), (sums,) = totals[idx]
        weighted[key] = sums[sizes > 0] / sizes[sizes > 0, None], sizes[sizes > 0]
    return [weighted[replace(setting, k=0)] for setting in settings]


def _sample_candidates(
    fold: Fold,
    settings: Sequence[FitConfig],
    spaces: Sequence[Space],
    candidates: Sequence[np.ndarray],
    pass_idx: int,
) -> dict[int, np.ndarray]:
    """Sample new candidates from all rows, favouring rows far from the existing ``candidates``."""
    sample_sizes = defaultdict(list)
    for idx, setting in enumerate(settings):
        sample_sizes[setting.group].append(
            (idx, max(_CANDIDATES_PER_CLUSTER * setting.k, _MIN_CANDIDATES))
        )

    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        for group, group_batch in split_batch_by_key(batch, "group"):
            matrix = to_matrix(group_batch["vector"])
            base_priorities = group_batch["weight"].to_numpy() / (
                to_matrix(group_batch["draws"])[:, pass_idx] + 1e-18
            )
            for idx, n in sample_sizes[group]:
                yield idx, (
                    *sample_candidates(
                        spaces[idx](matrix), base_priorities, candidates[idx], n
                    ),
                    n,
                )

    def merge(left: tuple, right: tuple) -> tuple:
        priorities, vectors = (
            np.concatenate(pair) for pair in zip(left[:2], right[:2])
        )
        return *top_n_by_priority(priorities, vectors, left[2]), left[2]

    return {idx: vectors for idx, (_, vectors, _) in fold(summarize, merge).items()}


def _choose_initial_centres(
    spark: SparkSession,
    candidates: Sequence[tuple[np.ndarray, np.ndarray]],
    settings: Sequence[FitConfig],
    seed: int,
    n_starts: int,
) -> dict[int, np.ndarray]:
    """Return initial centres of shape ``(n_starts, k, n_dims)``, keyed by configuration index."""

    def init_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_id in batch["id"].to_pylist():
                start, idx = divmod(run_id, len(settings))
                centres = _init_centres(candidates[idx], settings[idx].k, seed, start)
                yield pa.record_batch({"id": [run_id], "centres": [centres.ravel()]})

    total_work = n_starts * sum(
        len(sizes) * s.k for (_, sizes), s in zip(candidates, settings)
    )
    n_tasks = min(
        math.ceil(total_work / _WORK_PER_TASK), spark.sparkContext.defaultParallelism
    )
    runs_df = spark.range(n_starts * len(settings), numPartitions=n_tasks)
    results = (
        runs_df.mapInArrow(init_starts, "id bigint, centres array<double>")
        .toArrow()
        .sort_by("id")
    )
    flat_centres = (
        to_matrix(results["centres"][idx :: len(settings)])
        for idx in range(len(settings))
    )
    return {
        idx: centres.reshape(n_starts, -1, candidates[idx][0].shape[1])
        for idx, centres in enumerate(flat_centres)
    }


def _run_lloyd(
    fold: Fold,
    settings: Sequence[FitConfig],
    spaces: Sequence[Space],
    starts: Mapping[int, np.ndarray],
) -> list[list[FitResult]]:
    """Run Lloyd iterations on all rows, excluding converged starts from later passes."""
    run_pass = partial(_aggregate_over_settings, fold, settings, spaces)
    active_states, fits = {}, [[] for _ in settings]
    for idx, (sizes, sums) in run_pass(starts, _sum_clusters_per_start).items():
        initial_centres = starts[idx]
        active_states[idx] = _build_state(
            initial_centres,
            _compute_cluster_means(initial_centres, sizes, sums),
            initial_centres,
        )

    for iterations_left in reversed(range(MAX_ITERATIONS)):
        next_states = defaultdict(list)
        for idx, metrics in run_pass(active_states, _step_each_start).items():
            for state, *start_metrics in zip(active_states[idx], *metrics):
                sizes, distance_sums, inertia, n_reassigned, next_sizes, next_sums = (
                    start_metrics
                )
                if (
                    iterations_left
                    and n_reassigned > _CONVERGENCE_TOLERANCE * sizes.sum()
                    and next_sizes[0].all()
                ):
                    next_states[idx].append(
                        _better_step(state[1:], next_sizes, next_sums)
                    )
                    continue
                (centres, means, _), non_empty = state, sizes > 0
                clusters = (
                    centres[non_empty],
                    means[non_empty],
                    sizes[non_empty],
                    distance_sums[non_empty] / sizes[non_empty],
                )
                fits[idx].append(FitResult(spaces[idx], *clusters, float(inertia)))
        active_states = {idx: np.array(states) for idx, states in next_states.items()}
        if not active_states:
            break
    return fits


def _build_state(
    centres: np.ndarray, means: np.ndarray, prev_means: np.ndarray
) -> np.ndarray:
    """Stack the centres, their cluster means, and those means extrapolated with momentum."""
    return np.stack([centres, means, means + _MOMENTUM * (means - prev_means)], axis=-3)


def _better_step(tried: np.ndarray, sizes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the next state, using momentum only if it has lower inertia and no empty cluster."""
    means = _compute_cluster_means(tried, sizes, sums)
    # The total sum of squares is fixed, so a higher between-cluster sum means lower inertia.
    global_mean = sums[0].sum(axis=0) / sizes[0].sum()
    lloyd_score, momentum_score = (
        sizes * np.square(means - global_mean).sum(axis=2)
    ).sum(axis=1)
    best_idx = int(sizes[1].all() and momentum_score > lloyd_score * (1 + 1e-10))
    return _build_state(tried[best_idx], means[best_idx], tried[0])


def _aggregate_over_settings(
    fold: Fold,
    settings: Sequence[FitConfig],
    spaces: Sequence[Space],
    states: Mapping[int, np.ndarray],
    step: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple],
) -> dict[int, tuple]:
    """Sum ``step(matrix, weights, state)`` over all rows for each configuration in ``states``."""
    states_by_group = defaultdict(list)
    for idx, state in states.items():
        states_by_group[settings[idx].group].append((idx, spaces[idx], state))

    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        for group, group_batch in split_batch_by_key(batch, "group"):
            matrix = to_matrix(group_batch["vector"])
            weights = group_batch["weight"].to_numpy()
            for idx, space, state in states_by_group[group]:
                yield idx, step(space(matrix), weights, state)

    return fold(summarize)


def _sum_clusters_per_start(
    matrix: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> tuple:
    """Compute cluster sizes and vector sums for each set of centres."""
    search = NearestCentreSearch(matrix)
    totals = [
        cluster_totals(matrix, weights, search.nearest(c), len(c)) for c in starts
    ]
    return tuple(map(np.stack, zip(*totals)))


def _compute_cluster_means(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Compute the mean of each cluster. Empty clusters keep their current centre."""
    return np.divide(
        sums, sizes[..., None], out=centres.copy(), where=sizes[..., None] > 0
    )


def _step_each_start(
    matrix: np.ndarray, weights: np.ndarray, states: np.ndarray
) -> tuple:
    """Compute each start's current cluster metrics and its Lloyd and momentum step totals."""
    search = NearestCentreSearch(matrix)
    k = states.shape[2]

    def evaluate_state(state: np.ndarray) -> tuple:
        labels, lloyd_labels, momentum_labels = map(search.nearest, state)
        residuals = state[1].take(labels, axis=0)
        sq_distances = squared_norms(np.subtract(matrix, residuals, out=residuals))
        sizes, sums = zip(
            *[
                cluster_totals(matrix, weights, step_labels, k)
                for step_labels in (lloyd_labels, momentum_labels)
            ]
        )
        return (
            np.bincount(labels, weights, k),
            np.bincount(labels, weights * np.sqrt(sq_distances), k),
            weights @ sq_distances,
            weights[labels != lloyd_labels].sum(),
            sizes,
            sums,
        )

    return tuple(map(np.array, zip(*map(evaluate_state, states))))
