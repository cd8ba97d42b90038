"""Predict ratings by matrix factorisation with biases (Koren et al. 2009).

Training uses alternating least squares (ALS): with business weights fixed, each reviewer is a small
ridge regression, and vice versa. Ratings are shuffled into blocks once per side. After that only
weights are exchanged (see :mod:`nichemap.operators.parcels`), without replicating them for every
block that needs them. Ratings of a hot reviewer or business are split across blocks, and the
partial sums are merged. Spark ML's ALS is not used because it has no bias terms and regularises
users and items with many ratings more heavily.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from nichemap.functions.vectors import squared_norm
from nichemap.kernels.arrow import (
    factorize,
    from_lengths,
    from_matrix,
    build_record_batch,
    split_batch_by_key,
    to_matrix,
)
from nichemap.operators.joins import join_group_summary
from nichemap.operators.parcels import Recipients
from nichemap.operators.sampling import uniform_hash
from nichemap.session import compute_num_partitions
from nichemap.settings import SEED
from nichemap.sources.scratch import release, scratch_scope, spool
from nichemap.sources.tables import build_arrow_schema

SIDES = ("user", "business")

_MIN_BLOCKS = 4
# Over-relaxation factor. Overshooting still lowers the loss and roughly halves the iteration count.
_RELAXATION = 1.5
_UNRELAXED_ITERATIONS = 2

# ``weights`` holds the bias followed by the factors, and ``watchers`` lists the other side's blocks
# that need them. A partial row of a split id has only ``moments``, the Gram matrix of its features
# and targets.
_STATE_SCHEMA = """id string, weights array<double>, loss double, block int, watchers array<int>,
            moments array<double>"""


@dataclass(frozen=True)
class FactorizationSettings:
    """ALS hyperparameters.

    The loss is the sum of squared errors plus ``penalty`` times the squared L2 norm of all biases
    and factors. Training stops when the estimated remaining relative improvement in the loss is at
    most ``tolerance``.
    """

    n_factors: int = 10
    penalty: float = 5.0
    tolerance: float = 0.005
    seed: int = SEED
    block_rows: int = 100_000

    def __post_init__(self) -> None:
        if min(self.n_factors, self.penalty, self.tolerance) <= 0:
            raise ValueError(
                "The number of factors, penalty and tolerance must be positive."
            )


@dataclass(frozen=True)
class RatingModel:
    """The global ``mean`` rating and the fitted ``bias`` and ``factors`` per user and business."""

    mean: float | None
    n_factors: int
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add unclipped ``predicted`` stars and each side's bias and factors (0 for unseen ids)."""
        for side, side_weights in zip(SIDES, (self.users, self.businesses)):
            zeros = {
                "bias": lit(0.0),
                "factors": array_repeat(lit(0.0), self.n_factors),
            }
            side_columns = {
                f"{side}_{name}": coalesce(name, zero) for name, zero in zeros.items()
            }
            pairs = (
                pairs.join(side_weights, f"{side}_id", "left")
                .withColumns(side_columns)
                .drop(*zeros)
            )
        products = [
            f"user_factors[{n}] * business_factors[{n}]" for n in range(self.n_factors)
        ]
        deviation = expr(" + ".join(["user_bias", "business_bias", *products]))
        return pairs.withColumn("predicted", lit(self.mean).cast("double") + deviation)


def fit_ratings(
    ratings: DataFrame, settings: FactorizationSettings = FactorizationSettings()
) -> RatingModel:
    """Fit a model to materialized ratings, one ``stars`` row per ``user_id`` and ``business_id``.

    Summation order is fixed, so the model is deterministic for the given ratings and settings.
    """
    exact_total = F.sum(col("stars").cast("decimal(28, 15)"))
    n_ratings, total = ratings.agg(F.count("*"), exact_total).first()
    mean = float(total / n_ratings) if n_ratings else None
    n_blocks = max(math.ceil(n_ratings / settings.block_rows), _MIN_BLOCKS)
    centred = ratings.withColumn("stars", col("stars") - (mean or 0))
    blocked_ratings = _assign_rating_blocks(centred, n_blocks, settings.block_rows)
    n_tasks = min(compute_num_partitions(ratings.sparkSession, n_blocks, 4), n_blocks)

    def partition_by_block(side: str, other: str) -> Recipients:
        side_ratings = blocked_ratings.selectExpr(
            *[
                f"{side}_id AS id",
                f"{side}_block AS block",
                f"{side}_is_spread AS is_spread",
            ],
            *[f"{other}_id AS other", f"{other}_block AS watcher", "stars"],
        )
        return Recipients.of(side_ratings, n_tasks, "id", "other")

    has_splits = blocked_ratings.agg(
        *[bool_or(f"{side}_is_spread") for side in SIDES]
    ).first()
    with scratch_scope(ratings.sparkSession) as keep:
        blocks = partition_by_block(*SIDES), partition_by_block(*SIDES[::-1])
        fitted = _run_als(
            blocks,
            has_splits,
            _init_business_state(blocked_ratings, settings),
            n_blocks,
            settings,
        )
        states = list(map(keep, fitted))
    release(blocked_ratings)
    weight_exprs = [
        "weights[0] AS bias",
        f"slice(weights, 2, {settings.n_factors}) AS factors",
    ]
    sides = [
        state.selectExpr(f"id AS {side}_id", *weight_exprs)
        for side, state in zip(SIDES, states)
    ]
    return RatingModel(mean, settings.n_factors, *sides)


def rating_errors(predictions: DataFrame, mean: float | None) -> DataFrame:
    """Return ``n_ratings``, the model RMSE, and the baseline RMSE of always predicting ``mean``."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col("stars") - prediction) ** 2))

    return predictions.agg(
        F.count("*").alias("n_ratings"),
        rmse(col("predicted")).alias("rmse"),
        rmse(lit(mean).cast("double")).alias("rmse_of_mean"),
    )


def _assign_rating_blocks(
    ratings: DataFrame, n_blocks: int, block_rows: int
) -> DataFrame:
    """Assign each rating a user block and a business block, and materialize the result.

    Hot ids are salted so that none takes up more than about a quarter of a block.
    """
    blocked = ratings
    for side, other in (SIDES, SIDES[::-1]):
        n_parts = ceil(4 * F.count("*") / block_rows).alias("n_parts")
        salt = pmod(xxhash64(f"{other}_id"), "n_parts")
        block = pmod(F.hash(f"{side}_id") + salt, lit(n_blocks)).cast("int")
        block_columns = {
            f"{side}_block": block,
            f"{side}_is_spread": col("n_parts") > 1,
        }
        blocked = join_group_summary(
            blocked, ratings.groupBy(f"{side}_id").agg(n_parts), [f"{side}_id"]
        )
        blocked = blocked.withColumns(block_columns).drop("n_parts")
    return spool(blocked)


def _init_business_state(
    blocked_ratings: DataFrame, settings: FactorizationSettings
) -> DataFrame:
    """Initialize the business state with zero biases and hash-based pseudorandom factors."""
    samples = [
        uniform_hash("id", lit([settings.seed, n])) for n in range(settings.n_factors)
    ]
    businesses = blocked_ratings.groupBy(col("business_id").alias("id"))
    state = businesses.agg(collect_set("user_block").alias("watchers"))
    return state.withColumn(
        "weights", array(lit(0.0), *[2 * sample - 1 for sample in samples])
    )


def _run_als(
    blocks: Sequence[Recipients],
    has_splits: Sequence[bool],
    businesses: DataFrame,
    n_blocks: int,
    settings: FactorizationSettings,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS from the hash-initialized business factors until the loss converges.

    Near convergence the excess loss decays at least as fast as 1/n after n iterations, so n times
    the last improvement estimates what remains. The loss is bounded below, so the loop terminates.
    """
    users, previous_loss = None, math.inf

    def update_side(
        side: int, fixed_state: DataFrame, previous_state: DataFrame | None
    ) -> DataFrame:
        state = _solve_side(
            blocks[side],
            fixed_state,
            previous_state if is_relaxed else None,
            settings.penalty,
        )
        release(previous_state)
        if has_splits[side]:
            return _merge_split_rows(state, n_blocks, settings.penalty)
        return state

    for iteration in count(1):
        is_relaxed = iteration > _UNRELAXED_ITERATIONS
        users = update_side(0, businesses, users)
        businesses = update_side(1, users, businesses)
        penalties = users.select(settings.penalty * squared_norm("weights"))
        loss_terms = businesses.select("loss").union(penalties)
        loss = float(
            loss_terms.agg(F.sum(col("loss").cast("decimal(28, 9)"))).first()[0] or 0
        )
        if (
            is_relaxed
            and iteration * (previous_loss - loss) <= settings.tolerance * loss
        ):
            return users, businesses
        previous_loss = loss


def _solve_side(
    ratings: Recipients,
    fixed_state: DataFrame,
    previous_state: DataFrame | None,
    penalty: float,
) -> DataFrame:
    """Solve and materialize one side's weights, over-relaxed if ``previous_state`` is given."""
    schema = build_arrow_schema(_STATE_SCHEMA)

    def solve(
        local_ratings: pa.RecordBatch, received: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        states = [
            received.filter(pc.field("is_other") == flag) for flag in (True, False)
        ]
        for _, block in split_batch_by_key(local_ratings, "block"):
            yield from _solve_block(block, *states, penalty, schema).to_batches()

    messages = fixed_state.selectExpr(
        "id", "weights", "watchers AS blocks", "true AS is_other"
    )
    if previous_state is not None:
        unsplit = previous_state.filter("block IS NOT NULL")
        messages = messages.union(
            unsplit.selectExpr("id", "weights", "array(block)", "false")
        )
    with scratch_scope(messages.sparkSession) as keep:
        return keep(spool(ratings.receive(messages, solve, _STATE_SCHEMA)))


def _solve_block(
    ratings: pa.RecordBatch,
    fixed_state: pa.Table,
    previous_state: pa.Table,
    penalty: float,
    schema: pa.Schema,
) -> pa.Table:
    fixed_weights = _lookup_weights(ratings["other"], fixed_state)
    # Subtract the fixed side's bias from the target and replace its column with an intercept.
    targets = ratings["stars"].to_numpy() - fixed_weights[:, 0]
    columns = np.column_stack([np.ones(len(ratings)), fixed_weights[:, 1:], targets])
    id_codes = factorize(ratings["id"])
    starts = np.flatnonzero(np.diff(id_codes, prepend=-1))
    moments = np.stack(
        [np.add.reduceat(columns * c[:, None], starts) for c in columns.T], axis=1
    )

    ids = ratings["id"].take(starts)
    block = {"block": ratings["block"][0].as_py()}
    is_unsplit = ~ratings["is_spread"].take(starts).to_numpy(zero_copy_only=False)
    id_block_pairs = np.unique(
        id_codes.astype(np.int64) << 32 | ratings["watcher"].to_numpy()
    )
    destination_blocks = from_lengths(
        np.bincount(id_block_pairs >> 32), id_block_pairs.astype(np.int32)
    )
    solved = {
        "id": ids.filter(is_unsplit),
        "watchers": destination_blocks.filter(is_unsplit),
    }
    previous = (
        _lookup_weights(solved["id"], previous_state)
        if len(previous_state) and is_unsplit.any()
        else None
    )
    solved |= _solve_ridge(moments[is_unsplit], penalty, previous)
    partial_moments = from_matrix(moments.reshape(len(ids), -1)[~is_unsplit])
    partials = {"id": ids.filter(~is_unsplit), "moments": partial_moments}
    return pa.Table.from_batches(
        [build_record_batch(rows, schema, block) for rows in (solved, partials)]
    )


def _lookup_weights(ids: pa.Array, state: pa.Table) -> np.ndarray:
    return to_matrix(state["weights"].take(pc.index_in(ids, state["id"])))


def _merge_split_rows(state: DataFrame, n_blocks: int, penalty: float) -> DataFrame:
    """Merge each split id's partial rows (at most one per block) and solve for its weights."""
    schema = build_arrow_schema(_STATE_SCHEMA)

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = to_matrix(partials.sort_by("block")["moments"]).sum(axis=0)
        solved = _solve_ridge(
            total.reshape(1, math.isqrt(len(total)), -1), penalty, None
        )
        constants = {"id": partials["id"][0].as_py(), "watchers": list(range(n_blocks))}
        return pa.Table.from_batches([build_record_batch(solved, schema, constants)])

    partials = state.filter("weights IS NULL").groupBy("id")
    merged = spool(
        state.filter("weights IS NOT NULL").union(
            partials.applyInArrow(merge_partials, _STATE_SCHEMA)
        )
    )
    release(state)
    return merged


def _solve_ridge(
    moments: np.ndarray, penalty: float, previous: np.ndarray | None
) -> dict[str, pa.Array]:
    """Return each ridge regression's ``weights`` and ``loss`` (squared errors plus L2 penalty)."""
    regularised_gram = moments[:, :-1, :-1] + penalty * np.eye(moments.shape[1] - 1)
    xty, yty = moments[:, :-1, -1], moments[:, -1, -1]
    weights = np.linalg.solve(regularised_gram, xty[..., None])[..., 0]
    if previous is not None:
        weights = previous + _RELAXATION * (weights - previous)
    loss = yty + np.vecdot(
        weights, np.vecdot(regularised_gram, weights[:, None]) - 2 * xty
    )
    return {"weights": from_matrix(weights), "loss": pa.array(loss)}
