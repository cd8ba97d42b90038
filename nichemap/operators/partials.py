"""Tree aggregations that reduce a DataFrame to a few model-sized arrays."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nichemap.kernels.arrow import release_unused_memory
from nichemap.sources.scratch import cached

# Maximum number of partial aggregates that a task or the driver merges per key.
FAN_IN = 16

_PARTIALS_SCHEMA = "key bigint, source bigint, arrays binary"

Summarize = Callable[[pa.RecordBatch], Iterable[tuple[int, tuple]]]
Merge = Callable[[tuple, tuple], tuple]
Fold = Callable[..., dict[int, tuple]]


def add(left: tuple, right: tuple) -> tuple:
    """Add two tuples of numbers and arrays element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def fold_batches(
    stored: DataFrame, summarize: Summarize, merge: Merge = add
) -> dict[int, tuple]:
    """Summarize each Arrow batch as integer-keyed tuples of arrays and merge them by key.

    Each task merges its own batches. The partial aggregates are then merged in a tree of shuffles,
    so the data collected to the driver does not grow with the number of partitions. A task keeps
    only its accumulator and the current batch in memory, never its whole input.
    """

    def merge_by_key(summaries: Iterable[tuple[int, tuple]]) -> dict[int, tuple]:
        totals = {}
        for key, arrays in summaries:
            totals[key] = merge(totals[key], arrays) if key in totals else arrays
        return totals

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = merge_by_key(chain.from_iterable(map(summarize, batches)))
        release_unused_memory()
        return _serialize_partials(totals, TaskContext.get().partitionId())

    def merge_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(idx, 1) for batch in batches for idx in range(len(batch)))
        for (_, branch), branch_rows in groupby(
            rows, lambda row: (row["key"][0], row["branch"][0])
        ):
            yield from _serialize_partials(
                merge_by_key(chain.from_iterable(map(_unpacked, branch_rows))),
                branch.as_py(),
            )
        release_unused_memory()

    partials_df = stored.mapInArrow(aggregate_partition, _PARTIALS_SCHEMA)
    n_sources = stored.rdd.getNumPartitions()
    while n_sources > FAN_IN:
        n_sources = math.ceil(n_sources / FAN_IN)
        branches_df = partials_df.withColumn("branch", col("source") % n_sources)
        repartitioned_df = branches_df.repartition("key", "branch")
        sorted_df = repartitioned_df.sortWithinPartitions("key", "branch", "source")
        partials_df = sorted_df.mapInArrow(merge_branches, _PARTIALS_SCHEMA)
    return merge_by_key(_unpacked(partials_df.toArrow()))


@contextmanager
def repeated_folds(stored: DataFrame) -> Iterator[Fold]:
    """Cache a DataFrame and yield a function that runs :func:`fold_batches` on it for each pass.

    Executors cache serialized Arrow batches, because converting vectors element by element on each
    pass would cost more than the computation itself. Lost cache blocks are recomputed.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch({"batch": [pickle.dumps(batch)]}) for batch in batches
        )
        release_unused_memory()

    def fold(summarize: Summarize, merge: Merge = add) -> dict[int, tuple]:
        def deserialize_and_summarize(
            payloads: pa.RecordBatch,
        ) -> Iterator[tuple[int, tuple]]:
            for payload in payloads["batch"]:
                yield from summarize(pickle.loads(payload.as_buffer()))

        return fold_batches(cached_df, deserialize_and_summarize, merge)

    with cached(stored.mapInArrow(serialize_batches, "batch binary")) as cached_df:
        yield fold


def _serialize_partials(
    totals: dict[int, tuple], source: int
) -> Iterator[pa.RecordBatch]:
    for key, arrays in totals.items():
        yield pa.record_batch(
            {"key": [key], "source": [source], "arrays": [pickle.dumps(arrays)]}
        )


def _unpacked(pieces: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
    """Deserialize partial aggregates in ``source`` order, so that merging is deterministic."""
    for idx in pieces["source"].to_numpy().argsort().tolist():
        yield pieces["key"][idx].as_py(), pickle.loads(
            pieces["arrays"][idx].as_buffer()
        )
