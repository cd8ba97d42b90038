"""Tests that the memory needed to merge partial results does not grow with the task count."""

import numpy as np
import pyarrow as pa

from nichemap.operators import partials
from tests.support import session_settings


def test_tree_branch_merges_partial_results_incrementally_and_in_order(
    spark, monkeypatch
):
    original_unpacked = partials._unpacked
    n_oversized_batches = spark.sparkContext.accumulator(0)

    def unpacked_spy(batch):
        n_oversized_batches.add(int(batch["key"].to_pylist().count(-7) > 2))
        return original_unpacked(batch)

    def summarize(batch: pa.RecordBatch):
        yield -7, (batch["id"].to_pylist(), np.ones(1_000))

    monkeypatch.setattr(partials, "_unpacked", unpacked_spy)
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4k"}):
        ids, total = partials.fold_batches(
            spark.range(20, numPartitions=20), summarize
        )[-7]
    assert ids == [*range(0, 20, 2), *range(1, 20, 2)] and set(total) == {20}
    assert n_oversized_batches.value == 0
