"""Tests that rows routed to multiple blocks reach each one and are materialized once per band."""

import pickle

import pyarrow as pa
import pytest

from nichemap.operators import parcels
from nichemap.sources.scratch import materialize
from tests.support import values


@pytest.mark.parametrize(("tasks_per_band", "n_stored"), [(63, 12), (2, 24)])
def test_rows_are_materialized_once_per_band_and_routed_only_to_target_blocks(
    spark, monkeypatch, tasks_per_band, n_stored
):
    def collect_block_ids(local, received):
        (block,) = set(local["block"].to_pylist())
        columns = {
            "own": [local["id"].to_pylist()],
            "got": [sorted(received["id"].to_pylist())],
        }
        yield pa.record_batch({"block": [block], **columns})

    def materialize_spy(df):
        materialized_df = materialize(df)
        if df.sparkSession is spark and "parcel" in df.columns:
            row_counts.extend(
                len(pickle.loads(row.parcel)) for row in materialized_df.collect()
            )
        return materialized_df

    row_counts = []
    monkeypatch.setattr(parcels, "TASKS_PER_BAND", tasks_per_band)
    monkeypatch.setattr(parcels, "materialize", materialize_spy)
    blocks = parcels.Recipients.of(
        spark.range(12).selectExpr("id", "int(id % 6) block"), 6, "id"
    )
    routed_df = spark.range(12).selectExpr(
        "id", "if(id < 6, array(int(id)), sequence(0, 5)) AS blocks"
    )
    result_df = blocks.receive(
        routed_df, collect_block_ids, "block long, own array<long>, got array<long>"
    )
    assert values(result_df) == [(n, [n, n + 6], [n, *range(6, 12)]) for n in range(6)]
    assert sum(row_counts) == n_stored
