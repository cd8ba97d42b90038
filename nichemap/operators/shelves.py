"""A block nested-loop join for rows that must each be compared with a large fraction of a table.

Shuffling a copy of each row to every match would need quadratic disk space. Instead, the
*reference* rows are materialized once as serialized blocks (a :class:`Shelf`). Each task holds one
block of *query* rows and streams one stripe (a coalesced partition) of reference blocks, so neither
side is replicated on disk.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from nichemap.kernels.arrow import (
    release_unused_memory,
    group_indices_by_key,
    split_batch_by_key,
)
from nichemap.operators.joins import estimate_table_bytes
from nichemap.session import compute_num_partitions
from nichemap.sources.scratch import materialize

# Approximate size in bytes of a task's query block and of one reference partition.
PART_BYTES = 16 << 20
PARTS_PER_STRIPE = 32

Blocks = Iterator[pa.RecordBatch]
BlockHandler = Callable[[pa.RecordBatch, Blocks], Blocks]


@dataclass(frozen=True)
class Shelf:
    """A materialized table of sorted reference rows, serialized as ``packed`` Arrow blocks."""

    blocks: DataFrame
    n_stripes: int

    @classmethod
    def of(cls, references: DataFrame, *sort_keys: str) -> "Shelf":
        """Sort, serialize and materialize the reference rows.

        ``sort_keys`` must uniquely identify a row. ``references`` is read three times.
        """
        n_partitions = max(math.ceil(estimate_table_bytes(references) / PART_BYTES), 1)
        sorted_df = references.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks = materialize(sorted_df.mapInArrow(_serialize_batches, "packed binary"))
        return cls(blocks, math.ceil(n_partitions / PARTS_PER_STRIPE))

    def meet(
        self, queries: DataFrame, handler: BlockHandler, schema: str, key: str
    ) -> DataFrame:
        """Call ``handler(query_batch, blocks)``, covering each query-reference pair exactly once.

        ``queries`` is hash-partitioned by its ``key`` column and is read twice.
        """

        def process_partition(batches: Blocks) -> Blocks:
            if (first_batch := next(batches, None)) is not None:
                query_batch = pa.RecordBatch.from_struct_array(
                    first_batch["visitors"][0].values
                )
                yield from handler(
                    query_batch, _deserialize_batches(chain([first_batch], batches))
                )
                release_unused_memory()

        n_partitions = compute_num_partitions(
            queries.sparkSession, estimate_table_bytes(queries), PART_BYTES
        )
        partition_id = pmod(xxhash64(key), lit(n_partitions)).cast("int")
        query_blocks = (
            queries.select(partition_id.alias("task"), struct("*").alias("visitor"))
            .repartitionById(n_partitions, "task")
            .groupBy("task")
            .agg(collect_list("visitor").alias("visitors"))
        )
        stripes = self.blocks.coalesce(self.n_stripes)
        pairs = stripes.crossJoin(query_blocks.hint("shuffle_replicate_nl"))
        # All rows in a partition share one query block, so only the first row sends it to Python.
        is_first = monotonically_increasing_id() % (1 << 33) == 0
        udf_input = pairs.select(
            "packed", when(is_first, col("visitors")).alias("visitors")
        )
        return udf_input.mapInArrow(process_partition, schema)


def iter_probed_cells(
    queries: pa.RecordBatch, blocks: Blocks
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield the query indices and reference rows for each ``cell`` listed in ``visits``."""
    query_indices = pc.list_parent_indices(queries["visits"]).to_numpy()
    probes_by_cell = dict(group_indices_by_key(queries["visits"].flatten().to_numpy()))
    for block in blocks:
        for cell, references in split_batch_by_key(block, "cell"):
            if cell in probes_by_cell:
                yield query_indices[probes_by_cell[cell]], references


def _serialize_batches(batches: Blocks) -> Blocks:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Blocks) -> Blocks:
    for batch in batches:
        for serialized in batch["packed"]:
            yield from pa.ipc.open_stream(serialized.as_buffer())
