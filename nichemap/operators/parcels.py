"""Repeatedly multicast rows to many blocks of a table without writing a copy per block.

A shuffle would write each row once per destination block, and the number of blocks grows with the
table. Instead, tasks are grouped into *bands*. A band's rows are materialized once as serialized
payloads (the ``parcel`` column), which each of its tasks reads and filters to its own rows. Each
stored byte is therefore read at most once per task in the band.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_get, col, monotonically_increasing_id, when

from nichemap.operators.joins import union_all
from nichemap.sources.scratch import materialize

# A row's destination tasks are encoded as a bitmask that must fit in a positive long.
TASKS_PER_BAND = 63

_PAYLOAD_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Recipients:
    """Multicast destinations, materialized as one table per band.

    Each table has one row per task, with its ``slot`` and its serialized local rows (``own``).
    """

    bands: dict[range, DataFrame]
    n_tasks: int

    @classmethod
    def of(
        cls, materialized_df: DataFrame, n_tasks: int, *sort_keys: str
    ) -> "Recipients":
        """Partition rows into tasks by ``block`` and sort them. A task's rows must fit in memory."""

        def serialize_partition(table: pa.Table) -> pa.Table:
            sorted_table = table.drop_columns("slot").sort_by(
                [(name, "ascending") for name in sort_keys]
            )
            payload = pickle.dumps(pa.concat_batches(sorted_table.to_batches()))
            return pa.table({"slot": table["slot"][:1], "own": [payload]})

        def materialize_band(band: range) -> DataFrame:
            slot = col("block") % n_tasks - band.start
            band_df = materialized_df.withColumn("slot", slot).filter(
                slot.between(0, len(band) - 1)
            )
            grouped = band_df.repartitionById(len(band), "slot").groupBy("slot")
            return materialize(
                grouped.applyInArrow(serialize_partition, "slot int, own binary")
            )

        starts = range(0, n_tasks, TASKS_PER_BAND)
        bands = [range(start, min(start + TASKS_PER_BAND, n_tasks)) for start in starts]
        return cls({band: materialize_band(band) for band in bands}, n_tasks)

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Batches],
        schema: str,
    ) -> DataFrame:
        """Call ``func(local_rows, received_rows)`` in each task targeted by a row's ``blocks``.

        ``messages_df`` is scanned once per band.
        """

        def process_partition(batches: Batches) -> Batches:
            if (first_batch := next(batches, None)) is not None:
                local_rows = pickle.loads(first_batch["own"][0].as_buffer())
                slot = first_batch["slot"][0].as_py()
                received_rows = pa.concat_batches(
                    _unpack_for_slot(slot, chain([first_batch], batches))
                )
                yield from func(local_rows, pa.table(received_rows))

        def route_to_band(band: range, tasks_df: DataFrame) -> DataFrame:
            pack = partial(_pack_payloads, band=band, n_tasks=self.n_tasks)
            payloads_df = materialize(
                messages_df.mapInArrow(pack, "readers bigint, parcel binary")
            )
            is_reader = bit_get("readers", "slot") == 1
            return payloads_df.coalesce(1).join(
                tasks_df.hint("shuffle_replicate_nl"), is_reader
            )

        # ``own`` is identical across a partition, so pass it to Python only on the first row.
        local_payload = when(
            monotonically_increasing_id() % (1 << 33) == 0, col("own")
        ).alias("own")
        routed_df = union_all(route_to_band(*band) for band in self.bands.items())
        return routed_df.select("slot", local_payload, "parcel").mapInArrow(
            process_partition, schema
        )


def _pack_payloads(batches: Batches, band: range, n_tasks: int) -> Batches:
    """Serialize the rows destined for a band, tagging each with a ``readers`` bitmask of slots."""

    def serialize_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(buffer)
        reader_mask = np.bitwise_or.reduce(rows["readers"].to_numpy())
        return pa.record_batch(
            {"readers": [reader_mask], "parcel": [pickle.dumps(rows)]}
        )

    buffer, n_bytes = [], 0
    for batch in batches:
        row_indices = pc.list_parent_indices(batch["blocks"]).to_numpy()
        slots = (
            batch["blocks"].flatten().to_numpy().astype(np.int64) % n_tasks - band.start
        )
        in_band = (slots >= 0) & (slots < len(band))
        reader_masks = np.zeros(len(batch), np.int64)
        np.bitwise_or.at(reader_masks, row_indices[in_band], 1 << slots[in_band])
        tagged_batch = batch.drop_columns("blocks").append_column(
            "readers", pa.array(reader_masks)
        )
        buffer.append(tagged_batch.filter(reader_masks > 0))
        if (n_bytes := n_bytes + buffer[-1].nbytes) >= _PAYLOAD_BYTES:
            yield serialize_buffer(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield serialize_buffer(buffer)


def _unpack_for_slot(slot: int, batches: Batches) -> Batches:
    for batch in batches:
        for payload in batch["parcel"]:
            rows = pickle.loads(payload.as_buffer())
            yield rows.drop_columns("readers").filter(
                rows["readers"].to_numpy() >> slot & 1 == 1
            )
