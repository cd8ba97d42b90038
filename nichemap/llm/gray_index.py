"""A Gray-order hierarchical index for joining 64-bit fingerprints by Hamming distance.

When sorted by Gray code rank, neighbouring fingerprints agree in many bits. Each node covers a
consecutive range: ``mask`` marks the bits its fingerprints share and ``pattern`` holds their
values. Each bit is compared at the highest node that shares it, and a search prunes a subtree once
the accumulated distance (``spent``) exceeds the maximum (Tang et al. 2015).

The tree is split into blocks of bounded size. Levels above the blocks are DataFrames traversed
with joins. Levels within a block are built by the task that searches it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
)

from nichemap.kernels.forest import union_edges
from nichemap.llm.corpus import store
from nichemap.operators.joins import broadcast_if_small
from nichemap.operators.ranking import number_rows
from nichemap.session import compute_num_partitions

BLOCK_ROWS = 16_384

_UPPER_FAN_OUT = 32
_LOWER_FAN_OUT = 4
# Maximum query blocks per tile. Bounds the tile size however many blocks probe the same target.
_QUERIES_PER_TILE = 8
_TILES_PER_TASK = 16
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class GrayIndex:
    """Materialized levels of ``node``, ``mask`` and ``pattern``, from the blocks up to the top.

    The block level also has ``fingerprints``. The parent of node n is ``n DIV fan_out``.
    """

    levels: tuple[DataFrame, ...]
    fan_out: int

    @classmethod
    def build(
        cls,
        distinct_df: DataFrame,
        block_rows: int = BLOCK_ROWS,
        fan_out: int = _UPPER_FAN_OUT,
    ) -> "GrayIndex":
        """Build the index from a materialized DataFrame of distinct ``fingerprint`` values."""
        ranked = number_rows(
            with_gray_rank(distinct_df.select("fingerprint")), ["gray_rank"], "place"
        )
        leaves = ranked.selectExpr("*", "-1L AS mask", "fingerprint AS pattern")
        sorted_fingerprints = sort_array(collect_list(struct("place", "fingerprint")))[
            "fingerprint"
        ]
        blocks = leaves.groupBy(expr(f"place DIV {block_rows} AS node"))
        levels = [
            store(
                blocks.agg(
                    *_aggregate_shared_bits(), sorted_fingerprints.alias("fingerprints")
                )
            )
        ]
        n_nodes = levels[0].count()
        while n_nodes > fan_out:
            parents = levels[-1].groupBy(expr(f"node DIV {fan_out} AS node"))
            levels.append(store(parents.agg(*_aggregate_shared_bits())))
            n_nodes = math.ceil(n_nodes / fan_out)
        return cls(tuple(levels), fan_out)

    def links(self, max_distance: int) -> DataFrame:
        """Return edges ``a``, ``b`` with the same components as all pairs within ``max_distance``.

        Each tile emits a spanning forest of its matches, so a cluster yields one edge per member.
        """

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sides in zip(batch["visitors"], batch["fingerprints"]):
                    queries, targets = (side.values.to_numpy() for side in sides)
                    yield _find_spanning_edges(queries, targets, max_distance)

        def is_candidate(fingerprint: Column) -> Column:
            return (
                _masked_hamming_distance(fingerprint, col("pattern"), col("mask"))
                <= max_distance
            )

        blocks = self.levels[0].select("node", "fingerprints")
        query_idx = row_number().over(Window.partitionBy("node").orderBy("seeker")) - 1
        block_pairs = self.near_blocks(max_distance)
        tiled_pairs = store(
            block_pairs.withColumn("tile", floor(query_idx / _QUERIES_PER_TILE))
        )
        pairs_per_task = _QUERIES_PER_TILE * _TILES_PER_TASK
        n_partitions = compute_num_partitions(
            blocks.sparkSession, tiled_pairs.count(), pairs_per_task
        )
        return (
            tiled_pairs.repartition(n_partitions, "seeker")
            .join(blocks.withColumnRenamed("node", "seeker").hint("merge"), "seeker")
            .select(
                "node", "tile", F.filter("fingerprints", is_candidate).alias("visitors")
            )
            .repartition(n_partitions, "node", "tile")
            .groupBy("node", "tile")
            .agg(flatten(collect_list("visitors")).alias("visitors"))
            .join(blocks.hint("merge"), "node")
            .repartition(n_partitions, "node", "tile")
            .mapInArrow(search_tiles, "a bigint, b bigint")
        )

    def near_blocks(self, max_distance: int) -> DataFrame:
        """Pair each query block (``seeker``) with itself and every later candidate ``node``."""
        frontier = self.levels[0].selectExpr(
            *["node AS seeker", "mask AS own_mask", "pattern AS own_pattern"],
            *["0L AS node", "0L AS mask", "0 AS spent"],
        )
        first_child = col("node") * self.fan_out
        children = explode(sequence(first_child, first_child + self.fan_out - 1))
        unchecked_bits = expr("own_mask & mask & ~mask_above")
        distance = col("spent") + _masked_hamming_distance(
            col("own_pattern"), col("pattern"), unchecked_bits
        )
        for height, level in reversed(list(enumerate(self.levels))):
            frontier = (
                frontier.drop("pattern")
                .withColumnRenamed("mask", "mask_above")
                .withColumn("node", children)
                .join(
                    broadcast_if_small(level.select("node", "mask", "pattern")), "node"
                )
                .withColumn("spent", distance)
                .filter(
                    f"spent <= {max_distance} AND node >= seeker DIV {self.fan_out**height}"
                )
                .drop("mask_above")
            )
        return frontier.select("seeker", "node", "mask", "pattern")


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add a ``gray_rank`` column that sorts ``fingerprint`` in reflected Gray code order."""
    rank = col("gray_rank")
    df = df.withColumn("gray_rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return df.withColumn("gray_rank", rank.bitwiseXOR(-(1 << 63)))


def _aggregate_shared_bits() -> list[Column]:
    """Return aggregates that compute a node's ``mask`` and ``pattern`` from its children."""
    shared_mask = expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))")
    return [shared_mask.alias("mask"), bit_and("pattern").alias("pattern")]


def _masked_hamming_distance(left: Column, right: Column, mask: Column) -> Column:
    return bit_count(left.bitwiseXOR(right).bitwiseAND(mask))


class BlockTree:
    """In-memory index levels for one block of fingerprints sorted in Gray order."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        patterns = fingerprints.view(np.uint64)
        masks, self._levels = ~np.zeros_like(patterns), []
        while (n_nodes := len(patterns)) > 1:
            masks, patterns = (
                np.pad(bits, (0, -n_nodes % _LOWER_FAN_OUT), "edge").reshape(
                    -1, _LOWER_FAN_OUT
                )
                for bits in (masks, patterns)
            )
            shared_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self._levels.append((masks & ~shared_masks[:, None], patterns, n_nodes))
            masks, patterns = shared_masks, patterns[:, 0]
        self._levels.append((masks[:, None], patterns[:, None], 1))

    def within(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and block member indices of all pairs within ``max_distance`` bits."""
        query_bits = queries.view(np.uint64)[:, None]
        query_idx = np.arange(len(queries))
        node_idx = np.zeros_like(query_idx)
        distances = np.zeros(len(queries), np.uint8)
        for masks, patterns, n_nodes in reversed(self._levels):
            diff_bits = patterns.take(node_idx, axis=0) ^ query_bits.take(
                query_idx, axis=0
            )
            diff_bits &= masks.take(node_idx, axis=0)
            totals = (np.bitwise_count(diff_bits) + distances[:, None]).ravel()
            matches = np.flatnonzero(totals <= max_distance)
            parent, child = np.divmod(matches, masks.shape[1])
            node_idx = node_idx[parent] * masks.shape[1] + child
            exists = node_idx < n_nodes
            query_idx = query_idx[parent[exists]]
            node_idx = node_idx[exists]
            distances = totals[matches[exists]]
        return query_idx, node_idx


def _find_spanning_edges(
    queries: np.ndarray, targets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    tree = BlockTree(targets)
    fingerprints, vertex_ids = np.unique(
        np.append(queries, targets), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_idx, target_idx = tree.within(
            queries[offset : offset + _QUERY_BATCH_SIZE], max_distance
        )
        union_edges(
            roots, vertex_ids[offset + query_idx], vertex_ids[len(queries) + target_idx]
        )
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )
