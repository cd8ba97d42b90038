"""Blockwise comparison of rows in the same cell, without a pairwise join.

Each cell's ``residents`` (reference rows) are compared with its ``visitors`` (query rows). Both
sides are hash-partitioned into blocks of bounded size, and each pair of blocks, a *tile*, goes to
one task. That task compares them by matrix multiplication and emits only the results it needs. A
skewed cell, even one with a third of all rows, just produces more tiles.

The shuffle replicates each query row to all its tiles. When there are many, the reference rows are
stored in a ``Shelf`` instead (see :mod:`nichemap.operators.shelves`), and tiles are formed on read.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from nichemap.kernels.arrow import release_unused_memory
from nichemap.operators.joins import broadcast_if_small
from nichemap.operators.shelves import Blocks, Shelf, iter_probed_cells
from nichemap.session import compute_num_partitions
from nichemap.sources.scratch import spool

BLOCK_ROWS = 16_384

# For up to this many cells, sizes are inlined in the query plan to avoid a join.
MAX_INLINE_CELLS = 1_024

_BLOCKS_PER_TASK = 8

# Query and reference row counts per cell, as a mapping or materialized table. Cell ids start at 0.
CellSizes = Mapping[int, tuple[int, int]] | DataFrame
Compare = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]
# Selects which of a task's query rows are compared with each Shelf block, and what is emitted.
BlockTraversal = Callable[[Compare, pa.RecordBatch, Blocks], Blocks]


class _Layout(NamedTuple):
    """Functions that map rows to tiles and tiles to tasks.

    ``describe`` adds the cell's ``_first`` tile id and block count per side to each row.
    ``deal`` repartitions the rows by tile.
    """

    describe: Callable[[DataFrame], DataFrame]
    deal: Callable[[DataFrame], DataFrame]


def cell_sizes(visitors: DataFrame, residents: DataFrame) -> CellSizes:
    """Count the query and reference rows in each ``cell``."""
    combined = _both_sides(visitors.select("cell"), residents.select("cell"))
    counts = combined.groupBy("cell").agg(
        count_if("is_visitor"), count_if(~col("is_visitor"))
    )
    return _collect_or_spool(counts)


def _collect_or_spool(counts: DataFrame) -> CellSizes:
    collected = {
        cell: tuple(side_counts)
        for cell, *side_counts in counts.take(MAX_INLINE_CELLS + 1)
    }
    if all(cell < MAX_INLINE_CELLS for cell in collected):
        return collected
    return spool(counts.toDF("cell", "n_visitors", "n_residents"))


def _compare_probed_cells(
    compare: Compare, visitors: pa.RecordBatch, blocks: Blocks
) -> Blocks:
    for indices, residents in iter_probed_cells(visitors, blocks):
        yield from compare(visitors.drop_columns("visits").take(indices), residents)


def compare_in_tiles(
    visitors: DataFrame,
    residents: DataFrame | Shelf,
    compare: Compare,
    schema: str,
    key: str,
    sizes: CellSizes | None = None,
    block_rows: tuple[int, int] = (BLOCK_ROWS, BLOCK_ROWS),
    traversal: BlockTraversal = _compare_probed_cells,
) -> DataFrame:
    """Call ``compare(visitors, residents)`` per tile, covering each pair in a cell exactly once.

    Both tables need a ``cell`` column and a ``key`` column that distributes rows evenly. They are
    read twice unless ``sizes`` is given.

    A ``Shelf`` determines its own block sizes. In that case ``visitors`` has one row per query, and
    ``traversal`` selects the blocks to probe: by default, the cells in the ``visits`` column.
    """
    if isinstance(residents, Shelf):
        return residents.meet(visitors, partial(traversal, compare), schema, key)
    sizes = cell_sizes(visitors, residents) if sizes is None else sizes
    layout = _build_layout(sizes, block_rows)
    first_tile = col("_first")
    grid_rows = col("_down")
    grid_cols = col("_across")

    def assign_tiles(df: DataFrame, tile_ids: Column) -> DataFrame:
        return layout.describe(df).select(*df.columns, explode(tile_ids).alias("tile"))

    row_start = first_tile + pmod(xxhash64(key), grid_rows) * grid_cols
    column_start = first_tile + pmod(xxhash64(key), grid_cols)
    tiles = _both_sides(
        assign_tiles(visitors, sequence(row_start, row_start + grid_cols - 1)),
        assign_tiles(
            residents,
            sequence(
                column_start, column_start + (grid_rows - 1) * grid_cols, grid_cols
            ),
        ),
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_tile_sides(batches, compare)
        release_unused_memory()

    return layout.deal(tiles).groupBy("tile").applyInArrow(process_tile, schema)


def apply_in_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    key: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``func`` to each ``cell``, or to each of its blocks if the cell is too large.

    Each batch includes its ``block`` id and its cell's ``n_blocks``. The input is read twice.
    """
    sizes = _collect_or_spool(df.groupBy("cell").agg(F.count("*"), lit(1)))
    layout = _build_layout(sizes, (block_rows, block_rows))
    block_id = col("_first") + pmod(xxhash64(key), col("_down"))
    blocks = layout.describe(df).select(*df.columns, block_id.alias("tile"), "_down")

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renames = {"tile": "block", "_down": "n_blocks"}
        yield from func(pa.concat_batches(batches).rename_columns(renames))
        release_unused_memory()

    return layout.deal(blocks).groupBy("tile").applyInArrow(process_block, schema)


def _compare_tile_sides(batches: Blocks, compare: Compare) -> Blocks:
    """Compare the two sides of a tile without keeping an extra copy of them in memory."""
    tile = pa.concat_batches(batches)
    sides = tile.filter(tile["is_visitor"]), tile.filter(pc.invert(tile["is_visitor"]))
    return compare(*sides) if all(map(len, sides)) else iter(())


def _build_layout(sizes: CellSizes, block_rows: tuple[int, int]) -> _Layout:
    builder = (
        _build_joined_layout if isinstance(sizes, DataFrame) else _build_inline_layout
    )
    return builder(sizes, block_rows)


def _build_inline_layout(
    sizes: Mapping[int, tuple[int, int]], block_rows: tuple[int, int]
) -> _Layout:
    """Build a layout for few cells, with contiguous tile ids assigned to tasks round-robin."""
    counts = [sizes.get(cell, (0, 0)) for cell in range(max(sizes, default=0) + 1)]
    grid_rows, grid_cols = (
        [max(math.ceil(count[side] / block_rows[side]), 1) for count in counts]
        for side in (0, 1)
    )
    # Empty cells get no tile id, since an unused id would leave its task idle.
    tile_counts = (
        n_rows * n_cols * (cell in sizes)
        for cell, (n_rows, n_cols) in enumerate(zip(grid_rows, grid_cols))
    )
    *first_tiles, n_tiles = accumulate(tile_counts, initial=0)
    layout_values = {"_first": first_tiles, "_down": grid_rows, "_across": grid_cols}
    columns = {name: _lookup_by_cell(values) for name, values in layout_values.items()}
    n_shuffled_blocks = sum(
        n_visitors / block_rows[0] * n_cols + n_residents / block_rows[1] * n_rows
        for (n_visitors, n_residents), n_rows, n_cols in zip(
            counts, grid_rows, grid_cols
        )
    )

    def repartition_tiles(tiles: DataFrame) -> DataFrame:
        target_partitions = compute_num_partitions(
            tiles.sparkSession, n_shuffled_blocks, _BLOCKS_PER_TASK
        )
        n_tasks = min(max(n_tiles, 1), target_partitions)
        return tiles.withColumn("tile", col("tile").cast("int")).repartitionById(
            n_tasks, "tile"
        )

    return _Layout(lambda df: df.withColumns(columns), repartition_tiles)


def _build_joined_layout(sizes: DataFrame, block_rows: tuple[int, int]) -> _Layout:
    """Build a layout for any number of cells by joining their sizes and hash-partitioning tiles."""
    grid_rows = col("n_visitors") / block_rows[0]
    grid_cols = col("n_residents") / block_rows[1]
    n_shuffled_blocks = sizes.agg(
        F.sum(grid_rows * ceil(grid_cols) + grid_cols * ceil(grid_rows))
    ).first()[0]
    blocks = sizes.filter(grid_rows * grid_cols > 0).select(
        "cell",
        shiftleft(col("cell").cast("bigint"), 32).alias("_first"),
        ceil(grid_rows).alias("_down"),
        ceil(grid_cols).alias("_across"),
    )
    lookup = broadcast_if_small(blocks)
    n_tasks = compute_num_partitions(
        sizes.sparkSession, n_shuffled_blocks, _BLOCKS_PER_TASK
    )
    return _Layout(
        lambda df: df.join(lookup, "cell"),
        lambda tiles: tiles.repartition(n_tasks, "tile"),
    )


def _lookup_by_cell(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[cell]")


def _both_sides(visitors: DataFrame, residents: DataFrame) -> DataFrame:
    def tag_side(df: DataFrame, other_df: DataFrame, is_visitor: bool) -> DataFrame:
        # Default missing arrays to empty: Spark transfers null arrays to Python in quadratic time.
        array_fields = [
            field for field in other_df.schema if isinstance(field.dataType, ArrayType)
        ]
        empty_arrays = {
            field.name: array()
            for field in array_fields
            if field.name not in df.columns
        }
        return df.withColumns({"is_visitor": lit(is_visitor), **empty_arrays})

    return tag_side(visitors, residents, True).unionByName(
        tag_side(residents, visitors, False), allowMissingColumns=True
    )
