"""Partition vector space into cells so that a search only probes cells within its radius.

Cells are the leaves of a tree. Each node is split by a bounded number of pivots (see
:mod:`nichemap.kernels.pivots`), fitted in a single task. The tree depth grows with the data size.
Only the root pivots are shipped in task closures; lower-level pivots stay in tables, and points are
shuffled to them. Each point must have a unique ``business_id``.

A point probes a cell only if the cell's bounding hyperplane is within the search radius. Once
covering radii are computed, the cell's covering ball around its pivot must also be within range.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from nichemap.kernels.arrow import (
    iter_chunk_slices,
    from_lengths,
    release_unused_memory,
    to_matrix,
)
from nichemap.kernels.distances import TOLERANCE_FACTOR, top_k_per_row, paired_squares
from nichemap.kernels.pivots import fit_pivots, nearest_pivot, find_candidate_partitions
from nichemap.operators.joins import join_group_summary
from nichemap.operators.sampling import uniform_hash
from nichemap.operators.tiles import compare_in_tiles
from nichemap.sources.scratch import spool

FAN_OUT = 1_024

_SAMPLE_PER_PIVOT = 64
_MAX_PROBES_PER_BATCH = 1 << 18

# Per-point search settings: margin in its assigned node, margin in other nodes, reach, probe limit.
_MARGINS = ("margin_at_home", "margin_abroad", "reach", "n_probes")
_ROUTING_SCHEMA = "home int, visits array<int>, gaps array<double>"
_ALL_CELLS = np.iinfo(np.int32).max

# (partition index, covering radius) for each non-empty partition of a node.
Covers = Sequence[tuple[int, float]]


@dataclass(frozen=True)
class Cells:
    """A pivot tree that partitions vector space into cells.

    ``root`` holds the root pivots, and ``levels`` holds a materialized table per lower level, with
    one row per ``cell`` to split. The children of cell ``c`` are numbered from ``c * fan_out``.
    Covering radii are stored with the deepest level, or in ``covers`` if there is only the root.
    """

    root: np.ndarray
    levels: tuple[DataFrame, ...]
    fan_out: int
    covers: Covers | None = None

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        n_rows: int,
        rows_per_cell: float,
        n_dims: int | None = None,
    ) -> "Cells":
        """Fit cells of about ``rows_per_cell`` points, using the first ``n_dims`` dimensions.

        ``points`` should already be materialized.
        """
        rows_per_cell = max(rows_per_cell, 1)
        if n_rows <= rows_per_cell:
            return cls(np.zeros((1, 1)), (), FAN_OUT)
        depth = math.ceil(math.log(n_rows / rows_per_cell, FAN_OUT))
        _, root_part_rows, *lower_part_rows = np.geomspace(
            n_rows, rows_per_cell, depth + 1
        ).tolist()
        points = points.select("business_id", "vector")

        root_points = points.withColumns({"home": lit(0), "count": lit(n_rows)})
        cells = cls(
            np.array(
                _select_pivots(root_points, root_part_rows, n_dims).first().pivots
            ),
            (),
            FAN_OUT,
        )
        for part_rows in lower_part_rows:
            assigned = spool(cells.place(points))
            points_with_counts = join_group_summary(
                assigned, assigned.groupBy("home").count(), ["home"]
            )
            level = spool(_select_pivots(points_with_counts, part_rows, n_dims))
            cells = replace(cells, levels=(*cells.levels, level))
        return cells

    def place(self, points: DataFrame) -> DataFrame:
        """Add each point's assigned cell as ``home``."""
        return self.route(points, 0.0, n_probes=1).drop("visits")

    def locate(self, points: DataFrame) -> DataFrame:
        """Add each point's assigned cell (``home``) and distance to its pivot (``offset``)."""
        routed = self._survey(points, 0.0, n_probes=1)
        return routed.select(*points.columns, "home", get("gaps", 0).alias("offset"))

    def covering(self, assigned: DataFrame) -> "Cells":
        """Return a copy with covering radii computed from the output of :meth:`locate`.

        Empty cells are never probed.
        """
        radii = assigned.groupBy("home").agg(F.max("offset").alias("cover"))
        if not self.levels:
            return replace(self, covers=list(map(tuple, radii.collect())))
        entries = collect_list(struct(col("home") % self.fan_out, "cover"))
        by_node = radii.groupBy(expr(f"int(home DIV {self.fan_out}) AS cell"))
        covers = by_node.agg(map_from_entries(entries).alias("covers"))
        last_level = (
            self.levels[-1].drop("covers").join(covers.hint("merge"), "cell", "left")
        )
        last_level = spool(
            last_level.withColumn("covers", coalesce("covers", create_map()))
        )
        return replace(self, levels=(*self.levels[:-1], last_level))

    def route(
        self,
        points: DataFrame,
        radius: Column | float,
        reach: Column | float = 1.0,
        is_symmetric: bool = False,
        n_probes: Column | int | None = None,
    ) -> DataFrame:
        """Add each point's cell (``home``) and the cells to probe within ``radius`` (``visits``).

        With ``is_symmetric``, only one point of a close pair needs to probe the other's cell. Where
        their tree paths diverge, one is within half the radius of the boundary, so only that margin
        is replicated. Probes are sorted by pivot distance and limited to ``n_probes``, if not null.
        """
        return self._survey(points, radius, reach, is_symmetric, n_probes).drop("gaps")

    def _survey(
        self,
        points: DataFrame,
        radius: Column | float,
        reach: Column | float = 1.0,
        is_symmetric: bool = False,
        n_probes: Column | int | None = None,
    ) -> DataFrame:
        """Route points as in :meth:`route`, adding the distance to each probed pivot (``gaps``)."""
        radius_col = lit(radius).cast("double")
        limits = lit(reach).cast("double"), coalesce(lit(n_probes), lit(_ALL_CELLS))
        margins = (radius_col / 2 if is_symmetric else radius_col, radius_col, *limits)
        root = self.root
        covers = self.covers
        input_cols = points.columns

        def route_from_root(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in _iter_bounded_batches(batch, root):
                    routes = _divide(rows, root, covers, np.ones(len(rows), bool), 0)
                    yield pa.record_batch(
                        dict(zip(rows.column_names, rows.columns)) | routes
                    )
            release_unused_memory()

        routed = points.withColumns(dict(zip(_MARGINS, margins)))
        schema = StructType([*routed.schema, *StructType.fromDDL(_ROUTING_SCHEMA)])
        routed = routed.mapInArrow(route_from_root, schema)
        for level in self.levels:
            routed = _route_to_next_level(spool(routed), level, self.fan_out)
        return routed.select(*input_cols, "home", "visits", "gaps")


def _select_pivots(
    points: DataFrame, part_rows: float, n_dims: int | None
) -> DataFrame:
    """Fit pivots that split each ``home`` cell of ``count`` rows into ``part_rows``-sized cells."""

    def fit_node(sample: pa.Table) -> pa.Table:
        matrix = to_matrix(sample.sort_by("draw")["vector"])[:, :n_dims]
        pivots = fit_pivots(matrix, sample["n_parts"][0].as_py())
        return pa.table({"cell": sample["home"][:1], "pivots": [pivots.tolist()]})

    n_partitions = least(ceil(col("count") / part_rows), lit(FAN_OUT))
    sample_hash = uniform_hash(lit("pivots"), "business_id")
    sample = points.filter(
        sample_hash * col("count") <= n_partitions * _SAMPLE_PER_PIVOT
    ).select("home", "vector", n_partitions.alias("n_parts"), sample_hash.alias("draw"))
    nodes = sample.groupBy("home").applyInArrow(
        fit_node, "cell int, pivots array<array<double>>"
    )
    return nodes.withColumn("covers", lit(None).cast("map<int, double>"))


def _route_to_next_level(
    routed: DataFrame, level: DataFrame, fan_out: int
) -> DataFrame:
    """Route materialized points one level down, replacing ``home``, ``visits`` and ``gaps``."""
    probes = routed.select(
        "business_id", "vector", "home", *_MARGINS, explode("visits")
    )
    child_routes = compare_in_tiles(
        probes.withColumnRenamed("col", "cell"),
        level.withColumn("business_id", lit("")),
        partial(_split_tile, fan_out=fan_out),
        f"business_id string, {_ROUTING_SCHEMA}",
        "business_id",
    )
    sorted_probes = sort_array(flatten(collect_list(arrays_zip("gaps", "visits"))))
    routes = child_routes.groupBy("business_id").agg(
        F.max("home").alias("home"), sorted_probes.alias("stops")
    )
    nearest = F.slice("stops", 1, least("n_probes", size("stops")))
    rerouted = routed.drop("home", "visits", "gaps").join(
        routes.hint("merge"), "business_id"
    )
    return rerouted.withColumns(
        {name: nearest[name] for name in ("visits", "gaps")}
    ).drop("stops")


def _split_tile(
    visitors: pa.RecordBatch, node: pa.RecordBatch, fan_out: int
) -> Iterator[pa.RecordBatch]:
    cell = node["cell"][0].as_py()
    pivots = to_matrix(node["pivots"][0].values)
    covers = node["covers"][0].as_py()
    for rows in _iter_bounded_batches(visitors, pivots):
        routes = _divide(
            rows, pivots, covers, rows["home"].to_numpy() == cell, cell * fan_out
        )
        yield pa.record_batch({"business_id": rows["business_id"], **routes})


def _iter_bounded_batches(
    rows: pa.RecordBatch, pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split rows into batches that bound memory use even if every row probes every partition."""
    return (
        rows[chunk]
        for chunk in iter_chunk_slices(len(rows), len(pivots), _MAX_PROBES_PER_BATCH)
    )


def _divide(
    rows: pa.RecordBatch,
    pivots: np.ndarray,
    covers: Covers | None,
    at_home: np.ndarray,
    first: int,
) -> dict[str, pa.Array]:
    """Return each row's assigned child cell, the child cells to probe and their pivot distances.

    ``home`` is -1 for rows that probe this node but are not assigned to it.
    """
    matrix = to_matrix(rows["vector"])[:, : pivots.shape[1]]
    home_margin, radius, reach, n_probes = (rows[name].to_numpy() for name in _MARGINS)
    if n_probes.max() > 1:
        nearest, row_idx, pivot_idx = find_candidate_partitions(
            matrix, pivots, np.where(at_home, home_margin, radius), reach
        )
    else:
        nearest = pivot_idx = nearest_pivot(matrix, pivots)
        row_idx = np.arange(len(rows))
    distances = np.sqrt(paired_squares(matrix, pivots, (row_idx, pivot_idx))[0])
    order = np.lexsort((distances, row_idx))
    if covers is not None:
        # Empty partitions keep a NaN radius, so the comparison below always excludes them.
        radii = np.full(len(pivots), np.nan)
        for index, covering_radius in covers:
            radii[index] = covering_radius
        order = order[
            (distances <= (radius[row_idx] + radii[pivot_idx]) * TOLERANCE_FACTOR)[
                order
            ]
        ]
    order = top_k_per_row(row_idx, order, n_probes[row_idx[order]])
    lengths = np.bincount(row_idx[order], minlength=len(rows))
    return {
        "home": pa.array(np.where(at_home, nearest + first, -1), pa.int32()),
        "visits": from_lengths(lengths, pivot_idx[order] + first),
        "gaps": from_lengths(lengths, distances[order]),
    }
