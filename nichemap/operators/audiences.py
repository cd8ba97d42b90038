"""Build the graph of businesses connected by shared reviewers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from nichemap.operators.joins import join_group_summary, broadcast_if_small
from nichemap.operators.ranking import range_partition, top_rows
from nichemap.sources.scratch import release, spool

MIN_SHARED = 2

# Number of a reviewer's businesses that one task pairs with all their other businesses.
_BUSINESSES_PER_TILE = 512

_PAIR = ["business_id", "neighbour_id"]


class Graph(NamedTuple):
    """An undirected graph backed by materialized node and edge tables.

    ``nodes`` has ``business_id`` and ``n_reviewers``. ``edges`` has one row per edge, where
    ``business_id < neighbour_id``, with the shared reviewer count ``n_shared`` and the
    ``similarity`` of the two reviewer sets.
    """

    nodes: DataFrame
    edges: DataFrame

    def both_ways(self) -> DataFrame:
        """Return every edge in both directions."""
        reversed_edges = self.edges.select(*reversed(_PAIR), *self.edges.columns[2:])
        return self.edges.union(reversed_edges)


def get_distinct_visits(reviews: DataFrame) -> DataFrame:
    """Materialize the distinct ``(user_id, business_id)`` pairs."""
    return spool(reviews.select("user_id", "business_id").distinct())


def build_shared_reviewer_graph(
    visits: DataFrame, min_shared: int = MIN_SHARED
) -> Graph:
    """Connect businesses sharing at least ``min_shared`` reviewers, scored by cosine similarity.

    A reviewer of every business would turn the self-join into a cross join. However, any connected
    pair shares a reviewer who is not among the ``min_shared - 1`` most active of either business.
    Those top reviewers are therefore excluded from candidate generation and looked up afterwards
    for each candidate pair, so the counts remain exact.
    """
    if min_shared < 1:
        raise ValueError("An edge needs at least one shared reviewer.")
    visit_counts = visits.groupBy("user_id").agg(count("*").alias("n_visits"))
    reviewer_counts = visits.groupBy("business_id").agg(count("*").alias("n_reviewers"))
    # Pairs far outnumber visits, so use integer surrogate keys, which are much smaller than IDs.
    nodes = spool(_with_ordered_id(reviewer_counts, ["business_id"], "node"))
    node_lookup = broadcast_if_small(nodes)
    reviewers = _with_ordered_id(
        visit_counts, [-col("n_visits"), "user_id"], "reviewer"
    )
    indexed_visits = spool(
        join_group_summary(visits, reviewers, ["user_id"])
        .join(node_lookup, "business_id")
        .select("user_id", "reviewer", "n_visits", "node")
    )
    top_visits_by_node = top_rows(
        indexed_visits, ["reviewer"], min_shared - 1, ["node"]
    ).groupBy("node")
    top_reviewers = spool(
        nodes.join(
            top_visits_by_node.agg(collect_list("reviewer").alias("busiest")),
            "node",
            "left",
        ).select("node", coalesce("busiest", array()).alias("busiest"))
    )
    top_reviewer_lookup = broadcast_if_small(top_reviewers)
    candidate_visits = spool(
        indexed_visits.join(top_reviewer_lookup, "node")
        .filter((col("n_visits") > 1) & ~array_contains("busiest", col("reviewer")))
        .select("user_id", "node", "n_visits")
    )
    candidates = (
        _meetings(candidate_visits)
        .join(top_reviewer_lookup, "node")
        .join(top_reviewer_lookup.toDF("other", "their_busiest"), "other")
    )
    similarity = col("n_shared") / sqrt(col("n_reviewers") * col("their_reviewers"))
    edges = spool(
        _count_shared_reviewers(candidates, indexed_visits, min_shared - 1)
        .filter(col("n_shared") >= min_shared)
        .join(node_lookup, "node")
        .join(node_lookup.toDF("neighbour_id", "their_reviewers", "other"), "other")
        .select(*_PAIR, "n_shared", similarity.alias("similarity"))
    )
    release(indexed_visits, top_reviewers, candidate_visits)
    return Graph(nodes.drop("node"), edges)


def _with_ordered_id(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add an ID that increases with ``order_by``. Materialize the result before reusing it."""
    return range_partition(df, order_by).select(
        *df.columns, col("sequence").alias(id_col)
    )


def _meetings(visits: DataFrame) -> DataFrame:
    """Count co-occurrences (``n_met``) per business pair, tiling active reviewers to limit skew."""
    n_tiles = ceil(col("n_visits") / _BUSINESSES_PER_TILE)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    assigned_tile = pmod(xxhash64("node"), n_tiles)
    left = visits.select("user_id", "node", all_tiles.alias("tile"))
    right = visits.select("user_id", "node", assigned_tile).toDF(
        "user_id", "other", "tile"
    )
    pairs = left.join(right, ["user_id", "tile"]).filter("node < other")
    return pairs.groupBy("node", "other").agg(count("*").alias("n_met"))


def _count_shared_reviewers(
    candidates: DataFrame, visits: DataFrame, n_top_reviewers: int
) -> DataFrame:
    """Compute ``n_shared`` as ``n_met`` plus the top reviewers who visited both businesses.

    Reviewer IDs are assigned in descending order of activity, so a top-reviewer list contains all
    of that business's reviewers up to its largest ID. Only IDs above the smaller of the two maxima
    need to be looked up.
    """
    top_reviewer_cols = "busiest", "their_busiest"
    max_resolved_id = least(*map(array_max, top_reviewer_cols))
    lookup_reviewer = explode_outer(
        F.filter(
            concat(*top_reviewer_cols),
            lambda reviewer_id: reviewer_id > max_resolved_id,
        )
    )
    lookup_node = expr(
        "if(array_max(busiest) > array_max(their_busiest), other, node) AS place"
    )
    n_confirmed = (col("n_met") + size(array_intersect(*top_reviewer_cols))).alias(
        "n_sure"
    )
    visit_lookup = visits.selectExpr("reviewer", "node AS place", "true AS went")
    unresolved = candidates.select(
        "node", "other", n_confirmed, lookup_node, lookup_reviewer.alias("reviewer")
    )
    resolved = unresolved.join(visit_lookup, ["reviewer", "place"], "left")
    if n_top_reviewers <= 1:
        # Each pair has exactly one row, so skip the aggregation and its shuffle.
        return resolved.selectExpr(
            "node", "other", "n_sure + int(went IS NOT NULL) AS n_shared"
        )
    n_shared = F.max("n_sure") + count("went")
    return resolved.groupBy("node", "other").agg(n_shared.alias("n_shared"))
