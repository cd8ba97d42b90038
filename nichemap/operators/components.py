"""Distributed connected components for multiple graphs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from nichemap.kernels.forest import union_edges
from nichemap.sources.scratch import release, spool

# Maximum edges per graph that a single task processes in memory.
EDGES_PER_TASK = 2_000_000
# Lower limit for the single-graph case, where the final task leaves all other cores idle.
REMAINDER_EDGES = 1_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node id in its connected component.

    ``links`` is an edge list with columns ``graph``, ``a`` and ``b``. While any graph is too large
    for one task, every node is contracted into the neighbour with the lowest hash. Each iteration
    removes a constant fraction of the nodes regardless of topology (Bögeholz et al. 2020), so even
    a long path graph needs only O(log n) iterations.
    """
    links = _deduplicate_edges(links)
    oversized_graphs = (
        links.groupBy("graph").count().filter(col("count") > edges_per_task)
    )
    if links.count() <= edges_per_task or oversized_graphs.isEmpty():
        return links.groupBy("graph").applyInArrow(
            _resolve, "graph int, node bigint, root bigint"
        )
    return _contract(links, edges_per_task, iteration)


def single_graph_components(
    links: DataFrame, max_remaining_edges: int = REMAINDER_EDGES
) -> DataFrame:
    """Label each ``node`` of one graph with ``root``, the smallest node id in its component.

    ``links`` is an edge list with columns ``a`` and ``b``. A single graph cannot be partitioned by
    graph id, so it is always contracted across all tasks, until at most ``max_remaining_edges``
    edges are left for one task to finish.
    """
    edges = _deduplicate_edges(links.withColumn("graph", lit(0)))
    return _contract(edges, max_remaining_edges, 0).drop("graph")


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    canonical_edges = links.selectExpr(
        "graph", "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return spool(canonical_edges.filter("a <> b").distinct())


def _contract(links: DataFrame, edges_per_task: int, iteration: int) -> DataFrame:
    """Contract the graph once, recurse, and map the resulting roots back to the original nodes."""
    original_edges = links
    node_mapping = _merge_neighbours(links, iteration)
    for endpoint in ("a", "b"):
        lookup = node_mapping.withColumnRenamed("node", endpoint).hint("merge")
        links = (
            links.join(lookup, ["graph", endpoint])
            .drop(endpoint)
            .withColumnRenamed("merged", endpoint)
        )
    roots = spool(connected_components(links, edges_per_task, iteration + 1))
    release(original_edges)
    return node_mapping.join(
        roots.withColumnRenamed("node", "merged").hint("merge"),
        ["graph", "merged"],
        "left",
    ).select("graph", "node", coalesce("root", "merged").alias("root"))


def _merge_neighbours(links: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to ``merged``, the smallest node id that shares its hub.

    A node's hub is the node with the lowest hash among itself and its neighbours.
    """
    candidates = links.selectExpr(
        "graph", "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
    )
    hub = min_by("option", xxhash64("option", lit(iteration))).alias("hub")
    node_hubs = spool(candidates.groupBy("graph", "node").agg(hub))
    representatives = spool(
        node_hubs.groupBy("graph", "hub").agg(F.min("node").alias("merged"))
    )
    node_mapping = spool(
        node_hubs.join(representatives.hint("merge"), ["graph", "hub"]).drop("hub")
    )
    release(node_hubs, representatives)
    return node_mapping


def _resolve(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_edges(roots, *endpoints)
    graph = pa.repeat(links["graph"][0], len(nodes))
    return pa.table({"graph": graph, "node": nodes, "root": nodes[roots]})
