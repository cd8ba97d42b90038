"""Compute connected components, degrees and PageRank on the shared-reviewer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from nichemap.operators.audiences import Graph
from nichemap.operators.components import single_graph_components
from nichemap.operators.joins import join_group_summary, broadcast_if_small, union_all
from nichemap.operators.ranking import with_competition_rank
from nichemap.session import run_concurrently
from nichemap.sources.scratch import release, spool

DAMPING = 0.85
RELATIVE_ERROR = 2e-5

# Scores are at least 1 - damping. Rounding makes equivalent nodes tie despite floating-point error.
_SCORE_DECIMALS = 8


def centrality(graph: Graph, damping: float = DAMPING) -> DataFrame:
    """Compute each business's degrees, component, PageRank, and ranks by PageRank and reviewers.

    Each component is labelled with its smallest business ID. Businesses without edges (dangling
    nodes) distribute their PageRank uniformly across all nodes.
    """
    nodes = spool(graph.nodes.withColumn("node", monotonically_increasing_id()))
    node_lookup = broadcast_if_small(nodes.select("business_id", "node"))
    edges = spool(
        graph.both_ways()
        .join(node_lookup.toDF("business_id", "a"), "business_id")
        .join(node_lookup.toDF("neighbour_id", "b"), "neighbour_id")
        .selectExpr("a", "b", "n_shared AS weight")
    )
    edges_by_node = edges.groupBy(col("a").alias("node"))
    degrees = spool(
        edges_by_node.agg(
            count("*").alias("degree"), F.sum("weight").alias("weighted_degree")
        )
    )
    scores, roots = run_concurrently(
        nodes.sparkSession,
        lambda: _compute_pagerank_scores(edges, degrees, damping),
        lambda: spool(single_graph_components(edges)),
    )
    node_metrics = spool(
        nodes.join(degrees.join(scores, "node").join(roots, "node"), "node", "left")
        .fillna({"degree": 0, "weighted_degree": 0, "score": 1 - damping})
        .withColumn("root", coalesce("root", "node"))
    )
    components = node_metrics.groupBy("root").agg(
        F.min("business_id").alias("component"), count("*").alias("component_size")
    )
    total_score = node_metrics.agg(
        F.sum(col("score").cast(f"decimal(28, {_SCORE_DECIMALS})"))
    ).first()[0]
    report = spool(
        join_group_summary(node_metrics, components, ["root"]).select(
            *[
                "business_id",
                "degree",
                "weighted_degree",
                "component",
                "component_size",
            ],
            (col("score") / float(total_score or 1)).alias("pagerank"),
            "n_reviewers",
        )
    )
    ranked = with_competition_rank(report, "pagerank", "pagerank_rank")
    ranked = with_competition_rank(ranked, "n_reviewers", "popularity_rank")
    return ranked.select(
        *report.columns[:-1], "pagerank_rank", "n_reviewers", "popularity_rank"
    )


def _compute_pagerank_scores(
    edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Compute unnormalized PageRank by solving ``score = 1 - damping + damping * received``.

    The graph is undirected, so the system is symmetric when each node is weighted by its inverse
    degree. The conjugate gradient method then needs far fewer iterations than power iteration. This
    uses the variant with one reduction per iteration (Chronopoulos and Gear 1989). The relative
    error of each score is at most ``max(abs(residual)) / (1 - damping)``.
    """
    initial_state = degrees.select("node", "weighted_degree").withColumns(
        {
            "residual": lit(1 - damping),
            **dict.fromkeys(["score", "way", "effect"], lit(0.0)),
        }
    )
    residual = col("residual")
    residual_matvec = col("residual") - damping * col("received")
    state = initial_state
    materialized = None
    prev_norm_sq = None
    step_size = None
    while True:
        state = spool(_propagate_residuals(state, edges))
        release(materialized)
        materialized = state
        weighted_residual = residual / col("weighted_degree")
        norm_sq, curvature, max_residual = state.agg(
            F.sum(weighted_residual * residual),
            F.sum(weighted_residual * residual_matvec),
            F.max(F.abs(residual)),
        ).first()
        if (max_residual or 0) <= RELATIVE_ERROR * (1 - damping):
            return state.select(
                "node", F.round("score", _SCORE_DECIMALS).alias("score")
            )
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        step_size = norm_sq / (
            curvature - (beta * norm_sq / step_size if beta else 0.0)
        )
        direction = residual + beta * col("way")
        direction_matvec = residual_matvec + beta * col("effect")
        updates = {
            "score": col("score") + step_size * direction,
            "residual": residual - step_size * direction_matvec,
        }
        state = state.withColumns(
            {"way": direction, "effect": direction_matvec, **updates}
        ).drop("received")
        prev_norm_sq = norm_sq


def _propagate_residuals(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Distribute residuals by edge weight and add each node's incoming total as ``received``."""
    contributions = state.selectExpr("node AS a", "residual / weighted_degree AS share")
    messages = edges.join(contributions, "a").selectExpr(
        "b AS node", "share * weight AS received"
    )
    combined = union_all([state, messages])
    return combined.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in combined.columns[1:]]
    )
