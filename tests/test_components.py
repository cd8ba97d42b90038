"""Test single-graph connected components and the limit on edges resolved in one task."""

from nichemap.operators import components
from nichemap.sources.tables import create_local_df
from tests.support import track_locally_resolved_edges, values


def test_single_graph_components_limits_locally_resolved_edges(spark, monkeypatch):
    chain = [(node, node + 1) for node in range(2_000)]
    star = [(5_000, leaf) for leaf in range(4_000, 5_000)]
    n_resolved = track_locally_resolved_edges(spark, monkeypatch)
    edges_df = create_local_df(
        spark, [*chain, *star, (1, 0), (9_000, 9_000)], "a long, b long"
    )
    assert values(components.single_graph_components(edges_df)) == [
        *[(node, 0) for node in range(2_001)],
        *[(node, 4_000) for node in range(4_000, 5_001)],
    ]
    assert 0 < n_resolved.value <= components.REMAINDER_EDGES
