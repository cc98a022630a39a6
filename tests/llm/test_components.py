import random

from tallywood.llm import components as graphs
from tallywood.storage import Scratch
from tests.llm.samples import to_multiset, reference_connected_components


def test_path_star_and_random_graphs_across_partitions(
    spark, frame, many_partitions, monkeypatch
):
    monkeypatch.setattr(graphs, "MAX_LINKS_IN_MEMORY", 50)
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((n, n + 1) for n in range(-150, 150)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
        (7, 7),
        (5000, 5000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark) as scratch:
        actual = graphs.connected_components(
            frame(graphs.EDGE_SCHEMA, edges * 2), scratch
        ).collect()
    assert to_multiset(actual) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
