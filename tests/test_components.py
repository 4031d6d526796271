"""Compare connected components with a pure-Python reference implementation."""

import random

import pytest

from panelwise.operators.components import connected_components
from panelwise.runtime.settings import TASK_LIMIT
from tests.helpers import assert_same_rows, create_df, create_session

pytestmark = pytest.mark.side_by_side

N_NODES = 600


def generate_mixed_graph_edges():
    """Return edges for a long shuffled path, a large star, a sparse random graph, a self-loop and a duplicate edge."""
    rng = random.Random(5)
    path_nodes = rng.sample(range(200), 200)
    star_edges = [(399, leaf) for leaf in range(200, 399)]
    sparse_edges = [
        (rng.randrange(400, 590), rng.randrange(400, 590)) for _ in range(110)
    ]
    return [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *sparse_edges,
        (595, 595),
        (596, 597),
        (597, 596),
    ]


@pytest.mark.parametrize(
    "task_limit",
    [10**6, 100, 0],
    ids=["finished at once", "contracted first", "only contracted"],
)
def test_components_match_reference_implementation(spark, task_limit):
    edges = generate_mixed_graph_edges()
    component_by_node = {node: {node} for node in range(N_NODES)}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    session = create_session(spark, {TASK_LIMIT.name: task_limit})
    components_df = connected_components(
        session.range(N_NODES), create_df(session, "a bigint, b bigint", edges)
    )
    assert_same_rows(
        components_df,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )
