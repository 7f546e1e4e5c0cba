import random
from itertools import pairwise

import pytest

from martshift.operators.components import connected_components
from martshift.sources.workspace import Workspace
from tests.support.results import index_by_key

RNG = random.Random(2)
GRAPHS = {
    "no edges": [(4, 4)],
    "long chain": list(pairwise(RNG.sample(range(-150, 150), 300))),
    "hub": [(50, spoke) for spoke in range(200)] * 2,
    "sparse": [(RNG.randrange(400), RNG.randrange(400)) for _ in range(220)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_maps_nodes_to_minimum_id_in_component(spark, shape):
    component_by_node = {}
    for a, b in GRAPHS[shape]:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    with Workspace(spark) as workspace:
        roots = index_by_key(
            connected_components(
                spark.createDataFrame(GRAPHS[shape], "a long, b long"), workspace
            )
        )
    assert roots == {
        node: min(nodes)
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    }
