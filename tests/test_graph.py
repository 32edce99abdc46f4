"""Tests for connected components on graphs too large for a single task."""

import random
from collections import defaultdict

import pytest

from tests.builders import make_df
from tickertone.operators.graph import connected_components
from tickertone.session import get_working_dir


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_finds_components_and_removes_intermediate_stages(spark, edges_per_task):
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    pairs = list(zip(nodes[600:650], nodes[650:]))
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        *pairs,
        *pairs[:5],
    ]
    existing_stages = set(get_working_dir(spark).find("stage-*"))
    result = connected_components(
        make_df(spark, "a long, b long", edges), edges_per_task
    )
    assert len(set(get_working_dir(spark).find("stage-*")) - existing_stages) == 1

    components = defaultdict(list)
    for node, component in result.collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
