import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwake.llm.components import connected_components
from cellwake.llm.forest import union_sets
from tests.helpers import assert_rows, frame
from tests.llm.corpus import least_reachable

EDGES_SCHEMA = "a BIGINT, b BIGINT"


def test_finds_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *((node, node + 1) for node in range(60)),
        *((2**63 - 1, node) for node in range(100, 200)),
        *(rng.sample(range(-400, -200), 2) for _ in range(90)),
    ]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    ignored_edges = [(None, 5), (77, 77), (None, None)]
    assert_rows(
        connected_components(frame(spark, edges * 2 + ignored_edges, EDGES_SCHEMA)),
        expected.items(),
    )


def test_empty_input_returns_no_components(spark):
    assert connected_components(frame(spark, [], EDGES_SCHEMA)).isEmpty()


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_local_union_find_matches_reference(edges):
    assert union_sets(np.arange(30), *np.array(edges).T).tolist() == list(
        least_reachable(range(30), edges).values()
    )
