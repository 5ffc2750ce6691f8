import random

import numpy as np

from faultlens.llm import graph
from faultlens.session import create_small_df
from tests.llm.corpus import connected_components
from tests.support import collect_sorted_rows


def test_component_root_is_min_id_for_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(800, 900)),
        (7_000, 7_000),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = connected_components(
        sorted({a for a, _ in symmetric_edges}), symmetric_edges
    )
    result_df = graph.components(create_small_df(spark, edges, "id long, root long"))
    assert collect_sorted_rows(result_df) == [
        (n, root) for n, (_, root) in expected.items() if n != root
    ]


def test_link_accumulator_counts_duplicates_and_omits_isolated_nodes():
    accumulator = graph.LinkAccumulator(
        ids=np.array([40, 30, 20, 10]), copies=np.array([1, 5, 1, 2])
    )
    accumulator.add(np.array([0]), np.array([1]))
    accumulator.add(np.array([3]), np.array([1]))
    expected = {"id": [40, 30, 10], "links": [5, 3, 5], "root": [10, 10, 10]}
    assert accumulator.to_table().to_pydict() == expected
