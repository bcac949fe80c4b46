"""Tests for connected components on graph topologies that are hard for label propagation."""

from __future__ import annotations

import random
from itertools import pairwise

from roadtally.operators.components import connected_components
from roadtally.sources.folders import ScratchSpace
from roadtally.sources.literals import create_local_df
from tests.rows import values


def test_finds_shuffled_chain_and_star_components_and_merges_them_incrementally(spark):
    def make_edges_df(pairs):
        return create_local_df(spark, pairs, "one bigint, other bigint")

    chain = list(pairwise(random.Random(0).sample(range(60), 60)))
    star = [(199, leaf) for leaf in range(100, 199)]
    with ScratchSpace(spark) as scratch:
        components = connected_components(
            make_edges_df([*chain, *star, *star, (500, 500)]), scratch
        )
        expected = [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 200)]
        assert values(components, "node", "component") == expected
        merged = connected_components(
            make_edges_df([(0, 100)]), scratch, known=components
        )
        assert values(merged, "component") == [0] * 159
        assert connected_components(make_edges_df([]), scratch).isEmpty()
    assert not scratch.folder.exists()
