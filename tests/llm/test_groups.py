"""Tests for tiled candidate pair generation and connected components."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from martwright.llm.groups import connected_components, assign_tiles
from tests.helpers import multiset
from tests.llm.helpers import reference_connected_components


def test_tiles_have_bounded_size_and_cover_each_probe_pair_once(frame):
    rows = [(int(node >= 300), node, 1, node % 3 == 0) for node in range(310)]
    tiles = defaultdict(list)
    for row in assign_tiles(
        frame(rows, "group int, node int, size int, is_probe boolean"), 20
    ).collect():
        tiles[row.group, row.low_block, row.high_block].append(row)

    pair_counts = Counter(
        tuple(sorted((a.node, b.node)))
        for (_, low, high), members in tiles.items()
        for a, b in combinations(members, 2)
        if {a.block, b.block} == {low, high} and (a.is_probe or b.is_probe)
    )
    expected_pairs = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (a[3] or b[3])
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) <= 4 * 20


def test_connected_components_on_chain_star_and_random_edges(frame):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(700, 999)], (5, 5)]
    edges += [tuple(rng.sample(range(300, 700), 2)) for _ in range(200)] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert multiset(connected_components(frame(edges, "a int, b int"))) == multiset(
        expected.items()
    )
