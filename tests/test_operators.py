"""Check ordering, sampling, heavy hitters, comparisons and lineage against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from martwright.operators.batches import iter_sorted_batches
from martwright.operators.lineage import ModelGraph
from martwright.operators.ordering import with_row_numbers
from martwright.operators.previews import detect_changed_columns
from martwright.operators.reconcile import reconcile
from martwright.operators.sampling import sample_by_key
from martwright.operators.sketches import find_heavy_hitters
from tests.helpers import multiset, rows_per_task


def test_row_numbers_are_consecutive_and_partitions_balanced_under_skew(
    spark, eight_tasks
):
    value = when(col("id") % 2 == 0, 5000).when(
        col("id") > 9, col("id") * 7919 % 10_007
    )
    df = spark.range(16_000, numPartitions=8).select(value.alias("v"))
    numbered_df = with_row_numbers(df, [asc_nulls_last("v")])
    sorted_values = sorted(
        (row.v for row in df.collect()), key=lambda v: (v is None, v)
    )
    assert multiset(numbered_df) == multiset(enumerate(sorted_values, start=1))
    assert max(rows_per_task(numbered_df)) < 16_000 / 4


def test_sample_by_key_is_deterministic_per_key(spark):
    users_df = spark.range(10_000).select((col("id") * 10 + 2**40).alias("user"))
    sampled = multiset(sample_by_key(users_df, "user", 0.1))
    assert abs(len(sampled) - 1000) <= 151

    noisy_df = (
        users_df.union(users_df).union(spark.range(50).select(lit(None))).repartition(5)
    )
    assert multiset(sample_by_key(noisy_df, "user", 0.1)) == sampled + sampled
    assert multiset(sample_by_key(users_df, "user", 0.05)) < sampled
    assert multiset(sample_by_key(users_df, "user", 0.1, seed=1)) != sampled


@pytest.mark.parametrize(
    "arrange", [sorted, lambda rows: random.Random(0).sample(rows, len(rows))]
)
def test_heavy_hitters_are_exact_regardless_of_input_order(frame, arrange):
    key_counts = {
        **dict.fromkeys(range(100, 3100), 1),
        **{key: 40 + key for key in range(30)},
    }
    keys = arrange(list(Counter(key_counts).elements()))
    rows = [(key, None) for key in keys] + [(None, 29)] * 5 + [(None, None)] * 60
    expected = [(*key, n) for key, n in Counter(rows).items() if n > len(rows) / 100]
    assert 10 < len(expected) < 31
    assert multiset(
        find_heavy_hitters(frame(rows, "a int, b int"), ["a", "b"], 0.01)
    ) == multiset(expected)


def test_reconcile_counts_duplicates_and_is_null_safe(frame):
    expected_df = frame([(1, None)] * 3 + [(1, "a"), (None, "b")], "day int, v string")
    actual_df = frame([(None, 1), ("a", 1), ("a", 1), ("c", 2)], "v string, day bigint")
    counts_df = reconcile(expected_df, actual_df, col("day"))
    assert multiset(counts_df) == multiset(
        [(1, 2, 2, 1), (None, 0, 1, 0), (2, 0, 0, 1)]
    )


def test_detects_changed_value_sets_even_when_min_and_max_match(either_join, frame):
    value_sets = [
        c
        for size in range(1, 6)
        for c in combinations([None, "a", "b", "c", "d"], size)
    ]
    pairs = list(enumerate(product(value_sets, repeat=2)))
    stored_df = frame(
        [(k, v, 0) for k, (old, _) in pairs for v in old * 2], "k int, v string, w int"
    )
    batch_df = frame(
        [(k, v, 0) for k, (_, new) in pairs for v in new], "k int, v string, w int"
    )
    changes_df = detect_changed_columns(
        stored_df, batch_df, ["k"], "w", {"v_changed": "v", "w_changed": "w"}
    )
    expected = [(k, old != new, False) for k, (old, new) in pairs]
    assert multiset(changes_df.select("k", "v_changed", "w_changed")) == multiset(
        expected
    )


def test_rejects_null_batch_keys(frame):
    with pytest.raises(ValueError, match="no batch"):
        list(iter_sorted_batches(frame([(1,), (None,)], "batch_no int"), "batch_no"))


def distances_from(origin: int, edges: set[tuple[int, int]]) -> dict[int, int]:
    distances, frontier = {origin: 0}, {origin}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {
            model for model, parent in edges if parent in frontier
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    del distances[origin]
    return distances


def reference_levels(
    nodes: set[int], edges: set[tuple[int, int]]
) -> dict[int, int | None]:
    levels, pending = dict.fromkeys(nodes), set(nodes)
    for level in range(len(nodes)):
        ready = pending - {model for model, parent in edges if parent in pending}
        levels.update(dict.fromkeys(ready, level))
        pending -= ready
    return levels


def tangle(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    models = [rng.randrange(6, 60) for _ in range(90)]
    return [
        (model, model + rng.choice([-6, -5, -4, -3, -2, -1, -1, 0, 1]))
        for model in models
    ]


GRAPHS = {
    "long chain with shortcuts and a circle": (
        [(n + 1, n) for n in range(130)] + [(16, 0), (90, 45), (70, 1000), (120, 123)]
    ),
    "circles only": [(1, 2), (2, 3), (3, 1), (4, 4)],
    "tangle": tangle(1),
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_lineage_matches_reference_implementation(either_join, frame, shape):
    refs = GRAPHS[shape]
    edges = {(model, parent) for model, parent in refs if model != parent}
    graph = ModelGraph(frame(refs * 2, "model_id bigint, parent_id bigint"))

    nodes = {node for ref in refs for node in ref}
    assert multiset(graph.build_levels()) == multiset(
        reference_levels(nodes, edges).items()
    )

    sources = {parent for _, parent in edges} - {model for model, _ in edges}
    expected_sources = [
        (m, s, hops) for s in sources for m, hops in distances_from(s, edges).items()
    ]
    assert multiset(graph.sources_by_model()) == multiset(expected_sources)

    origins, nearest = [2, 3, 9], {}
    for origin in origins:
        for model, hops in distances_from(origin, edges).items():
            nearest[model] = min(nearest.get(model, (hops, origin)), (hops, origin))
    expected = [
        (m, origin, hops) for m, (hops, origin) in nearest.items() if m not in origins
    ]
    assert multiset(
        graph.downstream_of(frame([(o,) for o in origins], "id bigint"))
    ) == multiset(expected)


@pytest.mark.parametrize("length", [27, 28, 5000])
def test_assigns_build_level_to_every_node_in_chain(spark, length):
    chain_df = spark.range(length).selectExpr("id + 1 AS model_id", "id AS parent_id")
    assert multiset(ModelGraph(chain_df).build_levels()) == multiset(
        (n, n) for n in range(length + 1)
    )


def test_deep_graph_avoids_join_explosion_at_hub_node(spark):
    chain_df = spark.range(30).selectExpr("id + 1 AS model_id", "id AS parent_id")
    neighbors_df = spark.range(100, 100_100)
    refs_df = chain_df.union(neighbors_df.selectExpr("0", "id")).union(
        neighbors_df.selectExpr("-id", "0")
    )
    level_counts_df = ModelGraph(refs_df).build_levels().groupBy("build_level").count()
    assert dict(level_counts_df.collect()) == {
        **dict.fromkeys(range(32), 1),
        0: 100_000,
        2: 100_001,
    }
