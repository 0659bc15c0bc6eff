"""Tiling for pairwise comparison in bounded-size tasks, and connected components of the matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martwright.llm.frames import join_lookup
from martwright.operators.joins import LargeJoinSide, total_bytes
from martwright.session import checkpoint, checkpoint_with_metrics

TILE_KEY_COLUMNS = ("group", "low_block", "high_block")


def assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split groups into tiles of about two blocks, pairing each probe with every member once.

    ``members`` has the columns ``group``, ``node``, ``size`` and ``is_probe``, and every group must
    contain a probe. A small group forms one tile. A large group is hash-partitioned into blocks,
    probe blocks first, and each tile pairs a probe block with itself or a later block. Non-probe
    members need not be paired with each other. The result adds each member's own ``block`` and the
    ``TILE_KEY_COLUMNS``.
    """
    is_probe, size = col("is_probe"), col("size")
    large_groups = (
        members.groupBy("group")
        .agg(
            F.sum(size).alias("total"),
            ceil(F.sum(when(is_probe, size)) / block_size).alias("probe_blocks"),
            ceil(F.sum(when(~is_probe, size)) / block_size).alias("other_blocks"),
        )
        .filter(col("total") > 2 * block_size)
    )
    probe_blocks = coalesce("probe_blocks", lit(1))
    other_blocks = coalesce("other_blocks", lit(0))
    node_hash = xxhash64("node")
    block = when(
        is_probe | (other_blocks == 0), pmod(node_hash, probe_blocks)
    ).otherwise(probe_blocks + pmod(node_hash, other_blocks))
    paired_blocks = sequence(
        lit(0), probe_blocks + when(is_probe, other_blocks).otherwise(0) - 1
    )
    return (
        join_lookup(members, ["group"], large_groups, "left")
        .select(
            *members.columns,
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has two columns of node ids. Small-star and large-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The
    edge count never grows, and a long chain converges in a logarithmic number of steps.
    """
    node = col("node")
    min_neighbour = col("lowest")
    is_small_star = True
    while True:
        endpoint_columns = edges.columns
        descending_edges = checkpoint(
            edges.select(
                greatest(*endpoint_columns).alias("node"),
                least(*endpoint_columns).alias("neighbour"),
            )
            .filter(node != col("neighbour"))
            .distinct()
        )
        ascending_edges = descending_edges.toDF("neighbour", "node")
        neighbour_bounds = (
            descending_edges.unionByName(ascending_edges)
            .groupBy("node")
            .agg(
                F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
            )
        )
        neighbour_bounds, metrics = checkpoint_with_metrics(
            neighbour_bounds,
            unsettled=count_if(
                (min_neighbour < node) & (min_neighbour != col("highest"))
            ),
            size=total_bytes(neighbour_bounds.schema),
        )
        roots = neighbour_bounds.select(
            node, least(node, min_neighbour).alias("component")
        )
        if not metrics["unsettled"]:
            return roots
        edges_to_update = LargeJoinSide(
            descending_edges if is_small_star else ascending_edges, ["node"]
        )
        edges = edges_to_update.join(roots, size=metrics["size"]).select(
            "neighbour", "component"
        )
        if is_small_star:
            edges = edges.union(roots)
        is_small_star = not is_small_star
