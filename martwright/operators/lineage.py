"""Traversal of the model dependency graph, supporting arbitrary depth and cycles."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from martwright.operators.joins import LargeJoinSide, fits_broadcast, total_bytes
from martwright.session import checkpoint_with_metrics

# A checkpoint costs more than a traversal step, so run several steps between checkpoints.
_STEPS_PER_PASS = 4

# Traversals deeper than this start doubling their step length. The self-join that doubles it is
# capped at a fixed number of rows per graph edge.
_TYPICAL_DEPTH = 16
_MAX_ROWS_PER_EDGE = 8

# Reduces paths to the best one for each endpoint.
_Reducer = Callable[[DataFrame], DataFrame]


class ModelGraph:
    """A dependency graph built from rows of ``model_id`` and the ``parent_id`` it reads.

    Duplicate edges count once, and self-references are not treated as dependencies.
    """

    def __init__(self, refs: DataFrame) -> None:
        self._refs = refs.select("model_id", "parent_id")
        edges = self._refs.filter(col("model_id") != col("parent_id"))
        self._edges = _HopPairs(edges.toDF("reader", "node"), hops=1)

    def build_levels(self) -> DataFrame:
        """Return each relation's build level: 0 for roots, else its highest parent level plus 1.

        The level is null in and downstream of a cycle, where path length is unbounded. Levels are
        contiguous, so every relation beyond the first empty level is blocked by a cycle.
        """
        nodes = self._refs.select(explode(array("model_id", "parent_id")).alias("node"))

        def keep_longest(paths: DataFrame) -> DataFrame:
            return paths.groupBy("node").agg(F.max("hops").alias("hops"))

        visited, depth = self._walk(nodes, keep_longest, until_empty_at=-1)
        level = when(col("hops") < depth, col("hops"))
        return visited.select(
            col("node").alias("relation_id"), level.alias("build_level")
        )

    def circular_refs(self) -> DataFrame:
        """Return the dependencies that lie on a cycle or on a path between two cycles.

        These are the blocked edges that remain blocked when the graph is reversed. They are the
        candidates for removal when breaking a cycle.
        """
        reversed_graph = ModelGraph(self._blocked_edges().toDF("parent_id", "model_id"))
        return (
            reversed_graph._blocked_edges()
            .select("node", "reader")
            .toDF("model_id", "parent_id")
        )

    def sources_by_model(self) -> DataFrame:
        """Return each model's direct and transitive sources, with the minimum hops to each."""
        children = self._edges.pairs.select(col("reader").alias("node")).distinct()
        sources = (
            self._edges.pairs.select("node")
            .distinct()
            .join(children, "node", "left_anti")
        )

        def keep_shortest(paths: DataFrame) -> DataFrame:
            return paths.groupBy("node", "origin").agg(F.min("hops").alias("hops"))

        return self._spread(sources, keep_shortest).toDF(
            "model_id", "source_id", "hops"
        )

    def downstream_of(self, origins: DataFrame) -> DataFrame:
        """Return the models downstream of a single-column DataFrame of IDs, excluding those IDs.

        Each row has the ``hops`` to the nearest origin and its ``origin_id``, the smallest on ties.
        """

        def keep_nearest_origin(paths: DataFrame) -> DataFrame:
            nearest = F.min(struct("hops", "origin")).alias("best")
            return (
                paths.groupBy("node")
                .agg(nearest)
                .select("node", "best.origin", "best.hops")
            )

        return self._spread(origins.toDF("node"), keep_nearest_origin).toDF(
            "model_id", "origin_id", "hops"
        )

    def _blocked_edges(self) -> DataFrame:
        blocked = self.build_levels().filter(isnull("build_level"))
        edges = LargeJoinSide(self._edges.pairs, ["node"])
        return edges.found_in(blocked.withColumnRenamed("relation_id", "node"))

    def _spread(self, origins: DataFrame, reducer: _Reducer) -> DataFrame:
        """Run a breadth-first search from the origins until nothing new is reached."""
        visited, _ = self._walk(
            origins.withColumn("origin", col("node")), reducer, until_empty_at=0
        )
        return visited.filter(col("hops") > 0).select("node", "origin", "hops")

    def _walk(
        self, start_nodes: DataFrame, reducer: _Reducer, until_empty_at: int
    ) -> tuple[DataFrame, int]:
        """Traverse from parents to children, and return the best paths and the depth searched.

        Each pass finds the best paths up to the current depth, and only those in the frontier are
        extended. The search stops when no path has ``depth + until_empty_at`` hops.
        """
        # Apply the null filter the join would add anyway, so both uses share one shuffle.
        visited = reducer(
            start_nodes.filter(isnotnull("node")).withColumn("hops", lit(0))
        )
        frontier, steps, depth = visited, self._edges, 0
        while True:
            path_dfs = [visited]
            for _ in range(_STEPS_PER_PASS):
                frontier = reducer(steps.extend(frontier))
                path_dfs.append(frontier)
                depth += steps.hops
            visited, metrics = checkpoint_with_metrics(
                reducer(reduce(DataFrame.unionByName, path_dfs)),
                open_walks=count(when(col("hops") == depth + until_empty_at, 1)),
            )
            if not metrics["open_walks"]:
                return visited, depth
            if depth > _TYPICAL_DEPTH:
                steps = steps.doubled(most_rows=_MAX_ROWS_PER_EDGE * self._edges.count)
            frontier = visited.filter(col("hops") > depth - steps.hops)


class _HopPairs:
    """Pairs of ``node`` and ``reader`` connected by a path of exactly ``hops`` edges."""

    def __init__(self, pairs: DataFrame, hops: int) -> None:
        self.pairs, metrics = checkpoint_with_metrics(
            pairs.distinct(), size=total_bytes(pairs.schema), count=count("*")
        )
        self.hops = hops
        self.count = metrics["count"]
        self._is_small = fits_broadcast(pairs.sparkSession, metrics["size"])
        self._by_node = LargeJoinSide(self.pairs, ["node"])

    def extend(self, paths: DataFrame) -> DataFrame:
        """Extend every path by one step."""
        updates = {"node": col("reader"), "hops": col("hops") + self.hops}
        return self._with_readers(paths).withColumns(updates).drop("reader")

    def doubled(self, most_rows: int) -> _HopPairs:
        """Return steps of twice the length, so a chain of n models takes about log n passes.

        At a high-degree node, the self-join pairs every parent with every child. Its row count is
        therefore computed first, and the steps are left unchanged if it exceeds ``most_rows``.
        """
        if not 0 < self._double_steps <= most_rows:
            return self
        paths = self.pairs.select("reader", "node", lit(self.hops)).toDF(
            "node", "origin", "hops"
        )
        pairs = self.extend(paths).select("node", "origin").toDF("reader", "node")
        return _HopPairs(pairs, 2 * self.hops)

    def _with_readers(self, paths: DataFrame) -> DataFrame:
        """Join paths to their readers, broadcasting a small side or else salting both sides."""
        if self._is_small:
            return paths.join(broadcast(self.pairs), "node")
        paths, metrics = checkpoint_with_metrics(paths, size=total_bytes(paths.schema))
        if fits_broadcast(paths.sparkSession, metrics["size"]):
            return self._by_node.join(paths, size=metrics["size"])
        return self._by_node.paired_with(paths)

    @cached_property
    def _double_steps(self) -> float:
        """Count the two-step paths: the sum of in-degree times out-degree over all nodes."""
        endpoints = self.pairs.select(
            posexplode(array("node", "reader")).alias("side", "node")
        )
        path_count = count_if(col("side") == 0).cast("double") * count_if(
            col("side") == 1
        )
        return (
            endpoints.groupBy("node")
            .agg(path_count.alias("ways"))
            .agg(F.sum("ways"))
            .first()[0]
            or 0
        )
