"""Depth-bounded, multi-source breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize

_LEVELS_PER_REWRITE = 8


def exclude_visited(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the candidates whose ``vertex`` has not yet been visited from their ``seed``."""
    return candidates.join(visited, ["seed", "vertex"], "left_anti")


def expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each ``vertex`` by one hop, increment ``depth`` and deduplicate the result."""
    expanded = skew_join(
        frontier, edges.select(F.col("src").alias("vertex"), "dst"), "vertex"
    )
    next_hop_cols = {"vertex": F.col("dst"), "depth": F.col("depth") + 1}
    return expanded.withColumns(next_hop_cols).select(*frontier.columns).distinct()


def bounded_bfs(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each vertex reachable within a seed's depth limit, once per seed at its minimum depth.

    All seeds are expanded together with one join per level. Each has its own visited set, so the
    search terminates on cycles and seeds do not affect each other.

    Args:
        edges: ``src`` and ``dst`` pairs. Scanned once per level, so should be materialized.
        seeds: Distinct ``seed`` and ``vertex`` pairs, which have depth 1, and the seed's
            ``max_depth``. A seed may start from several vertices.

    Returns:
        ``seed``, ``vertex`` and ``depth``.
    """
    visited = frontier = materialize(
        seeds.select("seed", "vertex", "max_depth", F.lit(1).alias("depth"))
    )
    level = 1
    while not (
        active_frontier := frontier.filter(F.col("depth") < F.col("max_depth"))
    ).isEmpty():
        frontier = materialize(
            exclude_visited(expand_frontier(active_frontier, edges), visited)
        )
        visited = visited.unionByName(frontier)
        level += 1
        if level % _LEVELS_PER_REWRITE == 0:
            visited = materialize(visited)
    return visited.drop("max_depth")


def find_top_two_first_hops(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find up to two first hops with the shortest paths from each seed to every other reachable vertex.

    If the edge from a seed to one neighbor is removed, a vertex's new depth is that of its best
    result with a different first hop. The search costs at most twice as much as a standard BFS.

    Args:
        edges: Distinct ``src`` and ``dst`` pairs. Scanned once per level, so should be materialized.
        seeds: One row per ``seed`` vertex, with its ``max_depth``. Seeds have depth 1.

    Returns:
        ``seed``, ``vertex``, the first hop ``via``, and the minimum ``depth`` through that hop.
    """
    key_cols, level = ["seed", "vertex"], 2
    active_seeds = seeds.filter(F.col("max_depth") > 1).select("seed", "max_depth")
    neighbors = skew_join(
        edges.select("src", "dst").toDF(*key_cols), active_seeds, "seed"
    )
    visited = frontier = materialize(
        neighbors.filter("vertex != seed").withColumns(
            {"via": F.col("vertex"), "depth": F.lit(2)}
        )
    )
    while not (
        active_frontier := frontier.filter(F.col("depth") < F.col("max_depth"))
    ).isEmpty():
        expanded = skew_join(
            active_frontier, edges.select(F.col("src").alias("vertex"), "dst"), "vertex"
        )
        candidates = (
            expanded.filter("dst != seed")
            .groupBy("seed", F.col("dst").alias("vertex"), "max_depth")
            .agg(F.array(F.min("via"), F.max("via")).alias("offered"))
        )
        hops_by_vertex = visited.groupBy(key_cols).agg(
            F.collect_list("via").alias("known")
        )
        known_hops = F.coalesce("known", F.array())
        level = level + 1
        new_hops = F.slice(
            F.array_except("offered", known_hops), 1, 2 - F.size(known_hops)
        )
        frontier = materialize(
            candidates.join(hops_by_vertex, key_cols, "left").select(
                *key_cols,
                "max_depth",
                F.explode(new_hops).alias("via"),
                F.lit(level).alias("depth"),
            )
        )
        visited = visited.unionByName(frontier)
        if level % _LEVELS_PER_REWRITE == 0:
            visited = materialize(visited)
    return visited.drop("max_depth")
