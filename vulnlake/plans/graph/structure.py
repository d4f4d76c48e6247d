"""Structural analysis of the graph linking repositories to their dependencies' source repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators import graphs
from vulnlake.operators.graphs import Graph
from vulnlake.operators.joins import skew_join
from vulnlake.operators.manifests import (
    drop_failed_snapshots,
    repository_links,
    repository_name,
)
from vulnlake.session import materialize
from vulnlake.sources.tables import Tables


def build_snapshot_graph(snapshots: DataFrame) -> Graph:
    """Build the graph of successfully fetched repositories and the repositories they link to."""
    fetched_repos = (
        drop_failed_snapshots(snapshots)
        .select(repository_name().alias("name"))
        .distinct()
    )
    return graphs.build_graph(fetched_repos, repository_links(snapshots))


def repository_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each repository's PageRank in the dependency graph. The scores sum to 1."""
    graph = build_snapshot_graph(Tables(spark, data_dir).snapshot_sources)
    return (
        graphs.with_degrees(graph)
        .join(graphs.pagerank(graph, damping, iterations), "id")
        .select(
            F.col("name").alias("repository"),
            "score",
            F.col("incoming").alias("dependents"),
            F.col("outgoing").alias("dependencies"),
        )
    )


def repository_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's weakly connected component, labelled by its minimum member name."""
    graph = build_snapshot_graph(Tables(spark, data_dir).snapshot_sources)
    members = graphs.weakly_connected_components(graph)
    components = members.groupBy("component").agg(
        F.min("name").alias("island"), F.count("*").alias("island_size")
    )
    return skew_join(members, components, "component").select(
        F.col("name").alias("repository"), "island", "island_size"
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories with circular dependencies, which must be patched together."""
    graph = build_snapshot_graph(Tables(spark, data_dir).snapshot_sources)
    members = materialize(graphs.strongly_connected_components(graph))
    internal_edge_counts = (
        graphs.map_edges_to_components(graph.links, members)
        .filter(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("component"))
        .agg(F.count("*").alias("inner_links"))
    )
    cycles = (
        members.groupBy("component")
        .agg(F.min("name").alias("cycle_id"), F.count("*").alias("cycle_size"))
        .join(internal_edge_counts, "component")
    )
    return skew_join(members, cycles, "component").select(
        F.col("name").alias("repository"), "cycle_id", "cycle_size", "inner_links"
    )


def upgrade_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each repository an upgrade wave in topological order, dependencies first.

    Repositories in the same strongly connected component form one ``unit`` and share a wave.
    """
    graph = build_snapshot_graph(Tables(spark, data_dir).snapshot_sources)
    members = materialize(graphs.strongly_connected_components(graph))
    condensed_edges = materialize(
        graphs.map_edges_to_components(graph.links, members)
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    representatives = members.filter(F.col("id") == F.col("component"))
    waves = (
        graphs.longest_path_lengths(representatives, condensed_edges)
        .join(representatives, "id")
        .select("component", F.col("name").alias("unit"), F.col("length").alias("wave"))
    )
    return skew_join(members, waves, "component").select(
        F.col("name").alias("repository"), "unit", "wave"
    )
