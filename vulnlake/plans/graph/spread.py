"""Propagation of advisories to repositories through transitive dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.identity import set_digest
from vulnlake.functions.severity import severity_rank
from vulnlake.operators import graphs
from vulnlake.operators.crawl import compute_crawl_visits
from vulnlake.operators.dimensions import project_advisories
from vulnlake.operators.findings import join_advisory_details, match_affected_packages
from vulnlake.operators.graphs import Graph
from vulnlake.operators.history import (
    get_current_edges,
    get_active_revisions,
    build_repository_edges,
)
from vulnlake.operators.joins import skew_join
from vulnlake.operators.manifests import explode_dependencies
from vulnlake.session import materialize, run_concurrently
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables

_DISTANCE_COLUMNS = {0: "direct", 1: "one_hop", 2: "two_hops"}


def warehouse_repository_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository graph's edges from silver alone, with a package count per edge."""
    tables = Tables(spark, data_dir)
    return build_repository_edges(tables.relations, tables.components).toDF(
        "src_id", "dst_id", "packages"
    )


def transitive_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each crawl request's reachable active advisories and their nearest repositories."""
    tables = Tables(spark, data_dir, settings=settings)
    visits = materialize(compute_crawl_visits(tables.requests, tables.snapshot_sources))
    visited_ids = visits.select("snapshot_id").distinct()
    visited_snapshots = tables.snapshots.join(visited_ids, "snapshot_id", "left_semi")
    entries = explode_dependencies(visited_snapshots, settings.manifest_rules)
    packages = entries.select("snapshot_id", "name", "ecosystem")

    matches = match_affected_packages(
        packages, tables.vulnerabilities, settings.aliases
    )
    active_advisories = project_advisories(get_active_revisions(tables.advisories))
    advisory_key = ["advisory_id", "severity_label"]
    snapshot_advisories = (
        join_advisory_details(matches, active_advisories)
        .select("snapshot_id", *advisory_key)
        .distinct()
    )
    return (
        skew_join(visits, snapshot_advisories, "snapshot_id")
        .groupBy("request_id", *advisory_key)
        .agg(
            F.count("*").alias("repositories"),
            F.min("depth").alias("min_depth"),
            F.min(F.struct("depth", "repository")).repository.alias(
                "nearest_repository"
            ),
        )
    )


def advisory_blast_radius(
    spark: SparkSession,
    data_dir: str,
    max_links: int = 2,
    settings: Settings = Settings(),
) -> DataFrame:
    """Count the repositories each active advisory affects directly and at one or two hops.

    A higher ``max_links`` adds the columns ``3_hops`` and so on. Counts are exact without
    generating advisory-repository pairs: each repository's dependents are computed once as
    bitmaps, which are unioned per package and then per package set.
    """
    tables = Tables(spark, data_dir, settings=settings)
    advisory_key = ["advisory_id", "severity_label"]
    scanned_repos = tables.relations.select(F.col("parent_id").alias("name")).distinct()
    links = build_repository_edges(tables.relations, tables.components)
    matches, graph = run_concurrently(
        spark,
        lambda: tables.live_matches,
        partial(graphs.build_graph, scanned_repos, links),
    )
    affected = matches.select("dependency_id", *advisory_key).distinct()
    advisory_seeds = affected.groupBy(*advisory_key).agg(
        set_digest("dependency_id").alias("seed")
    )
    packages = (
        skew_join(affected, advisory_seeds, advisory_key)
        .select("dependency_id", "seed")
        .distinct()
    )

    current_edges = get_current_edges(tables.relations, "repo_id", "dependency_id")
    exposed_edges = skew_join(
        current_edges, affected.select("dependency_id").distinct(), "dependency_id"
    )
    dependents = skew_join(
        exposed_edges, graph.vertices.withColumnRenamed("name", "repo_id"), "repo_id"
    )
    bitmaps = graphs.build_ancestor_bitmaps(graph, max_links)
    bitmaps = graphs.union_bitmaps(
        skew_join(dependents, bitmaps, "id"), "dependency_id"
    )
    bitmaps = graphs.union_bitmaps(
        skew_join(packages, bitmaps, "dependency_id"), "seed"
    )

    def count_within(distance: int) -> Column:
        return F.sum(F.bit_count(f"within_{min(distance, max_links)}"))

    counts_by_distance = [
        (
            count_within(distance) - (count_within(distance - 1) if distance else 0)
        ).alias(_DISTANCE_COLUMNS.get(distance, f"{distance}_hops"))
        for distance in range(max(max_links, 2) + 1)
    ]
    seed_counts = bitmaps.groupBy("seed").agg(
        *counts_by_distance, count_within(max_links).alias("total")
    )
    return skew_join(advisory_seeds, seed_counts, "seed").drop("seed")


def critical_exposure_paths(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return a shortest path to an open critical finding for each repository that can reach one."""
    graph = _build_ranked_graph(Tables(spark, data_dir, settings=settings), ["name"])
    is_critical = F.col("own_rank") == severity_rank(F.lit("critical"))
    return graphs.shortest_paths(graph, is_critical).select(
        F.element_at("path", 1).alias("repo_id"),
        (F.size("path") - 1).alias("hops"),
        F.element_at("path", -1).alias("target_id"),
        "path",
    )


def inherited_severity(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each repository's highest open severity, with and without transitive dependencies.

    Vertex IDs are assigned by descending severity, so the minimum propagated ID is the origin.
    """
    graph = _build_ranked_graph(
        Tables(spark, data_dir, settings=settings), [F.desc("own_rank"), "name"]
    )
    origin = F.when(F.col("own_rank") > 0, F.col("id"))
    initial_origins = graph.vertices.select("id", origin.alias("origin"))
    inherited_origins = graphs.propagate(
        initial_origins, graphs.reverse_edges(graph.links), F.min
    )
    scanned_repos = graph.vertices.filter(F.col("own_rank").isNotNull()).join(
        inherited_origins, "id"
    )
    origins = graph.vertices.select("id", "own_rank", "name").toDF(
        "origin", "rank", "origin_id"
    )
    return skew_join(scanned_repos, origins, "origin", "left").select(
        F.col("name").alias("repo_id"),
        "own_rank",
        F.zeroifnull("rank").alias("inherited_rank"),
        "origin_id",
    )


def _build_ranked_graph(tables: Tables, order_by: Sequence[Column | str]) -> Graph:
    """Build the warehouse graph; ``own_rank`` is 0 without open findings and null without edges."""
    max_ranks = tables.live_matches.groupBy("dependency_id").agg(
        F.max(severity_rank(F.col("severity_label"))).alias("rank")
    )
    current_edges = get_current_edges(tables.relations, "repo_id", "dependency_id")
    repositories = (
        skew_join(current_edges, max_ranks, "dependency_id", "left")
        .groupBy(F.col("repo_id").alias("name"))
        .agg(F.zeroifnull(F.max("rank")).alias("own_rank"))
    )
    links = build_repository_edges(tables.relations, tables.components)
    return graphs.build_graph(repositories, links, order_by)
