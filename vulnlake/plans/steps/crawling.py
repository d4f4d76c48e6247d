"""Steps that transform every successful snapshot into vertices and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.identity import component_id
from vulnlake.operators import crawl
from vulnlake.operators.manifests import (
    drop_failed_snapshots,
    repository_links,
    repository_name,
)
from vulnlake.operators.traversal import bounded_bfs, exclude_visited, expand_frontier
from vulnlake.schemas import BIGINT, record
from vulnlake.session import materialize, new_scratch_path
from vulnlake.sources.bronze import read_bronze, write_bronze_tables
from vulnlake.sources.tables import Tables

_ENTRY_KEY = ("snapshot_id", "manifest_no", "entry_no")


def successful_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch metadata of successful snapshots."""
    return _read_successful_snapshots(spark, data_dir).drop("errors", "data")


def flattened_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest entry with its declaring repository and source repository."""
    return Tables(spark, data_dir).entries.select(
        *_ENTRY_KEY, repository_name(), "manifest", "name", "has_dependencies", "source"
    )


def manifest_ecosystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by manifest path and its inferred ecosystem."""
    return _count_entries_by(spark, data_dir, "manifest", "ecosystem")


def entry_package_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package URL and entry count for each declared package."""
    return _count_entries_by(spark, data_dir, "ecosystem", "name", "purl")


def entry_source_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and entry count for each source repository."""
    return _count_entries_by(spark, data_dir, "source", "github_url")


def entry_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by requirement string, as stored on edges."""
    return _count_entries_by(spark, data_dir, "version")


def recomputed_component_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored component ID with the ID recomputed from its package URL."""
    identities = Tables(spark, data_dir).components.select("id", "purl").distinct()
    return identities.withColumn("id_from_purl", component_id(F.col("purl")))


def observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation timestamp assigned to each snapshot's vertices and edges."""
    snapshots = crawl.with_observed_time(
        _read_successful_snapshots(spark, data_dir), "observed_at"
    )
    return snapshots.select("snapshot_id", "observed_at")


def repository_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository vertex for each snapshot."""
    return crawl.build_repository_components(
        _read_successful_snapshots(spark, data_dir), ["snapshot_id"]
    )


def package_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the package vertices for each snapshot."""
    return crawl.build_package_components(
        Tables(spark, data_dir).entries, ["snapshot_id"]
    )


def snapshot_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository and package vertices for each snapshot."""
    return crawl.union_components(
        _read_successful_snapshots(spark, data_dir), ["snapshot_id"]
    )


def snapshot_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edges for each snapshot, treating its repository as the crawl root."""
    entries = Tables(spark, data_dir).entries.withColumn("depth", F.lit(1))
    return crawl.build_dependency_edges(entries, ["snapshot_id"])


def routed_row_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all snapshots to the two bronze graph tables and count rows per snapshot in each."""
    output = output or new_scratch_path(spark, "bronze")
    vertices = snapshot_vertices(spark, data_dir)
    edges = snapshot_edges(spark, data_dir)
    tables = crawl.DependencyGraph(vertices, edges)._asdict()
    write_bronze_tables(tables, output, load_id=1)
    bronze_tables = [
        read_bronze(spark, output, name, record(snapshot_id=BIGINT)) for name in tables
    ]
    return _count_vertices_and_edges(*bronze_tables, "snapshot_id")


def crawl_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges each request would produce, without writing them."""
    tables = Tables(spark, data_dir)
    visits = materialize(
        crawl.compute_crawl_visits(tables.requests, tables.snapshot_sources)
    )
    graph = crawl.build_dependency_graph(visits, tables.snapshots)
    return _count_vertices_and_edges(*graph, "request_id")


def second_crawl_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unvisited direct neighbours of each requested repository (``seed``)."""
    tables = Tables(spark, data_dir)
    frontier = _get_seed_vertices(tables.requests).withColumn("depth", F.lit(1))
    return exclude_visited(
        expand_frontier(frontier, repository_links(tables.snapshot_sources)), frontier
    )


def requested_k_hop_neighbourhoods(
    spark: SparkSession, data_dir: str, max_depth: int = 3
) -> DataFrame:
    """Return the vertices reachable from each requested repository, using a shared ``max_depth``."""
    tables = Tables(spark, data_dir)
    seeds = _get_seed_vertices(tables.requests).withColumn(
        "max_depth", F.lit(max_depth)
    )
    return bounded_bfs(materialize(repository_links(tables.snapshot_sources)), seeds)


def _read_successful_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_failed_snapshots(Tables(spark, data_dir).snapshots)


def _count_entries_by(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .entries.groupBy(*columns)
        .agg(F.count("*").alias("entries"))
    )


def _get_seed_vertices(requests: DataFrame) -> DataFrame:
    return (
        requests.select(repository_name(), repository_name())
        .toDF("seed", "vertex")
        .distinct()
    )


def _count_vertices_and_edges(
    vertices: DataFrame, edges: DataFrame, key: str
) -> DataFrame:
    return (
        vertices.select(key, F.lit(False).alias("is_edge"))
        .union(edges.select(key, F.lit(True)))
        .groupBy(key)
        .agg(
            F.count_if(~F.col("is_edge")).alias("vertices"),
            F.count_if("is_edge").alias("edges"),
        )
    )
