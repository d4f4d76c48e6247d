"""Dependency crawl that builds vertex and edge tables from requests and snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import (
    MANIFEST_RULES,
    REPOSITORY_ECOSYSTEM,
    ManifestRules,
)
from vulnlake.functions.identity import component_id, package_url, repository_url
from vulnlake.operators.evaluation import repartition_for_fanout
from vulnlake.operators.joins import skew_join
from vulnlake.operators.manifests import (
    explode_dependencies,
    get_fetch_outcomes,
    repository_links,
    repository_name,
)
from vulnlake.operators.traversal import bounded_bfs
from vulnlake.schemas import SILVER_SCHEMAS
from vulnlake.session import materialize

# Depth for requests without a limit: the repository and its dependencies' source repositories.
DEFAULT_DEPTH = 2

# Visits to a popular repository are salted into buckets (lanes) of about this size, one per task.
_VISITS_PER_LANE = 1000


class DependencyGraph(NamedTuple):
    """Crawl output, with each field named after its target table."""

    components: DataFrame
    dependency_relations: DataFrame


def build_crawl_seeds(requests: DataFrame) -> DataFrame:
    """Return each ``request_id`` with its ``seed`` repository and a ``max_depth`` of at least 1."""
    limit = F.greatest(F.coalesce("max_depth", F.lit(DEFAULT_DEPTH)), F.lit(1))
    return requests.select(
        "request_id", repository_name().alias("seed"), limit.alias("max_depth")
    )


def compute_crawl_visits(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find the repositories each request reaches by following dependencies to their sources.

    A request's own repository has depth 1 and is always visited. Requests for the same repository
    share a single breadth-first search, run to the largest of their depth limits.

    Returns:
        ``request_id``, ``repository``, ``depth``, ``status`` (``fetched``, ``failed`` or
        ``missing``) and, if fetched, the ``snapshot_id`` to use.
    """
    request_seeds = build_crawl_seeds(requests)
    seeds = request_seeds.groupBy("seed", F.col("seed").alias("vertex")).agg(
        F.max("max_depth").alias("max_depth")
    )
    links = materialize(repository_links(snapshots).drop("entries"))
    reachable = bounded_bfs(links, seeds).withColumnRenamed("vertex", "repository")
    outcomes = get_fetch_outcomes(snapshots).withColumn(
        "status", F.when(F.col("snapshot_id").isNull(), "failed").otherwise("fetched")
    )
    return (
        skew_join(
            request_seeds, skew_join(reachable, outcomes, "repository", "left"), "seed"
        )
        .filter(F.col("depth") <= F.col("max_depth"))
        .select("request_id", "repository", "depth", "status", "snapshot_id")
        .fillna({"status": "missing"})
    )


def with_observed_time(df: DataFrame, output_col: str) -> DataFrame:
    """Add the fetch time as ``output_col``, falling back to the current timestamp."""
    fetch_time_cols = [F.col("fetched_at")] if "fetched_at" in df.columns else []
    return df.withColumn(
        output_col, F.coalesce(*fetch_time_cols, F.current_timestamp())
    )


def build_repository_components(
    snapshots: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one repository vertex per snapshot, even if it declares no dependencies."""
    return with_observed_time(snapshots, "last_update").select(
        *extra_cols,
        component_id(_repository_purl()).alias("id"),
        _repository_purl().alias("purl"),
        F.col("repo").alias("name"),
        F.lit(REPOSITORY_ECOSYSTEM).alias("ecosystem"),
        repository_url(repository_name()).alias("github_url"),
        "last_update",
    )


def build_package_components(
    entries: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one vertex per manifest entry, with the URL of the package's source repository."""
    return with_observed_time(entries, "last_update").select(
        *extra_cols,
        component_id(F.col("purl")).alias("id"),
        "purl",
        "name",
        "ecosystem",
        "github_url",
        "last_update",
    )


def union_components(snapshots: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Union the repository and package vertices without deduplicating."""
    packages = build_package_components(explode_dependencies(snapshots), extra_cols)
    return build_repository_components(snapshots, extra_cols).unionByName(packages)


def build_dependency_edges(
    entries: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one repository-to-package edge per manifest entry, at the repository's ``depth``."""
    return with_observed_time(entries, "detected_at").select(
        *extra_cols,
        component_id(_repository_purl()).alias("parent_id"),
        component_id(F.col("purl")).alias("child_id"),
        "version",
        "depth",
        "detected_at",
    )


def build_dependency_graph(
    visits: DataFrame,
    snapshots: DataFrame,
    rules: ManifestRules = MANIFEST_RULES,
    extra_cols: Sequence[str] = (),
) -> DependencyGraph:
    """Build the vertices and edges for the given visits, with ``request_id`` as the first column.

    Each visited snapshot is flattened and hashed once, and only the resulting rows are replicated
    for every request that reaches it.

    Args:
        visits: Output of :func:`compute_crawl_visits`. Read repeatedly, so best materialised.
        snapshots: The snapshots that the visits refer to.
        rules: Rules that map manifests to ecosystems.
        extra_cols: Snapshot columns to append to each output row.
    """
    fetched_visits = visits.filter(F.col("snapshot_id").isNotNull())
    num_salts = F.ceil(F.count("*") / _VISITS_PER_LANE).alias("lanes")
    salt_counts = fetched_visits.groupBy("snapshot_id").agg(num_salts)
    visited = repartition_for_fanout(
        snapshots.join(salt_counts, "snapshot_id")
    ).withColumn("parent_id", component_id(_repository_purl()))
    passthrough_cols = ["snapshot_id", "lanes", *extra_cols]
    entries = explode_dependencies(visited, rules)
    packages = build_package_components(
        entries, [*passthrough_cols, "parent_id", "version"]
    )
    components = materialize(
        packages.unionByName(
            build_repository_components(visited, passthrough_cols),
            allowMissingColumns=True,
        )
    )
    repositories = components.filter(F.col("parent_id").isNull()).select(
        "snapshot_id", "lanes"
    )
    salt = F.pmod(F.xxhash64("request_id"), "lanes").alias("lane")
    vertices = skew_join(
        components.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        ),
        skew_join(fetched_visits, repositories, "snapshot_id").select(
            "snapshot_id", salt, "request_id", "depth"
        ),
        ["snapshot_id", "lane"],
    )
    edges = vertices.filter(F.col("parent_id").isNotNull()).withColumnsRenamed(
        {"id": "child_id", "last_update": "detected_at"}
    )
    return DependencyGraph(
        vertices.select("request_id", *SILVER_SCHEMAS["components"].names, *extra_cols),
        edges.select(
            "request_id", *SILVER_SCHEMAS["dependency_relations"].names, *extra_cols
        ),
    )


def _repository_purl() -> Column:
    return package_url(F.lit(REPOSITORY_ECOSYSTEM), repository_name())
