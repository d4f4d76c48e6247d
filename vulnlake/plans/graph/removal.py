"""Impact analysis for removing one of a repository's direct dependencies.

Re-running the crawl without each dependency would multiply the cost by the number of dependencies.
However, a repository or advisory becomes unreachable only if every path to it starts with that
dependency, so a single traversal that tracks two distinct first hops per repository is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.severity import severity_from_rank, severity_rank
from vulnlake.operators.crawl import build_crawl_seeds
from vulnlake.operators.dimensions import project_advisories
from vulnlake.operators.findings import join_advisory_details, match_affected_packages
from vulnlake.operators.history import get_active_revisions
from vulnlake.operators.joins import skew_join
from vulnlake.operators.manifests import (
    explode_dependencies,
    get_fetch_outcomes,
    repository_links,
)
from vulnlake.operators.traversal import find_top_two_first_hops
from vulnlake.session import materialize
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables

# Requests with the same key share a single computation.
_SEARCH_KEY = ["seed", "max_depth"]


def dependency_removal_impact(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the impact of removing each direct ``dependency``'s ``entries``, per crawl request.

    Returns:
        Within the request's depth limit: the number of repositories that become unreachable
        (``repositories_dropped``), whether the dependency is ``still_reached`` via another path,
        the sorted active advisories that are ``cleared``, their highest severity
        (``worst_cleared``), and the number of ``remaining`` advisories.
    """
    tables = Tables(spark, data_dir, settings=settings)
    requests = build_crawl_seeds(tables.requests)
    searches = requests.select(_SEARCH_KEY).distinct()
    links = materialize(repository_links(tables.snapshot_sources).filter("src != dst"))
    reachable = materialize(_find_reachable_repositories(searches, links))
    exposure = materialize(
        skew_join(
            reachable, _get_advisories_by_repository(tables, reachable), "repository"
        )
        .withColumn(
            "via",
            F.when(F.col("is_own"), F.col("source")).otherwise(F.col("dependency")),
        )
        .groupBy(*_SEARCH_KEY, "advisory_id", "severity_label")
        .agg(_only("via").alias("dependency"))
    )

    removal_key = [*_SEARCH_KEY, "dependency"]
    dropped = (
        reachable.dropna()
        .groupBy(removal_key)
        .agg(F.count("*").alias("repositories_dropped"))
    )
    still_reachable = reachable.filter(F.col("dependency").isNull()).select(
        *_SEARCH_KEY,
        F.col("repository").alias("dependency"),
        F.lit(True).alias("still_reached"),
    )
    max_severity = severity_from_rank(F.max(severity_rank(F.col("severity_label"))))
    cleared = (
        exposure.filter(F.col("dependency").isNotNull())
        .groupBy(removal_key)
        .agg(
            F.sort_array(F.collect_list("advisory_id")).alias("cleared"),
            max_severity.alias("worst"),
        )
    )
    candidates = skew_join(
        searches, links.toDF("seed", "dependency", "entries"), "seed"
    )
    for impact in (dropped, still_reachable, cleared):
        candidates = candidates.join(impact, removal_key, "left")
    candidates = skew_join(
        candidates, exposure.groupBy(_SEARCH_KEY).count(), _SEARCH_KEY, "left"
    )
    cleared_ids = F.coalesce("cleared", F.array())
    return skew_join(requests, candidates, _SEARCH_KEY).select(
        "request_id",
        "dependency",
        "entries",
        F.zeroifnull("repositories_dropped").alias("repositories_dropped"),
        F.col("still_reached").isNotNull().alias("still_reached"),
        cleared_ids.alias("cleared"),
        F.col("worst").alias("worst_cleared"),
        (F.zeroifnull("count") - F.size(cleared_ids)).alias("remaining"),
    )


def _find_reachable_repositories(searches: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable ``repository`` per search, with its first-hop ``dependency`` if unique."""
    max_depths = searches.groupBy("seed").agg(F.max("max_depth").alias("max_depth"))
    descendants = (
        skew_join(find_top_two_first_hops(links, max_depths), searches, "seed")
        .filter(F.col("depth") <= F.col("max_depth"))
        .groupBy(*_SEARCH_KEY, F.col("vertex").alias("repository"))
        .agg(_only("via").alias("dependency"), F.lit(False).alias("is_own"))
    )
    return descendants.union(
        searches.select(*_SEARCH_KEY, "seed", F.lit(None), F.lit(True))
    )


def _get_advisories_by_repository(tables: Tables, reachable: DataFrame) -> DataFrame:
    """Return active advisories per ``repository``, with the matched entries' ``source`` if unique."""
    repositories = reachable.select("repository").distinct()
    fetch_outcomes = (
        get_fetch_outcomes(tables.snapshots)
        .join(repositories, "repository")
        .drop("fetched_at")
    )
    snapshots = tables.snapshots.join(fetch_outcomes, "snapshot_id")
    entries = explode_dependencies(snapshots, tables.settings.manifest_rules)
    packages = entries.select("repository", "source", "name", "ecosystem")
    matches = match_affected_packages(
        packages, tables.vulnerabilities, tables.settings.aliases
    )
    return (
        join_advisory_details(
            matches, project_advisories(get_active_revisions(tables.advisories))
        )
        .groupBy("repository", "advisory_id", "severity_label")
        .agg(_only("source").alias("source"))
    )


def _only(column: str) -> Column:
    """Aggregate to the value shared by every row in the group, or null if the values differ."""
    is_constant = (F.min(column) == F.max(column)) & (F.count(column) == F.count("*"))
    return F.when(is_constant, F.min(column))
