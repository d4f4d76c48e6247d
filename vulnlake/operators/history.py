"""History queries over the append-only silver tables: scans, current edges and active revisions.

A *scan* is all edges of one repository on one UTC day; its latest scan holds its *current* edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import REPOSITORY_ECOSYSTEM
from vulnlake.functions.times import utc_day
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import latest_per_key, with_lag_lead


def edges_with_scan_date(relations: DataFrame) -> DataFrame:
    """Rename the edge endpoints to ``repo_id`` and ``dependency_id``, and add ``scanned_on``."""
    return relations.withColumnsRenamed(
        {"parent_id": "repo_id", "child_id": "dependency_id"}
    ).withColumn("scanned_on", utc_day(F.col("detected_at")))


def get_latest_scans(relations: DataFrame) -> DataFrame:
    """Return the latest scan date, ``scanned_on``, for each ``repo_id``."""
    return relations.groupBy(F.col("parent_id").alias("repo_id")).agg(
        utc_day(F.max("detected_at")).alias("scanned_on")
    )


def get_current_edges(relations: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` among the current edges.

    Column names are those of :func:`edges_with_scan_date`. The history is pre-aggregated to the
    latest date of each value before any shuffle.
    """
    scan_key = ["repo_id", "scanned_on"]
    last_seen = (
        edges_with_scan_date(relations)
        .groupBy("repo_id", *(name for name in columns if name not in scan_key))
        .agg(F.max("scanned_on").alias("scanned_on"))
    )
    current = skew_join(last_seen, get_latest_scans(relations), scan_key).select(
        *columns
    )
    return current if "repo_id" in columns else current.distinct()


def build_scan_sequence(relations: DataFrame) -> DataFrame:
    """Return each scan with its ``scan_no`` and adjacent dates ``previous_on`` and ``next_on``."""
    # Each window partition has at most one row per calendar day.
    scan_window = Window.partitionBy("repo_id").orderBy("scanned_on")
    return (
        edges_with_scan_date(relations)
        .select("repo_id", "scanned_on")
        .distinct()
        .select(
            "*",
            F.row_number().over(scan_window).alias("scan_no"),
            F.lag("scanned_on").over(scan_window).alias("previous_on"),
            F.lead("scanned_on").over(scan_window).alias("next_on"),
        )
    )


def get_latest_revisions(advisories: DataFrame) -> DataFrame:
    """Return the latest revision of each advisory, breaking ties by the highest row ID."""
    order_cols = ["updated_at", "_row_id"]
    latest = latest_per_key(
        advisories.select("ghsa_id", *order_cols), ["ghsa_id"], order_cols
    )
    return advisories.join(latest, "_row_id", "left_semi")


def get_active_revisions(advisories: DataFrame) -> DataFrame:
    """Return the latest revision of each advisory, unless that revision is withdrawn."""
    return get_latest_revisions(advisories).filter(F.col("withdrawn_at").isNull())


def build_revision_timeline(
    advisories: DataFrame, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return every revision that took effect, with lag/lead columns over its advisory's history.

    Revisions with the same timestamp are deduplicated, keeping the highest row ID. See
    :func:`vulnlake.operators.ordering.with_lag_lead` for the added columns.
    """
    deduplicated = latest_per_key(advisories, ["ghsa_id", "updated_at"], ["_row_id"])
    return with_lag_lead(deduplicated, "ghsa_id", "updated_at", value_cols)


def build_repository_edges(relations: DataFrame, components: DataFrame) -> DataFrame:
    """Build edges from each repository (``src``) to its current packages' repositories (``dst``).

    ``packages`` is the package count per edge. Dependency edges cannot be chained by ID, since
    they run from repositories to packages. Each package is instead resolved to its source
    repository by joining on the package's latest known URL.
    """
    component_urls = (
        components.filter(F.col("github_url").isNotNull())
        .groupBy("id", "github_url")
        .agg(
            F.max("last_update").alias("last_update"),
            F.bool_or(F.col("ecosystem") == REPOSITORY_ECOSYSTEM).alias(
                "is_repository"
            ),
        )
    )
    source_urls = latest_per_key(component_urls, ["id"], ["last_update", "github_url"])
    repositories = component_urls.filter("is_repository").select(
        "github_url", F.col("id").alias("dst")
    )
    sources = skew_join(source_urls, repositories, "github_url").select(
        F.col("id").alias("dependency_id"), "dst"
    )
    return (
        skew_join(
            get_current_edges(relations, "repo_id", "dependency_id"),
            sources,
            "dependency_id",
        )
        .groupBy(F.col("repo_id").alias("src"), "dst")
        .agg(F.count("*").alias("packages"))
    )
