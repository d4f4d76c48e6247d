"""Reports on open findings: the latest scans matched to currently active advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import REPOSITORY_ECOSYSTEM
from vulnlake.functions.severity import SEVERITY_LABELS
from vulnlake.operators import findings
from vulnlake.operators.findings import group_advisories_by_package
from vulnlake.operators.history import get_current_edges
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import with_competition_rank
from vulnlake.session import materialize
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables


def open_findings(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Match the dependencies from each repository's latest fetch against active advisories."""
    tables = Tables(spark, data_dir, settings=settings)
    return findings.open_findings(tables.relations, tables.live_matches)


def repository_risk_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count each repository's open advisories by severity and rank the most critical first."""
    tables = Tables(spark, data_dir, settings=settings)
    edges = get_current_edges(
        tables.relations, "repo_id", "scanned_on", "dependency_id"
    )
    scan_key = ["repo_id", "scanned_on"]
    package_key = ["dependency_id"]
    advisory_key = ["advisory_id", "severity_label"]
    # For each repository, produce one row per package and one row per advisory.
    grouped = (
        skew_join(
            edges,
            group_advisories_by_package(tables.live_matches),
            "dependency_id",
            "left",
        )
        .groupingSets(
            [scan_key + package_key, scan_key + advisory_key],
            *scan_key,
            *package_key,
            *advisory_key,
        )
        .agg(
            F.bool_and("patch_available").alias("is_patched"),
            F.max("severity_score").alias("max_score"),
        )
    )
    labels_desc = SEVERITY_LABELS[::-1]
    is_package = F.col("dependency_id").isNotNull()
    scorecards = materialize(
        grouped.groupBy("repo_id", F.col("scanned_on").alias("last_scanned_on")).agg(
            F.count_if(is_package).alias("packages"),
            F.count_if(is_package & F.col("is_patched").isNotNull()).alias(
                "exposed_packages"
            ),
            *(
                F.count_if(F.col("severity_label") == label).alias(label)
                for label in labels_desc
            ),
            F.count_if(~is_package & ~F.col("is_patched")).alias("unpatched"),
            F.max("max_score").alias("max_score"),
        )
    )
    return with_competition_rank(scorecards, labels_desc, "risk_rank")


def owner_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Aggregate open findings by owner, with the advisory affecting the most repositories."""
    tables = Tables(spark, data_dir, settings=settings)
    owner = F.split_part("purl", F.lit("/"), F.lit(2))
    owners = (
        tables.components.filter(F.col("ecosystem") == REPOSITORY_ECOSYSTEM)
        .filter(F.col("purl").startswith(f"pkg:{REPOSITORY_ECOSYSTEM}/"))
        .select(F.col("id").alias("repo_id"), owner.alias("owner"))
        .distinct()
    )
    exposures = findings.open_findings(tables.relations, tables.live_matches).select(
        "repo_id",
        "advisory_id",
        (F.col("severity_label") == "critical").alias("is_critical"),
    )
    # For each owner, produce one row per repository and one row per advisory.
    grouping_sets = [["owner", "repo_id"], ["owner", "advisory_id"]]
    grouped = (
        skew_join(owners, exposures.distinct(), "repo_id", "left")
        .groupingSets(grouping_sets, "owner", "repo_id", "advisory_id")
        .agg(
            F.count("is_critical").alias("exposures"),
            F.bool_or("is_critical").alias("is_critical"),
        )
    )
    is_repository = F.col("repo_id").isNotNull()
    is_advisory = F.col("advisory_id").isNotNull()
    advisory_sort_key = F.when(
        is_advisory, F.struct(-F.col("exposures"), "advisory_id")
    )
    return grouped.groupBy("owner").agg(
        F.count_if(is_repository).alias("repositories"),
        F.count_if(is_repository & (F.col("exposures") > 0)).alias(
            "exposed_repositories"
        ),
        F.count_if(is_repository & F.col("is_critical")).alias("critical_repositories"),
        F.count_if(is_advisory).alias("advisories"),
        F.min(advisory_sort_key).advisory_id.alias("widest_advisory"),
    )
