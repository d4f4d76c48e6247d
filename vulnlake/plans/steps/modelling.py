"""Joins, aggregations and expressions used to build the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.identity import canonical_uuid, dependency_key
from vulnlake.functions.severity import normalize_severity, severity_rank
from vulnlake.functions.times import (
    calendar_names,
    calendar_parts,
    date_key,
    utc_day,
    weekend_flag,
)
from vulnlake.operators import dimensions, findings
from vulnlake.operators.history import edges_with_scan_date
from vulnlake.session import materialize
from vulnlake.sources.tables import Tables


def hosted_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component observations that have a repository URL."""
    return dimensions.filter_hosted_components(Tables(spark, data_dir).components)


def hosted_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct candidate IDs, names and URLs for the repository dimension."""
    return dimensions.distinct_repositories(Tables(spark, data_dir).components)


def edges_with_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to the name and URL of its declaring repository."""
    tables = Tables(spark, data_dir)
    return dimensions.join_edge_parents(tables.relations, tables.components)


def edges_with_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to the name and ecosystem of its package."""
    tables = Tables(spark, data_dir)
    return dimensions.join_edge_children(tables.components, tables.relations)


def package_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct requirement strings declared for each known package."""
    tables = Tables(spark, data_dir)
    return dimensions.distinct_package_versions(tables.components, tables.relations)


def requirement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surrogate key of every declared requirement, even if its package is unknown."""
    requirements = (
        Tables(spark, data_dir).relations.select("child_id", "version").distinct()
    )
    return requirements.withColumn(
        "unique_id", dependency_key(F.col("child_id"), F.col("version"))
    )


def edges_with_dependency_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to its matching rows in the dependency dimension."""
    tables = Tables(spark, data_dir)
    dependencies = dimensions.dim_dependency(tables.components, tables.relations)
    return dimensions.join_dependency_versions(
        edges_with_scan_date(tables.relations), dependencies
    ).select("repo_id", "detected_at", *dependencies.columns)


def canonical_parent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per ``parent_id`` and add its fact table ``repo_id`` (null if malformed)."""
    edges = Tables(spark, data_dir).relations
    edge_counts = edges.groupBy("parent_id").agg(F.count("*").alias("edges"))
    return edge_counts.withColumn("repo_id", canonical_uuid(F.col("parent_id")))


def projected_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the revision columns used in the gold layer."""
    return dimensions.project_advisories(Tables(spark, data_dir).advisories).select(
        "internal_id",
        "advisory_id",
        "cve_id",
        "severity_label",
        "summary",
        "cvss__score",
    )


def revision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's raw severity and normalized label."""
    return Tables(spark, data_dir).advisories.select(
        "_row_id",
        "severity",
        normalize_severity(F.col("severity")).alias("severity_label"),
    )


def revision_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's severity label and sort rank."""
    labels = revision_labels(spark, data_dir).drop("severity")
    return labels.withColumn("severity_rank", severity_rank(F.col("severity_label")))


def weakness_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the CWEs for each parent row ID, including IDs with no matching revision."""
    return dimensions.collect_cwes(Tables(spark, data_dir).cwes)


def revisions_with_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision with its CWE list, which may be empty."""
    revisions = projected_revisions(spark, data_dir).select(
        "internal_id", "advisory_id"
    )
    return dimensions.attach_cwes(revisions, weakness_lists(spark, data_dir))


def affected_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match components to affected-package entries, including entries with no matching revision."""
    tables = Tables(spark, data_dir)
    packages = dimensions.distinct_packages(tables.components)
    return findings.match_affected_packages(packages, tables.vulnerabilities)


def matched_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package match with the details of its advisory revision."""
    return Tables(spark, data_dir).matches.select(
        "dependency_id",
        "internal_id",
        "advisory_id",
        "severity_label",
        "severity_score",
    )


def match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with the ``is_vulnerable`` and ``has_patch`` flags used in its findings."""
    return Tables(spark, data_dir).matches.select(
        "dependency_id",
        "internal_id",
        "first_patched_version",
        "is_vulnerable",
        "has_patch",
    )


def fetch_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per fetch date and add the date dimension key."""
    return _count_edges_by_day(spark, data_dir).withColumn(
        "date_id", date_key(F.col("full_date"))
    )


def fetch_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per fetch date and add the year, month, day and quarter."""
    return _count_edges_by_day(spark, data_dir).select(
        "*", *calendar_parts(F.col("full_date"))
    )


def fetch_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per fetch date and add the weekday and month names."""
    return _count_edges_by_day(spark, data_dir).select(
        "*", *calendar_names(F.col("full_date"))
    )


def fetch_day_weekends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per fetch date and add a weekend flag."""
    return _count_edges_by_day(spark, data_dir).withColumn(
        "is_weekend", weekend_flag(F.col("full_date"))
    )


def daily_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per day from the first edge date to the last, filling gaps with zero."""
    edge_counts = materialize(_count_edges_by_day(spark, data_dir))
    start_date, end_date = edge_counts.select(
        F.min("full_date"), F.max("full_date")
    ).first()
    if start_date is None:
        return edge_counts
    date_spine = dimensions.build_date_spine(
        spark, start_date, (end_date - start_date).days + 1
    )
    return date_spine.join(edge_counts, "full_date", "left").fillna(0)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the edge count for each date."""
    date_dimension = dimensions.dim_date(dimensions.build_date_spine(spark))
    dates_with_counts = date_dimension.join(
        _count_edges_by_day(spark, data_dir), "full_date", "left"
    )
    return dates_with_counts.select(
        *date_dimension.columns, F.zeroifnull("edges").alias("edges")
    )


def _count_edges_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    day = utc_day(F.col("detected_at")).alias("full_date")
    return (
        Tables(spark, data_dir).relations.groupBy(day).agg(F.count("*").alias("edges"))
    )
