"""The four dimensions of the gold star schema.

A package observed n times has n rows in both silver graph tables, so joining them directly would
fan out to n squared rows. Each side is deduplicated first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.identity import dependency_key
from vulnlake.functions.severity import normalize_severity
from vulnlake.functions.times import (
    calendar_names,
    calendar_parts,
    date_key,
    weekend_flag,
)
from vulnlake.operators.changes import DELTA
from vulnlake.operators.joins import skew_join

# The range of the date dimension, which ends on 2028-02-08.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_DAYS = 1500


def filter_hosted_components(components: DataFrame) -> DataFrame:
    """Return the components with a non-null repository URL, even if it is empty."""
    return components.filter(F.col("github_url").isNotNull())


def distinct_repositories(components: DataFrame) -> DataFrame:
    """Return the distinct ``id``, ``name`` and ``github_url`` of the hosted components."""
    return (
        filter_hosted_components(components)
        .select("id", "name", "github_url")
        .distinct()
    )


def distinct_packages(components: DataFrame) -> DataFrame:
    """Return the distinct ``dependency_id``, ``name`` and ``ecosystem`` of the components."""
    return components.select(
        F.col("id").alias("dependency_id"), "name", "ecosystem"
    ).distinct()


def distinct_components(components: DataFrame) -> DataFrame:
    """Select the component columns used by the gold layer and deduplicate the rows."""
    return components.select("id", "name", "ecosystem", "github_url").distinct()


def distinct_edge_endpoints(relations: DataFrame) -> DataFrame:
    """Return the distinct ``parent_id`` values and ``(child_id, version)`` pairs in one pass.

    Each row holds one endpoint and nulls for the other. Null IDs never match in a join, so these
    rows yield the same dimensions as the edges. ``delta`` is the edge count, or the net delta if
    the input is a change set, so the results for a table and its changes can be summed.
    """
    parent = ["parent_id"]
    child = ["child_id", "version"]
    edge_count = F.sum(DELTA) if DELTA in relations.columns else F.count("*")
    return relations.groupingSets([parent, child], *parent, *child).agg(
        edge_count.alias(DELTA)
    )


def get_component_purls(components: DataFrame) -> DataFrame:
    """Return one ``purl`` per ``dependency_id``, taking the minimum if there are several."""
    distinct_purls = components.select(
        F.col("id").alias("dependency_id"), "purl"
    ).distinct()
    return distinct_purls.groupBy("dependency_id").agg(F.min("purl").alias("purl"))


def join_edge_parents(relations: DataFrame, components: DataFrame) -> DataFrame:
    """Join each edge to every distinct ``name`` and ``github_url`` of its repository."""
    repositories = distinct_repositories(components).withColumnRenamed(
        "id", "parent_id"
    )
    return skew_join(relations, repositories, "parent_id")


def join_edge_children(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Join each edge to every distinct ``name`` and ``ecosystem`` of its package."""
    packages = distinct_packages(components).withColumnRenamed(
        "dependency_id", "child_id"
    )
    return skew_join(relations, packages, "child_id")


def distinct_package_versions(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each package with every distinct requirement declared for it, including null."""
    requirements = relations.select("child_id", "version").distinct()
    return join_edge_children(components, requirements).select(
        F.col("child_id").alias("dependency_id"), "name", "version", "ecosystem"
    )


def project_advisories(advisories: DataFrame) -> DataFrame:
    """Map advisory revisions to the gold column names, with a normalised ``severity_label``."""
    return advisories.withColumn(
        "severity", normalize_severity(F.col("severity"))
    ).withColumnsRenamed(
        {
            "_row_id": "internal_id",
            "ghsa_id": "advisory_id",
            "severity": "severity_label",
        }
    )


def collect_cwes(cwes: DataFrame) -> DataFrame:
    """Collect a sorted ``cwe_list`` per revision (``internal_id``), with duplicates, no nulls."""
    # Count duplicates before the shuffle to avoid sending all of a revision's rows to one task.
    counts = cwes.groupBy("_parent_id", "cwe_id").count()
    non_null_entry = F.when(F.col("cwe_id").isNotNull(), F.struct("cwe_id", "count"))
    runs = F.sort_array(F.collect_list(non_null_entry))
    expanded = F.transform(
        runs, lambda run: F.array_repeat(run.cwe_id, run["count"].cast("int"))
    )
    return counts.groupBy(F.col("_parent_id").alias("internal_id")).agg(
        F.flatten(expanded).alias("cwe_list")
    )


def attach_cwes(revisions: DataFrame, cwe_lists: DataFrame) -> DataFrame:
    """Add each revision's ``cwe_list``, defaulting to an empty array rather than null."""
    return revisions.join(cwe_lists, "internal_id", "left").withColumn(
        "cwe_list", F.coalesce("cwe_list", F.array())
    )


def build_date_spine(
    spark: SparkSession, start: date = CALENDAR_START, num_days: int = CALENDAR_DAYS
) -> DataFrame:
    """Generate consecutive dates in a ``full_date`` column."""
    return spark.range(num_days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )


def dim_repository(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Build the dimension of repositories that have a URL and declare at least one dependency."""
    return join_edge_parents(
        relations.select("parent_id").distinct(), components
    ).select(
        F.col("parent_id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        "github_url",
    )


def dim_dependency(components: DataFrame, relations: DataFrame) -> DataFrame:
    """Build the dimension of package and requirement pairs, with surrogate key ``unique_id``."""
    key = dependency_key(F.col("dependency_id"), F.col("version"))
    return distinct_package_versions(components, relations).select(
        key.alias("unique_id"), "*"
    )


def join_dependency_versions(edges: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Join edges to the dependency dimension, using null-safe equality on ``version``."""
    return skew_join(edges, dependencies, "dependency_id", null_safe=["version"])


def dim_advisory(advisories: DataFrame, cwes: DataFrame) -> DataFrame:
    """Build one row per loaded revision, including withdrawn ones, keyed by ``internal_id``."""
    return attach_cwes(project_advisories(advisories), collect_cwes(cwes)).select(
        "advisory_id",
        "cve_id",
        "severity_label",
        "summary",
        "cvss__score",
        "cwe_list",
        "internal_id",
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """Derive calendar attributes for each ``full_date``, usually from :func:`build_date_spine`."""
    full_date = F.col("full_date")
    return dates.select(
        date_key(full_date).alias("date_id"),
        full_date,
        *calendar_parts(full_date),
        *calendar_names(full_date),
        weekend_flag(full_date).alias("is_weekend"),
    )
