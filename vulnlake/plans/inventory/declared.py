"""Current declared dependencies and change history for each repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import REPOSITORY_ECOSYSTEM
from vulnlake.functions.times import month_key
from vulnlake.functions.versions import normalize_requirement
from vulnlake.operators.dimensions import get_component_purls, filter_hosted_components
from vulnlake.operators.history import (
    get_current_edges,
    edges_with_scan_date,
    get_latest_scans,
    build_scan_sequence,
)
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import with_lag_lead
from vulnlake.session import new_scratch_path
from vulnlake.sources.tables import Tables


def current_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages in each repository's latest scan, flagging conflicting requirements."""
    relations = Tables(spark, data_dir).relations
    edges = edges_with_scan_date(relations).withColumnRenamed("scanned_on", "day")
    is_current = F.col("day") == F.col("scanned_on")
    return (
        skew_join(edges, get_latest_scans(relations), "repo_id")
        .groupBy("repo_id", "dependency_id", "scanned_on")
        .agg(
            _collect_sorted_set(F.when(is_current, F.col("version"))).alias("versions"),
            F.min(F.when(is_current, F.col("depth"))).alias("min_depth"),
            F.min("detected_at").alias("first_seen"),
            F.bool_or(is_current).alias("is_current"),
        )
        .filter("is_current")
        .select(
            "repo_id",
            "dependency_id",
            "scanned_on",
            "versions",
            (F.size("versions") > 1).alias("is_conflicting"),
            "min_depth",
            "first_seen",
        )
    )


def dependency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages ``added``, ``removed`` or ``changed`` between consecutive scans."""
    relations = Tables(spark, data_dir).relations
    # Emit each edge twice: as the new side of its own scan's diff and the old side of the next.
    diff_sides = F.stack(
        F.lit(2),
        "scanned_on",
        "previous_on",
        F.lit(True),
        "next_on",
        "scanned_on",
        F.lit(False),
    ).alias("scanned_on", "previous_on", "is_new")
    version = F.coalesce("version", F.lit(""))
    is_new = F.col("is_new")
    change_type = (
        F.when(F.size("old_versions") == 0, "added")
        .when(F.size("new_versions") == 0, "removed")
        .otherwise("changed")
    )
    diff_key = ["repo_id", "scanned_on", "dependency_id", "previous_on"]
    return (
        skew_join(
            edges_with_scan_date(relations),
            build_scan_sequence(relations),
            ["repo_id", "scanned_on"],
        )
        .select("repo_id", "dependency_id", "version", diff_sides)
        .dropna(subset=["scanned_on", "previous_on"])
        .groupBy(*diff_key)
        .agg(
            _collect_sorted_set(F.when(~is_new, version)).alias("old_versions"),
            _collect_sorted_set(F.when(is_new, version)).alias("new_versions"),
        )
        .filter(F.col("old_versions") != F.col("new_versions"))
        .select(*diff_key, change_type.alias("change"), "old_versions", "new_versions")
    )


def export_bill_of_materials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each repository's current SBOM as one JSON line and return the written records.

    Packages are listed as ``purl@requirement``; ``unresolved`` counts those without a component.
    """
    tables = Tables(spark, data_dir)
    purls = get_component_purls(tables.components)
    current_edges = get_current_edges(
        tables.relations, "repo_id", "scanned_on", "dependency_id", "version"
    )
    is_resolved = F.col("purl").isNotNull()
    package_ref = F.concat_ws("@", "purl", normalize_requirement(F.col("version")))
    sboms = (
        skew_join(current_edges, purls, "dependency_id", "left")
        .groupBy("repo_id", "scanned_on")
        .agg(
            _collect_sorted_set(F.when(is_resolved, package_ref)).alias("packages"),
            F.count_distinct(F.when(~is_resolved, F.col("dependency_id"))).alias(
                "unresolved"
            ),
        )
        .join(purls.toDF("repo_id", "repo_purl"), "repo_id", "left")
        .select("repo_id", "repo_purl", "scanned_on", "packages", "unresolved")
    )
    output = output or new_scratch_path(spark, "bills")
    sboms.write.json(output, ignoreNullFields=False)
    return spark.read.schema(sboms.schema).json(output)


def package_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each package's monthly dependents, share of scanned repositories and new adopters."""
    edges = edges_with_scan_date(Tables(spark, data_dir).relations)
    edges = edges.withColumn("month", month_key(F.col("scanned_on")))
    scanned_counts = edges.groupBy("month").agg(
        F.count_distinct("repo_id").alias("scanned")
    )
    monthly_usage = (
        edges.groupBy("dependency_id", "repo_id")
        .agg(F.collect_set("month").alias("months"))
        .withColumn("month", F.explode("months"))
        .groupBy("dependency_id", "month")
        .agg(
            F.count("*").alias("repositories"),
            F.count_if(F.col("month") == F.array_min("months")).alias(
                "new_repositories"
            ),
        )
    )
    cumulative_window = Window.partitionBy("dependency_id").orderBy("month")
    return skew_join(monthly_usage, scanned_counts, "month").select(
        "dependency_id",
        "month",
        "repositories",
        (F.col("repositories") / F.col("scanned")).alias("share"),
        "new_repositories",
        F.sum("new_repositories").over(cumulative_window).alias("total_repositories"),
    )


def source_url_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to each package's source URL, which may indicate a transfer or takeover."""
    packages = filter_hosted_components(Tables(spark, data_dir).components).filter(
        F.col("ecosystem") != REPOSITORY_ECOSYSTEM
    )
    # Few packages ever change URL, so only sort the history of those that do.
    urls = packages.select("id", "github_url").distinct()
    changed_packages = urls.groupBy("id").count().filter(F.col("count") > 1)
    url_history = (
        skew_join(packages, changed_packages, "id", "left_semi")
        .groupBy("id", "last_update")
        .agg(F.max("github_url").alias("url"))
    )
    return (
        with_lag_lead(url_history, "id", "last_update", ["url"])
        .filter(F.col("url") != F.col("previous.url"))
        .select(
            F.col("id").alias("dependency_id"),
            F.col("last_update").alias("changed_at"),
            F.col("previous.last_update").alias("previous_at"),
            F.col("previous.url").alias("old_url"),
            F.col("url").alias("new_url"),
        )
    )


def _collect_sorted_set(value: Column) -> Column:
    return F.sort_array(F.collect_set(value))
