"""Queries that compare plain numeric versions.

Verdicts depend only on the package and requirement, so they are computed once per distinct pair
and then joined back to the repositories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.versions import (
    parse_requirement_range,
    interval_contains,
    overlap,
    parse_pinned_version,
    parse_plain_version,
    classify_requirement,
    parse_version_range,
    format_version,
)
from vulnlake.operators.evaluation import with_columns_no_pushdown
from vulnlake.operators.history import (
    get_current_edges,
    edges_with_scan_date,
    build_scan_sequence,
)
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import (
    max_before,
    min_after,
    running_total,
    with_running_aggregates,
)
from vulnlake.session import materialize, run_concurrently
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables

_REQUIREMENT_KEY = ["dependency_id", "version"]


def requirement_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize edges by ecosystem and requirement style (pinned, ranged, unconstrained, etc.)."""
    tables = Tables(spark, data_dir)
    ecosystems = (
        tables.components.select(F.col("id").alias("child_id"), "ecosystem")
        .distinct()
        .groupBy("child_id")
        .agg(F.min("ecosystem").alias("ecosystem"))
    )
    return (
        skew_join(tables.relations, ecosystems, "child_id", "left")
        .fillna({"ecosystem": "missing"})
        .groupBy("ecosystem", classify_requirement(F.col("version")).alias("style"))
        .agg(
            F.count("*").alias("edges"),
            F.count_distinct("parent_id").alias("repositories"),
        )
        .withColumn(
            "share",
            F.col("edges") / F.sum("edges").over(Window.partitionBy("ecosystem")),
        )
    )


def version_aware_findings(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Classify each open finding as ``unpinned``, ``affected``, ``unreadable_range`` or ``safe``."""
    current_edges, matches = _get_requirements_and_matches(
        Tables(spark, data_dir, settings=settings)
    )
    verdict = (
        F.when(F.bool_or(F.col("pin").isNull()), "unpinned")
        .when(F.bool_or(_is_affected()), "affected")
        .when(F.bool_or(F.col("range").isNull()), "unreadable_range")
        .otherwise("safe")
    )
    verdicts = (
        skew_join(
            _get_pinned_versions(current_edges),
            _get_vulnerable_ranges(matches),
            "dependency_id",
        )
        .groupBy(*_REQUIREMENT_KEY, "advisory_id", "severity_label")
        .agg(verdict.alias("verdict"))
    )
    return skew_join(
        current_edges, verdicts, "dependency_id", null_safe=["version"]
    ).select(*current_edges.columns, "advisory_id", "severity_label", "verdict")


def requirement_range_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Classify the overlap of each distinct requirement and vulnerable range pair in open findings."""
    tables = Tables(spark, data_dir, settings=settings)
    range_column = "vulnerable_version_range"
    ranges = tables.live_matches.select("dependency_id", range_column).distinct()
    return (
        skew_join(
            get_current_edges(tables.relations, *_REQUIREMENT_KEY),
            ranges,
            "dependency_id",
        )
        .select("version", range_column)
        .distinct()
        .withColumns(
            {
                "allowed": parse_requirement_range(F.col("version")),
                "range": parse_version_range(F.col(range_column)),
            }
        )
        .select(
            "version",
            range_column,
            overlap(F.col("allowed"), F.col("range")).alias("overlap"),
        )
    )


def upgrade_targets(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find the lowest patched version above each affected pin that no advisory affects."""
    current_edges, matches = _get_requirements_and_matches(
        Tables(spark, data_dir, settings=settings)
    )
    repository_counts = current_edges.groupBy(*_REQUIREMENT_KEY).agg(
        F.count("*").alias("repositories")
    )
    affected_pins = (
        skew_join(
            _with_pinned_version(repository_counts),
            _get_vulnerable_ranges(matches),
            "dependency_id",
        )
        .filter(_is_affected())
        .groupBy(*_REQUIREMENT_KEY, F.col("pin").alias("point"), "repositories")
        .agg(F.count_distinct("advisory_id").alias("advisories"))
    )
    # Patch rows have a null ``version``, so they sort before pins with the same ``point``.
    pins_and_patches = affected_pins.unionByName(
        _find_safe_patch_versions(matches), allowMissingColumns=True
    )
    patch = F.when(F.col("text").isNotNull(), F.struct("point", "text"))
    return (
        with_running_aggregates(
            pins_and_patches,
            "dependency_id",
            ["point", "version"],
            target=min_after(patch),
        )
        .filter(F.col("version").isNotNull())
        .select(
            *_REQUIREMENT_KEY,
            "repositories",
            "advisories",
            F.col("target.text").alias("target"),
            (F.col("target.point")[0] != F.col("point")[0]).alias("crosses_major"),
        )
    )


def exposure_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute how long each repository pinned a version affected by an active advisory.

    An episode is a maximal run of consecutive scans exposed to the same advisory (gaps and
    islands). It is closed by the next scan, if there is one.
    """
    tables = Tables(spark, data_dir, settings=settings)
    edges = edges_with_scan_date(tables.relations)
    affected_pins = materialize(
        skew_join(
            _get_pinned_versions(edges),
            _get_vulnerable_ranges(tables.live_matches),
            "dependency_id",
        )
        .filter(_is_affected())
        .select(*_REQUIREMENT_KEY, "advisory_id")
        .distinct()
    )
    scan_key = ["repo_id", "scanned_on"]
    exposed_scans = (
        skew_join(edges, affected_pins, _REQUIREMENT_KEY)
        .select(*scan_key, "advisory_id")
        .distinct()
    )
    scan_window = Window.partitionBy("repo_id", "advisory_id").orderBy("scan_no")
    return (
        skew_join(exposed_scans, build_scan_sequence(tables.relations), scan_key)
        .withColumn(
            "unexposed_before", F.col("scan_no") - F.row_number().over(scan_window)
        )
        .groupBy("repo_id", "advisory_id", "unexposed_before")
        .agg(
            F.min("scanned_on").alias("opened_on"),
            F.max("scanned_on").alias("last_seen_on"),
            F.count("*").alias("scans"),
            F.max_by("next_on", "scan_no").alias("closed_on"),
        )
        .withColumn("days_to_close", F.datediff("closed_on", "opened_on"))
        .drop("unexposed_before")
    )


def outdated_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current pins below the package's highest version ever pinned by any repository."""
    relations = Tables(spark, data_dir).relations
    pins = materialize(
        _get_pinned_versions(edges_with_scan_date(relations)).filter(
            F.col("pin").isNotNull()
        )
    )
    ranked_versions = with_running_aggregates(
        pins.select("dependency_id", "pin").distinct(),
        "dependency_id",
        [F.desc("pin")],
        versions_behind=running_total(F.lit(1)),
        newest=max_before(F.col("pin")),
    )
    outdated = pins.join(ranked_versions.dropna(), ["dependency_id", "pin"]).select(
        *_REQUIREMENT_KEY,
        format_version(F.col("newest")).alias("newest_version"),
        "versions_behind",
        (F.col("newest")[0] - F.col("pin")[0]).cast("int").alias("majors_behind"),
    )
    current_edges = get_current_edges(relations, "repo_id", *_REQUIREMENT_KEY)
    return skew_join(current_edges, outdated, _REQUIREMENT_KEY).select(
        "repo_id", *outdated.columns
    )


def _get_requirements_and_matches(tables: Tables) -> list[DataFrame]:
    """Return each repository's distinct current requirements and the active advisory matches."""
    current_edges = get_current_edges(tables.relations, "repo_id", *_REQUIREMENT_KEY)
    return run_concurrently(
        tables.spark, lambda: materialize(current_edges), lambda: tables.live_matches
    )


def _get_pinned_versions(edges: DataFrame) -> DataFrame:
    """Return distinct requirements with their pinned version in ``pin`` (null if unpinned)."""
    return _with_pinned_version(edges.select(*_REQUIREMENT_KEY).distinct())


def _with_pinned_version(requirements: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        requirements, pin=parse_pinned_version(F.col("version"))
    )


def _get_vulnerable_ranges(matches: DataFrame) -> DataFrame:
    """Return distinct entries per package and advisory with their ``range`` (null if unparseable)."""
    range_text = F.col("vulnerable_version_range")
    entries = matches.select(
        "dependency_id", "advisory_id", "severity_label", range_text
    )
    return with_columns_no_pushdown(
        entries.distinct(), range=parse_version_range(range_text)
    )


def _is_affected() -> Column:
    return interval_contains(F.col("range"), F.col("pin"))


def _find_safe_patch_versions(matches: DataFrame) -> DataFrame:
    """Return each package's patched versions (``point``, ``text``) outside all its vulnerable ranges.

    A sweep line counts the open ranges at each version to avoid comparing every patch with every
    range. Range endpoints have a null ``text``, so they sort before a patch at the same point.
    """
    patch_text = F.replace("first_patched_version", F.lit(" ")).alias("text")
    distinct_patches = matches.select("dependency_id", patch_text).distinct()
    patches = with_columns_no_pushdown(
        distinct_patches, point=parse_plain_version(F.col("text"))
    ).dropna()

    low = F.col("range.low")
    high = F.col("range.high")
    endpoints = F.stack(F.lit(2), low, F.lit(1), high, F.lit(-1)).alias(
        "point", "opened"
    )
    events = (
        _get_vulnerable_ranges(matches)
        .filter(low < high)
        .select("dependency_id", endpoints)
        .groupBy("dependency_id", "point")
        .agg(F.sum("opened").alias("opened"))
        .unionByName(patches, allowMissingColumns=True)
    )
    open_ranges = running_total(F.col("opened"))
    range_counts = with_running_aggregates(
        events, "dependency_id", ["point", "text"], open_ranges=open_ranges
    )
    return (
        range_counts.filter(F.col("open_ranges") == 0).select(*patches.columns).dropna()
    )
