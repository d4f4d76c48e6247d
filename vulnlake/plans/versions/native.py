"""Classify open findings using ecosystem-specific version rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.constraints import (
    parse_constraint_intervals,
    merge_intervals,
    next_installable_version,
)
from vulnlake.operators.findings import package_matches
from vulnlake.operators.history import get_current_edges, get_active_revisions
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize, run_concurrently
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables

# Ordered from least to most severe.
VERDICTS = ("safe", "unreadable_range", "unversioned", "possibly_affected", "affected")


def native_version_matching(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Assign each open finding a ``verdict`` using its ecosystem's version syntax and ordering.

    - ``affected``: the advisory's ranges cover every version that the requirement allows.
    - ``possibly_affected``: the ranges cover only some of the allowed versions.
    - ``unversioned``: the requirement is a commit, branch or other non-comparable reference.
    - ``unreadable_range``: no parsed range overlaps the requirement, but a range failed to parse.
    - ``safe``: no range overlaps the requirement.

    Each distinct constraint string is parsed once per ecosystem. A package observed in multiple
    ecosystems gets the most severe of their verdicts.
    """
    tables = Tables(spark, data_dir, settings=settings)
    return _classify_findings(tables, tables.relations, tables.vulnerabilities)


def native_notation_findings(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return :func:`native_version_matching` verdicts for the union of the silver and native tables.

    ``native_requirements`` holds additional edges and ``native_ranges`` holds additional
    affected-package entries, both in each ecosystem's native version syntax.
    """
    tables = Tables(spark, data_dir, settings=settings)
    return _classify_findings(
        tables,
        tables.relations.union(tables.read("native_requirements")),
        tables.vulnerabilities.union(tables.read("native_ranges")),
    )


def _classify_findings(
    tables: Tables, relations: DataFrame, vulnerabilities: DataFrame
) -> DataFrame:
    package_key = ["dependency_id", "ecosystem"]
    advisory_key = ["advisory_id", "severity_label"]
    range_text = F.nullif(F.trim("vulnerable_version_range"), F.lit("")).alias("text")
    active_revisions = get_active_revisions(tables.advisories)
    aliases = tables.settings.aliases
    current_edges, matches = run_concurrently(
        tables.spark,
        lambda: materialize(
            get_current_edges(relations, "repo_id", "dependency_id", "version")
        ),
        lambda: package_matches(
            tables.components, vulnerabilities, active_revisions, aliases=aliases
        ),
    )
    entries = matches.select(
        *package_key, *advisory_key, range_text, F.lit(False).alias("is_requirement")
    )
    requirements = skew_join(
        current_edges.select("dependency_id", "version").distinct(),
        entries.select(*package_key).distinct(),
        "dependency_id",
    ).withColumns(
        {"text": F.coalesce("version", F.lit("")), "is_requirement": F.lit(True)}
    )

    constraint_key = ["text", "ecosystem", "is_requirement"]
    constraints = (
        requirements.select(*constraint_key)
        .union(entries.select(*constraint_key))
        .distinct()
    )
    intervals = materialize(parse_constraint_intervals(constraints))
    allowed_intervals = skew_join(requirements, intervals, constraint_key, "left")
    ranges = skew_join(entries, intervals, constraint_key, "left").select(
        *package_key, *advisory_key, "low", "high"
    )
    vulnerable_intervals = (
        merge_intervals(ranges, package_key + advisory_key)
        .union(ranges.filter(F.col("low").isNull() | (F.col("low") >= F.col("high"))))
        .withColumnsRenamed({"low": "from", "high": "until"})
    )
    finding_key = ["dependency_id", "version", *advisory_key]
    verdicts = _compute_verdicts(
        skew_join(allowed_intervals, vulnerable_intervals, package_key), finding_key
    )
    return skew_join(
        current_edges, verdicts, "dependency_id", null_safe=["version"]
    ).select("repo_id", *finding_key, "ecosystem", "verdict")


def _compute_verdicts(interval_pairs: DataFrame, finding_key: list[str]) -> DataFrame:
    """Compare allowed (``low``, ``high``) with vulnerable (``from``, ``until``) intervals."""
    low = F.col("low")
    high = F.col("high")
    start = F.col("from")
    end = F.col("until")
    interval_pairs = interval_pairs.withColumns(
        {
            name: next_installable_version(F.col(name))
            for name in ("low", "high", "from", "until")
        }
    )
    interval_flags = interval_pairs.groupBy(*finding_key, "ecosystem", low, high).agg(
        (F.count_if((low >= high) | ((start <= low) & (high <= end))) > 0).alias(
            "is_covered"
        ),
        F.bool_or((low < high) & (start < end) & (low < end) & (start < high)).alias(
            "overlaps"
        ),
        F.bool_or(start.isNull()).alias("is_unsure"),
    )
    verdict = (
        F.when(F.bool_or(low.isNull()), "unversioned")
        .when(F.bool_or("overlaps") & F.bool_and("is_covered"), "affected")
        .when(F.bool_or("overlaps"), "possibly_affected")
        .when(F.bool_or("is_unsure"), "unreadable_range")
        .otherwise("safe")
    )
    verdict_rank = F.array_position(F.lit(list(VERDICTS)), F.col("verdict"))
    return (
        interval_flags.groupBy(*finding_key, "ecosystem")
        .agg(verdict.alias("verdict"))
        .groupBy(*finding_key)
        .agg(F.max(F.struct(verdict_rank, "ecosystem", "verdict")).alias("worst"))
        .select(*finding_key, "worst.ecosystem", "worst.verdict")
    )
