"""Matching declared packages with advisories.

A *match* links a package to one affected-package entry of an advisory revision, and a *finding*
is an edge joined to a match for its package. Matching is by name and does not compare versions,
so a finding means "this package has an advisory". Matches are computed first, over distinct
packages, and materialized. The edges, by far the largest input, then go through a single join.
Spark knows the actual size of the matches, so it avoids shuffling the edges when that is small.
Otherwise, a Bloom filter of the matched packages drops unmatched edges before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import FEED_ALIASES, accepted_ecosystems
from vulnlake.functions.identity import dependency_key, is_uuid, surrogate_key
from vulnlake.functions.severity import is_severe, severity_rank
from vulnlake.functions.times import date_key, truncate_to_milliseconds, utc_day
from vulnlake.operators.bloom import bloom_prefilter
from vulnlake.operators.changes import DELTA
from vulnlake.operators.dimensions import distinct_packages, project_advisories
from vulnlake.operators.history import get_current_edges
from vulnlake.operators.joins import filter_by_batch_keys, skew_join
from vulnlake.session import materialize


def match_affected_packages(
    packages: DataFrame,
    vulnerabilities: DataFrame,
    aliases: Mapping[str, str] = FEED_ALIASES,
) -> DataFrame:
    """Join packages to affected-package entries on exact ``name`` and ``ecosystem``.

    Each entry is duplicated under its ecosystem's alias, which makes both columns join keys and
    keeps the aliases one-way.
    """
    entries = vulnerabilities.select(
        F.col("_parent_id").alias("internal_id"),
        F.col("package__name").alias("name"),
        F.explode(accepted_ecosystems(F.col("package__ecosystem"), aliases)).alias(
            "ecosystem"
        ),
        "first_patched_version",
        "vulnerable_version_range",
    )
    return skew_join(entries, packages, ["name", "ecosystem"])


def join_advisory_details(matches: DataFrame, revisions: DataFrame) -> DataFrame:
    """Join each match to its advisory revision, dropping matches without one."""
    details = revisions.withColumnRenamed("cvss__score", "severity_score")
    return skew_join(matches, details, "internal_id")


def with_exposure_flags(matches: DataFrame) -> DataFrame:
    """Add ``is_vulnerable`` (always 1) and ``has_patch`` (1 for any patch version, even empty)."""
    has_patch = F.col("first_patched_version").isNotNull().cast("int")
    return matches.withColumns({"is_vulnerable": F.lit(1), "has_patch": has_patch})


def build_gold_matches(
    packages: DataFrame,
    vulnerabilities: DataFrame,
    revisions: DataFrame,
    keep: Sequence[str] = (),
    aliases: Mapping[str, str] = FEED_ALIASES,
) -> DataFrame:
    """Match packages to revisions, keeping duplicates. Both inputs use gold column names.

    Args:
        packages: Distinct ``dependency_id``, ``name`` and ``ecosystem``.
        vulnerabilities: The silver table of affected-package entries.
        revisions: Rows of the advisory dimension, or the output of :func:`project_advisories`.
        keep: Columns of ``revisions`` to include in addition to those a finding needs.
        aliases: Mapping from the feed's ecosystem names to those used by components.
    """
    matches = match_affected_packages(packages, vulnerabilities, aliases)
    details = revisions.select(
        "internal_id", "advisory_id", "severity_label", "cvss__score", *keep
    )
    return materialize(with_exposure_flags(join_advisory_details(matches, details)))


def package_matches(
    components: DataFrame,
    vulnerabilities: DataFrame,
    advisories: DataFrame,
    keep: Sequence[str] = (),
    aliases: Mapping[str, str] = FEED_ALIASES,
) -> DataFrame:
    """Build the same matches as :func:`build_gold_matches` directly from silver tables."""
    packages = distinct_packages(components)
    revisions = project_advisories(advisories)
    return build_gold_matches(packages, vulnerabilities, revisions, keep, aliases)


def build_fact_edges(
    relations: DataFrame,
    keep: Sequence[str] = (),
    observation: Observation | None = None,
) -> DataFrame:
    """Select edges with a UUID ``parent_id``, adding it lowercased as ``repo_id`` and the scan date.

    Columns in ``keep`` are passed through. In the same pass, ``observation`` records the total
    (``edges``) and valid (``sound``) row counts.
    """
    validated = relations.withColumn("is_sound", is_uuid(F.col("parent_id")))
    if observation is not None:
        counts = F.count("*").alias("edges"), F.count_if("is_sound").alias("sound")
        validated = validated.observe(observation, *counts)
    return validated.filter("is_sound").select(
        "parent_id",
        F.lower("parent_id").alias("repo_id"),
        F.col("child_id").alias("dependency_id"),
        "version",
        "detected_at",
        utc_day(F.col("detected_at")).alias("scanned_on"),
        *keep,
    )


def filter_malformed_edges(relations: DataFrame) -> DataFrame:
    """Return the edges excluded from the fact table because ``parent_id`` is not a UUID."""
    return relations.filter(~is_uuid(F.coalesce("parent_id", F.lit(""))))


def fact_from_matches(
    relations: DataFrame,
    matches: DataFrame,
    keep: Sequence[str] = (),
    observation: Observation | None = None,
) -> DataFrame:
    """Join edges to matches to build fact rows, appending the ``keep`` columns from either side.

    ``observation`` is passed to :func:`build_fact_edges`.
    """
    edges = build_fact_edges(
        relations, [name for name in keep if name not in matches.columns], observation
    )
    candidate_edges = bloom_prefilter(edges, matches, "dependency_id")
    return skew_join(candidate_edges, matches, "dependency_id").select(
        *_fact_columns(), *keep
    )


def fact_changes(
    old_edges: DataFrame,
    edge_changes: DataFrame,
    matches: DataFrame,
    match_changes: DataFrame,
) -> DataFrame:
    """Compute signed fact table deltas, not yet netted, from changes to edges and matches.

    The result unions changed edges joined to all matches with old edges joined to changed matches.

    Args:
        old_edges: The edges that the fact table was built from.
        edge_changes: Signed deltas from ``old_edges`` to the current edges.
        matches: The current matches.
        match_changes: Materialized signed deltas from the previous matches to ``matches``.
    """
    changes_from_edges = fact_from_matches(edge_changes, matches, [DELTA])
    return changes_from_edges.union(compute_finding_changes(old_edges, match_changes))


def compute_finding_changes(edges: DataFrame, match_changes: DataFrame) -> DataFrame:
    """Compute signed finding deltas for changed matches, reading only their packages' edges."""
    packages = match_changes.select(F.col("dependency_id").alias("child_id"))
    return fact_from_matches(
        filter_by_batch_keys(edges, packages, "child_id"), match_changes, [DELTA]
    )


def group_advisories_by_package(active_matches: DataFrame) -> DataFrame:
    """Return one row per package and active advisory, flagging whether any entry has a patch."""
    return active_matches.groupBy(
        "dependency_id", "advisory_id", "severity_label", "severity_score"
    ).agg((F.max("has_patch") == 1).alias("patch_available"))


def open_findings(relations: DataFrame, active_matches: DataFrame) -> DataFrame:
    """Join each repository's distinct current dependencies to their active advisories."""
    current_edges = get_current_edges(relations, "repo_id", "dependency_id", "version")
    advisories = group_advisories_by_package(active_matches)
    return skew_join(current_edges, advisories, "dependency_id").select(
        *current_edges.columns, *advisories.columns[1:]
    )


def compute_finding_totals(
    edges: DataFrame,
    matches: DataFrame,
    edge_columns: Sequence[str],
    match_columns: Sequence[str],
) -> DataFrame:
    """Compute subtotals for :func:`summarise_findings` without building individual findings.

    The fact table has edges x matches rows for each package, so each side is pre-aggregated per
    package and the counts are multiplied. Distinct repositories and distinct advisories are
    counted independently, in separate rows: those with a ``repo_id`` carry the measures, and
    those with an ``advisory_id`` only contribute to the distinct advisory count.
    """
    edge_counts = materialize(
        skew_join(
            edges,
            matches.select("dependency_id").distinct(),
            "dependency_id",
            "left_semi",
        )
        .groupBy("dependency_id", "repo_id", *edge_columns)
        .agg(F.count("*").alias("edges"))
    )
    match_stats = matches.groupBy("dependency_id", *match_columns).agg(
        F.count("*").alias("matches"),
        F.sum("has_patch").alias("patched"),
        F.count_if(is_severe(F.col("severity_label"))).alias("severe"),
        F.max("severity_score").alias("max_score"),
        F.max(severity_rank(F.col("severity_label"))).alias("max_rank"),
    )
    by_repository = skew_join(edge_counts, match_stats, "dependency_id").select(
        *edge_columns,
        *match_columns,
        "repo_id",
        (F.col("edges") * F.col("matches")).alias("findings"),
        (F.col("edges") * F.col("patched")).alias("patched_findings"),
        (F.col("edges") * F.col("severe")).alias("severe_findings"),
        "max_score",
        "max_rank",
    )
    declared_packages = edge_counts.select("dependency_id", *edge_columns).distinct()
    by_advisory = skew_join(matches, declared_packages, "dependency_id").select(
        *edge_columns, *match_columns, "advisory_id"
    )
    return by_repository.unionByName(by_advisory, allowMissingColumns=True)


def merge_totals(totals: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Roll up :func:`compute_finding_totals` to one row per group and repository or advisory."""
    return totals.groupBy(*group_columns, "repo_id", "advisory_id").agg(
        *_measure_aggregates()
    )


def summarise_findings(totals: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate measures and exact distinct ``repositories`` and ``advisories`` counts per group."""
    return (
        merge_totals(totals, group_columns)
        .groupBy(*group_columns)
        .agg(
            F.count("repo_id").alias("repositories"),
            F.count("advisory_id").alias("advisories"),
            *_measure_aggregates(),
        )
    )


@cache
def _fact_columns() -> list[Column | str]:
    """Build the fact table columns, cached to avoid hundreds of JVM calls per micro-batch."""
    scan_id = surrogate_key(
        F.col("parent_id"), F.col("dependency_id"), F.col("internal_id")
    )
    return [
        scan_id.alias("scan_id"),
        date_key(F.col("scanned_on")).alias("date_id"),
        "repo_id",
        dependency_key(F.col("dependency_id"), F.col("version")).alias(
            "dependency_key"
        ),
        "advisory_id",
        "severity_label",
        "severity_score",
        "is_vulnerable",
        "has_patch",
        truncate_to_milliseconds(F.col("detected_at")).alias("detected_at"),
    ]


def _measure_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("findings", "patched_findings", "severe_findings")
    ]
    return sums + [F.max(name).alias(name) for name in ("max_score", "max_rank")]
