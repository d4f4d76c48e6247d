"""Changes in open findings over time and under different matching rules."""

from __future__ import annotations

from copy import copy
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import classify_ecosystem
from vulnlake.functions.times import utc_day
from vulnlake.operators.bloom import bloom_might_contain
from vulnlake.operators.dimensions import project_advisories
from vulnlake.operators.findings import build_gold_matches
from vulnlake.operators.history import (
    edges_with_scan_date,
    get_active_revisions,
    build_scan_sequence,
)
from vulnlake.operators.joins import skew_join
from vulnlake.operators.manifests import (
    explode_dependencies,
    get_latest_snapshots,
    repository_name,
)
from vulnlake.operators.ordering import latest_per_key
from vulnlake.session import materialize, run_concurrently
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables

# Adds rules for lock files, additional manifests and Cargo, plus feed aliases for Go and Cargo.
EXTENDED_COVERAGE_SETTINGS = Settings().extended(
    manifest_rules=(
        ("githubactions", (".github/workflows",)),
        ("pypi", ("requirements-", "poetry.lock")),
        ("npm", ("package-lock.json",)),
        ("maven", ("build.gradle",)),
        ("rubygems", (".gemspec",)),
        ("packagist", ("composer.lock",)),
        ("golang", ("go.sum",)),
        ("cargo", ("cargo.toml", "cargo.lock")),
    ),
    aliases={"go": "golang", "rust": "cargo"},
)


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    proposed: Settings = EXTENDED_COVERAGE_SETTINGS,
) -> DataFrame:
    """Classify findings as ``gained``, ``lost`` or ``kept`` under proposed rules and aliases.

    Each repository's latest snapshot is matched against the active advisories under both the
    current ``settings`` and the ``proposed`` settings.

    Returns:
        One row per ``repository``, package ``name`` and advisory matched in either scenario, with
        the ecosystems of its matching entries in each scenario and the ``change`` type.
    """
    tables = Tables(spark, data_dir)
    scenarios = {"old": settings, "new": proposed}
    ecosystems = [
        classify_ecosystem(F.col("manifest"), scenario_settings.manifest_rules).alias(
            name
        )
        for name, scenario_settings in scenarios.items()
    ]
    entries = explode_dependencies(get_latest_snapshots(tables.snapshots))
    dependencies = materialize(
        entries.select(repository_name(), "name", *ecosystems).distinct()
    )
    advisories = project_advisories(get_active_revisions(tables.advisories))
    advisory_cols = ["advisory_id", "severity_label"]

    def compute_findings(scenario: str) -> DataFrame:
        edges = dependencies.select(
            "repository", "name", F.col(scenario).alias("ecosystem")
        )
        packages = edges.drop("repository").distinct()
        aliases = scenarios[scenario].aliases
        matches = build_gold_matches(
            packages, tables.vulnerabilities, advisories, aliases=aliases
        )
        affected = matches.select(*packages.columns, *advisory_cols).distinct()
        return skew_join(edges, affected, packages.columns).withColumnRenamed(
            "ecosystem", scenario
        )

    old, new = run_concurrently(
        spark, lambda: compute_findings("old"), lambda: compute_findings("new")
    )
    change = F.when(F.count("old") == 0, "gained").when(F.count("new") == 0, "lost")
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("repository", "name", *advisory_cols)
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(f"{name}_ecosystems")
                for name in scenarios
            ),
            change.otherwise("kept").alias("change"),
        )
    )


def finding_change_log(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the ``opened`` and ``closed`` events of each finding, with their date and ``cause``.

    A finding is open while the repository's latest scan declares the package and the advisory's
    latest revision is active and lists it. A finding can therefore change between scans, and the
    cause is ``repository``, ``advisory`` or ``both``. Instead of replaying each day, both
    conditions are reduced to contiguous periods, and a finding is open wherever they overlap.
    """
    tables = Tables(spark, data_dir, settings=settings)
    scans, advisory_periods = run_concurrently(
        spark,
        lambda: materialize(build_scan_sequence(tables.relations)),
        lambda: _get_advisory_periods(tables),
    )
    dependency_periods = _get_dependency_periods(
        tables.relations, scans, advisory_periods.select("dependency_id")
    )

    def build_event(change: str, event_date: Column, bound: str) -> Column:
        cause = (
            F.when(F.col(f"repo_id_{bound}") != event_date, "advisory")
            .when(F.col(f"advisory_id_{bound}") != event_date, "repository")
            .otherwise("both")
        )
        return F.struct(
            event_date.alias("changed_on"),
            F.lit(change).alias("change"),
            cause.alias("cause"),
        )

    start = F.greatest("repo_id_from", "advisory_id_from")
    end = F.least("repo_id_until", "advisory_id_until")
    events = F.array(
        build_event("opened", start, "from"), build_event("closed", end, "until")
    )
    return (
        skew_join(dependency_periods, advisory_periods, "dependency_id")
        .filter(start < end)
        .select("repo_id", "dependency_id", "advisory_id", F.inline(events))
        .filter(F.col("changed_on") < date.max)
    )


def _get_dependency_periods(
    relations: DataFrame, scans: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return the periods during which each repository declared each of ``packages``.

    A Bloom filter drops other edges before the shuffles, so a few false positives may remain.
    ``scans`` must cover all edges, since a scan with none of the packages still ends a period.
    """
    scan_key = ["repo_id", "scanned_on"]
    edges = edges_with_scan_date(relations).filter(
        bloom_might_contain(F.col("dependency_id"), packages)
    )
    periods = skew_join(
        edges.select(*scan_key, "dependency_id").distinct(), scans, scan_key
    )
    return _merge_contiguous_periods(
        periods.withColumnRenamed("scanned_on", "day"), "repo_id"
    )


def _get_advisory_periods(tables: Tables) -> DataFrame:
    revisions = tables.advisories.withColumn("day", utc_day(F.col("updated_at")))
    order_by = ["updated_at", "_row_id"]
    next_revision_date = F.lead("day").over(
        Window.partitionBy("ghsa_id").orderBy("day")
    )
    daily_latest = latest_per_key(
        revisions.select("ghsa_id", "day", *order_by), ["ghsa_id", "day"], order_by
    )
    active = revisions.filter(F.col("withdrawn_at").isNull()).join(
        daily_latest.select("_row_id", next_revision_date.alias("next_on")), "_row_id"
    )
    matches = _prefilter_affected_components(tables).matches_with(
        active, ["day", "next_on"]
    )
    periods = matches.select(
        "advisory_id", "dependency_id", "day", "next_on"
    ).distinct()
    return _merge_contiguous_periods(periods, "advisory_id")


def _prefilter_affected_components(tables: Tables) -> Tables:
    """Return a copy of ``tables`` with components Bloom-filtered by advisory package names.

    This drops most unaffected components before the shuffle.
    """
    names = tables.vulnerabilities.select("package__name")
    filtered_tables = copy(tables)
    filtered_tables.components = tables.components.filter(
        bloom_might_contain(F.col("name"), names)
    )
    return filtered_tables


def _merge_contiguous_periods(periods: DataFrame, key_col: str) -> DataFrame:
    """Merge adjacent ``[day, next_on)`` periods for each ``key_col`` value and package."""
    # Each window partition has at most one row per calendar day.
    window = Window.partitionBy(key_col, "dependency_id").orderBy("day")
    return materialize(
        periods.withColumn("is_break", F.lag("next_on").over(window) != F.col("day"))
        .withColumn("period", F.count_if("is_break").over(window))
        .groupBy(key_col, "dependency_id", "period")
        .agg(
            F.min("day").alias(f"{key_col}_from"),
            F.max(F.coalesce("next_on", F.lit(date.max))).alias(f"{key_col}_until"),
        )
        .drop("period")
    )
