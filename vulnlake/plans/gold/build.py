"""Full rebuilds of the star schema, or of one of its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators import dimensions
from vulnlake.operators.findings import (
    fact_from_matches,
    build_gold_matches,
    filter_malformed_edges,
)
from vulnlake.session import (
    get_observed_metrics,
    release_materialized,
    run_concurrently,
    new_scratch_path,
)
from vulnlake.settings import Settings
from vulnlake.sources.files import CommitMetadata
from vulnlake.sources.gold import (
    AUDIT_PREFIX,
    FACT_TABLE,
    GOLD_KEYS,
    QUARANTINED_EDGES,
    StagedRelease,
    Release,
    publishing,
    replace_table,
)
from vulnlake.sources.tables import Tables

# Fact table audit column that flags findings from new revisions.
IS_NEW = f"{AUDIT_PREFIX}is_new"


def _build_dim_date(silver: Tables) -> DataFrame:
    start = silver.settings.calendar_start
    days = silver.settings.calendar_days
    return dimensions.dim_date(dimensions.build_date_spine(silver.spark, start, days))


DIMENSION_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    "dim_repository": lambda silver: dimensions.dim_repository(
        silver.components, silver.relations
    ),
    "dim_dependency": lambda silver: dimensions.dim_dependency(
        silver.components, silver.relations
    ),
    "dim_advisory": lambda silver: dimensions.dim_advisory(
        silver.advisories, silver.cwes
    ),
    "dim_date": _build_dim_date,
}
_FACT_INPUT_DIMENSIONS = ("dim_dependency", "dim_advisory")


def get_gold_lineage(silver: Tables) -> CommitMetadata:
    """Return the silver versions and aliases that gold depends on, for the release metadata."""
    return {"silver": silver.versions(), "aliases": dict(silver.settings.aliases)}


def publish_gold(
    silver: Tables,
    gold: str,
    *,
    all_dimensions: bool = True,
    new_revisions: DataFrame | None = None,
    only_if_changed: bool = False,
    reduced: Tables | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the dimensions, then the fact table from them, and publish once all are written.

    Malformed edges are excluded from the fact table and published as ``quarantined_edges``.

    Args:
        silver: The source tables and build settings.
        gold: The folder to publish to.
        all_dimensions: Whether to rebuild every dimension or only the two the fact table reads.
        new_revisions: Silver revisions whose findings should be flagged in :data:`IS_NEW`.
        only_if_changed: Keep the current release if it was built from the same inputs.
        reduced: A deduplicated version of ``silver`` for building the dimensions, if available.

    Returns:
        DataFrames that read the stored tables, keyed by table name.
    """
    spark, settings = silver.spark, silver.settings
    other_dimensions = [
        name
        for name in DIMENSION_BUILDERS
        if all_dimensions and name not in _FACT_INPUT_DIMENSIONS
    ]
    table_names = [
        *_FACT_INPUT_DIMENSIONS,
        *other_dimensions,
        QUARANTINED_EDGES,
        FACT_TABLE,
    ]
    current_release = Release(spark, gold)
    lineage = get_gold_lineage(silver) | {"marks_new": new_revisions is not None}
    if only_if_changed and current_release.is_built_from(lineage, table_names):
        current_release.register(table_names, settings.database)
        return {name: current_release.stored(name) for name in table_names}

    with publishing(current_release, settings.database, lineage) as staged:

        def write_dimension(name: str) -> DataFrame:
            return staged.write(name, DIMENSION_BUILDERS[name](reduced or silver))

        def build_fact() -> None:
            dimension_tasks = [
                partial(write_dimension, name) for name in _FACT_INPUT_DIMENSIONS
            ]
            (dependencies, revisions), audit_columns = (
                run_concurrently(spark, *dimension_tasks),
                [],
            )
            if new_revisions is not None:
                new_flags = new_revisions.select("_row_id", F.lit(True)).toDF(
                    "internal_id", IS_NEW
                )
                revisions = revisions.join(
                    new_flags.distinct(), "internal_id", "left"
                ).fillna(False)
                audit_columns = [IS_NEW]
            # An edge's dimension key is a hash of its own columns. Recomputing it is cheaper than
            # shuffling all edges for a lookup, so only the packages are read from the dimension.
            packages = dependencies.select(
                "dependency_id", "name", "ecosystem"
            ).distinct()
            vulnerabilities = silver.vulnerabilities
            matches = build_gold_matches(
                packages, vulnerabilities, revisions, audit_columns, settings.aliases
            )
            _write_fact(staged, silver.relations, matches, audit_columns)

        run_concurrently(
            spark,
            build_fact,
            *(partial(write_dimension, name) for name in other_dimensions),
        )
    return staged.tables


def build_gold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild gold in ``output`` from silver in ``data_dir``; return row and distinct key counts."""
    silver = Tables(spark, data_dir, settings=settings)
    published = publish_gold(silver, output or new_scratch_path(spark, "gold"))
    table_counts = [
        published[name].select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, key in GOLD_KEYS.items()
    ]
    return reduce(DataFrame.union, table_counts)


def fact_vulnerability_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild only the fact table: one row per edge and advisory entry matching its package.

    Duplicate edges, entries and revisions all cause join fan-out, so ``scan_id`` is not unique.
    """
    silver = Tables(spark, data_dir, settings=settings)
    current_release = Release(spark, output or new_scratch_path(spark, "gold"))
    with publishing(
        current_release, settings.database, get_gold_lineage(silver)
    ) as staged:
        _write_fact(staged, silver.relations, silver.matches)
    return staged.tables[FACT_TABLE]


def dim_repository(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the dimension of repositories that have a URL and at least one dependency."""
    return _replace_dimension(spark, data_dir, output, settings, "dim_repository")


def dim_dependency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the dimension of packages and their declared version requirements."""
    return _replace_dimension(spark, data_dir, output, settings, "dim_dependency")


def dim_advisory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the dimension of advisory revisions with their severity and CWEs."""
    return _replace_dimension(spark, data_dir, output, settings, "dim_advisory")


def _write_fact(
    staged: StagedRelease,
    edges: DataFrame,
    matches: DataFrame,
    keep: Sequence[str] = (),
) -> None:
    """Write the fact table and quarantine malformed edges.

    The quarantine scan is skipped if metrics from the fact write show that all edges are valid.
    """
    observation = Observation()
    staged.write(FACT_TABLE, fact_from_matches(edges, matches, keep, observation))
    release_materialized(matches)
    metrics = get_observed_metrics(observation)
    all_edges_valid = metrics and metrics["sound"] == metrics["edges"] > 0
    staged.write(
        QUARANTINED_EDGES,
        edges.limit(0) if all_edges_valid else filter_malformed_edges(edges),
    )


def _replace_dimension(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings,
    name: str,
) -> DataFrame:
    dimension_df = DIMENSION_BUILDERS[name](Tables(spark, data_dir, settings=settings))
    return replace_table(
        dimension_df, output or new_scratch_path(spark, "gold"), name, settings.database
    )
