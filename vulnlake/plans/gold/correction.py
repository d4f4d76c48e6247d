"""Apply silver changes to the published gold tables without rebuilding the fact table."""

from __future__ import annotations

from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators.changes import (
    apply_changes,
    compute_changes,
    consolidate_changes,
    to_changes,
)
from vulnlake.operators.dimensions import distinct_components, distinct_edge_endpoints
from vulnlake.operators.findings import (
    fact_changes,
    filter_malformed_edges,
    package_matches,
)
from vulnlake.plans.gold.build import DIMENSION_BUILDERS, get_gold_lineage
from vulnlake.session import materialize, run_concurrently
from vulnlake.settings import Settings
from vulnlake.sources.files import Folder
from vulnlake.sources.gold import (
    FACT_TABLE,
    GOLD_KEYS,
    QUARANTINED_EDGES,
    Release,
    publishing,
)
from vulnlake.sources.silver import open_silver_table
from vulnlake.sources.tables import Tables

# Gold table holding the deltas from the last correction, for consumers that replicate the fact.
FACT_CHANGES = "fact_changes"

_EDGES_TABLE = "dependency_relations"


def get_built_silver_positions(release: Release, silver: str) -> dict[str, int] | None:
    """Return each silver table's log position at the time the fact table was built.

    Returns ``None`` unless it was built solely from the warehouse tables in ``silver``.
    """
    versions_by_folder = (release.built_from(FACT_TABLE) or {}).get("silver", {})
    positions = versions_by_folder.get(Folder(release.root.spark, silver).location())
    if (
        len(versions_by_folder) == 1
        and positions
        and all(isinstance(pos, int) for pos in positions.values())
    ):
        return positions
    return None


def correct_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    settings: Settings = Settings(),
    known: Tables | None = None,
) -> DataFrame:
    """Apply all silver and alias changes in a single new gold release.

    The resulting inserts and retractions are applied to the stored fact table, and the dimensions
    are rebuilt. Each release records its silver log positions, so changes are applied exactly once
    across restarts. ``known`` is an optional earlier :func:`with_deduplicated_graph` result for
    the same silver tables; it avoids a scan of each graph table.

    Returns:
        Each distinct fact row whose occurrence count changed, with the difference as ``delta``.

    Raises:
        ValueError: The fact table was not built solely from this warehouse's silver tables.
    """
    current_release = Release(spark, gold)
    tables = Tables(spark, silver, settings=settings)
    old_positions = get_built_silver_positions(current_release, silver)
    lineage = get_gold_lineage(tables)
    if old_positions is None:
        raise ValueError(f"{gold} was not built from the warehouse tables in {silver}")
    (new_positions,), old_aliases = (
        lineage["silver"].values(),
        current_release.built_from(FACT_TABLE)["aliases"],
    )
    if current_release.is_built_from(lineage, GOLD_KEYS):
        current_release.register(GOLD_KEYS, settings.database)
        return to_changes(current_release.read(FACT_TABLE).limit(0))

    deduplicated = with_deduplicated_graph(tables, known)

    def read_previous(name: str) -> DataFrame:
        if name == "components" and old_positions[name] == new_positions[name]:
            return deduplicated.components
        return (
            open_silver_table(spark, silver, name)
            .read(old_positions[name])
            .drop("load_id")
        )

    edge_changes = (
        open_silver_table(spark, silver, _EDGES_TABLE)
        .changes(old_positions[_EDGES_TABLE], new_positions[_EDGES_TABLE])
        .drop("load_id")
    )
    with publishing(current_release, settings.database, lineage) as staged:

        def update_fact() -> None:
            old_inputs = map(
                read_previous,
                ("components", "advisories_vulnerabilities", "advisories"),
            )
            old_matches, matches = run_concurrently(
                spark,
                partial(package_matches, *old_inputs, aliases=old_aliases),
                lambda: deduplicated.matches,
            )
            match_changes = materialize(compute_changes(matches, old_matches))
            changes = consolidate_changes(
                fact_changes(
                    read_previous(_EDGES_TABLE), edge_changes, matches, match_changes
                )
            )
            staged.write(
                FACT_TABLE,
                apply_changes(
                    current_release.read(FACT_TABLE),
                    staged.write(FACT_CHANGES, changes),
                ),
            )

        def update_quarantine() -> None:
            quarantined_edges = current_release.read(QUARANTINED_EDGES)
            staged.write(
                QUARANTINED_EDGES,
                apply_changes(quarantined_edges, filter_malformed_edges(edge_changes)),
            )

        dimension_tasks = (
            partial(staged.write, name, builder(deduplicated))
            for name, builder in DIMENSION_BUILDERS.items()
        )
        run_concurrently(spark, update_fact, update_quarantine, *dimension_tasks)
    return staged.tables[FACT_CHANGES]


def with_deduplicated_graph(tables: Tables, known: Tables | None = None) -> Tables:
    """Return a copy of ``tables`` with the graph tables deduplicated and materialized.

    This lets the dimensions and matches share one scan of each graph table. ``known`` is an
    earlier result for the same warehouse. Its components are reused if unchanged, and its edge
    endpoints are updated incrementally from the edge changes.
    """
    ((silver, new_positions),) = tables.versions().items()
    old_positions = known.versions()[silver] if known else None

    def get_components() -> DataFrame:
        if known and old_positions["components"] == new_positions["components"]:
            return known.components
        return materialize(distinct_components(tables.components))

    def get_edge_endpoints() -> DataFrame:
        if not known:
            return materialize(distinct_edge_endpoints(tables.relations))
        if old_positions[_EDGES_TABLE] == new_positions[_EDGES_TABLE]:
            return known.relations
        changes = open_silver_table(tables.spark, silver, _EDGES_TABLE).changes(
            old_positions[_EDGES_TABLE], new_positions[_EDGES_TABLE]
        )
        return materialize(
            consolidate_changes(known.relations, distinct_edge_endpoints(changes))
        )

    deduplicated = copy(tables)
    deduplicated.components, deduplicated.relations = run_concurrently(
        tables.spark, get_components, get_edge_endpoints
    )
    return deduplicated
