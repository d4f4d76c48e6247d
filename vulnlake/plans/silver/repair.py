"""Repair duplicate loads and malformed IDs in silver, and propagate the corrections to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators.changes import DELTA, expand_inserts, invert_changes
from vulnlake.operators.repairs import compute_edge_repairs, compute_revision_repairs
from vulnlake.plans.gold.build import publish_gold
from vulnlake.plans.gold.correction import (
    get_built_silver_positions,
    correct_gold,
    with_deduplicated_graph,
)
from vulnlake.plans.silver.compaction import import_history
from vulnlake.schemas import ADVISORY_TABLES, BIGINT, SILVER_SCHEMAS, STRING, record
from vulnlake.session import (
    materialize,
    release_materialized,
    for_each_concurrently,
    run_concurrently,
    new_scratch_path,
)
from vulnlake.settings import Settings
from vulnlake.sources.files import Folder
from vulnlake.sources.gold import FACT_TABLE, Release
from vulnlake.sources.silver import open_silver_table
from vulnlake.sources.stores import scan_folders
from vulnlake.sources.tables import Tables

_REPAIR_PREFIX = "repair="


def run_repair(
    spark: SparkSession, silver: str, gold: str, settings: Settings = Settings()
) -> DataFrame:
    """Repair silver, correct gold, and return the fact table's changes as signed row deltas.

    If gold was not built from this silver, it is built first. Any other changes to silver since
    the last gold build are also propagated and included in the result.

    Raises:
        FileExistsError: Silver consists of plain files. Import them into a warehouse first.
        ValueError: Gold also depends on history outside the warehouse, which would be lost.
    """
    for name in SILVER_SCHEMAS:
        open_silver_table(spark, silver, name).create()
    release = Release(spark, gold)
    if len((release.built_from(FACT_TABLE) or {}).get("silver", ())) > 1:
        raise ValueError(
            f"{gold} was built from several folders; import them into {silver} first"
        )
    deduplicated = None
    if get_built_silver_positions(release, silver) is None:
        tables = Tables(spark, silver, settings=settings)
        deduplicated = with_deduplicated_graph(tables)
        publish_gold(tables, gold, reduced=deduplicated)
    repair_silver(spark, silver)
    return correct_gold(spark, silver, gold, settings, deduplicated)


def repair_silver(spark: SparkSession, silver: str) -> None:
    """Rewrite only the loads affected by the repairs in :mod:`vulnlake.operators.repairs`.

    Changes to all tables are committed as a write-ahead plan before any is applied. If a run is
    interrupted between tables, a deleted revision's child rows are indistinguishable from orphans,
    so the next call resumes the saved plan. Do not backfill between the interruption and that call.
    """
    plans_folder = _get_repair_plans_folder(spark, silver)
    last_plan_id = plans_folder.last_commit(_REPAIR_PREFIX)
    if last_plan_id:
        _apply_repair_plan(plans_folder, last_plan_id, silver)

    def read_silver(name: str) -> DataFrame:
        return open_silver_table(spark, silver, name).read()

    parent, *children = ADVISORY_TABLES
    edge_changes, changes = run_concurrently(
        spark,
        lambda: materialize(compute_edge_repairs(read_silver("dependency_relations"))),
        lambda: compute_revision_repairs(
            read_silver(parent), {name: read_silver(name) for name in children}
        ),
    )
    if not (edge_changes.isEmpty() and changes[parent].isEmpty()):
        changes["dependency_relations"] = edge_changes
        with plans_folder.creating(
            f"{_REPAIR_PREFIX}{last_plan_id + 1}", {"tables": list(changes)}
        ) as plan:
            for_each_concurrently(
                spark,
                lambda name: changes[name].write.parquet((plan / name).path),
                changes,
            )
        _apply_repair_plan(plans_folder, last_plan_id + 1, silver)
    release_materialized(edge_changes)


def read_quarantined_rows(spark: SparkSession, silver: str, name: str) -> DataFrame:
    """Return every row that repairs have removed from a table, with the reason in ``problem``."""
    plans_folder = _get_repair_plans_folder(spark, silver)
    return expand_inserts(
        invert_changes(
            _read_planned_changes(
                plans_folder,
                name,
                *range(1, plans_folder.last_commit(_REPAIR_PREFIX) + 1),
            )
        )
    )


def repair_silver_and_gold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Copy silver into the warehouse ``output``, build gold, and repair both.

    Returns each distinct fact row whose count the repair changed, with the difference as ``delta``.
    """
    root = output or new_scratch_path(spark, "warehouse")
    import_history(spark, data_dir, f"{root}/silver")
    return run_repair(spark, f"{root}/silver", f"{root}/gold", settings)


def _get_repair_plans_folder(spark: SparkSession, silver: str) -> Folder:
    return Folder(spark, f"{silver}/quarantine/repairs")


def _read_planned_changes(plans_folder: Folder, name: str, *plan_ids: int) -> DataFrame:
    commits = (plans_folder.note(f"{_REPAIR_PREFIX}{plan_id}") for plan_id in plan_ids)
    folders = [
        plans_folder / commit["folder"] / name
        for commit in commits
        if name in commit["tables"]
    ]
    schema = record(
        SILVER_SCHEMAS[name], load_id=BIGINT, problem=STRING, **{DELTA: BIGINT}
    )
    return scan_folders(plans_folder.spark, schema, folders)


def _apply_repair_plan(plans_folder: Folder, plan_id: int, silver: str) -> None:
    def apply_changes(name: str) -> None:
        changes = _read_planned_changes(plans_folder, name, plan_id).drop("problem")
        if not changes.isEmpty():
            open_silver_table(plans_folder.spark, silver, name).apply(
                changes, f"repair-{plan_id}"
            )

    for_each_concurrently(
        plans_folder.spark,
        apply_changes,
        plans_folder.note(f"{_REPAIR_PREFIX}{plan_id}")["tables"],
    )
