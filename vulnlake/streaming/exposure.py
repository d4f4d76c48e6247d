"""Streaming jobs that emit findings and alerts as dependency edges and advisories arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.severity import is_severe, parse_severity
from vulnlake.operators.changes import (
    DELTA,
    invert_changes,
    consolidate_changes,
    replay_changes,
    to_changes,
)
from vulnlake.operators.dimensions import distinct_packages
from vulnlake.operators.feed import explode_page_records, parse_pages
from vulnlake.operators.findings import (
    fact_from_matches,
    filter_malformed_edges,
    match_affected_packages,
    compute_finding_changes,
)
from vulnlake.operators.history import get_current_edges
from vulnlake.operators.joins import filter_by_batch_keys, skew_join
from vulnlake.operators.nested import flatten_structs
from vulnlake.schemas import SILVER_SCHEMAS, STRING, record
from vulnlake.session import (
    create_literal_df,
    materialize,
    release_materialized,
    run_concurrently,
    new_scratch_path,
)
from vulnlake.settings import Settings
from vulnlake.sources.files import Folder
from vulnlake.sources.silver import open_silver_table
from vulnlake.sources.stores import AppendTable
from vulnlake.sources.tables import Tables, stream_table
from vulnlake.streaming.follow import TableUpdate, follow_table, read_rows_as_of_batch
from vulnlake.streaming.runner import Pace, run_foreach_batch


def stream_findings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = Pace(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Append fact rows for incoming dependency edges and return the current findings table.

    Packages are matched to advisories once, at stream startup. Edges whose parent ID is not a
    valid UUID go to ``<output>/quarantined_edges``. Both outputs are stored as signed change rows,
    so retracting an edge in silver also retracts the rows derived from it. Rerunning with the same
    ``output`` resumes from the checkpoint. If the silver table is warehouse-managed, stored
    findings are first updated to reflect any changed matches.
    """
    output = output or new_scratch_path(spark, "findings")
    table = "dependency_relations"
    matches = Tables(spark, data_dir, settings=settings).matches
    empty_changes = to_changes(create_literal_df(spark, SILVER_SCHEMAS[table], []))
    findings_schema = fact_from_matches(empty_changes, matches, [DELTA]).schema
    findings = AppendTable(spark, f"{output}/findings", findings_schema)
    quarantine = AppendTable(spark, f"{output}/quarantined_edges", empty_changes.schema)

    def write_batch(update: TableUpdate, batch_name: str) -> None:
        run_concurrently(
            spark,
            lambda: findings.append(
                fact_from_matches(update.changes, matches, [DELTA]), batch_name
            ),
            lambda: quarantine.append(
                filter_malformed_edges(update.changes), batch_name
            ),
        )

    if (edges_table := open_silver_table(spark, data_dir, table)).exists():
        last_batch_id = max(
            (int(name) for name in findings.batches() if name.isdigit()), default=-1
        )
        stored_matches = AppendTable(
            spark, f"{output}/matches", to_changes(matches).schema
        )
        _recompute_findings(
            findings,
            read_rows_as_of_batch(edges_table, Folder(spark, output), last_batch_id),
            stored_matches,
            matches,
        )
    run_foreach_batch(
        follow_table(spark, data_dir, table, output, pace), write_batch, output, pace
    )
    return replay_changes(findings.read())


def stream_advisory_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = Pace(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Alert each repository once per high or critical advisory affecting its current dependencies.

    Every parseable page is processed, with or without a cursor. Alerts are deduplicated across
    redeliveries and revisions of an advisory, and are never retracted. Returns all alerts to date.
    """
    output = output or new_scratch_path(spark, "alerts")
    tables = Tables(spark, data_dir, settings=settings)
    packages, current_edges = run_concurrently(
        spark,
        lambda: materialize(distinct_packages(tables.components)),
        lambda: materialize(
            get_current_edges(tables.relations, "repo_id", "dependency_id")
        ),
    )
    alerts = AppendTable(
        spark, f"{output}/alerts", record(repo_id=STRING, advisory_id=STRING)
    )

    def write_batch(entries: DataFrame, batch_name: str) -> None:
        affected = (
            match_affected_packages(packages, entries, settings.aliases)
            .select("dependency_id", F.col("internal_id").alias("advisory_id"))
            .distinct()
        )
        new_alerts = (
            skew_join(current_edges, affected, "dependency_id")
            .select(alerts.schema.names)
            .distinct()
        )
        if alerts.batches():
            existing_alerts = filter_by_batch_keys(
                alerts.read(), affected, "advisory_id"
            )
            new_alerts = new_alerts.join(
                existing_alerts, alerts.schema.names, "left_anti"
            )
        alerts.append(new_alerts.sortWithinPartitions("advisory_id"), batch_name)

    pages = stream_table(spark, data_dir, "advisory_pages", pace.source_options())
    run_foreach_batch(_extract_severe_entries(pages), write_batch, output, pace)
    return alerts.read()


def _recompute_findings(
    findings: AppendTable,
    edges: DataFrame,
    stored_matches: AppendTable,
    current_matches: DataFrame,
) -> None:
    """Update the findings for ``edges`` with the diff between the stored and current matches.

    Match changes are committed before the findings derived from them, so an interrupted run may
    leave those findings unwritten. They are recovered first.
    """

    def apply_match_changes(batch_name: str) -> None:
        if findings.batch(f"matches-{batch_name}") is None:
            findings.append(
                compute_finding_changes(edges, stored_matches.read([batch_name])),
                f"matches-{batch_name}",
            )

    if batch_count := len(stored_matches.batches()):
        apply_match_changes(str(batch_count))
    changes = materialize(
        consolidate_changes(
            to_changes(current_matches), invert_changes(stored_matches.read())
        )
    )
    if not changes.isEmpty():
        stored_matches.append(changes, str(batch_count + 1))
        apply_match_changes(str(batch_count + 1))
    release_materialized(changes)


def _extract_severe_entries(pages: DataFrame) -> DataFrame:
    """Return affected-package entries of active, severe advisories, each with its advisory ID."""
    is_alertable = (
        F.col("ghsa_id").isNotNull()
        & F.col("withdrawn_at").isNull()
        & is_severe(parse_severity(F.col("severity")))
    )
    fields = ["ghsa_id", "withdrawn_at", "severity", "vulnerabilities"]
    records = explode_page_records(parse_pages(pages), fields).filter(is_alertable)
    return flatten_structs(
        records.select(
            F.col("ghsa_id").alias("_parent_id"), F.inline("vulnerabilities")
        )
    )
