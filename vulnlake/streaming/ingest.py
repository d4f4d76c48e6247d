"""Incrementally ingest bronze files into silver as they land."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vulnlake.operators.feed import with_child_counts
from vulnlake.operators.joins import skew_join
from vulnlake.operators.lines import accepted, validate_lines, rejected
from vulnlake.schemas import SILVER_SCHEMAS
from vulnlake.session import cached
from vulnlake.sources.silver import (
    append_silver,
    open_backfilled_files_table,
    quarantine_table,
    open_silver_table,
)
from vulnlake.sources.tables import Tables
from vulnlake.streaming.runner import (
    NotificationStream,
    Pace,
    await_all,
    start_foreach_batch,
)
from vulnlake.streaming.watch import stream_bronze_files


def stream_to_silver(
    lines: DataFrame | NotificationStream[DataFrame],
    silver: str,
    table: str,
    *,
    source: str = "bronze",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that appends valid lines to a silver table and quarantines invalid ones.

    Args:
        lines: A stream with ``folder``, ``file_name``, ``load_id`` and ``line`` columns.
        silver: The silver directory, which also holds the stream's checkpoint.
        table: The target table name.
        source: The stream name. Must be unique among streams that write to the same table.
        pace: Trigger settings that control whether the query keeps running.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        qualified_batch_name = f"{source}-{batch_name}"
        backfilled_files = open_backfilled_files_table(spark, silver, table)
        if backfilled_files.batches():
            batch_df = skew_join(
                batch_df, backfilled_files.read(), "file_name", "left_anti"
            )
        with cached(validate_lines(batch_df, table)) as validated_df:
            append_silver(accepted(validated_df), silver, table, qualified_batch_name)
            quarantine_table(spark, silver, table).append(
                rejected(validated_df), qualified_batch_name
            )

    return start_foreach_batch(
        lines, write_batch, f"{silver}/checkpoints/{source}/{table}", pace
    )


def resume_ingest(
    spark: SparkSession,
    bronze: str,
    silver: str,
    tables: Iterable[str] = tuple(SILVER_SCHEMAS),
    *,
    pace: Pace = Pace(),
) -> None:
    """Ingest all unprocessed bronze files into silver, regardless of arrival order or age.

    Each table runs as an independent stream, so child rows may be ingested before their parents.
    """

    def start_query(table: str) -> StreamingQuery:
        open_silver_table(spark, silver, table).create()
        lines = stream_bronze_files(
            spark, bronze, table, f"{silver}/ledgers/{table}", pace
        )
        return stream_to_silver(lines, silver, table, pace=pace)

    await_all(map(start_query, tables))


def ingested_advisories(spark: SparkSession, silver: str) -> DataFrame:
    """Return each advisory revision in silver with counts of its child rows ingested so far."""
    tables = Tables(spark, silver)
    revisions = tables.advisories.drop("published_at", "withdrawn_at", "description")
    child_tables = {
        "cwe_rows": tables.cwes,
        "vulnerability_rows": tables.vulnerabilities,
    }
    return with_child_counts(revisions, child_tables)
