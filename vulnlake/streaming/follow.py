"""Read a silver table as a change feed of signed rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.changes import to_changes
from vulnlake.sources.files import Folder
from vulnlake.sources.loads import LoadTable
from vulnlake.sources.silver import open_silver_table
from vulnlake.sources.tables import stream_table
from vulnlake.streaming.runner import NotificationStream, Pace


class TableUpdate(NamedTuple):
    """The changes to a table in one micro-batch.

    Attributes:
        changes: The batch's signed change rows.
        whole: A full snapshot of the table after the batch, set only if the batch may contain
            retractions. Min and max aggregates are not invertible and are recomputed from it.
    """

    changes: DataFrame
    whole: DataFrame | None = None


def follow_table(
    spark: SparkSession,
    silver: str,
    table_name: str,
    output: str,
    trigger: Pace = Pace(),
) -> NotificationStream[TableUpdate]:
    """Stream each change to a silver table exactly once, tracking progress in ``output``.

    A warehouse-managed table is read through its commit log, so a replaced load produces
    retractions and a compaction produces no changes. A plain file table is append-only.
    """
    table = open_silver_table(spark, silver, table_name)
    output_dir = Folder(spark, output)
    if not table.exists():
        file_stream = stream_table(spark, silver, table_name, trigger.source_options())
        return NotificationStream(
            file_stream, lambda batch_df, _: TableUpdate(to_changes(batch_df))
        )

    def read_batch(log_entries: DataFrame, batch_name: str) -> TableUpdate:
        # Spark may deliver log entries with the same modification time in any order, so a batch
        # covers everything up to its highest entry number. Persist that position first so that a
        # replay covers the same range.
        start_position, end_position = (
            _get_position_after_batch(output_dir, int(batch_name) - lag)
            for lag in (1, 0)
        )
        if not end_position:
            (max_position,) = log_entries.select(F.max("number")).first()
            end_position = max(start_position, max_position or table.position())
            _marker(output_dir, int(batch_name)).write_marker(
                {"position": end_position}
            )
        changes = table.changes(start_position, end_position).drop("load_id")
        if start_position and table.replacements(start_position, end_position):
            return TableUpdate(changes, table.read(end_position).drop("load_id"))
        return TableUpdate(changes)

    return NotificationStream(table.log_stream(trigger.files_at_once), read_batch)


def read_rows_as_of_batch(
    table: LoadTable, output_dir: Folder, batch_id: int
) -> DataFrame:
    """Return the table snapshot seen by the job in ``output_dir`` as of the end of ``batch_id``."""
    return table.read(_get_position_after_batch(output_dir, batch_id)).drop("load_id")


def _get_position_after_batch(output_dir: Folder, batch_id: int) -> int:
    return (_marker(output_dir, batch_id).read_marker() or {}).get("position", 0)


def _marker(output_dir: Folder, batch_id: int) -> Folder:
    return output_dir / "positions" / str(batch_id)
