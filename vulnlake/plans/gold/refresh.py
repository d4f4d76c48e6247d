"""Refresh the fact table incrementally by appending signed deltas instead of rebuilding it.

The fact table joins edges to matches, so its delta is the changed edges joined to all matches, plus
the old edges joined to the changed matches. Loads can arrive late, so timestamps alone cannot
identify new rows. Each refresh therefore checkpoints its edge read progress and its match changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnlake.operators.changes import (
    DELTA,
    get_retractions_with_age,
    invert_changes,
    consolidate_changes,
    replay_changes,
    filter_retractions,
    to_changes,
)
from vulnlake.operators.findings import fact_changes, fact_from_matches
from vulnlake.operators.joins import filter_by_batch_keys, skew_join
from vulnlake.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    SILVER_SCHEMAS,
    STRING,
    TIMESTAMP,
    record,
)
from vulnlake.session import (
    create_literal_df,
    materialize,
    for_each_concurrently,
    run_concurrently,
    new_scratch_path,
)
from vulnlake.settings import Settings
from vulnlake.sources.files import Folder, CommitMetadata
from vulnlake.sources.loads import LoadTable
from vulnlake.sources.silver import open_silver_table
from vulnlake.sources.stores import scan_folders
from vulnlake.sources.tables import Tables, read_table, list_table_files

# Default schedule: two month-start cutoffs, then an unbounded refresh.
MONTHLY_CUTOFFS = (
    datetime(2026, 5, 1, tzinfo=UTC),
    datetime(2026, 6, 1, tzinfo=UTC),
    None,
)

_EDGES_TABLE = "dependency_relations"
_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
_MAX_LISTED_FILES = 10_000
_EDGE_FILE_SCHEMA = record(
    file=STRING, stamp=BIGINT, newest=TIMESTAMP, rows=BIGINT, is_finished=BOOLEAN
)


class RetractionError(RuntimeError):
    """Processed rows were deleted from a source file, with no change log to identify them."""


class RefreshCommit(NamedTuple):
    """A committed refresh covering the rows dated before the cutoff ``reach``."""

    folder: Folder
    reach: datetime
    note: CommitMetadata


class EdgeChanges(NamedTuple):
    """The edge inputs and checkpoint state for one refresh.

    Attributes:
        old: Edges already reflected in the fact table.
        changes: Signed deltas that bring ``old`` up to the current cutoff.
        note: Checkpoint metadata recording read progress for the next refresh.
        tables: Checkpoint state that must be stored as tables.
    """

    old: DataFrame
    changes: DataFrame
    note: CommitMetadata
    tables: dict[str, DataFrame]


def refresh_fact_incrementally(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime | None] = MONTHLY_CUTOFFS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Refresh the fact table in ``output`` once per cutoff and return it with ``refresh_no``.

    Each refresh covers the edges and revisions dated before its cutoff, or all of them if ``None``.
    """
    tables = Tables(spark, data_dir, settings=settings)
    edges = open_silver_table(spark, data_dir, _EDGES_TABLE)
    if edges.exists():
        get_edge_changes = partial(_get_changes_from_log, edges)
    else:
        files = materialize(list_table_files(spark, data_dir, _EDGES_TABLE))
        get_edge_changes = partial(
            _get_changes_from_files,
            files,
            read_table(spark, data_dir, _EDGES_TABLE, with_file=True),
        )
    matches = tables.matches_with(tables.advisories, keep=["updated_at"])
    fact = IncrementalFactTable(
        Folder(spark, output or new_scratch_path(spark, "fact")),
        get_edge_changes,
        matches,
    )
    for cutoff in cutoffs:
        fact.refresh(cutoff)
    return fact.read()


class IncrementalFactTable:
    """A fact table stored as a series of refreshes, each committed atomically with its checkpoint.

    Args:
        folder: Where the refreshes are stored.
        get_edge_changes: Returns edge changes given the last refresh (if any) and the next cutoff.
        matches: All matches, each with the ``updated_at`` of its revision.
    """

    def __init__(
        self,
        folder: Folder,
        get_edge_changes: Callable[[RefreshCommit | None, datetime], EdgeChanges],
        matches: DataFrame,
    ) -> None:
        self._folder = folder
        self._news = get_edge_changes
        self._matches = matches

    def read(self) -> DataFrame:
        """Return the findings from all committed refreshes, excluding those later retracted."""
        empty_edges = create_literal_df(
            self._folder.spark, SILVER_SCHEMAS[_EDGES_TABLE], []
        )
        fact_schema = fact_from_matches(empty_edges, self._matches).schema
        schema = record(fact_schema, refresh_no=INT, **{DELTA: BIGINT})
        return replay_changes(self._saved("findings", schema))

    def refresh(self, cutoff: datetime | None) -> None:
        """Append new findings and retract those that no longer apply.

        A cutoff earlier than the last one is a no-op. Repeating the last cutoff commits a new
        refresh only if the inputs have changed.

        Raises:
            RetractionError: The edges are plain files, and processed rows were deleted from one.
        """
        spark = self._folder.spark
        commits = self._refreshes()
        reach = cutoff or _MAX_TIMESTAMP
        last = commits[-1] if commits else None
        if last and reach < last.reach:
            return
        matches = self._matches.filter(_before("updated_at", reach))
        old_matches = self._saved("matches", to_changes(matches).schema)
        edges, match_changes = run_concurrently(
            spark,
            lambda: self._news(last, reach),
            lambda: materialize(
                consolidate_changes(to_changes(matches), invert_changes(old_matches))
            ),
        )
        if (
            last
            and reach == last.reach
            and match_changes.isEmpty()
            and edges.changes.isEmpty()
        ):
            return

        refresh_no = F.lit(len(commits) + 1).alias("refresh_no")
        changes = fact_changes(edges.old, edges.changes, matches, match_changes)
        if last and not all(
            filter_retractions(df).isEmpty() for df in (match_changes, edges.changes)
        ):
            changes = materialize(consolidate_changes(changes))
            inserts = changes.filter(F.col(DELTA) > 0).select("*", refresh_no)
            findings = inserts.unionByName(
                get_retractions_with_age(self.read(), changes, "refresh_no")
            )
        else:
            findings = changes.select("*", refresh_no)
        outputs = {"findings": findings, "matches": match_changes, **edges.tables}
        metadata = {"reach": reach.isoformat(), **edges.note}
        with self._folder.creating(
            f"refresh={len(commits) + 1}", metadata
        ) as staging_folder:
            for_each_concurrently(
                spark,
                lambda name: outputs[name].write.parquet((staging_folder / name).path),
                outputs,
            )

    def _refreshes(self) -> list[RefreshCommit]:
        refresh_numbers = range(1, self._folder.last_commit("refresh=") + 1)
        return [
            RefreshCommit(
                self._folder / metadata["folder"],
                datetime.fromisoformat(metadata["reach"]),
                metadata,
            )
            for metadata in (
                self._folder.note(f"refresh={number}") for number in refresh_numbers
            )
        ]

    def _saved(self, table_name: str, schema: StructType) -> DataFrame:
        folders = [refresh.folder / table_name for refresh in self._refreshes()]
        return scan_folders(self._folder.spark, schema, folders)


def _get_changes_from_log(
    edges: LoadTable, last: RefreshCommit | None, reach: datetime
) -> EdgeChanges:
    """Read the edge changes since the last refresh from a warehouse table's change log."""
    position = edges.position()
    before_cutoff = _before("detected_at", reach)
    last_position = last.note["position"] if last else 0
    before_last_cutoff = _before("detected_at", last.reach) if last else before_cutoff
    changes = edges.changes(last_position, position).filter(before_last_cutoff)
    if last and reach > last.reach:
        changes = changes.union(
            to_changes(edges.read(position).filter(before_cutoff & ~before_last_cutoff))
        )
    return EdgeChanges(
        edges.read(last_position).filter(before_last_cutoff),
        changes,
        {"position": position},
        {},
    )


def _get_changes_from_files(
    files: DataFrame, edges: DataFrame, last: RefreshCommit | None, reach: datetime
) -> EdgeChanges:
    """Find new edges using per-file checkpoints, skipping unchanged, fully processed files.

    Args:
        files: Each ``file`` with its ``stamp``, listed before the edges were opened.
        edges: All edges, each with its source ``file``.
        last: The last committed refresh, if any.
        reach: The cutoff of the next refresh.
    """
    checkpoint_folders = [last.folder / "edge_files"] if last else []
    last_progress = scan_folders(
        edges.sparkSession, _EDGE_FILE_SCHEMA, checkpoint_folders
    )
    completed_files = last_progress.filter("is_finished").join(
        files, ["file", "stamp"], "left_semi"
    )
    pending_files = materialize(files.join(completed_files, "file", "left_anti"))
    # Filtering on a literal list of file names lets the scan prune all other files.
    pending_edges = filter_by_batch_keys(
        edges, pending_files, "file", _MAX_LISTED_FILES
    )
    is_old = (F.col("detected_at") <= F.col("newest")).eqNullSafe(True)
    flagged_edges = skew_join(
        pending_edges, last_progress.select("file", "newest"), "file", "left"
    ).withColumns({"is_old": is_old, "is_due": _before("detected_at", reach)})
    progress = _compute_file_progress(
        flagged_edges,
        pending_files,
        last_progress.join(completed_files, "file", "left_anti"),
    )
    old_edges = skew_join(edges, last_progress.select("file", "newest"), "file").filter(
        is_old
    )
    return EdgeChanges(
        old_edges if last else edges.limit(0),
        to_changes(flagged_edges.filter("is_due AND NOT is_old")),
        {},
        {"edge_files": completed_files.unionByName(progress.drop("old_rows"))},
    )


def _compute_file_progress(
    edges: DataFrame, pending_files: DataFrame, last_progress: DataFrame
) -> DataFrame:
    """Compute each pending file's next checkpoint and verify its previously processed row count."""
    file_stats = edges.groupBy("file").agg(
        F.max(F.when(F.col("is_due"), F.col("detected_at"))).alias("newest"),
        F.count_if("is_due").alias("rows"),
        F.bool_and("is_due").alias("is_finished"),
        F.count_if("is_old").alias("old_rows"),
    )
    empty_file_defaults = {"rows": 0, "is_finished": True, "old_rows": 0}
    files = materialize(
        pending_files.join(file_stats, "file", "left").fillna(empty_file_defaults)
    )
    expected_counts = last_progress.filter("rows > 0").select("file", "rows")
    if not expected_counts.exceptAll(files.select("file", "old_rows")).isEmpty():
        raise RetractionError("edges that are in the fact are no longer in their files")
    return files


def _before(timestamp_column: str, reach: datetime) -> Column:
    return F.lit(True) if reach == _MAX_TIMESTAMP else F.col(timestamp_column) < reach
