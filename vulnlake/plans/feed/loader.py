"""Resumable incremental loading of raw feed pages into bronze."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.feed import (
    ORIGIN_COLUMNS,
    Cursor,
    build_advisory_tables,
    incremental_load,
    with_typed_fields,
)
from vulnlake.operators.nested import assign_row_lineage
from vulnlake.operators.whole_records import (
    NAME_MAPPING_SCHEMA,
    assign_new_names,
    explode_record_nodes,
    serialize_rows,
)
from vulnlake.schemas import FEED_WRITER
from vulnlake.session import materialize, for_each_concurrently, run_concurrently
from vulnlake.settings import Settings
from vulnlake.sources.bronze import PendingLoad, commit_load
from vulnlake.sources.feed_state import PROCESSED_RECORD_SCHEMA, FeedState
from vulnlake.sources.files import Folder, encode_entry_name
from vulnlake.sources.stores import BucketedTable

_log = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def run_feed_load(
    pages: DataFrame, state_folder: str, bronze: str, settings: Settings = Settings()
) -> None:
    """Load the pages that have arrived since the last call and checkpoint the cursor.

    New records go to the bronze table ``advisories`` and its child tables. ``<state_folder>/runs``
    logs every run, including failed ones, and ``<state_folder>/undated`` stores records without a
    valid timestamp. After any interruption, the next call resumes without data loss or duplicates.

    A run with late-arriving pages is reprocessed along with all later runs, and any records not
    yet loaded are appended. A content index of loaded records deduplicates across runs. Writes are
    never rolled back: if a late page fails its run, the records already loaded for that run remain
    and the cursor resets to its position at the start of the run.

    Args:
        pages: Raw feed pages, loaded or not. Runs before the first new page may be omitted.
        state_folder: Folder for the loader's checkpoints and reports.
        bronze: The bronze folder.
        settings: Supplies ``first_cursor`` and ``whole_records``.
    """
    state = FeedState(pages.sparkSession, state_folder)
    land_recovered_records(state, bronze, settings)
    if unfinished := state.unfinished_load():
        load_id, claimed_pages = unfinished
        (first_run,) = _collect_timestamps(claimed_pages, F.min("run_at"))
        retry_pages = pages.join(claimed_pages, claimed_pages.columns, "left_semi")
        _load_runs(retry_pages, first_run, load_id, state, bronze, settings)

    finished_load_ids = state.finished_loads()
    new_pages = state.unseen(pages) if finished_load_ids else pages
    first_run, last_run = _collect_timestamps(
        new_pages, F.min("run_at"), F.max("run_at")
    )
    if first_run is not None:
        load_id = max(
            (last_run - _EPOCH) // _MICROSECOND, max([0, *finished_load_ids]) + 1
        )
        _load_runs(pages, first_run, load_id, state, bronze, settings)


def land_recovered_records(state: FeedState, bronze: str, settings: Settings) -> None:
    """Write any recovered records that are not yet in bronze."""
    for load_id in state.unfinished_recoveries():
        records = state.recoveries.read([str(load_id)]).withColumn(
            "element", F.get("listed", 0)
        )
        _land_records(records, load_id, state, bronze, settings)
        state.save(load_id)


def _load_runs(
    pages: DataFrame,
    first_run: datetime,
    load_id: int,
    state: FeedState,
    bronze: str,
    settings: Settings,
) -> None:
    """Process runs from ``first_run`` onward, skipping records written by earlier loads."""
    spark = pages.sparkSession
    in_run_range = F.col("run_at") >= first_run
    pages = pages.filter(in_run_range)
    cursor = Cursor(settings.first_cursor)
    last_reprocessed_run = None
    if state.finished_loads():
        saved_cursor_time, last_reprocessed_run = _collect_timestamps(
            state.runs(),
            F.max(F.when(~in_run_range, F.col("cursor_after"))),
            F.max(F.when(in_run_range, F.col("run_at"))),
        )
        cursor_time = saved_cursor_time or cursor.time
        cursor = Cursor(cursor_time, state.index(cursor_time))

    load, _ = run_concurrently(
        spark,
        partial(incremental_load, pages, cursor),
        partial(state.claim, pages, load_id),
    )
    new_records = load.with_outcome("loaded", "undated")
    if last_reprocessed_run:
        _log.warning(
            "the feed run of %s has gained pages and is judged again", first_run
        )
        processed_records = state.read("records", PROCESSED_RECORD_SCHEMA).filter(
            in_run_range
        )
        new_records = materialize(
            new_records.join(processed_records, list(ORIGIN_COLUMNS), "left_anti")
        )

    loaded, undated = (
        new_records.filter(F.col("outcome") == name) for name in ("loaded", "undated")
    )
    reports = {
        "runs": load.run_log().withColumn("load_id", F.lit(load_id).cast("bigint")),
        "records": new_records.select(PROCESSED_RECORD_SCHEMA.names),
        "undated": undated.select(
            *ORIGIN_COLUMNS, F.to_json("element").alias("record")
        ),
    }
    failed_run_count, *_ = run_concurrently(
        spark,
        load.runs.filter(F.col("bad_pages") > 0).count,
        partial(_land_records, loaded, load_id, state, bronze, settings),
        *(partial(state.report, name, df, load_id) for name, df in reports.items()),
    )
    state.save(load_id)
    if failed_run_count:
        _log.warning("%d feed runs had bad pages and loaded nothing", failed_run_count)


def _land_records(
    records: DataFrame, load_id: int, state: FeedState, bronze: str, settings: Settings
) -> None:
    write_records = (
        partial(_write_full_records, state, load_id)
        if settings.whole_records
        else _write_declared_fields
    )
    commit_load(
        Folder(records.sparkSession, bronze),
        load_id,
        FEED_WRITER,
        partial(write_records, records),
    )


def _write_declared_fields(records: DataFrame, landing: PendingLoad) -> None:
    tables = build_advisory_tables(with_typed_fields(records))
    for_each_concurrently(
        records.sparkSession, lambda name: landing.write(tables[name], name), tables
    )


def _write_full_records(
    state: FeedState, load_id: int, records: DataFrame, landing: PendingLoad
) -> None:
    nodes = explode_record_nodes(assign_row_lineage(records, ORIGIN_COLUMNS))
    existing_names = state.read("names", NAME_MAPPING_SCHEMA).distinct()
    new_names = materialize(assign_new_names(nodes, "advisories", existing_names))
    state.report("names", new_names, load_id)
    lines = BucketedTable(
        serialize_rows(nodes, existing_names.union(new_names)), "table_name"
    )

    def write_table(table: str) -> None:
        landing.write_lines(lines.part(table), encode_entry_name(table))

    table_names = lines.rows.select("table_name").distinct()
    for_each_concurrently(
        records.sparkSession,
        write_table,
        (name for (name,) in table_names.toLocalIterator()),
    )


def _collect_timestamps(df: DataFrame, *aggregates: Column) -> list[datetime | None]:
    """Collect timestamp aggregates in UTC, using epoch microseconds to avoid the local time zone."""
    epoch_micros = df.select(*map(F.unix_micros, aggregates)).first()
    return [
        None if micros is None else _EPOCH + micros * _MICROSECOND
        for micros in epoch_micros
    ]
