"""Reconcile raw feed pages with loaded records and backfill those the cursor missed."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators.recovery import find_missed_records
from vulnlake.plans.feed.job import read_landed_revisions
from vulnlake.plans.feed.loader import land_recovered_records, run_feed_load
from vulnlake.session import release_materialized, new_scratch_path
from vulnlake.settings import Settings
from vulnlake.sources.feed_state import FeedState
from vulnlake.sources.lake import Lake
from vulnlake.sources.tables import Tables, read_table

_log = logging.getLogger(__name__)


def run_recovery(
    pages: DataFrame,
    state_folder: str,
    silver: str,
    bronze: str,
    since: datetime | None = None,
    settings: Settings = Settings(),
) -> int:
    """Backfill records that arrived late or in a failed run exactly once, and return their count.

    The cursor is unchanged, and records the loader has yet to process are skipped. Recovered
    records are added to the loader's index before being written, so later loads and recoveries
    cannot duplicate them. If interrupted in between, the next run of either job finishes the write.

    Args:
        pages: Raw feed pages, including those that arrived after their run was loaded.
        state_folder: The feed loader's state folder.
        silver: A data folder containing ``advisories``. Its revisions do not count as missed.
        bronze: The bronze folder.
        since: Start of the lookback window. Defaults to the initial cursor.
        settings: Supplies ``first_cursor`` and ``whole_records``.
    """
    spark = pages.sparkSession
    since = since or settings.first_cursor
    state = FeedState(spark, state_folder)
    existing_dfs = state.index(since), read_table(spark, silver, "advisories")
    missed_records = find_missed_records(
        state.with_progress(pages), *existing_dfs, since, settings.first_cursor
    )
    if count := missed_records.count():
        state.add_recovery(missed_records)
        _log.warning("%d advisory records had been missed and are recovered", count)
    release_materialized(missed_records)
    land_recovered_records(state, bronze, settings)
    return count


def recover_missed_advisories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the feed, backfill missed records, and return all recovered records from bronze.

    Each row has the columns of a loaded record, its number of occurrences in the pages
    (``copies``), and the ``reason`` the first occurrence was missed: ``failed_run`` or ``late``.
    """
    lake = Lake.under(output or new_scratch_path(spark, "feed"))
    pages = Tables(spark, data_dir).pages
    load_settings = replace(settings, whole_records=False)
    run_feed_load(pages, lake.state, lake.bronze, load_settings)
    run_recovery(pages, lake.state, data_dir, lake.bronze, since, load_settings)
    join_keys = ["page_id", "position"]
    reasons = (
        FeedState(spark, lake.state)
        .recoveries.read()
        .select(*join_keys, "copies", "reason")
    )
    return read_landed_revisions(spark, lake.bronze).join(reasons, join_keys)
