"""Tests for the feed loader's cursor across incremental loads and interruptions."""

from __future__ import annotations

import json

import pytest

from tests.support import rows, story
from tests.support.comparison import assert_same_rows, to_multiset, run_reference_sql
from vulnlake.plans.feed import job
from vulnlake.plans.feed.loader import run_feed_load
from vulnlake.sources.bronze import PendingLoad
from vulnlake.sources.feed_state import FeedState
from vulnlake.sources.landed import read_advisory_pages


def test_incremental_load_by_run_matches_full_load(
    spark, awkward_rows, awkward_dir, tmp_path
):
    pages = awkward_rows["advisory_pages"]
    for run_at in sorted({page["run_at"] for page in pages}):
        data_dir = rows.write_tables(
            tmp_path, advisory_pages=[p for p in pages if p["run_at"] == run_at]
        )
        job.load_advisory_feed(spark, data_dir, data_dir)

    replayed_df = job.load_advisory_feed(spark, data_dir, data_dir)
    assert_same_rows(replayed_df, run_reference_sql(awkward_dir, "load_advisory_feed"))
    expected_log = run_reference_sql(awkward_dir, "advisory_cursor_log")
    assert_same_rows(FeedState(spark, f"{tmp_path}/state").runs(), expected_log)
    assert spark.read.parquet(f"{tmp_path}/state/undated").count() == sum(
        expected_log["undated"].to_pylist()
    )


@pytest.mark.parametrize("stop", ["between tables", "before the cursor"])
def test_interrupted_load_is_exactly_once_when_new_runs_arrive(
    spark, tmp_path, monkeypatch, stop
):
    original_write = PendingLoad.write

    def interrupt(*args):
        raise InterruptedError

    def write_parents_only(pending_load, records, table):
        (original_write if table == "advisories" else interrupt)(
            pending_load, records, table
        )

    data_dir = rows.write_tables(tmp_path, advisory_pages=[story.FIRST_RUN_PAGE])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if stop == "between tables":
            patch.setattr(PendingLoad, "write", write_parents_only)
        patch.setattr(FeedState, "save", interrupt)
        job.load_advisory_feed(spark, data_dir, data_dir)

    rows.write_tables(tmp_path, advisory_pages=[story.SECOND_RUN_PAGE])
    loaded_df = job.load_advisory_feed(spark, data_dir, data_dir)
    assert to_multiset(loaded_df.select("ghsa_id", "vulnerability_count")) == {
        ("GHSA-1", 2): 1,
        ("GHSA-2", 1): 2,
        ("GHSA-3", 3): 1,
        ("GHSA-4", 2): 1,
        ("GHSA-5", 0): 1,
    }
    cursors = to_multiset(
        FeedState(spark, f"{tmp_path}/state").runs().select("run_at", "cursor_after")
    )
    assert max(cursors) == (rows.at(11), rows.at(4))


def test_incremental_load_by_page_matches_full_load(spark, tmp_path):
    def make_page(page_number, run_day, *days):
        records = [rows.make_feed_record(f"GHSA-{day}", rows.at(day)) for day in days]
        return rows.make_feed_page(
            page_number,
            rows.at(run_day),
            [*records, rows.make_feed_record("undated", None)],
        )

    for batch in (
        [make_page(1, 10, 5)],
        [make_page(2, 10, 2, 6), make_page(3, 11, 6, 8)],
        [make_page(4, 10, 1, 6)],
    ):
        data_dir = rows.write_tables(tmp_path, advisory_pages=batch)
        loaded_df = job.load_advisory_feed(spark, data_dir, data_dir)
    assert_same_rows(loaded_df, run_reference_sql(data_dir, "load_advisory_feed"))
    runs_df = FeedState(spark, f"{tmp_path}/state").runs()
    assert_same_rows(runs_df, run_reference_sql(data_dir, "advisory_cursor_log"))
    assert spark.read.parquet(f"{tmp_path}/state/undated").count() == 4


def test_late_arriving_failed_page_rolls_back_cursor(spark, tmp_path):
    newer, older = (
        rows.make_feed_record(f"GHSA-{day}", rows.at(day)) for day in (5, 2)
    )
    retry_batch = [
        rows.make_feed_page(2, rows.at(10), "", 503),
        rows.make_feed_page(3, rows.at(11), [newer, older]),
    ]
    for batch in ([rows.make_feed_page(1, rows.at(10), [newer])], retry_batch):
        data_dir = rows.write_tables(tmp_path, advisory_pages=batch)
        loaded_df = job.load_advisory_feed(spark, data_dir, data_dir)
    assert to_multiset(loaded_df.select("ghsa_id")) == {("GHSA-5",): 1, ("GHSA-2",): 1}


def test_loads_records_from_pages_exceeding_json_parser_limits(spark, tmp_path):
    run_dir = tmp_path / "pages" / "20260201T000000Z"
    run_dir.mkdir(parents=True)
    for page_number, oversized_value in enumerate(
        ["9" * 1001, "[" * 1000 + "]" * 1000]
    ):
        record = json.dumps(
            rows.make_feed_record(
                f"GHSA-{page_number}", rows.at(1), cvss={"score": 7.5}
            )
        )
        (run_dir / f"{page_number}.json").write_text(
            f'[{record}, {record[:-1]}, "x": {oversized_value}}}]'
        )
    pages_df = read_advisory_pages(spark, f"{tmp_path}/pages")
    run_feed_load(pages_df, f"{tmp_path}/state", f"{tmp_path}/bronze")
    loaded_df = job.read_landed_revisions(spark, f"{tmp_path}/bronze").select(
        "ghsa_id", "cvss__score"
    )
    assert to_multiset(loaded_df) == {("GHSA-0", 7.5): 2, ("GHSA-1", 7.5): 2}
