"""Tests that no record is ingested twice, regardless of page, load and recovery order."""

from __future__ import annotations

import itertools
import json
from collections import Counter
from random import Random

import pytest

from tests.support import rows
from tests.support.bucket import get_bucket_uri
from tests.support.comparison import to_multiset
from vulnlake.plans.feed.job import read_landed_revisions
from vulnlake.plans.feed.loader import run_feed_load
from vulnlake.plans.feed.recovery import recover_missed_advisories, run_recovery
from vulnlake.session import for_each_concurrently
from vulnlake.sources.bronze import PendingLoad
from vulnlake.sources.feed_state import FeedState
from vulnlake.sources.files import Folder
from vulnlake.sources.lake import Lake
from vulnlake.sources.tables import Tables


def make_page(page_id, run_day, *days, status=200):
    records = [
        rows.make_feed_record(f"GHSA-{day}", rows.at(day), ("npm", "a", None))
        for day in days
    ]
    return rows.make_feed_page(page_id, rows.at(run_day), records, status)


class RecoveryHarness:
    """Write feed pages and run the load or recovery job over all pages written so far."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.lake = Lake.under(get_bucket_uri(spark, folder))
        self.data_dir = rows.write_tables(folder, advisories=[])

    def pages(self, *new_pages):
        rows.write_tables(self.folder, advisory_pages=list(new_pages))
        return Tables(self.spark, self.data_dir).pages

    def load(self, *new_pages):
        run_feed_load(self.pages(*new_pages), self.lake.state, self.lake.bronze)

    def recover(self, *new_pages):
        return run_recovery(
            self.pages(*new_pages), self.lake.state, self.data_dir, self.lake.bronze
        )

    def days(self):
        revisions = read_landed_revisions(self.spark, self.lake.bronze).collect()
        assert all(row.vulnerability_count == 1 for row in revisions)
        return sorted(int(row.ghsa_id.removeprefix("GHSA-")) for row in revisions)


def test_records_are_ingested_exactly_once_in_any_arrival_order(spark, tmp_path):
    first = make_page(1, 30, 10)
    second = make_page(2, 31, 15, 20)
    late = make_page(3, 30, 15)
    scenarios = {
        "late page": [("load", first, second), ("load", late)],
        "late run": [("load", second), ("load", first, late)],
        "recovered first": [("load", first), ("recover", late), ("load", second)],
        "recovery before any load": [("recover", first, second), ("load", late)],
    }

    def run_scenario(name):
        harness = RecoveryHarness(spark, tmp_path / name.replace(" ", "-"))
        for job, *new_pages in scenarios[name]:
            getattr(harness, job)(*new_pages)
        assert harness.days() == [10, 15, 20], name

    for_each_concurrently(spark, run_scenario, scenarios)


def test_no_duplicates_across_runs_in_random_arrival_order(spark, tmp_path):
    def run_scenario(seed):
        rng = Random(seed)
        harness = RecoveryHarness(spark, tmp_path / str(seed))
        days_by_run = [rng.sample(range(1, 8), 4) for _ in range(3)]
        pages = [
            make_page(n, 30 + n // 2, *days_by_run[n // 2][n % 2 :: 2])
            for n in range(6)
        ]
        rng.shuffle(pages)
        for batch in itertools.batched(pages, 2):
            rng.choice([harness.load, harness.load, harness.recover])(*batch)
        harness.load()
        harness.recover()
        assert harness.days() == sorted(set(itertools.chain(*days_by_run))), seed

    for_each_concurrently(spark, run_scenario, range(4))


def test_interrupted_recovery_is_invisible_to_readers_and_commits_once(
    spark, tmp_path, monkeypatch
):
    harness = RecoveryHarness(spark, tmp_path)
    harness.load(
        make_page(1, 30, 10), make_page(2, 31, 5, 12), make_page(3, 31, status=503)
    )
    state = FeedState(spark, harness.lake.state)
    cursors = to_multiset(state.runs())
    original_write = PendingLoad.write

    def write_parents_only(pending_load, records, table):
        if table != "advisories":
            raise InterruptedError
        original_write(pending_load, records, table)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PendingLoad, "write", write_parents_only)
        patch.setattr(Folder, "remove_own", lambda folder: False)
        harness.recover()
    assert any(tmp_path.glob("bronze/advisories/-1.*/part-*")) and harness.days() == [
        10
    ]

    assert harness.recover(make_page(4, 32, 12, 13)) == 0
    assert (harness.days(), to_multiset(state.runs())) == ([5, 10, 12], cursors)
    harness.load()
    assert harness.days() == [5, 10, 12, 13]


def test_deduplicates_by_value_when_json_exceeds_parser_limits(spark, tmp_path):
    def nest(inner):
        return '{"a":[' * 1200 + inner + "]}" * 1200

    duplicate_groups = [
        ["7", "7e0", "0.70E+1"],
        ["1e999", "10e998", "1" + "0" * 999],
        ["2e999"],
        ["1" * 1500],
        ["1" * 1499 + "2"],
        [nest('{"x": 1e1, "y": 2, "z": null}'), nest('{"y": 2, "x": 10}')],
        [nest('{"x": 11, "y": 2}')],
    ]
    record_prefix = json.dumps(rows.make_feed_record(None, rows.at(1)))[:-1]
    values = [value for group in duplicate_groups for value in group]
    bodies = (f'[{record_prefix}, "extra": {value}}}]' for value in values)
    pages = [
        rows.make_feed_page(page_id, rows.at(31), body)
        for page_id, body in enumerate(bodies)
    ]
    existing_advisory = {
        "_row_id": "r",
        "ghsa_id": "GHSA-2",
        "summary": "",
        "updated_at": rows.at(2),
    }
    pages += [make_page(100, 30, 10), make_page(101, 31, 2, -1)]
    data_dir = rows.write_tables(
        tmp_path, advisory_pages=pages, advisories=[existing_advisory]
    )
    recovered_df = recover_missed_advisories(spark, data_dir).select(
        "page_id", "copies", "reason"
    )
    assert to_multiset(recovered_df) == Counter(
        (values.index(group[0]), len(group), "late") for group in duplicate_groups
    )
