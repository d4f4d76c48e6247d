"""End-to-end tests for CLI runs and failure recovery. The truncated JSON line is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import rows, story
from tests.support.bucket import get_bucket_uri
from tests.support.comparison import to_multiset, run_reference_sql
from vulnlake.cli import main
from vulnlake.plans.crawl.job import failed_fetches
from vulnlake.plans.gold import end_to_end
from vulnlake.schemas import SILVER_SCHEMAS
from vulnlake.sources.gold import FACT_TABLE, read_gold
from vulnlake.sources.lake import Lake
from vulnlake.sources.tables import read_table

# By crawl depth: components, edges, repositories, dependencies, findings, distinct scan IDs,
# and findings with a patch.
EXPECTED_ROW_COUNTS = {
    1: (8, 7, 1, 6, 7, 4, 4),
    2: (12, 9, 2, 8, 8, 5, 5),
    3: (14, 10, 3, 9, 10, 6, 6),
}


def landed(base_dir, depth=None):
    return rows.write_tables(
        base_dir / "landed",
        crawl_requests=[rows.make_crawl_request(1, "acme/app", depth)],
        dependency_snapshots=story.SNAPSHOTS,
        advisory_pages=[story.FIRST_RUN_PAGE],
    )


def sizes(spark, root):
    lake = Lake.under(str(root))
    fact_df = read_gold(spark, lake.gold, FACT_TABLE)
    return (
        *(
            read_table(spark, lake.silver, name).count()
            for name in ("components", "dependency_relations")
        ),
        *(
            read_gold(spark, lake.gold, name).count()
            for name in ("dim_repository", "dim_dependency")
        ),
        *fact_df.select(
            F.count("*"), F.count_distinct("scan_id"), F.sum("has_patch")
        ).first(),
    )


def inject_stage_failure(monkeypatch, stage):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError(stage)

    monkeypatch.setattr(end_to_end, stage, raise_interrupted)


def test_scan_interrupted_after_each_stage_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    data_dir = landed(tmp_path)
    for stage in ("resume_ingest", "publish_gold"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_stage_failure(patch, stage)
            end_to_end.scan_raw_to_gold(spark, data_dir, str(tmp_path))
    result_df = end_to_end.scan_raw_to_gold(spark, data_dir, str(tmp_path))

    assert sizes(spark, tmp_path) == EXPECTED_ROW_COUNTS[2]
    assert {path.name for path in tmp_path.glob("bronze/[!_]*")} == set(SILVER_SCHEMAS)
    assert set(to_multiset(result_df.drop("repo_id", "max_score"))) == {
        ("GHSA-1", "moderate", "app", 4, 2),
        ("GHSA-2", "low", "app", 1, 0),
        ("GHSA-3", "critical", "app", 2, 2),
        ("GHSA-4", "high", "liba", 1, 1),
    }
    timestamps_df = spark.table(FACT_TABLE).select("date_id", "detected_at")
    assert to_multiset(timestamps_df) == {
        (20260301, story.FETCHED_AT.replace(microsecond=123000)): 8
    }
    failures_df = failed_fetches(spark, Lake.under(str(tmp_path))).read()
    assert to_multiset(failures_df) == {(1, "acme/checkout", 2, "failed"): 1}


def test_individual_cli_commands_load_raw_files_into_object_store(spark, tmp_path):
    (tmp_path / "snapshots.jsonl").write_text(
        "\n".join([*map(rows.json_line, story.SNAPSHOTS), '{"cut'])
    )
    run_dir = tmp_path / "pages" / "20260111T000000Z"
    run_dir.mkdir(parents=True)
    (run_dir / "1.json").write_text(story.FIRST_RUN_PAGE["body"])
    (run_dir / "2.json").write_text("[]")

    root = get_bucket_uri(spark, tmp_path)
    warehouse_option = f"--warehouse {root}"
    for command in (
        f"crawl {warehouse_option} --load-id 7 --repository acme app --depth 3 "
        f"--snapshot-files {tmp_path}/snapshots.jsonl",
        f"load-feed {warehouse_option} --page-files {tmp_path}/pages",
        f"ingest {warehouse_option}",
        f"recover {warehouse_option} --page-files {tmp_path}/pages",
        f"compact {warehouse_option} --target-rows 4",
        f"backfill {warehouse_option}",
        f"build-gold --silver {root}/silver --gold {root}/gold",
        f"correct-gold {warehouse_option}",
        f"query open_findings --data {tmp_path}/silver --save {tmp_path}/open",
    ):
        assert main(command.split()) == 0
    assert sizes(spark, tmp_path) == EXPECTED_ROW_COUNTS[3]
    assert spark.read.parquet(f"{tmp_path}/open").count() == 6
    assert main(["sql", "SELECT * FROM dim_date", "--gold", f"{tmp_path}/gold"]) == 0


def test_sync_incrementally_updates_warehouse_after_scan(spark, tmp_path):
    path_options = f"--warehouse {tmp_path} --data {landed(tmp_path, depth=0)}"
    assert main(f"scan {path_options} --load-id 1".split()) == 0
    assert sizes(spark, tmp_path) == EXPECTED_ROW_COUNTS[1]

    rows.write_tables(tmp_path / "landed", advisory_pages=[story.SECOND_RUN_PAGE])
    assert main(f"sync {path_options}".split()) == 0
    id_suffixes = sorted(
        row.advisory_id[-1] for row in spark.table("dim_advisory").collect()
    )
    assert ("".join(id_suffixes), spark.table(FACT_TABLE).count()) == ("122345", 8)


def test_failed_run_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            f"crawl --warehouse {tmp_path} --load-id 1 --data {tmp_path}/absent".split()
        )
        == 1
    )


def test_sync_is_resumable_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_stage_failure(patch, "resume_ingest")
        end_to_end.sync_advisories(spark, awkward_dir, str(tmp_path))
    first_df = end_to_end.sync_advisories(spark, awkward_dir, str(tmp_path))
    second_df = end_to_end.sync_advisories(spark, awkward_dir, str(tmp_path))
    assert (
        to_multiset(first_df)
        == to_multiset(second_df)
        == to_multiset(run_reference_sql(awkward_dir, "sync_advisories"))
    )
    assert to_multiset(read_gold(spark, f"{tmp_path}/gold", FACT_TABLE)) == to_multiset(
        second_df.drop("is_new")
    )
    assert set(first_df.inputFiles()) == set(second_df.inputFiles())


@pytest.mark.parametrize("route", ["load-feed ingest", "load-feed backfill ingest"])
def test_record_with_null_summary_reaches_silver_with_or_without_backfill(
    spark, tmp_path, route
):
    page = rows.make_feed_page(
        1, rows.at(10), [rows.make_feed_record(None, rows.at(1), summary=None)]
    )
    data_args = [
        "--data",
        rows.write_tables(tmp_path / "landed", advisory_pages=[page]),
    ]
    for command in route.split():
        assert (
            main(
                [
                    command,
                    "--warehouse",
                    str(tmp_path),
                    *data_args * (command == "load-feed"),
                ]
            )
            == 0
        )
    assert read_table(spark, f"{tmp_path}/silver", "advisories").count() == 1


def test_settings_apply_to_all_stages_and_tables_are_visible_across_sessions(
    spark, tmp_path
):
    (tmp_path / "own.toml").write_text("""
        first_cursor = 2025-01-01T00:00:00Z
        whole_records = true
        calendar_start = 2026-03-01
        calendar_days = 2
        database = "scans"
        aliases = { go = "golang" }
        manifest_rules = { pypi = ["requirements-"] }
        """)
    options = f"--warehouse {tmp_path} --data {landed(tmp_path)} --settings {tmp_path}/own.toml"
    assert main(f"scan {options} --load-id 1".split()) == 0
    new_session = spark.newSession()
    # The ecosystem alias adds one finding, and the extra manifest rule adds two.
    assert (
        new_session.table(f"scans.{FACT_TABLE}").count()
        == EXPECTED_ROW_COUNTS[2][4] + 3
    )
    assert to_multiset(new_session.table("scans.dim_date").select("date_id")) == {
        (20260301,): 1,
        (20260302,): 1,
    }
    assert (
        new_session.table("scans.dim_advisory").filter("advisory_id = 'GHSA-0'").count()
        == 1
    )

    rows.write_tables(tmp_path / "landed", advisory_pages=[story.SECOND_RUN_PAGE])
    assert main(f"sync {options}".split()) == 0
    assert new_session.table(f"scans.{FACT_TABLE}").toArrow().shape == (
        EXPECTED_ROW_COUNTS[2][4] + 4,
        10,
    )
