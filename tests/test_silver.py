"""Tests for silver ingestion, backfills and upserts. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.bucket import get_bucket_uri
from tests.support.comparison import assert_same_rows, to_multiset, run_reference_sql
from tests.support.sessions import settings
from vulnlake.operators.lines import accepted, validate_lines
from vulnlake.plans.gold.refresh import refresh_fact_incrementally
from vulnlake.plans.silver.audit import silver_integrity_audit
from vulnlake.plans.silver.backfill import backfill_silver
from vulnlake.plans.silver.upserts import (
    upsert_current_components,
    upsert_latest_advisories,
)
from vulnlake.schemas import ADVISORY_TABLES, SILVER_SCHEMAS
from vulnlake.sources.bronze import (
    PendingLoad,
    read_bronze,
    read_bronze_lines,
    write_bronze_tables,
)
from vulnlake.sources.files import Folder
from vulnlake.sources.silver import quarantine_table, open_silver_table
from vulnlake.sources.tables import read_table
from vulnlake.streaming import ingest
from vulnlake.streaming.edges import stream_edge_lifetimes
from vulnlake.streaming.runner import Pace, start_foreach_batch
from vulnlake.streaming.watch import stream_bronze_files

EDGES_TABLE = "dependency_relations"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_bronze_file(
    root: Path, name: str, *lines: str, table: str = EDGES_TABLE
) -> Path:
    path = root / "bronze" / table / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return path


def make_edge_line(parent_id: str) -> str:
    return rows.json_line(rows.edge(parent_id, "child", rows.at()) | {"unknown": 1})


def read_parent_ids(spark, root):
    return "".join(
        sorted(
            row.parent_id
            for row in read_table(spark, f"{root}/silver", EDGES_TABLE).collect()
        )
    )


def read_quarantined_rows(spark, root):
    return to_multiset(quarantine_table(spark, f"{root}/silver", EDGES_TABLE).read())


def run_resume_ingest(spark, root, tables=(EDGES_TABLE,), **options):
    ingest.resume_ingest(spark, f"{root}/bronze", f"{root}/silver", tables, **options)


@pytest.mark.parametrize(
    "table, definition",
    [
        ("components", "accepted_components"),
        (EDGES_TABLE, "accepted_relations"),
        ("advisories", "accepted_advisories"),
    ],
)
def test_accepted_lines_match_reference_sql(spark, awkward_dir, table, definition):
    expected = run_reference_sql(awkward_dir, definition)
    validated_df = validate_lines(read_table(spark, awkward_dir, "bronze_lines"), table)
    assert_same_rows(accepted(validated_df).select(*expected.column_names), expected)


def test_files_are_ingested_exactly_once_including_late_arrivals(spark, tmp_path):
    write_bronze_file(
        tmp_path,
        "1.a b+c.jsonl",
        make_edge_line("b"),
        '{"cut',
        make_edge_line("a"),
        make_edge_line("a"),
        "{}",
    )
    temp_file = write_bronze_file(tmp_path, "2.tmp", make_edge_line("c"))
    run_resume_ingest(spark, tmp_path)
    assert read_parent_ids(spark, tmp_path) == "aab"
    (parquet_file,) = (tmp_path / "silver" / f"{EDGES_TABLE}.parquet").glob(
        "*/*.parquet"
    )
    assert pq.read_table(parquet_file)["parent_id"].to_pylist() == ["a", "a", "b"]

    temp_file.rename(temp_file.with_suffix(".jsonl"))
    os.utime(write_bronze_file(tmp_path, "3.jsonl.gz", make_edge_line("d")), (1, 1))
    run_resume_ingest(spark, tmp_path, pace=Pace(max_files=1))
    run_resume_ingest(spark, tmp_path)
    assert read_parent_ids(spark, tmp_path) == "aabcd"
    assert read_quarantined_rows(spark, tmp_path) == {
        ("1.a b+c.jsonl", '{"cut', "not a JSON object", 1): 1,
        ("1.a b+c.jsonl", "{}", "parent_id is missing or unreadable", 1): 1,
    }


def test_ingested_files_are_tracked_in_ledger_not_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vulnlake.streaming.watch._NAMES_AT_ONCE", 2)
    monkeypatch.setattr("vulnlake.streaming.watch._LISTS_PER_FOLD", 2)
    for letter in "abc":
        write_bronze_file(tmp_path, f"1.[{letter}]{{*}}.jsonl", make_edge_line(letter))
    run_resume_ingest(spark, tmp_path)
    write_bronze_file(tmp_path, "2.jsonl", make_edge_line("d"))
    ledger_dir = tmp_path / "silver" / "ledgers" / EDGES_TABLE
    (ledger_dir / "lists" / "0000000002.json").write_text(
        '{"file_name": "2.jsonl", "si'
    )
    run_resume_ingest(spark, tmp_path)
    run_resume_ingest(spark, tmp_path)
    assert any(ledger_dir.glob("folded/version=1.*"))
    assert read_parent_ids(spark, tmp_path) == "abcd"
    checkpoint_files = [
        path for path in tmp_path.glob("silver/checkpoints/**/*") if path.is_file()
    ]
    assert checkpoint_files and not any(
        b".jsonl" in path.read_bytes() for path in checkpoint_files
    )


def test_interrupted_load_is_not_visible_and_retry_is_ingested_once(
    spark, tmp_path, monkeypatch
):
    root = get_bucket_uri(spark, tmp_path)
    input_dir = rows.write_tables(
        tmp_path, dependency_relations=[rows.edge("a", "b", rows.at())]
    )
    edges_df = read_table(spark, input_dir, EDGES_TABLE)
    original_write = PendingLoad.write

    def write_edges_only(pending_load, records, table):
        if table != EDGES_TABLE:
            raise InterruptedError
        original_write(pending_load, records, table)

    def ingest_and_read():
        run_resume_ingest(spark, root)
        bronze_df = read_bronze(
            spark, f"{root}/bronze", EDGES_TABLE, SILVER_SCHEMAS[EDGES_TABLE]
        )
        lines_df = read_bronze_lines(spark, f"{root}/bronze")
        return read_parent_ids(spark, root), bronze_df.count(), lines_df.count()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PendingLoad, "write", write_edges_only)
        patch.setattr(Folder, "remove_own", lambda folder: False)
        write_bronze_tables(
            {EDGES_TABLE: edges_df, "copy": edges_df}, f"{root}/bronze", 1
        )
    assert any(
        tmp_path.glob(f"bronze/{EDGES_TABLE}/*/part-*")
    ) and ingest_and_read() == ("", 0, 0)
    for _ in range(2):
        write_bronze_tables(
            {EDGES_TABLE: edges_df, "copy": edges_df}, f"{root}/bronze", 1
        )
    assert ingest_and_read() == ("a", 1, 2)


def test_silver_rejects_concatenated_records_that_bronze_scan_partially_parses(
    spark, tmp_path
):
    write_bronze_file(
        tmp_path,
        "1.jsonl",
        make_edge_line("a") + make_edge_line("b"),
        make_edge_line("c"),
    )
    bronze_df = read_bronze(
        spark, f"{tmp_path}/bronze", EDGES_TABLE, SILVER_SCHEMAS[EDGES_TABLE]
    )
    assert to_multiset(bronze_df.select("parent_id")) == {("a",): 1, ("c",): 1}
    run_resume_ingest(spark, tmp_path)
    assert (
        read_parent_ids(spark, tmp_path),
        read_quarantined_rows(spark, tmp_path).total(),
    ) == ("c", 1)


def test_partially_written_batch_is_completed_on_restart(spark, tmp_path, monkeypatch):
    write_bronze_file(tmp_path, "1.jsonl", make_edge_line("a"), "")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "quarantine_table", None)
        run_resume_ingest(spark, tmp_path)
    run_resume_ingest(spark, tmp_path)
    assert (
        read_parent_ids(spark, tmp_path),
        read_quarantined_rows(spark, tmp_path).total(),
    ) == ("a", 1)


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    trigger = Pace(every="200 milliseconds")
    lines_df = stream_bronze_files(
        spark, f"{tmp_path}/bronze", EDGES_TABLE, f"{tmp_path}/ledger", trigger
    )
    open_silver_table(spark, f"{tmp_path}/silver", EDGES_TABLE).create()
    query = ingest.stream_to_silver(
        lines_df, f"{tmp_path}/silver", EDGES_TABLE, pace=trigger
    )
    try:
        for load_id, expected_ids in enumerate(["a", "ab"]):
            temp_file = write_bronze_file(
                tmp_path, f"{load_id}.tmp", make_edge_line(expected_ids[-1])
            )
            temp_file.rename(temp_file.with_suffix(".jsonl"))
            deadline = time.monotonic() + 120
            while (
                read_parent_ids(spark, tmp_path) != expected_ids
                and time.monotonic() < deadline
            ):
                query.awaitTermination(1)
            assert read_parent_ids(spark, tmp_path) == expected_ids
    finally:
        query.stop()


def test_large_gzip_file_is_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("vulnlake.sources.bronze._LARGE_GZIP_BYTES", 1000)
    write_bronze_file(
        tmp_path, "1.jsonl.gz", *(make_edge_line(str(i)) for i in range(5000))
    )
    write_bronze_file(tmp_path, "2.jsonl.gz", make_edge_line("small"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_resume_ingest(spark, tmp_path)
    silver_df = read_table(spark, f"{tmp_path}/silver", EDGES_TABLE)
    assert silver_df.count() == 5001
    assert len(silver_df.inputFiles()) > 4


def test_child_rows_appear_only_after_parent_is_ingested(spark, tmp_path):
    write_bronze_file(
        tmp_path, "1.jsonl", *['{"_parent_id": "r"}'] * 2, table="advisories_cwes"
    )
    run_resume_ingest(spark, tmp_path, ADVISORY_TABLES)
    assert ingest.ingested_advisories(spark, f"{tmp_path}/silver").isEmpty()

    revision = {
        "_row_id": "r",
        "ghsa_id": "GHSA-1",
        "summary": "",
        "updated_at": rows.at(),
    }
    write_bronze_file(tmp_path, "1.jsonl", rows.json_line(revision), table="advisories")
    run_resume_ingest(spark, tmp_path, ADVISORY_TABLES)
    result_df = ingest.ingested_advisories(spark, f"{tmp_path}/silver")
    assert to_multiset(
        result_df.select("_row_id", "cwe_rows", "vulnerability_rows")
    ) == {("r", 2, 0): 1}


def test_retried_load_overwrites_only_its_own_rows(spark, tmp_path):
    def backfill(*load_ids):
        lines_df = read_bronze_lines(spark, f"{tmp_path}/bronze").filter(
            F.col("load_id").isin(*load_ids)
        )
        return set(to_multiset(backfill_silver(lines_df, f"{tmp_path}/silver")))

    write_bronze_file(tmp_path, "1.jsonl", make_edge_line("a"), make_edge_line("a"), "")
    write_bronze_file(tmp_path, "1.tmp", make_edge_line("x"))
    write_bronze_file(tmp_path, "1.jsonl", make_edge_line("x"), table="notes")
    write_bronze_file(tmp_path, "2.jsonl.gz", make_edge_line("b"))
    expected_report = {
        (EDGES_TABLE, 1, 4, 1, 1, 2),
        ("notes", 1, 1, 1, 0, 0),
        (EDGES_TABLE, 2, 1, 0, 0, 1),
    }
    assert backfill(1, 2) == backfill(1, 2) == expected_report
    assert read_parent_ids(spark, tmp_path) == "aab"

    write_bronze_file(tmp_path, "1.jsonl", "withdrawn")
    assert (EDGES_TABLE, 1, 2, 1, 1, 0) in backfill(1)
    assert read_parent_ids(spark, tmp_path) == "b"
    assert read_quarantined_rows(spark, tmp_path) == {
        ("1.jsonl", "withdrawn", "not a JSON object", 1): 1
    }
    lifetimes_df = stream_edge_lifetimes(spark, f"{tmp_path}/silver")
    assert to_multiset(lifetimes_df.select("parent_id")) == {("b",): 1}


def test_repeated_backfill_leaves_visible_files_unchanged(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "bronze_lines")
    silver_dir = f"{tmp_path}/silver"

    def backfill_and_refresh(input_df):
        backfill_silver(input_df, silver_dir)
        refresh_fact_incrementally(spark, silver_dir, f"{tmp_path}/fact", [None])
        return set(tmp_path.glob("silver/*.parquet*/**/*")) | set(
            tmp_path.glob("fact/*")
        )

    backfill_and_refresh(lines_df.filter("line_id < 300"))
    assert backfill_and_refresh(lines_df) == backfill_and_refresh(lines_df)
    edge_count = run_reference_sql(awkward_dir, "accepted_relations").num_rows
    assert (
        spark.read.parquet(f"{silver_dir}/{EDGES_TABLE}.parquet").count() == edge_count
    )
    assert (
        stream_edge_lifetimes(spark, silver_dir).select(F.sum("sightings")).first()[0]
        == edge_count
    )


def test_alternating_streams_and_backfills_do_not_duplicate_rows(spark, tmp_path):
    write_bronze_file(tmp_path, "1.jsonl", make_edge_line("a"))
    run_resume_ingest(spark, tmp_path)
    write_bronze_file(tmp_path, "2.jsonl", make_edge_line("b"))
    backfill_silver(
        read_bronze_lines(spark, f"{tmp_path}/bronze"), f"{tmp_path}/silver"
    )
    write_bronze_file(tmp_path, "2.late.jsonl", make_edge_line("c"))
    run_resume_ingest(spark, tmp_path)
    assert read_parent_ids(spark, tmp_path) == "abc"


def test_component_upsert_is_order_independent_and_idempotent(
    spark, awkward_rows, awkward_dir, tmp_path
):
    lines = awkward_rows["bronze_lines"]
    data_dir = rows.write_tables(tmp_path, components=awkward_rows["components"])
    for file_names in (
        ("2.a.jsonl", "0.a.jsonl.gz"),
        ("1.a.jsonl", "1.a.jsonl.gz"),
        ("0.a.jsonl", "2.a.jsonl.gz"),
        (),
    ):
        rows.write_tables(
            tmp_path,
            bronze_lines=[line for line in lines if line["file_name"] in file_names],
        )
        merged_df = upsert_current_components(spark, data_dir, f"{tmp_path}/current")
    assert_same_rows(
        merged_df, run_reference_sql(awkward_dir, "upsert_current_components")
    )


def test_advisory_upsert_is_incremental_and_idempotent(
    spark, awkward_rows, awkward_dir, tmp_path
):
    pages = awkward_rows["advisory_pages"]
    data_dir = rows.write_tables(tmp_path, advisories=awkward_rows["advisories"])
    for new_pages in (pages[:6], pages[6:], []):
        rows.write_tables(tmp_path, advisory_pages=new_pages)
        merged_df = upsert_latest_advisories(spark, data_dir, f"{tmp_path}/latest")
    assert_same_rows(
        merged_df, run_reference_sql(awkward_dir, "upsert_latest_advisories")
    )


def test_audit_persists_failing_rows(spark, awkward_dir, tmp_path):
    silver_integrity_audit(spark, awkward_dir, str(tmp_path))
    orphans_df = spark.read.parquet(f"{tmp_path}/orphan_vulnerability")
    assert set(to_multiset(orphans_df.select("_parent_id", "copies"))) == {
        ("orphan", 1)
    }


@pytest.fixture
def many_files(spark, tmp_path):
    """Write many small bronze files and yield their count, with listing parallelism unset."""
    file_count = 8 * max(spark.sparkContext.defaultParallelism, 16)
    for load_id in range(file_count):
        write_bronze_file(tmp_path, f"{load_id}.a.jsonl", make_edge_line("a"))
    with settings(spark, {LISTING_PARALLELISM_KEY: "1"}):
        spark.conf.unset(LISTING_PARALLELISM_KEY)
        yield file_count


def get_max_stage_tasks(spark, query) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_ingest_does_not_launch_one_task_per_file(
    spark, tmp_path, many_files, monkeypatch
):
    queries = []
    monkeypatch.setattr(ingest, "await_all", queries.extend)
    run_resume_ingest(spark, tmp_path)
    (query,) = queries
    query.awaitTermination()
    assert read_parent_ids(spark, tmp_path) == "a" * many_files
    assert get_max_stage_tasks(spark, query) < many_files / 2


def test_file_stream_does_not_launch_one_task_per_file(spark, tmp_path, many_files):
    lines_df = stream_bronze_files(
        spark, f"{tmp_path}/bronze", EDGES_TABLE, f"{tmp_path}/ledger"
    )
    counts = []
    checkpoint_dir = f"{tmp_path}/checkpoint"
    query = start_foreach_batch(
        lines_df,
        lambda batch_df, _: counts.append(batch_df.count()),
        checkpoint_dir,
        Pace(),
    )
    query.awaitTermination()
    assert counts == [many_files]
    assert get_max_stage_tasks(spark, query) < many_files / 2


def collect_streamed_lines_with_task(spark, root) -> list:
    """Collect the streamed bronze lines, with each line's partition ID in a ``task`` column."""
    streamed_rows = []

    def collect_batch(batch_df, _):
        streamed_rows.extend(
            batch_df.withColumn("task", F.spark_partition_id()).collect()
        )

    lines_df = stream_bronze_files(
        spark, f"{root}/bronze", EDGES_TABLE, f"{root}/ledger"
    )
    start_foreach_batch(
        lines_df, collect_batch, f"{root}/checkpoint", Pace()
    ).awaitTermination()
    return streamed_rows


def test_file_stream_coalesces_small_files_and_splits_large_files(
    spark, tmp_path, many_files
):
    long_lines = [make_edge_line(f"{i:01000d}") for i in range(1024)]
    write_bronze_file(tmp_path, f"{many_files}.large.jsonl", *long_lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        streamed_rows = collect_streamed_lines_with_task(spark, tmp_path)
    small_file_rows = [row for row in streamed_rows if row.load_id != many_files]
    large_file_rows = [row for row in streamed_rows if row.load_id == many_files]
    assert sorted(row.load_id for row in small_file_rows) == list(range(many_files))
    assert sorted(row.line for row in large_file_rows) == long_lines
    assert (
        len({row.task for row in small_file_rows})
        == spark.sparkContext.defaultParallelism
    )
    assert len({row.task for row in large_file_rows}) > 4


def test_task_count_scales_with_small_file_count(
    spark, tmp_path, many_files, monkeypatch
):
    monkeypatch.setattr("vulnlake.sources.bronze._SMALL_FILES_PER_TASK", 2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        streamed_rows = collect_streamed_lines_with_task(spark, tmp_path)
    assert (len(streamed_rows), len({row.task for row in streamed_rows})) == (
        many_files,
        many_files / 2,
    )


def test_read_bronze_lines_does_not_fetch_each_file_name(spark, tmp_path, monkeypatch):
    write_bronze_file(tmp_path, "1.a.jsonl", "plain")
    write_bronze_file(tmp_path, "2.a b+c.jsonl/part-0.gz", "in a folder")
    write_bronze_file(tmp_path, "3.attempt-1.jsonl", "only named like an attempt")
    write_bronze_file(tmp_path, "4.own.jsonl.attempt-1/part-0", "committed")
    Folder(spark, f"{tmp_path}/bronze/_commits/4.own.jsonl").write_marker(
        {"folder": "4.own.jsonl.attempt-1"}
    )
    # A deliberately corrupt gzip file, which would fail any scan that opened it.
    write_bronze_file(
        tmp_path, "4.own.jsonl.attempt-0/part-0.gz", "stopped"
    ).write_bytes(b"no archive")
    write_bronze_file(tmp_path, "_upload=5/5.a.jsonl", "hidden")

    listed_dirs, original_entries = [], Folder.entries
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda self: listed_dirs.append(self.name) or original_entries(self),
    )
    lines = read_bronze_lines(spark, f"{tmp_path}/bronze").collect()
    assert sorted(row.load_id for row in lines) == [1, 2, 3, 4]
    assert EDGES_TABLE not in listed_dirs
