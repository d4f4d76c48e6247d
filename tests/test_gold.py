"""Tests for publishing and incrementally refreshing the gold star schema."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.comparison import assert_same_rows, to_multiset, run_reference_sql
from tests.support.sessions import get_executed_plan
from vulnlake.plans.gold import build
from vulnlake.plans.gold.refresh import (
    MONTHLY_CUTOFFS,
    RetractionError,
    refresh_fact_incrementally,
)
from vulnlake.schemas import SILVER_SCHEMAS
from vulnlake.settings import Settings
from vulnlake.sources.gold import (
    FACT_TABLE,
    GOLD_KEYS,
    QUARANTINED_EDGES,
    read_gold,
    register_gold,
)
from vulnlake.sources.tables import read_table


def select_silver_tables(awkward_rows, *excluded):
    return {name: awkward_rows[name] for name in SILVER_SCHEMAS if name not in excluded}


def test_build_replaces_tables_atomically(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    gold_dir = str(tmp_path)
    build.build_gold(spark, awkward_dir, gold_dir)
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        failing_df = spark.range(1).select(F.raise_error("lost").cast("int").alias("x"))
        patch.setattr(build, "fact_from_matches", lambda *tables: failing_df)
        build.build_gold(spark, empty_dir, gold_dir)

    reader_session = spark.newSession()
    register_gold(reader_session, gold_dir)
    malformed_id_lengths_df = read_gold(spark, gold_dir, QUARANTINED_EDGES).select(
        F.length("parent_id")
    )
    assert set(to_multiset(malformed_id_lengths_df)) == {(0,), (8,), (37,)}

    build.build_gold(spark, empty_dir, gold_dir)
    assert (
        spark.table(FACT_TABLE).isEmpty()
        and read_gold(spark, gold_dir, "dim_advisory").isEmpty()
    )
    for name in GOLD_KEYS:
        assert_same_rows(
            reader_session.table(name), run_reference_sql(awkward_dir, name)
        )


def test_persistent_views_switch_atomically(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    settings = Settings(database="released")
    original_sql = SparkSession.sql
    build.build_gold(spark, empty_dir, str(tmp_path), settings)

    def interrupt_after_first_view(session, statement):
        original_sql(session, statement)
        if "VIEW" in statement:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SparkSession, "sql", interrupt_after_first_view)
        build.build_gold(spark, awkward_dir, str(tmp_path), settings)
    reader_session = spark.newSession()
    for name in GOLD_KEYS:
        assert_same_rows(
            reader_session.table(f"released.{name}"),
            run_reference_sql(awkward_dir, name),
        )
    plan = get_executed_plan(
        reader_session.sql(
            f"SELECT repo_id FROM released.{FACT_TABLE} WHERE date_id = 1"
        )
    )
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(date_id,1)" in plan
        and "scan_id" not in plan
    )


def test_build_fails_on_missing_table_or_column(spark, awkward_rows, tmp_path):
    silver_dir = rows.write_tables(
        tmp_path, **select_silver_tables(awkward_rows, "advisories_cwes")
    )
    with pytest.raises(FileNotFoundError, match="advisories_cwes"):
        build.build_gold(spark, silver_dir, f"{tmp_path}/gold")
    pq.write_table(
        pa.table({"_parent_id": ["r1"]}), tmp_path / "advisories_cwes.parquet"
    )
    with pytest.raises(ValueError, match="cwe_id"):
        build.build_gold(spark, silver_dir, f"{tmp_path}/gold")
    assert not list(tmp_path.glob("gold/*/*"))


def test_read_table_parses_string_timestamps(spark, tmp_path):
    edge_row = rows.edge("a", "b", "2026-01-01T02:00:00.001999+02:00", "= 1")
    pq.write_table(
        pa.Table.from_pylist([edge_row]), tmp_path / "dependency_relations.parquet"
    )
    edges_df = read_table(spark, str(tmp_path), "dependency_relations")
    assert edges_df.schema == SILVER_SCHEMAS["dependency_relations"]
    assert to_multiset(edges_df) == {("a", "b", "= 1", 1, rows.at(milliseconds=1)): 1}


def test_refresh_is_resumable_and_idempotent(spark, awkward_rows, tmp_path):
    silver_dir = rows.write_tables(tmp_path, **select_silver_tables(awkward_rows))
    fact_dir = f"{tmp_path}/fact"
    initial_files = refresh_fact_incrementally(
        spark, silver_dir, fact_dir, MONTHLY_CUTOFFS[:1]
    ).inputFiles()
    refresh_fact_incrementally(spark, silver_dir, fact_dir)
    rerun_df = refresh_fact_incrementally(spark, silver_dir, fact_dir)
    assert_same_rows(
        rerun_df, run_reference_sql(silver_dir, "refresh_fact_incrementally")
    )
    assert set(initial_files) < set(rerun_df.inputFiles())
    assert len(list(tmp_path.glob("fact/refresh=*"))) == 3


def test_refresh_includes_late_arriving_rows_from_all_tables(
    spark, awkward_rows, awkward_dir, tmp_path
):
    for batch_index in range(3):
        batch = {name: awkward_rows[name][batch_index::3] for name in SILVER_SCHEMAS}
        silver_dir = rows.write_tables(tmp_path, **batch)
        fact_df = refresh_fact_incrementally(
            spark, silver_dir, f"{tmp_path}/fact", [None]
        )
    assert_same_rows(
        fact_df.drop("refresh_no"), run_reference_sql(awkward_dir, FACT_TABLE)
    )


def test_refresh_detects_rows_deleted_from_plain_parquet_files(
    spark, awkward_rows, tmp_path
):
    def delete_rows_and_refresh(table_name):
        (file_path,) = (tmp_path / f"{table_name}.parquet").iterdir()
        pq.write_table(pq.read_table(file_path)[30:], file_path)
        return refresh_fact_incrementally(spark, silver_dir, f"{tmp_path}/fact", [None])

    silver_dir = rows.write_tables(tmp_path, **select_silver_tables(awkward_rows))
    refresh_fact_incrementally(spark, silver_dir, f"{tmp_path}/fact", [None])
    fact_df = delete_rows_and_refresh("advisories")
    assert_same_rows(
        fact_df.drop("refresh_no"), run_reference_sql(silver_dir, FACT_TABLE)
    )
    with pytest.raises(RetractionError):
        delete_rows_and_refresh("dependency_relations")


def test_refresh_without_new_matches_reads_only_new_edge_files(
    spark, awkward_rows, awkward_dir, tmp_path
):
    edges = awkward_rows["dependency_relations"]
    tables = select_silver_tables(awkward_rows) | {"dependency_relations": edges[::2]}
    silver_dir = rows.write_tables(tmp_path, **tables)
    refresh_fact_incrementally(spark, silver_dir, f"{tmp_path}/fact", [None])

    # Deliberately corrupt the first file's Parquet data pages so that reading them would fail.
    (first_file,) = (tmp_path / "dependency_relations.parquet").iterdir()
    file_stat = first_file.stat()
    content = first_file.read_bytes()
    footer_size = pq.read_metadata(first_file).serialized_size + 8
    first_file.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
    os.utime(first_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rows.write_tables(tmp_path, dependency_relations=edges[1::2])
    fact_df = refresh_fact_incrementally(spark, silver_dir, f"{tmp_path}/fact", [None])
    assert_same_rows(
        fact_df.drop("refresh_no"), run_reference_sql(awkward_dir, FACT_TABLE)
    )
