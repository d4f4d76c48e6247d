"""Tests for the storage primitives and the shared checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support.bucket import get_bucket_uri
from tests.support.comparison import to_multiset
from vulnlake.operators import manifests
from vulnlake.plans.crawl.snapshots import (
    cap_manifest_entries,
    read_dependency_responses,
)
from vulnlake.schemas import BIGINT, record
from vulnlake.session import (
    materialize,
    release_materialized,
    get_checkpoint_dir,
    write_and_reread,
)
from vulnlake.sources.files import Folder, resolve_hadoop_path, find_last_marker_number
from vulnlake.sources.stores import AppendTable, UpsertTable
from vulnlake.sources.tables import Tables


def test_entry_is_committed_atomically(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    with pytest.raises(InterruptedError), root.creating("entry") as attempt:
        (attempt / "file").write_text("0")
        raise InterruptedError
    assert (root.commits(""), list(root.entries())) == ([], [])

    with pytest.raises(FileExistsError), root.creating(
        "entry", {"writer": 1}
    ) as slow_attempt:
        (slow_attempt / "file").write_text("1")
        with root.creating("entry", {"writer": 2}) as fast_attempt:
            (fast_attempt / "file").write_text("2")
    assert (root.commits(""), root.note("entry")["writer"]) == (["entry"], 2)
    assert [entry.name for entry in root.entries()] == [root.committed("entry").name]


def test_empty_commit_marker_from_interrupted_write_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), record(id=BIGINT))
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "batch=1").touch()
    assert table.batches() == []
    table.append(spark.range(2), "1")
    assert table.read().count() == 2


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 1000])
def test_last_marker_lookup_uses_logarithmic_number_of_probes(count):
    probes = []
    assert (
        find_last_marker_number(
            lambda n: probes.append(n) or ({} if n <= count else None)
        )
        == count
    )
    assert len(probes) <= 2 * count.bit_length() + 1


def test_fake_bucket_rejects_directory_renames(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    fs, path = resolve_hadoop_path(spark, f"{get_bucket_uri(spark, tmp_path)}/folder")
    with pytest.raises(Py4JJavaError, match="cannot rename"):
        fs.rename(path, path.suffix("-moved"))


def test_batch_merge_is_idempotent_across_compactions(spark, tmp_path):
    def sum_totals(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    table = UpsertTable(
        spark,
        str(tmp_path),
        record(id=BIGINT, total=BIGINT),
        sum_totals,
        rewrite_after=2,
    )
    assert table.read().isEmpty()
    for batch_id in (3, 1, 3, 2, 1, 6, 4, 5, 6):
        table.merge(
            spark.range(2).withColumn("total", F.lit(10**batch_id)), str(batch_id)
        )
    assert to_multiset(table.read()) == {(0, 1111110): 1, (1, 1111110): 1}
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_materialized_dataframes(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    table_df = write_and_reread(spark.range(3), f"{tmp_path}/table")
    files = [Folder(spark, df.inputFiles()[0]) for df in (materialized_df, table_df)]
    release_materialized(materialized_df.select("id"))
    assert files[0].exists()
    release_materialized(materialized_df, table_df)
    assert [file.exists() for file in files] == [False, True]


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "/x/"}
    )
    assert get_checkpoint_dir(configured_session) == "/x"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_capped_snapshots_preserve_schema_and_order(spark, awkward_dir, tmp_path):
    cap_manifest_entries(
        spark, awkward_dir, str(tmp_path), max_manifests=2, max_entries=3
    )
    original = Tables(spark, awkward_dir)
    capped = Tables(spark, str(tmp_path))
    assert capped.snapshots.schema == original.snapshots.schema
    assert to_multiset(capped.entries) == to_multiset(
        original.entries.filter("manifest_no < 2 AND entry_no < 3")
    )
    assert to_multiset(
        manifests.cap_manifest_entries(capped.snapshots, 2, 3)
    ) == to_multiset(capped.snapshots)
    assert to_multiset(
        manifests.cap_manifest_entries(original.snapshots, 999, 999)
    ) == to_multiset(original.snapshots)


def test_responses_are_parsed_into_snapshots_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    read_dependency_responses(spark, awkward_dir, str(tmp_path))
    responses = to_multiset(Tables(spark, awkward_dir).read("dependency_responses"))
    quarantined = to_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("status", "batch")
    )
    assert quarantined < responses
    assert (
        Tables(spark, str(tmp_path)).snapshots.count()
        == responses.total() - quarantined.total()
    )
