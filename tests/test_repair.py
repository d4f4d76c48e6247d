"""Tests for silver repair and gold correction, including interrupted runs."""

from __future__ import annotations

import re

import pytest

from tests.support import rows
from tests.support.bucket import get_bucket_uri
from tests.support.comparison import (
    assert_same_rows,
    to_multiset,
    run_reference_sql,
    records,
)
from tests.support.sessions import create_df, settings, written_plans
from vulnlake.cli import main
from vulnlake.operators import dimensions
from vulnlake.operators.changes import consolidate_changes, to_changes
from vulnlake.plans.gold import correction
from vulnlake.plans.gold.build import publish_gold
from vulnlake.plans.silver.compaction import import_history
from vulnlake.plans.silver.repair import read_quarantined_rows, run_repair
from vulnlake.schemas import SILVER_SCHEMAS
from vulnlake.sources.gold import GOLD_KEYS, QUARANTINED_EDGES, Release
from vulnlake.sources.loads import LoadTable
from vulnlake.sources.silver import open_silver_table
from vulnlake.sources.tables import Tables, read_table

EDGES_TABLE = "dependency_relations"
APP = rows.component("github", "app", rows.at(), "url")
PACKAGE = rows.component("npm", "a", rows.at())


def write_corrupted_silver(directory):
    def make_edge(parent_id, day):
        return rows.edge(parent_id, PACKAGE["id"], rows.at(day))

    def make_revision(row_id, cwes, **overrides):
        advisory = {
            "_row_id": row_id,
            "ghsa_id": "GHSA-1",
            "summary": "",
            "updated_at": rows.at(),
        }
        return advisory | overrides, [
            {"_parent_id": row_id, "cwe_id": cwe} for cwe in cwes
        ]

    revisions = [
        make_revision("B", ["CWE-1", None]),
        make_revision("a", [None, "CWE-1"]),
        make_revision("twice", [None, "CWE-1", "CWE-1"]),
        make_revision("later", [None, "CWE-1"], updated_at=rows.at(microseconds=1)),
    ]
    vulnerability = {"package__ecosystem": "npm", "package__name": "a"}
    parent_ids = [APP["id"]] * 4 + [APP["id"].upper()] * 2 + [APP["id"][:8]]
    return rows.write_tables(
        directory,
        components=[APP, PACKAGE],
        dependency_relations=list(map(make_edge, parent_ids, [1, 2, 2, 3, 3, 4, 4])),
        advisories=[advisory for advisory, _ in revisions],
        advisories_cwes=[cwe for _, cwes in revisions for cwe in cwes],
        advisories_vulnerabilities=[
            vulnerability | {"_parent_id": parent_id}
            for parent_id in ("B", "a", "twice", "later", "orphan")
        ],
    )


def assert_gold_matches_reference(release, data_dir):
    for name in GOLD_KEYS:
        assert_same_rows(release.read(name), run_reference_sql(data_dir, name))


def test_repair_interrupted_twice_applies_changes_exactly_once(
    spark, tmp_path, monkeypatch
):
    input_dir = write_corrupted_silver(tmp_path / "given")
    root = get_bucket_uri(spark, tmp_path)
    silver, gold = f"{root}/silver", f"{root}/gold"
    assert main(["import-history", "--history", input_dir, "--warehouse", root]) == 0
    original_apply = LoadTable.apply

    def apply_to_parents_only(table, *args):
        if "_parent_id" in table.schema.names:
            raise TypeError
        original_apply(table, *args)

    for fault in (
        (LoadTable, "apply", apply_to_parents_only),
        (correction, "fact_changes", None),
    ):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(*fault)
            run_repair(spark, silver, gold)
        assert_gold_matches_reference(Release(spark, gold), input_dir)

    changes_df = run_repair(spark, silver, gold)
    assert_same_rows(changes_df, run_reference_sql(input_dir, "repair_silver_and_gold"))
    assert set(to_multiset(changes_df.select("delta"))) == {(-2,), (-1,), (1,)}
    tables = {name: records(read_table(spark, silver, name)) for name in SILVER_SCHEMAS}
    assert sorted(row["_row_id"] for row in tables["advisories"]) == [
        "a",
        "later",
        "twice",
    ]
    assert [len(tables[name]) for name in SILVER_SCHEMAS] == [2, 4, 3, 7, 4]
    release = Release(spark, gold)
    assert_gold_matches_reference(
        release, rows.write_tables(tmp_path / "repaired", **tables)
    )
    assert release.read(QUARANTINED_EDGES).isEmpty()

    assert to_multiset(
        read_quarantined_rows(spark, silver, EDGES_TABLE).select("load_id", "problem")
    ) == {
        (20260103, "repeated edge"): 1,
        (20260104, "upper-case parent_id"): 1,
        (20260105, "upper-case parent_id"): 1,
        (20260105, "malformed parent_id"): 1,
    }
    (repair_partition,) = tmp_path.glob(f"silver/{EDGES_TABLE}.parquet/batch=repair-*")
    load_ids_df = spark.read.parquet(str(repair_partition)).select("load_id")
    assert set(to_multiset(load_ids_df)) == {(20260103,), (20260104,), (20260105,)}

    assert run_repair(spark, silver, gold).isEmpty()
    assert (
        Release(spark, gold).number,
        open_silver_table(spark, silver, EDGES_TABLE).position(),
    ) == (2, 2)


def test_correction_scans_components_once_and_picks_up_late_arrivals(spark, tmp_path):
    silver = f"{tmp_path}/silver"
    gold = f"{tmp_path}/gold"
    import_history(spark, write_corrupted_silver(tmp_path / "given"), silver)
    publish_gold(Tables(spark, silver), gold)

    def add_package_to(table_name):
        table = open_silver_table(spark, silver, table_name)
        table.append(
            table.read().replace(PACKAGE["id"], rows.purl_id("other")), "other"
        )

    add_package_to(EDGES_TABLE)
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), written_plans() as plans:
        assert correction.correct_gold(spark, silver, gold).isEmpty()
    scans = re.findall(r"FileScan parquet .*?/silver/(\w+)\.parquet/", "\n".join(plans))
    assert scans.count("components") == 1

    add_package_to("components")
    assert not correction.correct_gold(spark, silver, gold).isEmpty()
    tables = {name: records(read_table(spark, silver, name)) for name in SILVER_SCHEMAS}
    assert_gold_matches_reference(
        Release(spark, gold), rows.write_tables(tmp_path / "later", **tables)
    )


def test_deduplicating_inputs_with_nulls_preserves_dimensions(spark):
    component_rows = [
        ("r", "app", "github", "url"),
        ("r", None, None, ""),
        ("p", "a", "npm", None),
    ]
    component_rows += [("q", None, "npm", "url"), (None, "a", "npm", "url")]
    edge_rows = [
        ("r", "p", None),
        ("r", None, "1"),
        (None, "q", "2"),
        (None, None, None),
    ]
    ddl = "id string, name string, ecosystem string, github_url string"
    components_df = create_df(spark, ddl, component_rows * 2)
    edges_df = create_df(
        spark, "parent_id string, child_id string, version string", edge_rows * 2
    )
    deduplicated = dimensions.distinct_components(
        components_df
    ), dimensions.distinct_edge_endpoints(edges_df)
    for build_dim in (dimensions.dim_repository, dimensions.dim_dependency):
        assert (
            to_multiset(build_dim(*deduplicated))
            == to_multiset(build_dim(components_df, edges_df))
            != {}
        )


def test_initial_build_and_correction_share_one_graph_scan(spark, tmp_path):
    silver = f"{tmp_path}/silver"
    gold = f"{tmp_path}/gold"
    import_history(spark, write_corrupted_silver(tmp_path / "given"), silver)
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), written_plans() as plans:
        run_repair(spark, silver, gold)
    scans = re.findall(r"FileScan parquet .*?/silver/(\w+)\.parquet/", "\n".join(plans))
    assert scans.count("components") == 1
    assert (
        sum(
            "Expand" in plan and f"{EDGES_TABLE}.parquet/batch=history" in plan
            for plan in plans
        )
        == 1
    )
    tables = {name: records(read_table(spark, silver, name)) for name in SILVER_SCHEMAS}
    assert_gold_matches_reference(
        Release(spark, gold), rows.write_tables(tmp_path / "repaired", **tables)
    )


def test_endpoint_is_retained_until_its_last_edge_is_retracted(spark):
    ddl = "parent_id string, child_id string, version string"
    unchanged = [("r", "p", None), (None, "q", "2"), (None, None, None)]
    deleted = [("r", "p", None), ("s", "p", ""), ("s", None, "1")]
    inserted = [("t", "q", None)]
    changes_df = to_changes(create_df(spark, ddl, deleted), -1).union(
        to_changes(create_df(spark, ddl, inserted))
    )
    before_df, after_df = (
        dimensions.distinct_edge_endpoints(create_df(spark, ddl, unchanged + changed))
        for changed in (deleted, inserted)
    )
    assert to_multiset(
        consolidate_changes(before_df, dimensions.distinct_edge_endpoints(changes_df))
    ) == to_multiset(consolidate_changes(after_df))
