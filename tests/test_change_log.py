"""Tests for the finding change log when most packages have no advisory."""

from __future__ import annotations

from tests.support import rows
from tests.support.comparison import assert_same_rows, run_reference_sql
from vulnlake.operators import findings
from vulnlake.plans.exposure import changes
from vulnlake.session import materialize

APP_ID = rows.purl_id("app")
PACKAGE = rows.component("npm", "a", rows.at())


def test_unaffected_packages_are_pruned_but_their_scans_still_close_findings(
    spark, tmp_path, monkeypatch
):
    affected_edges = [
        rows.edge(APP_ID, PACKAGE["id"], rows.at(day)) for day in (1, 1, 3)
    ]
    unaffected_edges = [rows.edge(APP_ID, f"other-{i}", rows.at(2)) for i in range(500)]
    null_id_edges = [
        rows.edge(None, PACKAGE["id"], rows.at(1)),
        rows.edge(APP_ID, None, rows.at(4)),
    ]
    data_dir = rows.write_tables(
        tmp_path,
        components=[PACKAGE, PACKAGE],
        dependency_relations=affected_edges + unaffected_edges + null_id_edges,
        advisories=[
            {
                "_row_id": "r",
                "ghsa_id": "GHSA-1",
                "summary": "",
                "updated_at": rows.at(),
            }
        ],
        advisories_vulnerabilities=[
            {"_parent_id": "r", "package__ecosystem": "npm", "package__name": "a"}
        ],
    )
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(changes, "materialize", spy_materialize)
    log_df = changes.finding_change_log(spark, data_dir)
    assert [row.change for row in log_df.orderBy("changed_on").collect()] == [
        "opened",
        "closed",
    ] * 2
    assert_same_rows(log_df, run_reference_sql(data_dir, "finding_change_log"))
    assert max(df.count() for df in materialized_dfs) < 20


def test_components_without_advisories_are_filtered_before_shuffle(
    spark, tmp_path, monkeypatch
):
    unaffected = [rows.component("npm", f"other-{i}", rows.at()) for i in range(500)]
    empty_name = rows.component("npm", "", rows.at())
    null_name = PACKAGE | {"id": "x", "name": None}
    packages = [PACKAGE, PACKAGE, empty_name, null_name, *unaffected]
    data_dir = rows.write_tables(
        tmp_path,
        components=packages,
        dependency_relations=[
            rows.edge(APP_ID, package["id"], rows.at(1)) for package in packages
        ],
        advisories=[
            {
                "_row_id": "r",
                "ghsa_id": "GHSA-1",
                "summary": "",
                "updated_at": rows.at(),
            }
        ],
        advisories_vulnerabilities=[
            {"_parent_id": "r", "package__ecosystem": "npm", "package__name": name}
            for name in ("a", "a", "", None)
        ],
    )
    shuffle_input_counts = []
    original_distinct_packages = findings.distinct_packages

    def spy_distinct_packages(components_df):
        shuffle_input_counts.append(components_df.count())
        return original_distinct_packages(components_df)

    monkeypatch.setattr(findings, "distinct_packages", spy_distinct_packages)
    log_df = changes.finding_change_log(spark, data_dir)
    assert_same_rows(log_df, run_reference_sql(data_dir, "finding_change_log"))
    assert {row.dependency_id for row in log_df.collect()} == {
        PACKAGE["id"],
        empty_name["id"],
    }
    assert max(shuffle_input_counts) < 20
