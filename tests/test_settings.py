"""Tests that every job that matches or classifies packages respects the provided settings."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support.comparison import (
    assert_same_rows,
    to_multiset,
    run_reference_sql,
    records,
)
from tests.support.rows import entry, snapshot, write_tables
from vulnlake.catalog import all_queries
from vulnlake.plans.crawl.snapshots import manifest_entries, unknown_manifest_report
from vulnlake.plans.exposure.history import daily_exposure_trend
from vulnlake.plans.exposure.present import open_findings
from vulnlake.schemas import TABLE_SCHEMAS
from vulnlake.settings import Settings
from vulnlake.sql_definitions import find_definition_files

MATCHING_QUERIES = """
    advisory_blast_radius approx_rolling_exposure approx_score_quantiles critical_exposure_paths
    daily_exposure_trend exposure_by_severity exposure_cube exposure_episodes finding_change_log
    findings_as_of_detection gold_key_audit inherited_severity missed_matches
    native_notation_findings native_version_matching open_findings owner_exposure
    refresh_fact_incrementally repository_risk_scorecard requirement_range_overlap
    stream_advisory_alerts stream_findings superseded_findings top_exposed_packages
    transitive_exposure upgrade_targets version_aware_findings weakness_exposure
""".split()

# (pattern, replacement) for each column holding the feed's ecosystem name. Each pair rewrites
# "npm" to the synthetic name "nodejs".
ECOSYSTEM_REPLACEMENTS = {
    "package__ecosystem": ("^npm$", "nodejs"),
    "body": (r'"ecosystem":\s*"npm"', '"ecosystem":"nodejs"'),
}


@pytest.fixture(scope="module")
def renamed_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the sample data with one ecosystem renamed in the feed."""
    output_dir = tmp_path_factory.mktemp("renamed")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        for column in ECOSYSTEM_REPLACEMENTS.keys() & table.column_names:
            new_values = pc.replace_substring_regex(
                table[column], *ECOSYSTEM_REPLACEMENTS[column]
            )
            table = table.set_column(
                table.column_names.index(column), column, new_values
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_renamed_ecosystem_loses_findings_without_alias(spark, sample_dir, renamed_dir):
    assert to_multiset(open_findings(spark, renamed_dir)) < to_multiset(
        run_reference_sql(sample_dir, "open_findings")
    )


@pytest.mark.parametrize("name", MATCHING_QUERIES)
def test_alias_restores_results_for_renamed_ecosystem(
    spark, sample_dir, renamed_dir, name
):
    query = all_queries()[name]
    settings = Settings().extended([], {"nodejs": "npm"})
    has_reference_sql = name in find_definition_files()
    expected = (
        run_reference_sql(sample_dir, name)
        if has_reference_sql
        else query(spark, sample_dir)
    )
    assert_same_rows(query(spark, renamed_dir, settings=settings), expected)


def test_daily_trend_covers_configured_date_range(spark, sample_dir):
    def collect_findings(trend):
        rows = (row for row in records(trend) if row["findings"])
        return {
            (row["full_date"], row["severity_label"], row["findings"]) for row in rows
        }

    march_settings = Settings(calendar_start=date(2026, 3, 1), calendar_days=31)
    all_findings = collect_findings(
        run_reference_sql(sample_dir, "daily_exposure_trend")
    )
    expected = {
        row
        for row in all_findings
        if row[0].replace(day=1) == march_settings.calendar_start
    }
    assert set() < expected < all_findings
    assert (
        collect_findings(daily_exposure_trend(spark, sample_dir, march_settings))
        == expected
    )


def test_manifest_matching_custom_rule_is_not_reported_as_unknown(spark, tmp_path):
    manifests = {"deps.zon": [entry("zap")], "deps.other": [entry("zip")]}
    data_dir = write_tables(
        tmp_path, dependency_snapshots=[snapshot(1, "acme/app", manifests)]
    )
    settings = Settings().extended([("zig", [".zon"])], {})
    entries_df = manifest_entries(spark, data_dir, settings).select("name", "ecosystem")
    assert set(to_multiset(entries_df)) == {("zap", "zig"), ("zip", "unknown")}
    unknown_df = unknown_manifest_report(spark, data_dir, settings)
    assert [row.file_name for row in unknown_df.collect()] == ["deps.other"]
