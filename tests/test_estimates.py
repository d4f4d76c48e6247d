"""Compare estimates with exact results, using the largest sample to exceed sketch capacity."""

from __future__ import annotations

import pytest

from tests.support import rows
from tests.support.comparison import to_multiset, connect
from vulnlake.plans.estimates import sketches
from vulnlake.sql_definitions import build_sql_statement


def query_exact_counts(data_dir, statement, num_key_columns):
    with connect(data_dir) as connection:
        return index_by_key(connection.sql(statement).to_arrow_table(), num_key_columns)


def index_by_key(table, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in to_multiset(table)}


def assert_close(actual, expected, tolerance):
    """Assert equal keys and counts, with distinct counts within a relative ``tolerance``."""
    assert actual.keys() == expected.keys()
    for key, (count, distinct_count) in expected.items():
        assert actual[key] == (count, pytest.approx(distinct_count, rel=tolerance))


def test_package_dependents(spark, large_sample_dir):
    exact_sql = """
        SELECT child_id, count(*), count(DISTINCT parent_id) FROM dependency_relations GROUP BY 1
    """
    result = sketches.approx_package_dependents(spark, large_sample_dir)
    assert_close(
        index_by_key(result, 1),
        query_exact_counts(large_sample_dir, exact_sql, 1),
        0.05,
    )


def test_incremental_loads_merge_idempotently_into_stored_sketches(spark, tmp_path):
    for index, (load_id, parents) in enumerate(
        [("first", "ab"), ("second", "bcc"), ("second", "bcc")]
    ):
        edges = [
            rows.edge(parent.strip("a"), "package", rows.at()) for parent in parents
        ]
        data_dir = rows.write_tables(tmp_path / str(index), dependency_relations=edges)
        result = sketches.approx_package_dependents(
            spark, data_dir, f"{tmp_path}/sketches", load_id
        )
    assert to_multiset(result) == {("package", 5, 3): 1}


def test_rolling_exposure(spark, large_sample_dir):
    exact_sql = f"""
        WITH findings AS ({build_sql_statement("all_findings")})
        SELECT day, severity_label, count(*) FILTER (scanned_on = day), count(DISTINCT repo_id)
        FROM (SELECT DISTINCT scanned_on AS day, severity_label FROM findings)
        JOIN findings USING (severity_label)
        WHERE scanned_on BETWEEN day - 29 AND day
        GROUP BY 1, 2
    """
    result = sketches.approx_rolling_exposure(spark, large_sample_dir)
    assert_close(
        index_by_key(result, 2),
        query_exact_counts(large_sample_dir, exact_sql, 2),
        0.05,
    )


@pytest.mark.parametrize("share", [0.001, 0.01])
@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_frequent_requirements(request, spark, folder, share):
    data_dir = request.getfixturevalue(folder)
    exact_counts = query_exact_counts(
        data_dir,
        "SELECT child_id, version, count(*) FROM dependency_relations GROUP BY 1, 2",
        2,
    )
    threshold = share * sum(count for (count,) in exact_counts.values())
    result = index_by_key(
        sketches.approx_frequent_requirements(spark, data_dir, share), 2
    )
    assert {
        key for key, (count,) in exact_counts.items() if count >= threshold
    } <= result.keys()
    for key, (estimate,) in result.items():
        assert (
            threshold / 2
            <= exact_counts[key][0]
            <= estimate
            <= exact_counts[key][0] + threshold / 2
        )


def test_transitive_dependents(spark, large_sample_dir):
    exact_sql = f"""
        SELECT reached, count(src), count(*) - 1
        FROM ({build_sql_statement("snapshot_closure")})
        LEFT JOIN ({build_sql_statement("repository_links")})
            ON src = start AND dst = reached AND src <> dst
        GROUP BY 1
    """
    result = sketches.approx_transitive_dependents(spark, large_sample_dir)
    assert_close(
        index_by_key(result, 1), query_exact_counts(large_sample_dir, exact_sql, 1), 0.1
    )
