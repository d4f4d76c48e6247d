"""Tests that each query matches its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import assert_same_rows, run_reference_sql
from tests.support.sessions import get_executed_plan, written_plans
from vulnlake.catalog import all_queries
from vulnlake.session import materialize
from vulnlake.sql_definitions import find_definition_files

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_definition_files().keys())

# Tested in other modules, against brute-force results or accuracy bounds.
QUERIES_WITHOUT_SQL = (
    "approx_frequent_requirements",
    "approx_package_dependents",
    "approx_rolling_exposure",
    "approx_transitive_dependents",
    "compact_silver",
    "crawl_raw_responses",
    "estimate_cvss_score",
    "evolved_lines",
    "infer_manifest_ecosystem",
    "land_whole_advisories",
    "native_notation_findings",
    "native_version_matching",
    "predict_severity",
    "repository_pagerank",
)

DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def find_disallowed_operators(plans):
    return {
        operator
        for plan in plans
        for operator in DISALLOWED_OPERATORS
        if operator in plan
    }


@pytest.fixture(scope="module")
def written():
    """Capture write plans, since most jobs return only a scan of their stored output."""
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, written):
    """Yield a future of the result rows and executed plan for each selected test case.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, folder): pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, outcomes, name, folder):
    actual, plan = outcomes[name, folder].result()
    assert_same_rows(actual, run_reference_sql(request.getfixturevalue(folder), name))
    assert not find_disallowed_operators([plan])


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(outcomes, name, folder):
    actual, _ = outcomes[name, folder].result()
    assert actual.num_rows == 0


def test_write_plans_have_no_cross_joins_or_python_udfs(spark, outcomes, written):
    for future in outcomes.values():
        future.exception()
    assert not find_disallowed_operators(written)

    numbers_df = spark.range(2)
    materialize(
        numbers_df.crossJoin(numbers_df.toDF("other")).select(F.udf(lambda _: "")("id"))
    )
    assert find_disallowed_operators(written) == {"NestedLoopJoin", "EvalPython"}
