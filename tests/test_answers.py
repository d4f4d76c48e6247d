"""Tests for crawling from raw API responses. The truncated response body is synthetic."""

from __future__ import annotations

import json

import pytest

from tests.support import rows
from tests.support.comparison import (
    assert_same_rows,
    to_multiset,
    run_reference_sql,
    records,
)
from vulnlake.plans.crawl.job import crawl_dependency_graph, crawl_raw_responses
from vulnlake.sources.answers import ResponseStore
from vulnlake.sources.lake import Lake


def response(response_id, name, day, body):
    owner, repo = name.split("/")
    metadata = {
        "response_id": response_id,
        "owner": owner,
        "repo": repo,
        "fetched_at": rows.at(day),
    }
    return metadata | {"http_status": 200, "body": body}


def make_response_body(version, source=None):
    manifest = rows.manifest("go.mod", [rows.entry("mod", version, source)])
    return json.dumps({"data": rows.answer([manifest])})


def test_only_valid_responses_supersede_snapshots_and_add_is_idempotent(
    spark, tmp_path
):
    names = ["a/tied", "a/failed", "a/gone", "a/older"]
    manifests = {"go.mod": [rows.entry("mod", "stored")]}
    responses = [
        response(1, "a/tied", 0, make_response_body("tie", "a/new")),
        response(2, "a/failed", 1, make_response_body("cut")[:-1]),
        response(3, "a/gone", 1, '{"data": {"repository": null}}'),
        response(4, "a/older", -1, make_response_body("outdated")),
        response(5, "a/new", 1, make_response_body("new")),
    ]
    data_dir = rows.write_tables(
        tmp_path,
        crawl_requests=[
            rows.make_crawl_request(n, name) for n, name in enumerate(names)
        ],
        dependency_snapshots=[
            rows.snapshot(n, name, manifests) for n, name in enumerate(names, 4)
        ],
        dependency_responses=responses,
    )
    store = ResponseStore(spark, Lake.under(data_dir).answers)
    responses_df = spark.read.parquet(f"{data_dir}/dependency_responses.parquet")
    store.add(responses_df.filter("response_id IN (2, 5)"))
    edges_df = crawl_raw_responses(spark, data_dir, data_dir)
    assert to_multiset(
        edges_df.select("request_id", "version", "depth", "origin", "origin_id")
    ) == {
        (0, "tie", 1, "response", 1): 1,
        (0, "new", 2, "response", 5): 1,
        (1, "stored", 1, "snapshot", 5): 1,
        (3, "stored", 1, "snapshot", 7): 1,
    }
    store.add(responses_df)
    assert (store.snapshots.read().count(), len(store.snapshots.batches())) == (4, 2)
    assert records(store.quarantine.read()) == [responses[1] | {"status": "unreadable"}]


def test_crawl_creates_new_load_only_when_new_responses_arrive(spark, tmp_path):
    data_dir = rows.write_tables(
        tmp_path,
        crawl_requests=[rows.make_crawl_request(1, "a/app")],
        dependency_snapshots=[],
    )
    older, newer = (
        response(day, "a/app", day, make_response_body(f"= {day}")) for day in (1, 2)
    )
    for new_responses, expected_version in (
        ([older], "= 1"),
        ([newer], "= 2"),
        ([], "= 2"),
    ):
        rows.write_tables(tmp_path, dependency_responses=new_responses)
        edges_df = crawl_raw_responses(spark, data_dir, data_dir)
        assert to_multiset(edges_df.select("version")) == {(expected_version,): 1}
    assert len(list(tmp_path.glob("bronze/dependency_relations/*"))) == 2
    with pytest.raises(ValueError, match="new load ID"):
        crawl_raw_responses(spark, data_dir, data_dir, load_id=1)


def test_raw_response_crawl_matches_snapshot_crawl(
    spark, awkward_rows, awkward_dir, tmp_path
):
    statuses = records(run_reference_sql(awkward_dir, "read_dependency_responses"))
    valid_ids = {
        row["response_id"]
        for row in statuses
        if row["status"] in ("ok", "no_repository")
    }
    responses = [
        row | {"repo": row["repo"].strip(), "fetched_at": rows.at(9, microseconds=7)}
        for row in awkward_rows["dependency_responses"]
    ]
    parsed_snapshots = [
        row | json.loads(row["body"]) | {"snapshot_id": 1000 + row["response_id"]}
        for row in responses
        if row["response_id"] in valid_ids
    ]
    data_dir = rows.write_tables(
        tmp_path, **awkward_rows | {"dependency_responses": responses}
    )
    edges = crawl_raw_responses(spark, data_dir).toArrow()
    assert set(edges["origin"].to_pylist()) == {"snapshot", "response"}

    rows.write_tables(tmp_path, dependency_snapshots=parsed_snapshots)
    expected = run_reference_sql(data_dir, "crawl_dependency_graph")
    assert_same_rows(edges.drop_columns(["origin", "origin_id"]), expected)


def test_crawl_matches_reference_when_skewed_repositories_are_salted(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("vulnlake.operators.crawl._VISITS_PER_LANE", 2)
    expected = run_reference_sql(awkward_dir, "crawl_dependency_graph")
    assert_same_rows(crawl_dependency_graph(spark, awkward_dir), expected)
