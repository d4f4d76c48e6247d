"""Tests for query plan properties that matter on large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.comparison import assert_same_rows, to_multiset, run_reference_sql
from tests.support.sessions import (
    get_executed_plan,
    settings,
    count_shuffled_rows,
    written_plans,
)
from vulnlake.catalog import all_queries
from vulnlake.operators.bloom import bloom_might_contain
from vulnlake.operators.changes import (
    apply_changes,
    get_retractions_with_age,
    to_changes,
)
from vulnlake.operators.findings import fact_from_matches
from vulnlake.operators.joins import filter_by_batch_keys, skew_join
from vulnlake.operators.repairs import compute_edge_repairs
from vulnlake.session import materialize
from vulnlake.sources.gold import FACT_TABLE
from vulnlake.sources.tables import Tables

# Simulate cluster-scale data with small inputs: disable auto-broadcast and lower AQE thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "37",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def scanned_columns(plan):
    return " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_unlike_plain_join(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2000).alias("key")
    skewed_df = spark.range(90_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(3000).groupBy((F.col("id") % 1000).alias("key")).count()

    def summarize(joined_df):
        return joined_df.groupBy("key").agg(
            *(F.max(name) for name in joined_df.columns[1:])
        )

    with settings(spark, LARGE_SCALE_CONF):
        plain_join_df = summarize(skewed_df.join(lookup_df, "key", how))
        skew_join_df = summarize(skew_join(skewed_df, lookup_df, "key", how))
        assert to_multiset(plain_join_df) == to_multiset(skew_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)


@pytest.mark.parametrize(
    "name",
    """
    advisory_cursor_log build_gold crawl_reach dependency_removal_impact outdated_pins
    recover_missed_advisories repair_silver_and_gold stream_findings version_aware_findings
    """.split(),
)
def test_results_match_reference_without_auto_broadcast(spark, awkward_dir, name):
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            all_queries()[name](spark, awkward_dir),
            run_reference_sql(awkward_dir, name),
        )


@pytest.mark.parametrize("keys, is_pushed_down", [(0, False), (3, True), (500, False)])
def test_small_batch_key_filter_is_pushed_down_to_history_scan(
    spark, keys, is_pushed_down
):
    filtered_df = filter_by_batch_keys(
        materialize(spark.range(1000)), spark.range(keys), "id"
    )
    assert to_multiset(filtered_df) == to_multiset(spark.range(keys))
    assert ("PushedFilters: [In(id" in get_executed_plan(filtered_df)) == is_pushed_down


def test_fact_build_scans_edges_once_and_prunes_long_text_columns(spark, sample_dir):
    with written_plans() as plans:
        all_queries()["fact_vulnerability_scan"](spark, sample_dir)
    (fact_plan,) = (plan for plan in plans if "scan_id" in plan)
    assert scanned_columns(fact_plan).count("child_id") == 1
    columns = " ".join(map(scanned_columns, plans))
    assert "ghsa_id" in columns and not re.search(
        "description|summary|purl|github_url", columns
    )


def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10)
    probe_df = spark.range(100_000)
    for max_words, max_matches in ((1 << 20, 11_500), (500, 60_000)):
        matched_df = probe_df.filter(
            bloom_might_contain(F.col("id"), keys_df, max_words)
        )
        total, true_positives = matched_df.select(
            F.count("*"), F.count_if(F.col("id") % 10 == 0)
        ).first()
        assert true_positives == 10_000 <= total < max_matches


def test_unmatched_edges_are_filtered_before_shuffle(spark, large_sample_dir):
    tables = Tables(spark, large_sample_dir)
    edges_df = tables.relations
    packages_df = tables.matches.select("dependency_id").toDF("child_id")
    unmatched_count = edges_df.join(packages_df, "child_id", "left_anti").count()
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        fact_df = fact_from_matches(edges_df, tables.matches)
        assert (
            fact_df.toArrow().num_rows
            == run_reference_sql(large_sample_dir, FACT_TABLE).num_rows
        )
    shuffled_count = count_shuffled_rows(fact_df) - tables.matches.count()
    assert unmatched_count > edges_df.count() / 2 > shuffled_count
    assert shuffled_count < edges_df.count() - 0.95 * unmatched_count


@pytest.mark.parametrize("parent, scans", [(rows.purl_id("app"), 1), ("no UUID", 2)])
@pytest.mark.parametrize("has_matches", [True, False])
def test_edges_are_rescanned_only_if_some_are_malformed(
    spark, awkward_rows, tmp_path, parent, scans, has_matches
):
    overrides = {"dependency_relations": [rows.edge(parent, "child", rows.at())]}
    overrides["advisories"] = awkward_rows["advisories"] if has_matches else []
    data_dir = rows.write_tables(tmp_path, **awkward_rows | overrides)
    with written_plans() as plans:
        all_queries()[FACT_TABLE](spark, data_dir)
    assert spark.table("quarantined_edges").count() == scans - 1
    assert (
        sum("child_id" in scanned_columns(plan) for plan in plans) == scans
        or not has_matches
    )


def test_sync_parses_pages_once_and_builds_fact_once(spark, sample_dir):
    with written_plans() as plans:
        result_plan = get_executed_plan(
            all_queries()["sync_advisories"](spark, sample_dir)
        )
    assert sum("body#" in scanned_columns(plan) for plan in plans) == 1
    assert sum("scan_id" in plan for plan in plans) == 1 and "Join" not in result_plan


def test_crawl_hashes_entries_before_fan_out(spark, sample_dir):
    with written_plans() as plans:
        all_queries()["crawl_dependency_graph"](spark, sample_dir)
    (hash_plan,) = (plan for plan in plans if "sha1" in plan)
    assert "request_id" not in hash_plan


def test_repository_links_prunes_package_names(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(all_queries()["repository_links"](spark, sample_dir))
    assert "login:string" in plan and "packageName" not in plan


def test_failed_snapshots_are_filtered_in_scan(spark, sample_dir):
    assert "DataFilters: [isnull(errors" in get_executed_plan(
        Tables(spark, sample_dir).entries
    )


def test_unchanged_rows_are_not_shuffled(spark):
    stored_df = spark.range(20_000)
    retractions_df = to_changes(spark.range(0, 20_000, 200), -1)
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        remaining_df = apply_changes(stored_df, retractions_df)
        with_age_df = get_retractions_with_age(
            stored_df.withColumn("age", F.lit(7)), retractions_df, "age"
        )
        assert sorted(remaining_df.collect()) == [
            (n,) for n in range(20_000) if n % 200
        ]
        assert sorted(with_age_df.collect()) == [
            (n, 7, -1) for n in range(0, 20_000, 200)
        ]
    assert (
        count_shuffled_rows(remaining_df) < 2000
        and count_shuffled_rows(with_age_df) < 2000
    )


def test_apply_changes_scans_twice_and_preserves_unchanged_rows(spark):
    key = F.nullif(F.col("id") % 10_000, F.lit(0)).alias("key")
    stored_df = materialize(spark.range(20_000).select(key, F.lit(-0.0).alias("score")))
    retractions_df = to_changes(
        spark.range(0, 10_000, 10).select(key, F.lit(0.0).alias("score")), -2
    )
    with written_plans() as plans:
        remaining_df = materialize(apply_changes(stored_df, retractions_df))
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[key#\w+,score#\w+\]", p)) for p in plans
        )
        == 2
    )
    string_scores_df = remaining_df.select("key", F.col("score").cast("string"))
    assert to_multiset(string_scores_df) == {
        (n, "-0.0"): 2 for n in range(10_000) if n % 10
    }


def test_edge_repair_does_not_shuffle_valid_edges(spark):
    edges_df = spark.range(20_001).select(
        F.lit(rows.purl_id("app")).alias("parent_id"),
        (F.col("id") % 20_000).cast("string").alias("child_id"),
        F.lit("1.0").alias("version"),
        F.lit(1).alias("depth"),
        F.lit(rows.at()).alias("detected_at"),
        F.col("id").alias("load_id"),
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        repairs_df = compute_edge_repairs(edges_df)
        (repair,) = repairs_df.collect()
    assert (repair.load_id, repair.delta, repair.problem) == (
        20_000,
        -1,
        "repeated edge",
    )
    assert count_shuffled_rows(repairs_df) < 2000
