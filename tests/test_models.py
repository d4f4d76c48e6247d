"""Tests for the ML models: accuracy on held-out data and absence of label leakage."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.comparison import to_multiset, run_reference_sql
from tests.support.sessions import create_df, settings
from vulnlake.operators import learning
from vulnlake.plans.models import ecosystems, ratings


def group_by_role(predictions_df):
    groups = defaultdict(list)
    for row in predictions_df.collect():
        groups[row.role].append(row)
    return groups


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def test_severity_model_beats_majority_class_baseline(spark, large_sample_dir):
    rows_by_role = group_by_role(ratings.predict_severity(spark, large_sample_dir))
    majority_label = Counter(
        row.known_label for row in rows_by_role["train"]
    ).most_common(1)[0][0]
    accuracy = mean(
        row.known_label == row.predicted_label for row in rows_by_role["test"]
    )
    assert (
        accuracy
        > mean(row.known_label == majority_label for row in rows_by_role["test"]) + 0.15
    )
    assert all(
        row.known_label is None and row.predicted_label
        for row in rows_by_role["unrated"]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_cvss_model_beats_mean_baseline(request, spark, folder):
    rows_by_role = group_by_role(
        ratings.estimate_cvss_score(spark, request.getfixturevalue(folder))
    )
    train_mean = mean(row.known_score for row in rows_by_role["train"])
    mae = mean(
        abs(row.known_score - row.estimated_score) for row in rows_by_role["test"]
    )
    assert mae < 0.6 * mean(
        abs(row.known_score - train_mean) for row in rows_by_role["test"]
    )
    assert all(0 <= row.estimated_score <= 10 for row in rows_by_role["unrated"])


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_infers_ecosystem_from_manifest_entries(request, spark, folder):
    rows_by_role = group_by_role(
        ecosystems.infer_manifest_ecosystem(spark, request.getfixturevalue(folder))
    )
    assert (
        mean(
            row.rule_ecosystem == row.predicted_ecosystem
            for row in rows_by_role["test"]
        )
        > 0.9
    )
    assert "unknown" not in {
        row.predicted_ecosystem for row in rows_by_role["unlabelled"]
    }


def test_predicts_ecosystem_for_every_manifest_with_entries(spark, awkward_dir):
    result = ecosystems.infer_manifest_ecosystem(spark, awkward_dir).dropna()
    entries = run_reference_sql(awkward_dir, "manifest_entries").select(
        ["snapshot_id", "manifest_no", "ecosystem"]
    )
    manifests_df = result.select("snapshot_id", "manifest_no", "rule_ecosystem")
    assert to_multiset(manifests_df) == Counter(set(to_multiset(entries)))


@pytest.mark.parametrize(
    "model, change",
    [
        (ratings.predict_severity, {"severity": "critical"}),
        (ratings.estimate_cvss_score, {"cvss__score": 0.1}),
    ],
)
def test_held_out_labels_do_not_leak(spark, sample_dir, tmp_path, model, change):
    advisories = [
        row | change if row["updated_at"] >= ratings.SPLIT else row
        for row in read_table_rows(sample_dir, "advisories")
    ]
    modified_dir = rows.write_tables(
        tmp_path,
        advisories=advisories,
        advisories_cwes=read_table_rows(sample_dir, "advisories_cwes"),
    )
    before, after = (
        {row[0]: row[-1] for row in model(spark, d).collect()}
        for d in (sample_dir, modified_dir)
    )
    assert before == after


@pytest.mark.parametrize(
    "model, fallback",
    [(ratings.predict_severity, "low"), (ratings.estimate_cvss_score, 5.0)],
)
def test_rating_models_use_fallback_without_training_data(
    spark, awkward_dir, model, fallback
):
    untrained_predictions = model(spark, awkward_dir, split=rows.at(-30_000)).collect()
    assert {row[-1] for row in untrained_predictions} == {fallback}
    trained_predictions = model(spark, awkward_dir).collect()
    assert len(trained_predictions) == len(untrained_predictions) and all(
        row[-1] is not None for row in trained_predictions
    )


@pytest.mark.parametrize(
    "model, answer, usual, rare",
    [
        (ratings.predict_severity, "severity", "low", "critical"),
        (ratings.estimate_cvss_score, "cvss__score", 2.0, 9.8),
    ],
)
def test_rare_token_can_determine_prediction(
    spark, tmp_path, model, answer, usual, rare
):
    examples = [("a flaw", usual)] * 560 + [("a flaw", rare)] * 440
    examples += [("a flaw, a worm", rare)] * 6 + [("a flaw, a worm", None)]
    advisories = [
        {"_row_id": str(index), "ghsa_id": str(index), "updated_at": rows.at()}
        | {"summary": text, answer: label}
        for index, (text, label) in enumerate(examples)
    ]
    data_dir = rows.write_tables(tmp_path, advisories=advisories, advisories_cwes=[])
    (unrated_row,) = group_by_role(model(spark, data_dir))["unrated"]
    assert unrated_row[-1] == pytest.approx(rare, abs=1.5)


def test_held_out_manifest_paths_do_not_affect_predictions(spark, sample_dir, tmp_path):
    snapshots = read_table_rows(sample_dir, "dependency_snapshots")
    for row in snapshots:
        repository = row["fetched_at"] >= ecosystems.TRAIN_TEST_CUTOFF and (
            row["data"] or {}
        ).get("repository")
        manifests = repository and repository["dependencyGraphManifests"]
        for manifest in filter(None, manifests and manifests["nodes"] or []):
            manifest["filename"] = "go.mod"
    modified_dir = rows.write_tables(tmp_path, dependency_snapshots=snapshots)
    before, after = (
        ecosystems.infer_manifest_ecosystem(spark, d)
        for d in (sample_dir, modified_dir)
    )
    assert {row.rule_ecosystem for row in group_by_role(after)["test"]} == {"golang"}
    assert to_multiset(before.drop("role", "rule_ecosystem")) == to_multiset(
        after.drop("role", "rule_ecosystem")
    )


def test_binary_classification_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    training_rows = [("train", [label], label) for label in ("low", "high")] * 10
    examples_df = create_df(
        spark, "role string, tokens array<string>, target string", training_rows
    )
    result = learning.classify(
        examples_df.repartition(2), learning.logistic_regression, fallback=""
    )
    assert to_multiset(result.select("target", "prediction")) == {
        ("low", "low"): 10,
        ("high", "high"): 10,
    }
