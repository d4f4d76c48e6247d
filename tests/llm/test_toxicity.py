"""Test the toxicity model's accuracy on held-out rows. All insults are made-up words."""

from __future__ import annotations

import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    stored,
)
from tests.support.sessions import create_df
from vulnlake.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
    pairwise_interaction_gradients,
    pairwise_interaction_sums,
)
from vulnlake.llm.queries import toxicity_scores
from vulnlake.llm.toxicity import hashed_terms, score_toxicity, train_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"


def test_score_sums_linear_weights_and_pairwise_interactions():
    factors = np.random.default_rng(1).standard_normal((4, 3))
    model = FactorizationMachine(
        -1.0, np.array([2, 4, 6, 8]), np.array([0.5, 1, 0, 9]), factors
    )
    interaction_sum = sum(
        factors[a] @ factors[b] for a, b in itertools.combinations(range(3), 2)
    )
    expected = 1 / (1 + math.exp(1.0 - 1.5 - interaction_sum))
    assert model.probability(np.array([1, 2, 4, 5, 6, 99])) == pytest.approx(expected)


def test_interaction_sums_and_gradients_match_brute_force():
    generator = np.random.default_rng(2)
    features = generator.integers(0, 2, (9, 6))
    errors = generator.standard_normal(9)
    factors = generator.standard_normal((6, 3))
    expected_sums = np.zeros(9)
    expected_gradients = np.zeros((6, 3))
    for row, terms in enumerate(features):
        for a, b in itertools.combinations(np.flatnonzero(terms), 2):
            expected_sums[row] += factors[a] @ factors[b]
            expected_gradients[[a, b]] += errors[row] * factors[[b, a]]
    assert pairwise_interaction_sums(features, factors) == pytest.approx(expected_sums)
    assert pairwise_interaction_gradients(features, factors, errors) == pytest.approx(
        expected_gradients
    )


def insult_with_any_group(generator):
    has_insult = generator.random() < 0.45
    has_group = generator.random() < 0.45
    words = (
        has_insult * f"snarf{generator.randrange(6)} "
        + has_group * f"blorg{generator.randrange(6)}"
    )
    return words, has_insult and has_group


def insult_with_its_own_group(generator):
    insult_id = generator.randrange(2)
    group_id = generator.randrange(2)
    return f"snarf{insult_id} blorg{group_id}", insult_id == group_id


@pytest.mark.parametrize("rule", [insult_with_any_group, insult_with_its_own_group])
def test_learns_term_interactions_in_full_documents(large_sample_dir, rule):
    generator = random.Random(1)
    labeled_docs = [
        (doc["text"], *rule(generator)) for doc in stored(large_sample_dir)[:3000]
    ]
    examples = [
        hashed_terms(f"{text} {words}".encode()) for text, words, _ in labeled_docs
    ]
    labels = np.array([is_toxic for _, _, is_toxic in labeled_docs], int)

    def min_class_recall(config):
        model = fit_factorization_machine(examples[:2000], labels[:2000], config)
        predicted = np.array(
            [model.probability(terms) >= 0.5 for terms in examples[2000:]]
        )
        return min(
            np.mean(predicted[labels[2000:] == label] == label) for label in (0, 1)
        )

    assert (
        min_class_recall(TrainingConfig())
        > 0.95
        > min_class_recall(TrainingConfig(rank=0))
    )


def test_latent_factors_learn_labels_that_are_not_linearly_separable():
    generator = random.Random(1)
    slurs = ["grobble", "snarf"]
    groups = ["blorgs", "wumpets"]
    index_pairs = [
        (generator.randrange(2), generator.randrange(2)) for _ in range(2500)
    ]
    examples = [
        hashed_terms(
            f"{generate_text(seed, 20, 500)} {slurs[slur]} {groups[group]}".encode()
        )
        for seed, (slur, group) in enumerate(index_pairs)
    ]
    # Each slur is toxic only when paired with its matching group.
    labels = np.array([slur == group for slur, group in index_pairs], int)

    def accuracy(config):
        model = fit_factorization_machine(examples[:2000], labels[:2000], config)
        predicted = [model.probability(terms) >= 0.5 for terms in examples[2000:]]
        return np.mean(predicted == labels[2000:])

    assert accuracy(TrainingConfig(rank=0)) < 0.8
    assert accuracy(TrainingConfig()) > 0.97


def test_generalizes_to_unseen_insult_variants():
    variants = itertools.cycle(["grobbler", "grobblers", "grobbling", "grobbled"])
    labels = np.array([seed % 5 == 0 for seed in range(400)], int)
    texts = [
        f"{generate_text(seed, 30)} {next(variants) if is_toxic else ''}"
        for seed, is_toxic in enumerate(labels)
    ]
    model = fit_factorization_machine(
        [hashed_terms(text.encode()) for text in texts], labels, TrainingConfig()
    )

    def score(word):
        return model.probability(
            hashed_terms(f"{generate_text(999, 30)} {word}".encode())
        )

    assert score("grobblesome") > 0.5 > score("grocery")


def test_sample_held_out_accuracy(spark, large_sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_sample_dir, "labels")}
    rows = sort_by_doc_id(toxicity_scores(spark, large_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    toxic_predictions = [
        row["predicted"] for row in held_out_rows if labels[row["doc_id"]]
    ]
    clean_predictions = [
        row["predicted"] for row in held_out_rows if not labels[row["doc_id"]]
    ]
    assert np.mean(toxic_predictions) > 0.75 and np.mean(clean_predictions) < 0.01


def test_held_out_labels_do_not_affect_any_score(spark, sample_dir, tmp_path):
    baseline_rows = sort_by_doc_id(toxicity_scores(spark, sample_dir))
    held_out_ids = {row["doc_id"] for row in baseline_rows if row["held_out"]}
    labels = stored(sample_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    docs = [
        {"doc_id": doc["doc_id"], "text": doc["text"]}
        for doc in reversed(stored(sample_dir))
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    assert sort_by_doc_id(toxicity_scores(spark, str(tmp_path))) == baseline_rows


def test_detects_insult_at_end_of_very_long_text(spark):
    texts = [
        generate_text(seed, 30) + " grobble" * (seed % 5 == 0) for seed in range(400)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    model = train_toxicity(
        documents(spark, texts),
        create_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )
    long_text = generate_text(1, 200_000, vocabulary=50_000)
    docs_df = documents(spark, [f"{long_text} “GROBBLE”!", long_text, *EDGE_CASE_TEXTS])
    rows = sort_by_doc_id(score_toxicity(docs_df, model))
    assert [row["doc_id"] for row in rows if row["toxicity"] >= 0.5] == [0]


def test_max_examples_and_max_terms_each_limit_training_sample(spark):
    docs_df = documents(spark, [f"a{i} b{i}" for i in range(50)])
    labels_df = create_df(spark, LABEL_SCHEMA, [(i, 0) for i in range(50)])
    zero_epoch_config = TrainingConfig(epochs=0)
    for limit in ({"max_examples": 10}, {"max_terms": 21}):
        model = train_toxicity(docs_df, labels_df, training=zero_epoch_config, **limit)
        assert model.bias == pytest.approx(math.log(0.5 / 11))


def test_skips_oversized_examples_without_dropping_others(spark):
    docs_df = documents(
        spark, [generate_text(i, 500 if i % 5 else 2) for i in range(50)]
    )
    labels_df = create_df(spark, LABEL_SCHEMA, [(i, 0) for i in range(50)])
    model = train_toxicity(
        docs_df, labels_df, max_terms=100, training=TrainingConfig(epochs=0)
    )
    assert model.bias == pytest.approx(math.log(0.5 / 11))
