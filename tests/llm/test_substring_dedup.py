"""Test substring deduplication against brute-force counts of word n-grams."""

from __future__ import annotations

import random
from collections import Counter

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    run_reference_sql,
    documents,
    generate_text,
)
from tests.support.comparison import assert_same_rows, to_multiset
from tests.support.sessions import get_executed_plan, create_df, settings
from vulnlake.llm.fm_index import FmIndex
from vulnlake.llm.queries import deduplicated_substrings
from vulnlake.llm.substring_dedup import remove_repeated_substrings


def reference_kept_words(texts, window):
    words_per_doc = [(text or "").encode().split() for text in texts]
    ngrams_per_doc = [
        list(zip(*(words[i:] for i in range(window)))) for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for words, ngrams in zip(words_per_doc, ngrams_per_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [
            word.decode() for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_removes_duplicate_substrings(spark, texts, window, **options):
    rows = sort_by_doc_id(
        remove_repeated_substrings(documents(spark, texts), window, **options)
    )
    for row, expected_words in zip(
        rows, reference_kept_words(texts, window), strict=True
    ):
        assert row["kept_text"] == " ".join(expected_words)
        assert row["n_words"] - row["n_removed"] == len(expected_words)
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed"]
        )


@hypothesis.settings(max_examples=300, deadline=None, database=None)
@hypothesis.given(
    st.lists(st.text("123", max_size=40), min_size=1, max_size=6),
    st.lists(st.text("12349", max_size=25), max_size=3),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force(indexed, unindexed, min_count):
    def to_symbols(sequences):
        return np.array([int(symbol) for seq in sequences for symbol in seq + "0"])

    counts = Counter(
        seq[start:end]
        for seq in indexed
        for end in range(len(seq) + 1)
        for start in range(end)
    )
    queries = indexed + unindexed
    expected = [
        sum(
            counts[seq[start:end]] >= min_count
            for end in range(start + 1, len(seq) + 1)
        )
        for seq in queries
        for start in range(len(seq) + 1)
    ]
    index = FmIndex(to_symbols(indexed))
    actual = index.matching_statistics(
        to_symbols(queries), np.full(len(queries), min_count)
    )
    assert actual.tolist() == expected


def test_sample_matches_reference_sql_and_reuses_shuffle(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "deduplicated_substrings")
    assert sum(expected["n_removed"].to_pylist()) > 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = deduplicated_substrings(spark, sample_dir)
        assert_same_rows(result_df, expected)
    assert "ReusedExchange [document" in get_executed_plan(result_df)


def test_removes_repeats_at_threshold_within_document_and_in_long_text(spark):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    intra_doc_repeat = generate_text(3, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {at_threshold} b {below_threshold} c",
        f"d {below_threshold} e\n" + at_threshold.replace(" ", "\t\n"),
        at_threshold.upper(),
        f"{intra_doc_repeat} between {intra_doc_repeat}",
        "spam " * 35,
        "eggs " * 36,
        "tick tock " * 3000,
        f"{generate_text(4, 50_000)} {at_threshold} {generate_text(5, 50_000)}",
    ]
    assert_removes_duplicate_substrings(spark, texts, 35)


@pytest.mark.parametrize("window", [1, 12])
def test_handles_small_vocabulary(spark, window):
    texts = [*(generate_text(seed, seed, vocabulary=2) for seed in range(70)), "once"]
    assert_removes_duplicate_substrings(spark, texts, window)


def test_handles_shard_skew_from_boilerplate_phrase(spark):
    phrase = generate_text(1, 30)
    rng = random.Random(1)
    contexts = [
        generate_text(seed, rng.randint(0, 9), vocabulary=4) for seed in range(600)
    ]
    texts = [
        f"{prefix} {phrase} {suffix}"
        for prefix, suffix in zip(contexts[::2], contexts[1::2])
    ]
    assert_removes_duplicate_substrings(spark, texts, 35, shard_passages=12)


def test_duplicate_rows_count_as_repeats_but_shared_ids_do_not(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "x a b"), (None, "g h i")]
    result_df = remove_repeated_substrings(
        create_df(spark, "doc_id long, text string", rows), 2
    )
    expected = {(1, ""): 2, (1, "d e f"): 1, (None, "x"): 1, (None, "g h i"): 1}
    assert to_multiset(result_df.select("doc_id", "kept_text")) == expected
