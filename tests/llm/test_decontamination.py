"""Test benchmark leak detection against a dynamic-programming edit distance reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    stored,
)
from tests.support.sessions import get_executed_plan, create_df
from vulnlake.llm import piece_index
from vulnlake.llm.decontamination import (
    MatchTolerance,
    find_benchmark_leaks,
    min_edit_distance,
)
from vulnlake.llm.queries import benchmark_contamination


def reference_edit_distance(pattern, text):
    positions = np.arange(len(text) + 1)
    row = np.zeros_like(positions)
    code_points = np.array(list(map(ord, text)))
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def leaks(spark, texts, items, fields=("item_id", "is_whole", "edits"), **options):
    benchmark = create_df(spark, "item_id long, text string", items)
    rows = sort_by_doc_id(
        find_benchmark_leaks(documents(spark, texts), benchmark, **options)
    )
    return [[tuple(map(leak.get, fields)) for leak in row["leaks"]] for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abéc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_length", [10_000, 150])
def test_finds_all_matches_within_max_edit_distance(spark, block_length):
    rng = random.Random(1)

    def random_string(length):
        return "".join(rng.choices("abcdé", k=length))

    def mutate(text):
        for _ in range(rng.randint(0, 16)):
            pos = rng.randrange(len(text))
            n_inserted = rng.randint(0, 1)
            n_deleted = rng.randint(0, 1)
            text = text[:pos] + random_string(n_inserted) + text[pos + n_deleted :]
        return (
            random_string(rng.choice([0, 30]))
            + text
            + random_string(rng.choice([0, 30]))
        )

    items = list(enumerate(random_string(size) for size in (24, 30, 50, 64, 65, 130)))
    texts = [mutate(rng.choice(items)[1]) + mutate(items[2][1]) for _ in range(120)]
    expected = [
        [
            (item_id, True, edits)
            for item_id, item in items
            if (edits := reference_edit_distance(item, text)) <= len(item) // 10
        ]
        for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 110
    tolerance = MatchTolerance(error_rate=0.1, excerpt_length=None)
    assert (
        leaks(spark, texts, items, tolerance=tolerance, block_length=block_length)
        == expected
    )


@pytest.mark.parametrize("at_once", [7, 1000])
def test_candidate_regions_contain_best_match(monkeypatch, at_once):
    monkeypatch.setattr(piece_index, "_PLACES_AT_ONCE", at_once)
    monkeypatch.setattr(piece_index, "_HITS_AT_ONCE", at_once // 3)
    rng = random.Random(3)
    for _ in range(1500):
        alphabet = rng.choice(["ab", "abcdefghijklmnopqé中"])
        text = pattern = "".join(rng.choices(alphabet, k=rng.randint(1, 70)))
        max_edits = rng.randrange(min(len(pattern), 8))
        for _ in range(max_edits):
            pos = rng.randrange(len(text))
            inserted, n_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
            text = text[:pos] + inserted + text[pos + n_deleted :]
        text = "y" * rng.choice([0, 20]) + text + "y" * rng.choice([0, 20])
        index = piece_index.build_piece_index(
            f"zz{pattern}z", [(2, len(pattern), max_edits)]
        )
        regions = (
            text[max(start - max_edits, 0) : start + len(pattern) + max_edits]
            for start, _ in index.candidates(text)
        )
        assert reference_edit_distance(pattern, text) in (
            min_edit_distance(pattern, region) for region in regions
        )


def test_large_benchmark_is_matched_without_join(spark):
    items = [(i, generate_text(i, 16)) for i in range(20_000)]
    docs = create_df(
        spark,
        "doc_id long, text string",
        [items[0], items[-1], (-1, generate_text(-30_000, 99))],
    )
    result = find_benchmark_leaks(
        docs, create_df(spark, "item_id long, text string", items)
    )
    assert "Join" not in get_executed_plan(result)
    leaked_ids = [
        [leak["item_id"] for leak in row["leaks"]] for row in sort_by_doc_id(result)
    ]
    assert leaked_ids == [[], [0], [19_999]]


def test_handles_formatting_excerpts_and_edge_case_items(spark):
    item = generate_text(1, 60)
    other_item = generate_text(2, 20)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, "Yes!"),
        (4, None),
        (5, " ?"),
    ]
    cases = [
        ("“" + item.upper().replace(" ", " —\n") + "”", [(1, True, 0), (2, True, 0)]),
        (
            f"{generate_text(3, 200_000)} {item[100:210]}",
            [(1, False, 0), (2, False, 0)],
        ),
        (item[100:150], []),
        (f"so {other_item[:40]}q{other_item[40:]}", [(None, True, 1)]),
        ("yes", [(3, True, 0)]),
        ("yes and no", [(3, True, 0)]),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    texts, expected = zip(*cases)
    assert leaks(spark, texts, items) == list(expected)
    assert leaks(spark, [item], []) == [[]]


def test_short_items_are_found_within_longer_texts(spark):
    items = [
        (1, "Who wrote Romeo and Juliet?"),
        (2, "中国历史上第一个统一的封建王朝是哪一个朝代？"),
    ]
    texts = [f"Quiz night. {item} Answer below." for _, item in items]
    assert leaks(spark, texts, items, ("item_id", "length")) == [[(1, 22)], [(2, 21)]]


def test_shared_preamble_is_not_reported_as_leak(spark):
    preamble = "The following are multiple choice questions (with answers) about school mathematics"
    questions = [f"{i} {generate_text(i, 10)}" for i in range(3)]
    items = [(i, f"{preamble}: {question}") for i, question in enumerate(questions)]
    texts = [f"{preamble}: {generate_text(7, 30)}", f"See {questions[1]}", items[2][1]]
    actual = leaks(spark, texts, items, block_length=1)
    assert actual == [[], [(1, False, 0)], [(2, True, 0)]]


def test_excerpt_detection_matches_reference(spark):
    rng = random.Random(2)
    item = "".join(rng.choices("abcdef", k=150))
    starts = [0, 16, 32, 48, 64, 80, 86]

    def make_noisy_excerpt():
        excerpt = item[rng.randrange(20, 60) : rng.randrange(110, 151)]
        return "".join("x" if rng.random() < 0.08 else char for char in excerpt)

    def reference_leaks(text):
        edits = {
            start: reference_edit_distance(item[start : start + 64], text)
            for start in starts
        }
        covered = {
            pos
            for start in starts
            if edits[start] <= 5
            for pos in range(start, start + 64)
        }
        return [(min(edits.values()), len(covered))] if covered else []

    texts = [make_noisy_excerpt() for _ in range(100)]
    actual = leaks(spark, texts, [(1, item)], ("edits", "covered"))
    assert (
        actual == list(map(reference_leaks, texts)) and 30 < sum(map(bool, actual)) < 90
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [item["text"] for item in stored(sample_dir, "benchmark")]
    expected = [
        any(item in doc["text"] for item in items) for doc in stored(sample_dir)
    ]
    result = benchmark_contamination(spark, sample_dir)
    assert any(expected) and "Exchange" not in get_executed_plan(result)
    assert [row["contaminated"] for row in sort_by_doc_id(result)] == expected
