"""Test line deduplication: a common line is kept only in the last document that contains it."""

from __future__ import annotations

import random

from tests.llm.corpus import sort_by_doc_id, run_reference_sql, documents
from tests.support.comparison import assert_same_rows, to_multiset
from tests.support.sessions import create_df
from vulnlake.llm.line_dedup import drop_common_lines
from vulnlake.llm.queries import deduplicated_lines


def run_line_dedup(spark, texts, **options):
    rows = sort_by_doc_id(drop_common_lines(documents(spark, texts), **options))
    return [(row["n_lines"], row["n_dropped"], row["kept_text"]) for row in rows]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "deduplicated_lines")
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(deduplicated_lines(spark, sample_dir), expected)


def test_random_texts_match_brute_force_reference(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abAÉé \t\n\n", k=60)) for _ in range(200)]

    def dedup_key(line):
        return line.encode().strip().lower().decode()

    keys_by_doc = [set(map(dedup_key, text.split("\n"))) for text in texts]

    def should_keep(line, doc_id):
        matching_ids = [
            other_id
            for other_id, keys in enumerate(keys_by_doc)
            if dedup_key(line) in keys
        ]
        return (
            len(dedup_key(line)) < 2
            or len(matching_ids) < 4
            or doc_id == matching_ids[-1]
        )

    expected = []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        expected.append(
            (len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    assert sum(n_dropped for _, n_dropped, _ in expected) > 100
    assert run_line_dedup(spark, texts, min_documents=4, min_length=2) == expected


def test_key_normalization_thresholds_and_keep_last_rule(spark):
    cases = [
        ("own\nMenü bar\n\nmenü bar", (4, 2, "own\n")),
        ("\t MENü BAR\r\x0b\x0c", (1, 1, "")),
        ("MENÜ BAR\n menü bar", (2, 0, "MENÜ BAR\n menü bar")),
        ("menü bar\nmenü bar", (2, 0, "menü bar\nmenü bar")),
        ("twice\ntwice\ntwice\n😀😀😀😀", (4, 0, "twice\ntwice\ntwice\n😀😀😀😀")),
        ("twice\n😀😀😀😀", (2, 0, "twice\n😀😀😀😀")),
        ("😀😀😀😀  ", (1, 0, "😀😀😀😀  ")),
        (None, (1, 0, "")),
        ("", (1, 0, "")),
    ]
    texts, expected = zip(*cases)
    assert run_line_dedup(spark, texts, min_documents=3, min_length=5) == list(expected)


def test_rows_with_same_doc_id_count_as_one_document(spark):
    rows = [(1, "first\nsecond"), (1, "first\nsecond"), (1, "second"), (None, "first")]
    docs = create_df(spark, "doc_id long, text string", rows)
    result = drop_common_lines(docs, min_documents=2, min_length=1).select(
        "doc_id", "kept_text"
    )
    assert to_multiset(result) == {
        (1, "first\nsecond"): 2,
        (1, "second"): 1,
        (None, ""): 1,
    }


def test_handles_documents_with_many_lines(spark):
    lines = [f"line {i}" for i in range(200_000)]
    texts = ["\n".join(lines), "\n".join(lines[::2])]
    assert run_line_dedup(spark, texts, min_documents=2, min_length=1) == [
        (200_000, 100_000, "\n".join(lines[1::2])),
        (100_000, 0, texts[1]),
    ]
