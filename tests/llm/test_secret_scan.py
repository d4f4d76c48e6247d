"""Test the secret scanner against Python regex matches and a brute-force entropy calculation.

All credentials in this module are fake.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents, sha256, stored
from tests.support.sessions import evaluate_column_function, get_executed_plan
from vulnlake.llm.queries import secret_spans
from vulnlake.llm.secret_scan import CharacterClass, max_window_entropy, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
RANDOM_KEY = "".join(random.Random(5).sample(string.ascii_letters + string.digits, 40))


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts, **options):
    rows = sort_by_doc_id(scan_secrets(documents(spark, texts), **options))
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


def test_known_patterns_report_code_point_offsets(spark):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀é",
        "AKIA",
        "0123abcd",
        "ZZ99ZZ9",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        "0123456789abcdef é " * 20_000,
        *("".join(rng.choices(fragments, k=150)) for _ in range(150)),
    ]
    expected = [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == SECRET_PATTERNS.keys()
    assert scan_secret_spans(spark, texts, classes=()) == expected


def test_max_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdef", [9, 5, 3, 1, 1, 1], k=n)) for n in range(1, 60)
    ]
    texts.append("a" * 30)
    expected = [
        max((entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None)
        for text in texts
    ]
    actual = evaluate_column_function(
        spark, lambda col: max_window_entropy(col, "abcdef", 8), texts
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_despite_padding(spark):
    uppercase_key = "".join(
        random.Random(3).sample(string.ascii_uppercase + string.digits, 22)
    )
    texts = [
        f"é {RANDOM_KEY}.",
        "z" * 500 + RANDOM_KEY + "z" * 500,
        f"id_{uppercase_key}",
        "Z1z2" * 30,
    ]
    assert scan_secret_spans(spark, texts) == [
        [("random_base64", 2, 42)],
        [("random_base64", 0, 1040)],
        [("random_upper", 3, 25)],
        [],
    ]


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    false_positives = [
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "TheQuickBrownFoxJumpsOverTheLazyDog",
        "/quick/Brown-fox_jumps2/over/1987/Lazy-dogs",
    ]
    assert all(scan_secret_spans(spark, false_positives, allow_list=()))
    assert scan_secret_spans(
        spark, [*false_positives, f"token={RANDOM_KEY}example"]
    ) == [
        *([] for _ in false_positives),
        [("assign", 0, 53)],
    ]


def test_detects_short_lowercase_and_path_prefixed_keys(spark):
    rng = random.Random(6)
    mixed_case = string.ascii_letters + string.digits
    lowercase = string.ascii_lowercase + string.digits
    key_formats = [
        ("/sample/", mixed_case, 40),
        ("", mixed_case, 24),
        ("", mixed_case, 31),
        ("", lowercase, 32),
    ]
    texts = [
        f"see {prefix}{''.join(rng.choices(alphabet, k=length))}"
        for prefix, alphabet, length in key_formats
        for _ in range(100)
    ]
    detected = [
        any(end == len(text) for _, _, end in spans)
        for text, spans in zip(texts, scan_secret_spans(spark, texts), strict=True)
    ]
    assert min(sum(detected[i : i + 100]) for i in range(0, len(detected), 100)) >= 90


def test_ignores_long_identifiers(spark):
    identifiers = [
        "getQuickBrownFox2JumpsOverLazyDog",
        "quickbrownfoxjumps2024overlazydog",
    ]
    assert all(scan_secret_spans(spark, identifiers, allow_list=()))
    assert scan_secret_spans(spark, identifiers) == [[], []]


def test_detects_keys_across_chunk_boundaries(spark):
    texts = [
        "z" * offset + RANDOM_KEY[:32] + "z" * (offset % 3) for offset in range(90, 270)
    ]
    distinct_chars_class = CharacterClass(
        "key", string.ascii_letters + string.digits, 32, 4.99
    )
    spans = scan_secret_spans(spark, texts, classes=[distinct_chars_class])
    assert spans == [[("key", 0, len(text))] for text in texts]


def test_handles_very_long_candidate_strings(spark):
    blob = "".join(
        random.Random(4).choices(string.ascii_letters + string.digits, k=100_000)
    )
    spans = scan_secret_spans(spark, [blob, "ab1/" * 30_000])
    assert spans == [[("random_base64", 0, 100_000)], []]


def test_sample_pattern_spans_match_reference_without_shuffle(spark, sample_dir):
    result_df = secret_spans(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    for row, doc in zip(sort_by_doc_id(result_df), stored(sample_dir), strict=True):
        spans = reference_secret_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert [
            entry
            for entry in row["spans"].split(",")
            if entry.split(":")[0] in SECRET_PATTERNS
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in SECRET_PATTERNS
        )
