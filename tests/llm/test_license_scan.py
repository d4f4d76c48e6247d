"""Test license detection against a naive phrase search."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    stored,
)
from vulnlake.llm.license_scan import LicenseIndex, scan_licenses, compute_word_idf
from vulnlake.llm.license_templates import (
    FAMILY_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from vulnlake.llm.queries import license_labels
from vulnlake.llm.words import normalize_ascii

PHRASES = {
    "gpl": ["gnu", "general", "public", "license"],
    "apache": ["apache", "license"],
    "cc-by": ["cc", "by"],
    "mit": ["mit", "license"],
}


def reference_phrase_search(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    return len(words), [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_all_occurrences_of_license_names(spark):
    fragments = "GNU general |public_|License.|license |MIT\n|apache-|CC |by |é".split(
        "|"
    )
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 100_000)} {'cc by ' * 20_000}",
        *("".join(rng.choices(fragments, k=200)) for _ in range(100)),
    ]
    rows = sort_by_doc_id(scan_licenses(documents(spark, texts), FAMILY_NAME_TEMPLATES))
    for row, text in zip(rows, texts, strict=True):
        occurrences = [(match["start"], match["label"]) for match in row["licenses"]]
        assert (row["n_words"], occurrences) == reference_phrase_search(text)


def test_each_notice_matches_own_template_with_full_score(spark):
    texts = [f"{generate_text(1, 9)} {notice.text}" for notice in NOTICE_TEMPLATES]
    for template_id, row in enumerate(
        sort_by_doc_id(scan_licenses(documents(spark, texts), NOTICE_TEMPLATES))
    ):
        assert (template_id, 1.0) in [
            (match["template"], match["score"]) for match in row["licenses"]
        ]


def test_fuzzy_match_requires_intact_key_phrases(spark):
    notice = next(
        template.text for template in NOTICE_TEMPLATES if template.label == "mit"
    )
    texts = [
        notice.replace("this software and", "the program along with").replace(
            "a copy", "copies"
        ),
        notice.replace("free of charge", "for a fee"),
        " ".join(reversed(notice.split())),
    ]
    reworded, missing_key_phrase, reordered = sort_by_doc_id(
        scan_licenses(documents(spark, texts))
    )
    (match,) = reworded["licenses"]
    assert match["label"] == "mit" and 0.6 < match["score"] < 1
    assert missing_key_phrase["licenses"] == reordered["licenses"] == []


def get_longest_template_text(label):
    return max(
        (template.text for template in NOTICE_TEMPLATES if template.label == label),
        key=len,
    )


def make_license_index():
    words = normalize_ascii(
        " ".join(template.text for template in NOTICE_TEMPLATES).encode()
    ).split()
    return LicenseIndex(
        NOTICE_TEMPLATES, {word: 1 + 9 / words.count(word) for word in words}, 0.6
    )


def test_index_search_matches_exhaustive_search():
    index = make_license_index()
    rng = random.Random(1)
    n_matched = 0
    for _ in range(300):
        words = normalize_ascii(rng.choice(NOTICE_TEMPLATES[:34]).text.encode()).split()
        for _ in range(rng.randrange(2 + len(words) // 8)):
            pos = rng.randrange(len(words) + 1)
            n_deleted = rng.randrange(3)
            inserted = rng.choices([b"other", *words], k=rng.randrange(4))
            words[pos : pos + n_deleted] = inserted
        all_candidates = itertools.product(
            range(len(words)), range(len(NOTICE_TEMPLATES))
        )
        _, matches = index.search(b" ".join(words))
        assert matches == index.verified(words, all_candidates)
        n_matched += bool(matches)
    assert 150 < n_matched < 290


@pytest.mark.parametrize(
    "text, labels",
    [
        (get_longest_template_text("bsd-2-clause"), {"bsd", "bsd-2-clause"}),
        (get_longest_template_text("bsd-3-clause"), {"bsd", "bsd-3-clause"}),
        (get_longest_template_text("bsd-3-clause").replace("endorse or ", ""), {"bsd"}),
        (get_longest_template_text("mit"), {"mit"}),
        (get_longest_template_text("isc"), {"isc"}),
        (
            get_longest_template_text("gpl-2.0-or-later"),
            {"gpl-2.0", "gpl-2.0-or-later"},
        ),
        (
            get_longest_template_text("gpl-3.0-or-later").partition(", or (at")[0],
            {"gpl-3.0"},
        ),
        (get_longest_template_text("lgpl-2.1-or-later"), {"lgpl", "lgpl-2.1-or-later"}),
        (
            "// SPDX-License-Identifier: GPL-3.0-or-later",
            {"gpl-3.0", "gpl-3.0-or-later"},
        ),
    ],
    ids=lambda value: "text" if isinstance(value, str) else ",".join(sorted(value)),
)
def test_distinguishes_licenses_regardless_of_copyright_holder(text, labels):
    # The copyright holder is fictional.
    with_holder = re.sub(
        "the (copyright holders?|author)", "the Trustees of Example College Inc", text
    )
    formatted = with_holder.replace("Redistributions", "\n * 1. Redistributions")
    _, matches = make_license_index().search(
        f"Copyright (c) 1999-2031 Example. {formatted}".encode()
    )
    assert {label for _, _, label, _ in matches} == labels


def test_idf_uses_document_frequency_not_term_frequency(spark):
    docs = documents(spark, ["mit mit mit mit", "license", "the License", None])
    idf = compute_word_idf(docs, [LicenseTemplate("mit", "MIT License text")])
    assert idf[b"text"] > idf[b"mit"] > idf[b"license"] > 1


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="no phrase"):
        scan_licenses(
            documents(spark, ["a"]), [LicenseTemplate("own", "some words", ("other",))]
        )


def test_sample_matches_reference_phrase_search(spark, sample_dir):
    rows = sort_by_doc_id(license_labels(spark, sample_dir))
    for row, doc in zip(rows, stored(sample_dir), strict=True):
        n_words, occurrences = reference_phrase_search(doc["text"])
        starts = [start for start, _ in occurrences] or [None]
        labels = {label for _, label in occurrences}
        assert (row["n_words"], row["n_base"]) == (n_words, len(occurrences))
        assert (row["first_word"], row["last_word"]) == (starts[0], starts[-1])
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert {"apache,apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row["labels"] for row in rows
    }
