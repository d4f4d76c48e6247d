"""Test token alignment against full-text encodings from both libraries, aligned by byte offset."""

from __future__ import annotations

import itertools
import json
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    sha256,
    stored,
)
from tests.support.comparison import to_multiset
from tests.support.sessions import get_executed_plan
from vulnlake.llm import token_spans
from vulnlake.llm.byte_pairs import read_ranks
from vulnlake.llm.pretokens import vocabulary_file
from vulnlake.llm.queries import (
    SENTENCEPIECE_FILE,
    RANKS_FILE,
    TOKENIZER_FILE,
    tokenizer_alignments,
)
from vulnlake.llm.token_alignment import align_documents, count_links, score_links
from vulnlake.llm.token_spans import TokenAligner, TokenLinks
from vulnlake.session import materialize

TOKENIZER_FILES = vocabulary_file(TOKENIZER_FILE), vocabulary_file(SENTENCEPIECE_FILE)
METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
FRAGMENTS = (
    *(" ", " ", "  ", "\n", "\r", "\t", "\xa0", "\x85", "\x1c", "\u3000", "\x00"),
    *("a", "the", "X", "s", "'", "'ll", ".", "...", ",", "<", "-", "_", "1", "²"),
    *("é", "e\u0301", "中", "龘", "🫠", "<s>", "<|endoftext|>", "<0x41>", "\ufffd"),
)
TEXTS = (
    st.lists(st.sampled_from([*FRAGMENTS * 2, "▁"]), max_size=14).map("".join)
    | st.text()
)


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(str(TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    a_bytes_by_id = {
        rank: token for token, rank in read_ranks(vocabulary_file(RANKS_FILE)).items()
    }
    return (
        tokenizer_a,
        a_bytes_by_id,
        SentencePieceProcessor(model_file=str(TOKENIZER_FILES[1])),
    )


@cache
def aligner():
    return TokenAligner(
        (
            TOKENIZER_FILES[0].read_text(encoding="utf-8"),
            TOKENIZER_FILES[1].read_bytes(),
        )
    )


def plain_groups(text):
    tokenizer_a, a_bytes_by_id, tokenizer_b = libraries()

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    if not text:
        return []
    token_ids = tokenizer_a.encode(
        " " + text, add_special_tokens=False
    ).ids, tokenizer_b.encode(text)
    token_bytes = [a_bytes_by_id[token_id] for token_id in token_ids[0]], list(
        map(get_piece_bytes, token_ids[1])
    )
    if any(b"".join(tokens) != b" " + text.encode() for tokens in token_bytes):
        return []
    end_offsets = [
        list(itertools.accumulate(map(len, tokens))) for tokens in token_bytes
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        group_index = 0
        for token_id, end in zip(token_ids[side], end_offsets[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def plain_links(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        for (a_id, a_count), (b_id, b_count) in itertools.product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def notation(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_corpus_alignment(texts):
    """Return the alignment groups and metrics for each text, and the token-pair dictionary rows."""
    groups_per_doc = list(map(plain_groups, texts))
    links_per_doc = list(map(plain_links, groups_per_doc))
    counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    metrics = [
        [
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n_links
                for pair, n_links in links.items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(n_links * counts[pair] for pair, n_links in links.items()),
        ]
        for groups, links in zip(groups_per_doc, links_per_doc)
    ]
    dictionary = Counter(
        (a_id, b_id, count, count == max_counts[a_id])
        for (a_id, b_id), count in counts.items()
    )
    return groups_per_doc, metrics, dictionary


def get_alignment_notation(token_aligner, *texts):
    return [
        value.decode()
        for value in token_aligner.align(pa.array(texts)).notation().to_pylist()
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_cached_word_alignment_matches_full_text_alignment(texts):
    groups_per_doc = list(map(plain_groups, texts))
    assert get_alignment_notation(aligner(), *texts) == list(
        map(notation, groups_per_doc)
    )
    token_links = TokenLinks(aligner().align(pa.array(texts)).packed_links())
    pairs, link_counts = (array.to_pylist() for array in token_links.lists())
    for doc_pairs, doc_counts, groups in zip(
        pairs, link_counts, groups_per_doc, strict=True
    ):
        links = {
            divmod(pair, 2**TokenLinks.ID_BITS): count
            for pair, count in zip(doc_pairs, doc_counts)
        }
        assert links == plain_links(groups)


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(token_spans, "_REMEMBERED_WORDS", 60)
    token_aligner = aligner.__wrapped__()
    for text in (generate_text(seed, 20, vocabulary=200) for seed in range(40)):
        assert get_alignment_notation(token_aligner, text) == [
            notation(plain_groups(text))
        ]
    assert len(token_aligner._memo) <= 80


def test_multi_word_token_disables_word_cache():
    config = json.loads(TOKENIZER_FILES[0].read_text(encoding="utf-8"))
    multi_word_token = {"id": 50257, "content": "of the", "special": False}
    config["added_tokens"].append(config["added_tokens"][0] | multi_word_token)
    token_aligner = TokenAligner((json.dumps(config), TOKENIZER_FILES[1].read_bytes()))
    assert "50257|" in get_alignment_notation(token_aligner, "one of the few")[0]

    with pytest.raises(ValueError, match="byte-level"):
        TokenAligner(
            (json.dumps(config | {"decoder": None}), TOKENIZER_FILES[1].read_bytes())
        )


def test_handles_link_count_exceeding_packed_entry_capacity():
    links = TokenLinks(
        TokenLinks.pack(*map(np.array, ([5, 6, 5], [10**10, 1, 2**23 - 1], [2, 0, 1])))
    )
    assert links.once_per_text().tolist() == [5, 6, 5]
    assert links.sums(links.pairs).tolist() == [5 * 10**10 + 6, 0, 5 * (2**23 - 1)]


def test_edge_case_alignments_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "a ▁ b", generate_text(1, 200_000), "x" * 200_001]
    groups_per_doc, expected_metrics, expected_dictionary = reference_corpus_alignment(
        texts
    )
    aligned_df = materialize(align_documents(documents(spark, texts), *TOKENIZER_FILES))
    dictionary_df = count_links(aligned_df)
    assert to_multiset(dictionary_df) == expected_dictionary

    rows = sort_by_doc_id(score_links(aligned_df, dictionary_df))
    assert (
        sort_by_doc_id(score_links(aligned_df, dictionary_df, max_broadcast_pairs=0))
        == rows
    )
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == expected_metrics
    for row, groups in zip(rows, groups_per_doc):
        for side, name in enumerate("ab"):
            tokens = [
                (token_id, i)
                for i, group in enumerate(groups)
                for token_id in group[side]
            ]
            assert list(zip(row[f"{name}_ids"], row[f"{name}_groups"])) == tokens


def test_sample_matches_reference_without_shuffle(spark, sample_dir):
    groups_per_doc, expected_metrics, _ = reference_corpus_alignment(
        [doc["text"] for doc in stored(sample_dir)]
    )
    result_df = tokenizer_alignments(spark, sample_dir)
    rows = sort_by_doc_id(result_df)
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == expected_metrics
    digests = [sha256(notation(groups)) if groups else "" for groups in groups_per_doc]
    assert [row["groups_sha256"] for row in rows] == digests
    assert "Exchange" not in get_executed_plan(result_df)


def test_trailing_space_marker_does_not_affect_next_text():
    texts = ["marked▁", "²following"]
    assert get_alignment_notation(aligner(), *texts) == [
        "",
        notation(plain_groups(texts[1])),
    ]
