"""Test BPE encoding and token counting against the tiktoken and tokenizers libraries."""

from __future__ import annotations

import json
import random
import sys
import tracemalloc

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    sha256,
    stored,
)
from tests.support.sessions import create_df
from vulnlake.llm.byte_pairs import (
    build_vocabulary,
    decode_documents,
    encode_documents,
    make_piece_encoder,
    read_ranks,
)
from vulnlake.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    BoundedCache,
    build_pretokenizer,
    vocabulary_file,
)
from vulnlake.llm.queries import (
    RANKS_FILE,
    TOKENIZER_FILE,
    document_token_counts,
    encoding_round_trips,
)
from vulnlake.llm.token_counts import count_tokens, get_single_token_strings

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
TEXTS = (
    *EDGE_CASE_TEXTS,
    generate_text(1, 170_000),
    "".join(random.Random(1).choices("abnt", k=20_000)),
)


def make_reference_encoder(ranks, pattern=BYTE_LEVEL_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(vocabulary_file(TOKENIZER_FILE)))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = read_ranks(vocabulary_file(name))
    reference_encode = make_reference_encoder(ranks)
    rows = sort_by_doc_id(
        decode_documents(encode_documents(documents(spark, TEXTS), ranks), ranks)
    )
    for row, text in zip(rows, TEXTS, strict=True):
        assert row["token_ids"] == reference_encode(text or "")
        assert row["decoded"] == (text or "").encode()


def test_long_piece_peak_memory_is_under_20_bytes_per_char():
    ranks = read_ranks(vocabulary_file(RANKS_FILE))
    encode = make_piece_encoder(build_vocabulary(ranks))
    piece = "".join(random.Random(2).choices("acgt", k=200_000))
    tracemalloc.start()
    packed_ids = encode(piece)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(piece)
    assert np.frombuffer(packed_ids, "<i4").tolist() == make_reference_encoder(ranks)(
        piece
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=8),
)
def test_backtracking_encoder_matches_tiktoken_for_arbitrary_ranks(tokens, pieces):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    encode = make_piece_encoder(build_vocabulary(ranks))
    reference_encode = make_reference_encoder(ranks, ".+")
    for piece in pieces:
        assert np.frombuffer(encode(piece), "<i4").tolist() == reference_encode(piece)


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        build_vocabulary({b"a": 0})


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [105]]
    tokens_df = create_df(
        spark, "doc_id long, token_ids array<int>", list(enumerate(id_lists))
    ).coalesce(1)
    decoded = [
        row["decoded"]
        for row in sort_by_doc_id(decode_documents(tokens_df, SINGLE_BYTES))
    ]
    assert decoded == [b"hi", b"", None, None, None, None, b"i"]


def test_encodes_all_output_columns_in_one_pass(spark):
    ranks = SINGLE_BYTES | {b"hi": 258}
    output_columns = ["token_ids", "packed_ids", "decoded"]
    rows = sort_by_doc_id(
        encode_documents(documents(spark, ["hi!", None]), ranks, output_columns)
    )
    assert [[row[column] for column in output_columns] for row in rows] == [
        [[258, 33], b"\2\1\0\0!\0\0\0", b"hi!"],
        [[], b"", b""],
    ]


def test_sample_encoding_matches_tiktoken(spark, sample_dir):
    reference_encode = make_reference_encoder(read_ranks(vocabulary_file(RANKS_FILE)))
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(doc["text"]),
        )
        for doc in stored(sample_dir)
        for ids in [reference_encode(doc["text"])]
    ]
    rows = sort_by_doc_id(encoding_round_trips(spark, sample_dir))
    assert [tuple(row.values()) for row in rows] == expected


def test_pretokenizer_matches_hugging_face_for_all_code_points(tokenizer):
    pretokenize = build_pretokenizer()
    for code_points in (
        range(0xD800),
        range(0xE000, 0x10000),
        range(0x10000, sys.maxunicode + 1),
    ):
        text = "".join(map(chr, code_points))
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        assert list(pretokenize(text)) == [
            text[start:end] for _, (start, end) in pieces
        ]


def test_edge_case_token_counts_match_hugging_face(spark, tokenizer):
    rows = sort_by_doc_id(
        count_tokens(documents(spark, TEXTS), vocabulary_file(TOKENIZER_FILE))
    )
    for row, text in zip(rows, TEXTS, strict=True):
        assert row["n_tokens"] == len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )
        assert row["n_bytes"] == len((text or "").encode())


def test_sample_token_counts_match_hugging_face(spark, sample_dir, tokenizer):
    texts = [doc["text"] for doc in stored(sample_dir)]
    counts = map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    rows = sort_by_doc_id(document_token_counts(spark, sample_dir))
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (n, n > 512) for n in counts
    ]


def test_single_token_fast_path_excludes_entries_unreachable_by_merges(spark, tmp_path):
    vocab = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    small_tokenizer = Tokenizer(
        models.BPE({token: rank for rank, token in enumerate(vocab)}, merges)
    )
    small_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    small_tokenizer.save(str(tmp_path / "small.json"))
    assert {"ab", "bc", "abc"} - get_single_token_strings(small_tokenizer) == {"abc"}
    rows = sort_by_doc_id(
        count_tokens(documents(spark, ["ab", "abc"]), tmp_path / "small.json")
    )
    assert [row["n_tokens"] for row in rows] == [1, 2]


def test_rejects_tokenizer_with_normalizer(spark, tmp_path, tokenizer):
    config = json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), tmp_path / "lower.json")


def test_cache_stays_bounded_and_retains_initial_entries():
    cache = BoundedCache(len, {"known": -1}, capacity=10)
    assert [cache[str(i)] for i in range(100)] == [1] * 10 + [2] * 90
    assert len(cache) <= 11 and cache["known"] == -1
