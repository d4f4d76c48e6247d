"""Exact substring deduplication: remove long word sequences repeated anywhere in a corpus.

Querying every shard's index with every text would take quadratic time, so the data is sharded by
content. A window's *anchor* is its minimizer, the minimum hash of its word n-grams. Consecutive
windows with the same anchor form a *passage*. Identical windows have identical anchors, so each
shard indexes the passages for a subset of anchors and only needs to be queried with those passages.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vulnlake.llm.documents import document_key, apply_text_udf, join_document_results
from vulnlake.llm.fm_index import FmIndex
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize, release_materialized, transient_shuffles

_ANCHOR_WORDS = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_PASSAGES_SCHEMA = (
    "array<struct<start: int, end: int, anchor: long, digest: long, recurs: boolean>>"
)
_PASSAGE_TEXTS_SCHEMA = (
    "array<struct<anchor: long, digest: long, copies: long, text: binary>>"
)
_RESULT_SCHEMA = """struct<
    n_words: long, n_removed: long, removed: array<struct<start: int, end: int>>, kept_text: string
>"""


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, shard_passages: int = 8192
) -> DataFrame:
    """Deduplicate substrings, adding ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a sequence of ``window`` words that also occurs at another position, in the same text
    or a different one. All occurrences are removed, including the first and those in duplicate
    rows. The ``removed`` spans are zero-based word offsets with ``end`` exclusive. The remaining
    words are joined with single spaces.

    Null and empty texts have no words, and nothing is removed from texts shorter than the window.
    Passages that match on two 64-bit hashes are assumed to be identical. See
    :mod:`vulnlake.llm.documents` for the shared conventions.

    Args:
        docs: The input documents.
        window: Minimum length of a repeated sequence, in words.
        shard_passages: Approximate number of passages per index. Limits the memory per task and
            does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(document_key(), "text", F.lit(1).alias("copies"))
    with transient_shuffles(docs.sparkSession):
        spans = _find_duplicate_spans(
            texts, window, min(_ANCHOR_WORDS, window), shard_passages
        )
    spans_by_document = spans.groupBy("document").agg(
        F.collect_set(F.array("start", "end")).alias("value")
    )
    return join_document_results(
        docs,
        spans_by_document,
        lambda spans_col: apply_text_udf(
            _RESULT_SCHEMA, lambda: _remove_spans, spans_col
        ),
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_words: int, shard_passages: int
) -> DataFrame:
    """Find spans (``document``, ``start``, ``end``) that cover exactly the repeated windows.

    Each row of ``texts`` represents ``copies`` occurrences. Identical passages are indexed once. If
    a skewed anchor still has too many passages for one shard, such as boilerplate that appears in
    many contexts, its passages are processed recursively as texts with longer anchors.
    """
    passages = _find_candidate_passages(texts, window, anchor_words)
    distinct_passages = materialize(
        passages.groupBy("anchor", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("document", "start", "end")).alias("first"),
        )
        .select("anchor", "digest", "copies", "first.*")
    )
    num_shards = max(
        math.ceil(distinct_passages.count() / shard_passages),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    skewed_anchors = (
        distinct_passages.groupBy("anchor")
        .count()
        .filter(F.col("count") > shard_passages)
    )
    if anchor_words == window or skewed_anchors.isEmpty():
        matches = _search_shards(
            _wordings(texts, distinct_passages), window, num_shards
        )
    else:
        unskewed_passages = skew_join(
            distinct_passages, skewed_anchors, "anchor", "left_anti"
        )
        skewed_passages = materialize(
            skew_join(distinct_passages, skewed_anchors, "anchor", "left_semi")
        )
        skewed_texts = _wordings(texts, skewed_passages).select(
            F.struct("anchor", "digest").alias("document"), "text", "copies"
        )
        next_anchor_words = window - (window - anchor_words) // 4
        skewed_spans = _find_duplicate_spans(
            materialize(skewed_texts), window, next_anchor_words, shard_passages
        )
        matches = _search_shards(
            _wordings(texts, unskewed_passages), window, num_shards
        ).unionByName(skewed_spans.select("document.*", "start", "end"))
    offset = F.col("offset")
    occurrences = passages.select(
        "anchor", "digest", "document", F.col("start").alias("offset")
    )
    return skew_join(occurrences, matches, ["digest", "anchor"]).select(
        "document",
        (offset + F.col("start")).alias("start"),
        (offset + F.col("end")).alias("end"),
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return metadata for passages with a repeated anchor, as only they can contain duplicates."""
    passages_col = apply_text_udf(
        _PASSAGES_SCHEMA,
        lambda: partial(_split_into_passages, window=window, anchor_words=anchor_words),
    )
    passages = materialize(texts.select("document", "copies", F.inline(passages_col)))
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    candidates = materialize(
        skew_join(passages.drop("recurs"), repeated_anchors, "anchor", "left_semi")
    )
    release_materialized(passages)
    return candidates


def _split_into_passages(text: bytes, window: int, anchor_words: int) -> list[tuple]:
    """Split a text into passages, each shorter than ``2 * window`` words."""
    words = text.split()
    if len(words) < window:
        return []
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), "<u8", len(words))
    powers = np.cumprod(np.full(anchor_words, _HASH_BASE, np.uint64))
    ngram_hashes = np.convolve(word_hashes, powers, "valid").view(np.int64)

    ngrams_per_window = window - anchor_words + 1
    anchors, num_compared = ngram_hashes, 1
    while step := min(num_compared, ngrams_per_window - num_compared):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        num_compared = num_compared + step

    run_boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
    runs = itertools.pairwise([0, *run_boundaries, len(anchors)])
    anchors = anchors[[0, *run_boundaries]]
    sorted_hashes = np.sort(ngram_hashes)
    repeated_mask = (
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors)
        > 1
    )
    passages = []
    for (run_start, run_stop), anchor, is_repeated in zip(
        runs, anchors.tolist(), repeated_mask.tolist()
    ):
        for start in range(run_start, run_stop, ngrams_per_window):
            end = min(start + ngrams_per_window, run_stop) + window - 1
            digest = xxh3_64_intdigest(word_hashes[start:end]) - 2**63
            passages.append((start, end, anchor, digest, is_repeated))
    return passages


def _wordings(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract the ``text`` of each distinct passage from its source document."""

    def extract_passages(text: bytes, passage_specs: list[list[int]]) -> list[tuple]:
        words = text.split()
        return [
            (*metadata, b" ".join(words[start:end]))
            for *metadata, start, end in passage_specs
        ]

    fields = F.array("anchor", "digest", "copies", "start", "end")
    passages_by_document = passages.groupBy("document").agg(
        F.collect_list(fields).alias("wanted")
    )
    passage_texts = apply_text_udf(
        _PASSAGE_TEXTS_SCHEMA, lambda: extract_passages, F.col("wanted")
    )
    return skew_join(texts, passages_by_document, "document").select(
        F.inline(passage_texts)
    )


def _search_shards(passage_texts: DataFrame, window: int, num_shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_long_matches(shard, window)

    return passage_texts.groupBy(_shard_id(num_shards)).applyInArrow(
        search_shard, "anchor long, digest long, start int, end int"
    )


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("anchor"), F.lit(num_shards))


def _find_long_matches(shard: pa.Table, window: int) -> pa.Table:
    """Find repeats of at least ``window`` words among a shard's passages using an FM-index."""
    words = pc.split_pattern(shard["text"].combine_chunks(), " ")
    offsets = words.offsets.to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    symbols = np.insert(word_ids, offsets[1:], 0)
    # A passage always matches itself. That only counts as a repeat if it has multiple copies.
    min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    lengths = FmIndex(symbols).matching_statistics(symbols, min_counts)

    is_maximal = lengths >= np.roll(lengths, 1)
    positions = np.flatnonzero((lengths >= window) & is_maximal)
    passage_starts = offsets[:-1] + np.arange(len(shard))
    row_indices = passage_starts.searchsorted(positions, "right") - 1
    starts = (positions - passage_starts[row_indices]).astype(np.int32)
    matches = shard.select(["anchor", "digest"]).take(row_indices)
    return matches.append_column("start", [starts]).append_column(
        "end", [starts + lengths[positions]]
    )


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    words = text.split()
    merged_spans: list[tuple[int, int]] = []
    for start, end in sorted(spans or ()):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(end, merged_spans[-1][1]))
        else:
            merged_spans.append((start, end))
    boundaries = [0, *itertools.chain.from_iterable(merged_spans), len(words)]
    kept_segments = [
        b" ".join(words[low:high])
        for low, high in itertools.batched(boundaries, 2)
        if low < high
    ]
    n_removed = sum(end - start for start, end in merged_spans)
    return (
        len(words),
        n_removed,
        merged_spans,
        b" ".join(kept_segments).decode(errors="replace"),
    )
