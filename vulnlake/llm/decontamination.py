"""Detect benchmark contamination in documents using approximate string matching.

If a string matches with at most ``k`` edits, at least one of its ``k + 1`` pieces matches exactly.
A single index finds the pieces of all items, and only the surrounding regions are verified, using
Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999).
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.documents import (
    document_key,
    apply_text_udf,
    join_document_results,
    with_struct_fields,
)
from vulnlake.llm.piece_index import PieceIndex, build_piece_index
from vulnlake.llm.words import normalize_unicode
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize, release_materialized

_LEAKS_SCHEMA = "array<struct<item_id: long, is_whole: boolean, edits: int, covered: int, length: int>>"

# Item ID, normalised text, and start offsets of the n-grams shared with many other items.
_Item = tuple[int | None, str, list[int]]

# Normalised item text, the span to search for, and its maximum edit distance.
_Pattern = tuple[str, range, int]

_NGRAM_LENGTH = 4


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item. All lengths count only letters and digits.

    Attributes:
        error_rate: Edits allowed per character of the item or excerpt.
        excerpt_length: Longer items are also matched as overlapping excerpts of this length, so
            any substring 25% longer than this is found. None matches whole items only.
        shared_by: Substrings of half the excerpt length that occur in at least this many distinct
            items are treated as boilerplate and excluded from excerpts. The segments between them
            are used for excerpts if they are also at least half the excerpt length.
    """

    error_rate: float = 0.08
    excerpt_length: int | None = 64
    shared_by: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("the error rate must be at least 0 and below 1")


def find_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_length: int = 4_000_000,
) -> DataFrame:
    """Add ``leaks``: the benchmark items fully or partially contained in the text, sorted by ID.

    Matching is case-insensitive and uses only letters and digits, so formatting costs no edits.
    Each leak has the ``item_id``, an ``is_whole`` flag, the minimum ``edits`` for the whole item or
    otherwise for any excerpt, the number of item characters ``covered``, and the item's ``length``.
    There is no minimum item length. Very short items match by chance; use ``length`` to spot them.

    Null or empty texts and items match nothing. An ``item_id`` may be null, and is listed more
    than once only for different texts that match differently. See :mod:`vulnlake.llm.documents`
    for the shared conventions.

    Args:
        docs: The corpus.
        items: The benchmark's ``item_id`` and ``text``.
        tolerance: The matching thresholds.
        block_length: Approximate number of characters per broadcast block of items. The corpus is
            scanned once per block. This bounds task memory and does not affect the result.
    """

    def match_block(block: list[_Item]) -> Column:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_block_index(block, tolerance)
        )

        def build_matcher() -> Callable[[bytes], list[tuple]]:
            item_ids, patterns, pieces = broadcast_index.value
            return partial(
                _find_leaks_in_text, item_ids, patterns, PieceIndex(**pieces)
            )

        return apply_text_udf(_LEAKS_SCHEMA, build_matcher)

    def deduplicate_and_sort(leaks: Column) -> Column:
        return F.struct(F.sort_array(F.array_distinct(leaks)).alias("leaks"))

    # Match the last block in the final projection, so a single block needs no shuffle.
    leak_cols = map(
        match_block, _iter_item_blocks(_prepare_items(items, tolerance), block_length)
    )
    last_leaks, leak_dfs = next(leak_cols), []
    for next_leaks in leak_cols:
        leak_dfs.append(
            materialize(
                docs.select(document_key(), F.explode(last_leaks).alias("leak"))
            )
        )
        last_leaks = next_leaks
    if not leak_dfs:
        return with_struct_fields(docs, deduplicate_and_sort(last_leaks))
    leaks_by_document = reduce(DataFrame.union, leak_dfs).groupBy("document")
    return join_document_results(
        docs,
        leaks_by_document.agg(F.collect_set("leak").alias("value")),
        lambda value: deduplicate_and_sort(
            F.concat(last_leaks, F.coalesce(value, F.array()))
        ),
    )


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    Each column of the distance matrix is stored as two bit vectors: its +1 and -1 vertical deltas.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for i, character in enumerate(pattern):
        char_masks[character] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks[character]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


def _normalize_text(text: bytes) -> str:
    return normalize_unicode(text).translate(None, b" ").decode()


def _prepare_items(items: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return an :data:`_Item` row for each item whose normalised text is non-empty."""
    normalized_text = apply_text_udf("string", lambda: _normalize_text).alias("letters")
    normalized_df = materialize(
        items.select(F.col("item_id").cast("long"), normalized_text)
    )
    keyed_df = normalized_df.filter("letters != ''").withColumn(
        "item", F.xxhash64("letters")
    )
    ngram_regex = F.lit(f"(?=(.{{{_min_shared_length(tolerance)}}})).")
    ngrams_df = keyed_df.select(
        "item",
        F.posexplode(F.regexp_extract_all("letters", ngram_regex, 1)).alias(
            "at", "stretch"
        ),
    )
    item_counts = ngrams_df.groupBy("stretch").agg(
        F.count_distinct("item").alias("items")
    )
    shared_offsets_df = (
        skew_join(
            ngrams_df,
            item_counts.filter(F.col("items") >= tolerance.shared_by),
            "stretch",
        )
        .groupBy("item")
        .agg(F.sort_array(F.collect_set("at")).alias("shared"))
    )
    prepared_df = materialize(
        skew_join(keyed_df, shared_offsets_df, "item", "left").drop("item")
    )
    release_materialized(normalized_df)
    return prepared_df.withColumn("shared", F.coalesce("shared", F.array()))


def _min_shared_length(tolerance: MatchTolerance) -> int:
    return max((tolerance.excerpt_length or MatchTolerance.excerpt_length) // 2, 1)


def _iter_item_blocks(items: DataFrame, block_length: int) -> Iterator[list[_Item]]:
    """Yield blocks of items, reading one partition at a time. Always yields at least one block."""
    block, length = [], 0
    for item in items.toLocalIterator():
        if length >= block_length:
            yield block
            block, length = [], 0
        block.append(tuple(item))
        length += len(item.letters)
    yield block


def _build_block_index(
    block: Iterable[_Item], tolerance: MatchTolerance
) -> tuple[dict, list[_Pattern], dict]:
    """Build lookup tables for :func:`_find_leaks_in_text`, deduplicated by normalised text."""
    item_ids, spans = defaultdict(list), {}
    for item_id, normalized_text, shared_offsets in block:
        item_ids[normalized_text].append(item_id)
        spans[normalized_text] = _get_search_spans(
            len(normalized_text), shared_offsets, tolerance
        )
    patterns, index_spans, offset = [], [], 0
    for item in item_ids:
        for span in spans[item]:
            max_edits = int(len(span) * tolerance.error_rate)
            patterns.append((item, span, max_edits))
            index_spans.append((offset + span.start, len(span), max_edits))
        offset += len(item)
    return (
        dict(item_ids),
        patterns,
        vars(build_piece_index("".join(item_ids), index_spans)),
    )


def _get_search_spans(
    length: int, shared_offsets: list[int], tolerance: MatchTolerance
) -> list[range]:
    """Return the spans to search for: the whole item, then excerpts that exclude boilerplate."""
    spans = [range(length)]
    min_length = _min_shared_length(tolerance)
    for first, stop in zip(
        [0, *(pos + min_length for pos in shared_offsets)],
        [*shared_offsets, length],
        strict=True,
    ):
        if tolerance.excerpt_length and stop - first >= min_length:
            size = min(tolerance.excerpt_length, stop - first)
            starts = [*range(first, stop - size, max(size // 4, 1)), stop - size]
            spans += [range(start, start + size) for start in starts]
    return list(dict.fromkeys(spans))


def _find_leaks_in_text(
    item_ids: dict[str, list], patterns: list[_Pattern], pieces: PieceIndex, text: bytes
) -> list[tuple]:
    normalized = _normalize_text(text)
    full_matches = set()
    min_edits = {}
    covered = defaultdict(set)
    for pattern_id, regions in sorted(
        _merge_candidate_regions(pieces.candidates(normalized), patterns).items()
    ):
        item, span, max_edits = patterns[pattern_id]
        if item in full_matches:
            continue
        pattern, region_texts = item[span.start : span.stop], (
            normalized[start:end] for start, end in regions
        )
        edits = min(
            _bounded_edit_distance(max_edits, pattern, region)
            for region in region_texts
        )
        if edits <= max_edits:
            min_edits[item] = min(edits, min_edits.get(item, edits))
            covered[item].update(span)
            if pattern == item:
                full_matches.add(item)
    return [
        (item_id, item in full_matches, edits, len(covered[item]), len(item))
        for item, edits in min_edits.items()
        for item_id in item_ids[item]
    ]


def _bounded_edit_distance(max_edits: int, pattern: str, region: str) -> int:
    """Return the minimum edit distance if at most ``max_edits``, else a value above that limit."""
    if pattern in region:
        return 0
    # Each missing non-overlapping n-gram needs a separate edit, so their count is a lower bound.
    starts = range(0, len(pattern), _NGRAM_LENGTH)
    num_missing = sum(
        pattern[start : start + _NGRAM_LENGTH] not in region for start in starts
    )
    return (
        num_missing if num_missing > max_edits else min_edit_distance(pattern, region)
    )


def _merge_candidate_regions(
    candidates: Iterable[tuple[int, int]], patterns: list[_Pattern]
) -> dict[int, list[tuple[int, int]]]:
    """Expand each pattern's candidate starts into regions, merging overlapping or adjacent ones."""
    regions = defaultdict(list)
    for pos, pattern_id in candidates:
        _, span, max_edits = patterns[pattern_id]
        start = max(pos - max_edits, 0)
        end = pos + len(span) + max_edits
        merged = regions[pattern_id]
        while merged and start <= merged[-1][1]:
            prev_start, prev_end = merged.pop()
            start = min(start, prev_start)
            end = max(end, prev_end)
        merged.append((start, end))
    return regions
