"""An array-backed index of pattern pieces that finds candidates for approximate string matching.

A pattern allowing ``k`` edits is split into ``k + 1`` pieces, which are grouped into pairs. In any
match, some pair has at most one edit, or a final unpaired piece has none. So one piece matches
exactly, as does half of its sibling (Navarro and Baeza-Yates, "Very Fast and Simple Approximate
String Matching", 1999). Checking that half removes most false positives without losing any match.

Strings are compared by hash. A collision only adds a candidate for the caller to verify.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from vulnlake.llm.arrays import concatenated_ranges

# Any odd base has an inverse modulo 2**32. This one is a prime near 2**32 over the golden ratio.
_HASH_BASE = 0x9E3779B1
_BASE_INVERSE = pow(_HASH_BASE, -1, 2**32)

# Length of the prefix used as a piece's lookup key. Shorter pieces are used in full.
_KEY_LENGTH = 10

# Batch sizes that limit memory use during a search. They do not affect the results.
_PLACES_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 17

_SEGMENT_DTYPE = np.dtype(
    [("offset", np.int32), ("length", np.int32), ("hash", np.uint32)]
)
_PIECE_DTYPE = np.dtype(
    [
        ("pattern", np.int32),
        ("own", _SEGMENT_DTYPE),
        ("near", _SEGMENT_DTYPE),
        ("far", _SEGMENT_DTYPE),
    ]
)


@dataclass(frozen=True)
class PieceIndex:
    """Pattern pieces sorted by lookup key.

    Attributes:
        key_lengths: The distinct prefix lengths used for the keys.
        marks: A prefilter bitmap recording which leading hash bits occur among the keys.
        keys: The hashes of the piece prefixes, in ascending order.
        pieces: Each piece's pattern ID, its own segment and the segments of its sibling's halves.
        reach: The maximum distance from the start of a piece at which text is compared.
    """

    key_lengths: list[int]
    marks: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray
    reach: int

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield candidate ``(start, pattern_id)`` pairs, roughly ordered by start position.

        Every match lies within a candidate's span, padded by the pattern's maximum edit distance.
        """
        for batch_start in range(
            0, len(text) if len(self.keys) else 0, _PLACES_AT_ONCE
        ):
            offset = max(batch_start - self.reach, 0)
            hashes = _RollingHashes(
                text[offset : batch_start + _PLACES_AT_ONCE + self.reach]
            )
            for positions, pieces in self._hits(hashes, batch_start - offset):
                starts = positions - pieces["own"]["offset"]
                is_candidate = hashes.has(pieces["near"], starts)
                for shift in (-1, 0, 1):
                    is_candidate |= hashes.has(pieces["far"], starts + shift)
                is_candidate &= hashes.has(pieces["own"], starts)
                hits = (starts[is_candidate] + offset).tolist(), pieces["pattern"][
                    is_candidate
                ].tolist()
                yield from sorted(set(zip(*hits, strict=True)))

    def _hits(
        self, hashes: _RollingHashes, batch_start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions that match a key, paired with each piece under that key."""
        positions, keys = [], []
        for length in self.key_lengths:
            window_hashes = hashes.sliding(length)[
                batch_start : batch_start + _PLACES_AT_ONCE
            ]
            (prefilter_hits,) = self.marks.take(
                _hash_prefix(window_hashes, self.marks)
            ).nonzero()
            positions.append(prefilter_hits + batch_start)
            keys.append(window_hashes[prefilter_hits])
        positions = np.concatenate(positions)
        keys = np.concatenate(keys)
        lows = self.keys.searchsorted(keys)
        highs = self.keys.searchsorted(keys, "right")
        cumulative_hits = (highs - lows).cumsum()
        boundaries = cumulative_hits.searchsorted(
            np.arange(0, cumulative_hits.max(initial=0), _HITS_AT_ONCE)
        )
        for batch in itertools.starmap(
            slice, itertools.pairwise([*boundaries, len(positions)])
        ):
            pieces = self.pieces.take(concatenated_ranges(lows[batch], highs[batch]))
            yield positions[batch].repeat(highs[batch] - lows[batch]), pieces


def build_piece_index(text: str, patterns: list[tuple[int, int, int]]) -> PieceIndex:
    """Index ``(start, length, max_edits)`` substrings of ``text``, where ``max_edits < length``."""
    starts, lengths, max_edits = np.array(patterns, np.int64).reshape(-1, 3).T
    pattern_ids = np.arange(len(patterns)).repeat(max_edits + 1)
    ordinals = concatenated_ranges(np.zeros_like(max_edits), max_edits + 1)
    hashes = _RollingHashes(text)
    pieces = np.zeros(len(pattern_ids), _PIECE_DTYPE)

    def piece_offset(ordinal: np.ndarray) -> np.ndarray:
        n_pieces = max_edits[pattern_ids] + 1
        return (
            lengths[pattern_ids] * np.minimum(ordinal, n_pieces) // n_pieces
        ).astype(np.int32)

    def set_segment(field: str, begin: np.ndarray, end: np.ndarray) -> None:
        segment = pieces[field]
        segment["offset"], segment["length"] = np.minimum(begin, end), np.abs(
            end - begin
        )
        segment["hash"] = hashes.of(
            starts[pattern_ids] + segment["offset"], segment["length"]
        )

    # A piece's sibling extends from their shared boundary to the opposite end of the pair.
    inner = piece_offset(ordinals | 1)
    outer = piece_offset(np.where(ordinals & 1, ordinals - 1, ordinals + 2))
    middle = (inner + outer) // 2
    pieces["pattern"] = pattern_ids
    set_segment("own", piece_offset(ordinals), piece_offset(ordinals + 1))
    set_segment("near", inner, middle)
    set_segment("far", middle, outer)

    key_lengths = np.minimum(pieces["own"]["length"], _KEY_LENGTH)
    keys = hashes.of(starts[pattern_ids] + pieces["own"]["offset"], key_lengths)
    bitmap = np.zeros(1 << min(len(keys).bit_length() + 5, 25), bool)
    bitmap[_hash_prefix(keys, bitmap)] = True
    order = keys.argsort()
    context_length = 2 * int(pieces["own"]["length"].max(initial=0)) + 1
    return PieceIndex(
        np.unique(key_lengths).tolist(),
        bitmap,
        keys[order],
        pieces[order],
        context_length,
    )


class _RollingHashes:
    """Polynomial hashes of arbitrary substrings of a text, computed from prefix sums."""

    def __init__(self, text: str) -> None:
        code_points = np.frombuffer(f"\0{text}".encode("utf-32-le"), "<u4")
        powers, self._inverses = (
            np.full(len(code_points), base, np.uint32).cumprod(dtype=np.uint32)
            for base in (_HASH_BASE, _BASE_INVERSE)
        )
        self._sums = (code_points * powers).cumsum(dtype=np.uint32)

    def sliding(self, length: int) -> np.ndarray:
        return (self._sums[length:] - self._sums[:-length]) * self._inverses[:-length]

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sums = self._sums.take(starts + lengths, mode="clip") - self._sums.take(
            starts, mode="clip"
        )
        return sums * self._inverses.take(starts, mode="clip")

    def has(self, segments: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            self.of(starts + segments["offset"], segments["length"]) == segments["hash"]
        )


def _hash_prefix(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return hashes >> (33 - len(bitmap).bit_length())
