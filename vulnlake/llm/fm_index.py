"""An FM-index over the word sequences of one shard, with batched search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Ohlebusch
et al., "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes"
(2010). Symbols are positive integers, and a 0 sentinel terminates each sequence.
"""

from __future__ import annotations

import numpy as np

from vulnlake.llm.arrays import find_nearest_smaller

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence stored in ``log2(alphabet)`` bits per symbol, with one bit vector per level.

    Each level stably partitions the symbols by one bit, least significant first, so that the
    leaves are in sorted order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = np.append(
                0, np.cumsum(np.bitwise_count(words), dtype=np.int64)
            )
            self._levels.append((words, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position (the LF mapping)."""
        for level, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            n_ones = ones_before[word_idx] + np.bitwise_count(
                words[word_idx] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class FmIndex:
    """A Burrows-Wheeler index that stores neither the input sequences nor their suffix array.

    A pattern is represented by the range of sorted suffixes that start with it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        suffix_array, self._common = _build_suffix_and_lcp_arrays(symbols)
        self._size = len(symbols)
        self._largest = symbols.max(initial=0)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._enclosing = np.stack(find_nearest_smaller(self._common))

    def matching_statistics(
        self, symbols: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest sufficiently frequent match starting at each position.

        Backward search runs over all sequences in lockstep. Each step extends a match to the left
        by one symbol or, if too few occurrences would remain, truncates it on the right.

        Args:
            symbols: The concatenated query sequences.
            min_counts: For each sequence, the minimum occurrences of a match in the index.
        """
        statistics = np.zeros(len(symbols), np.int32)
        positions = np.flatnonzero(symbols == 0) - 1
        full_range = np.array([[0], [self._size]])
        ranges = np.repeat(full_range, len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int32)
        while (is_active := symbols[positions] != 0).any():
            positions = positions[is_active]
            ranges = ranges[:, is_active]
            lengths = lengths[is_active]
            min_counts = min_counts[is_active]
            next_symbols = symbols[positions]
            extended = self._preceding.sorted_place(next_symbols, ranges)
            can_extend = (extended[1] - extended[0] >= min_counts) & (
                next_symbols <= self._largest
            )
            should_advance = can_extend | (lengths == 0)

            # The parent interval is determined by the boundary with the larger LCP value.
            boundary_lcp = self._common[ranges]
            boundary = np.where(boundary_lcp[0] >= boundary_lcp[1], *ranges)
            parent_lengths = boundary_lcp.max(axis=0)
            parent_ranges = np.where(
                parent_lengths > 0, self._enclosing[:, boundary], full_range
            )

            ranges = np.where(can_extend, extended, parent_ranges)
            lengths = np.where(can_extend, lengths + 1, parent_lengths)
            statistics[positions] = lengths
            positions = positions - should_advance
        return statistics


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array by prefix doubling.

    Each sentinel gets a distinct rank, so comparisons never cross a sequence boundary.
    """
    size = len(symbols)
    is_sentinel = symbols == 0
    ranks = np.where(
        is_sentinel, np.cumsum(is_sentinel) - 1, symbols + is_sentinel.sum()
    )
    rank_history = []
    while True:
        rank_history.append(ranks.astype(np.int32))
        offset = 1 << len(rank_history) - 1
        keys = ranks.astype(np.int64) << 32
        keys[:-offset] |= ranks[offset:]
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array], prepend=-1) != 0
        if is_new_key.all():
            break
        ranks[suffix_array] = np.cumsum(is_new_key)

    lcp = np.zeros(max(size - 1, 0), np.int64)
    for power, ranks in reversed(list(enumerate(rank_history))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << power
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
