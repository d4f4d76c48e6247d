"""A self-join of 64-bit fingerprints by Hamming distance, using array-backed binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from vulnlake.llm.arrays import find_nearest_smaller

_FINGERPRINT_BITS = 64
_PREFIX_MASKS = np.array(
    [
        2**_FINGERPRINT_BITS - 2 ** (_FINGERPRINT_BITS - bits)
        for bits in range(_FINGERPRINT_BITS + 1)
    ],
    np.uint64,
)
_PAIR_BATCH_SIZE = 1 << 15


class PatriciaTries:
    """One path-compressed binary trie per group of fingerprints.

    Each gap between adjacent sorted fingerprints in a group corresponds to the internal node at
    which their paths diverge. Leaves are numbered first, and the gap before leaf ``i`` is
    node ``size + i``.
    """

    def __init__(self, fingerprints: np.ndarray, is_group_start: np.ndarray) -> None:
        """Build the tries from unsigned fingerprints, distinct and ascending within each group."""
        size = len(fingerprints)
        diff_bits = fingerprints ^ np.roll(fingerprints, 1)
        prefix_lengths = _FINGERPRINT_BITS - np.searchsorted(
            ~_PREFIX_MASKS[::-1], diff_bits
        )
        gap_depths = np.append(np.where(is_group_start, 0, prefix_lengths + 1), 0)
        internal_gaps = np.flatnonzero(gap_depths)
        leaves = np.arange(size)

        # A node's parent is the deeper of the two gaps that bound its leaves.
        left, right = find_nearest_smaller(gap_depths)
        left = np.append(leaves, left[internal_gaps])
        right = np.append(leaves + 1, right[internal_gaps])
        is_right_child = gap_depths[left] > gap_depths[right]
        parents = size + np.where(is_right_child, left, right)
        self._inner = size + internal_gaps
        self._children = np.zeros((2, 2 * size + 1), np.int64)
        self._children[is_right_child.astype(int), parents] = np.append(
            leaves, self._inner
        )
        self._depths = np.append(
            np.full(size, _FINGERPRINT_BITS), prefix_lengths
        ).astype(np.uint8)
        self._paths = np.tile(fingerprints, 2)

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield same-group leaf pairs within Hamming distance ``max_distance``, in two-row batches.

        Subtrees are traversed in pairs and pruned as soon as their prefixes exceed that distance.
        Depth-first traversal keeps few pairs in memory.
        """
        stack = [self._children[:, self._inner]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack.extend(np.array_split(pairs, 2, axis=1))
                continue
            depths = self._depths[pairs]
            min_depths = np.minimum(*depths)
            distances = np.bitwise_count(
                np.bitwise_xor(*self._paths[pairs]) & _PREFIX_MASKS[min_depths]
            )
            is_close = distances <= max_distance
            is_leaf_pair = min_depths == _FINGERPRINT_BITS
            yield pairs[:, is_close & is_leaf_pair]

            shallower_first = np.where(depths[0] == min_depths, pairs, pairs[::-1])
            shallower, deeper = shallower_first.compress(
                is_close & ~is_leaf_pair, axis=1
            )
            if len(shallower):
                children = self._children.take(shallower, axis=1).ravel()
                stack.append(np.stack((children, np.tile(deeper, 2))))


def find_spanning_edges(
    groups: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return edges spanning the connected components of same-group pairs within ``max_distance``.

    The result is a two-row array linking each non-root fingerprint to its component's root, so
    there is at most one edge per fingerprint, however many pairs match.
    """
    unique_fingerprints, fingerprint_ids = np.unique(
        fingerprints.view(np.uint64), return_inverse=True
    )
    group_ids = np.unique(groups, return_inverse=True)[1]
    composite_keys = np.unique(group_ids * len(unique_fingerprints) + fingerprint_ids)
    group_ids, fingerprint_ids = np.divmod(composite_keys, len(unique_fingerprints))
    tries = PatriciaTries(
        unique_fingerprints[fingerprint_ids], np.diff(group_ids, prepend=-1) != 0
    )
    roots = np.arange(len(unique_fingerprints))
    for pairs in tries.close_pairs(max_distance):
        _union_pairs(roots, fingerprint_ids[pairs])
    non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
    return unique_fingerprints[np.stack((non_roots, roots[non_roots]))].view(np.int64)


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` is fully path-compressed before and after."""
    while True:
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
