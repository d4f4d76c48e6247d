"""Learned 64-bit vector codes, and hash tables for finding all codes within a Hamming radius.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi et al., "Fast Search in Hamming
Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from vulnlake.llm.arrays import concatenated_ranges

CODE_BITS = 64
# Bit width of the substrings used to partition codes across the cluster.
TABLE_BITS = 16
_ROTATION_ITERATIONS = 30
_MIN_SUBSTRING_BITS = 8


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as one sign bit for each of 64 hyperplanes through ``center``."""

    center: np.ndarray
    planes: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        sign_bits = (vectors - self.center) @ self.planes > 0
        return np.packbits(sign_bits, axis=1).view("<i8").ravel()


def fit_binary_encoder(sample: np.ndarray) -> BinaryEncoder:
    """Fit an encoder by rotating the sample's principal components to reduce quantisation error.

    Alternates between rounding vectors to the nearest hypercube vertex and refitting the rotation.
    """
    center = sample.mean(axis=0)
    centered = sample - center
    centered /= np.abs(centered).max() or 1.0
    components = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -CODE_BITS:]
    projected = centered @ components
    target = np.random.default_rng(0).standard_normal((projected.shape[1], CODE_BITS))
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vh = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vh
        target = projected.T @ np.sign(projected @ rotation)
    return BinaryEncoder(center, components @ rotation)


def build_probe_masks(radius: int) -> dict[int, list[int]]:
    """Map the index of each probed :data:`TABLE_BITS`-bit substring to its XOR probe masks."""
    masks = np.arange(1 << TABLE_BITS)
    thresholds = enumerate(_split_radius_across_tables(radius))
    return {
        table: masks[np.bitwise_count(masks) < threshold].tolist()
        for table, threshold in thresholds
        if threshold
    }


def find_first_matching_table(differences: np.ndarray, radius: int) -> np.ndarray:
    """Return the first table whose :func:`build_probe_masks` masks match each XOR difference."""
    substrings = differences.astype("<i8").view(f"<u{TABLE_BITS // 8}")
    distances = np.bitwise_count(substrings).reshape(-1, CODE_BITS // TABLE_BITS)
    return (distances < _split_radius_across_tables(radius)).argmax(axis=1)


def _split_radius_across_tables(radius: int) -> np.ndarray:
    num_tables = CODE_BITS // TABLE_BITS
    return (radius + 1 + np.arange(num_tables)) // num_tables


class MultiIndex:
    """A multi-index with one hash table per code substring, probed for a fixed ``radius``.

    The per-substring distance thresholds sum to ``radius + 1``. Two codes that reach the threshold
    in every substring are outside the radius, so probing below each threshold misses no matches.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes = codes.view(np.uint64)
        self._radius = radius
        # Size each table to roughly one bucket per code.
        num_tables = math.ceil(
            CODE_BITS / max(len(codes).bit_length(), _MIN_SUBSTRING_BITS)
        )
        bit_offsets = [
            CODE_BITS * table // num_tables for table in range(num_tables + 1)
        ]
        self._tables = []
        for table, (low, high) in enumerate(itertools.pairwise(bit_offsets)):
            buckets = np.arange(1 << high - low)
            keys = codes >> low & buckets[-1]
            offsets = np.append(0, np.cumsum(np.bincount(keys, minlength=len(buckets))))
            probe_masks = buckets[
                np.bitwise_count(buckets) < (radius + 1 + table) // num_tables
            ]
            self._tables.append(
                (low, buckets[-1], probe_masks, offsets, np.argsort(keys))
            )

    def within_radius(self, code: np.int64) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``code``."""
        hits = []
        for low, key_mask, probe_masks, offsets, indices in self._tables:
            buckets = (code >> low & key_mask) ^ probe_masks
            hits.append(
                indices[concatenated_ranges(offsets[buckets], offsets[buckets + 1])]
            )
        candidates = np.concatenate(hits)
        distances = np.bitwise_count(self._codes[candidates] ^ code.view(np.uint64))
        matches = np.sort(candidates[distances <= self._radius])
        return matches[np.diff(matches, prepend=-1) != 0]
