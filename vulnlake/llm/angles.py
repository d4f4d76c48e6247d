"""Angular bounds on inner products, and the per-task top-k search that uses them for pruning.

Angles obey the triangle inequality. If two vectors are at angles p and q to a pivot direction, the
angle between them is between |p - q| and p + q. The cosines of those limits, multiplied by both
norms, bound their inner product, and each additional pivot can only tighten the bounds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Scores are clipped to +/- the int64 maximum. The int64 minimum is the sentinel for "no score".
MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)

# Angles and cosines are float32. The tolerance is ten times a cosine's worst-case rounding error.
_COSINE_TOLERANCE = 2e-5
_EXACT_DOUBLE_LIMIT = 2.0**52

_CLUSTERING_ITERATIONS = 8
_ROW_BATCH_SIZE = 256
_ANCHOR_BATCH_SIZE = 512


class AngularBounds(NamedTuple):
    """Norm and angle ranges for groups of vectors. The last axis has one angle per pivot."""

    least_norm: np.ndarray
    greatest_norm: np.ndarray
    least_angles: np.ndarray
    greatest_angles: np.ndarray


class Points(NamedTuple):
    """Integer vectors stored as doubles, with their IDs, encoded labels, norms and pivot angles."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def at(self, indices: np.ndarray) -> Points:
        """Select points by index array or boolean mask."""
        return Points(*(column[indices] for column in self))

    def each(self) -> AngularBounds:
        """Return bounds that treat each point as its own group."""
        return AngularBounds(self.norms, self.norms, self.angles, self.angles)

    def together(self) -> AngularBounds:
        """Return bounds that treat all points as a single group."""
        reductions = ((self.norms, np.min), (self.norms, np.max))
        reductions += ((self.angles, np.min), (self.angles, np.max))
        return AngularBounds(
            *(reducer(values, axis=0, keepdims=True) for values, reducer in reductions)
        )


def fit_reference_directions(sample: np.ndarray, max_directions: int) -> np.ndarray:
    """Fit unit centroids to a sample using spherical k-means with farthest-first initialization."""
    unit_vectors = _normalize_vectors(sample[sample.any(axis=1)])
    if not len(unit_vectors):
        return np.eye(1, sample.shape[1])
    seed_indices = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    while (
        len(seed_indices) < max_directions
        and max_similarity.min() < 1 - _COSINE_TOLERANCE
    ):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    directions = unit_vectors[seed_indices]
    for _ in range(_CLUSTERING_ITERATIONS):
        cluster_sums = np.zeros_like(directions)
        for batch in np.array_split(
            unit_vectors, len(unit_vectors) // _ROW_BATCH_SIZE + 1
        ):
            np.add.at(cluster_sums, (batch @ directions.T).argmax(axis=1), batch)
        is_nonzero = (
            np.linalg.norm(cluster_sums, axis=1, keepdims=True) > _COSINE_TOLERANCE
        )
        directions = np.where(is_nonzero, _normalize_vectors(cluster_sums), directions)
    return directions


def compute_angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute the angle of each vector to each direction. Zero vectors are orthogonal to all."""
    return np.arccos(np.clip(_normalize_vectors(vectors) @ directions.T, -1, 1)).astype(
        np.float32
    )


def compute_score_bounds(
    norms: np.ndarray, angles: np.ndarray, group_bounds: AngularBounds
) -> tuple[np.ndarray, np.ndarray]:
    """Compute integer-valued lower and upper score bounds per anchor (row) and group (column).

    Args:
        norms: The anchor norms.
        angles: The anchor-to-pivot angles, indexed by anchor, group and pivot. The second axis
            has length 1 if all groups share the same pivots.
        group_bounds: The norm and angle ranges of each group of vectors.
    """
    min_angle = np.float32(0)
    max_angle = np.float32(np.pi)
    for pivot in range(angles.shape[-1]):
        anchor_angles = angles[..., pivot]
        group_min = group_bounds.least_angles[:, pivot]
        group_max = group_bounds.greatest_angles[:, pivot]
        min_angle = np.maximum(
            min_angle, np.maximum(group_min - anchor_angles, anchor_angles - group_max)
        )
        max_angle = np.minimum(
            max_angle,
            np.minimum(
                anchor_angles + group_max, (2 * np.pi - anchor_angles) - group_min
            ),
        )
    min_cosine = np.cos(max_angle) - _COSINE_TOLERANCE
    max_cosine = np.cos(min_angle) + _COSINE_TOLERANCE
    min_norm_product = np.outer(norms, group_bounds.least_norm)
    max_norm_product = np.outer(norms, group_bounds.greatest_norm)
    return (
        np.floor(
            min_cosine * np.where(min_cosine < 0, max_norm_product, min_norm_product)
        ),
        np.ceil(
            max_cosine * np.where(max_cosine < 0, min_norm_product, max_norm_product)
        ),
    )


def overlaps(
    bounds: tuple[np.ndarray, np.ndarray], lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return whether each anchor-group pair's bounds overlap any of the anchor's score windows."""
    lower = np.minimum(bounds[0], MAX_SCORE)
    upper = np.maximum(bounds[1], -MAX_SCORE)
    has_overlap = np.zeros(lower.shape, bool)
    for low, high in zip(lows.T.astype(float), highs.T.astype(float), strict=True):
        has_overlap |= (upper >= np.where(low <= high, low, np.inf)[:, None]) & (
            lower <= high[:, None]
        )
    return has_overlap


def compute_integer_scores(anchors: Points, candidates: Points) -> np.ndarray:
    """Compute exact inner products, using Python ints where a float64 partial sum could round."""
    is_large = candidates.norms * anchors.norms.max(initial=0) >= _EXACT_DOUBLE_LIMIT
    scores = (
        anchors.vectors @ np.where(is_large[:, None], 0, candidates.vectors).T
    ).astype(np.int64)
    if is_large.any():
        to_python_int = np.frompyfunc(int, 1, 1)
        unclipped_scores = (
            to_python_int(anchors.vectors)
            @ to_python_int(candidates.vectors[is_large]).T
        )
        scores[:, is_large] = unclipped_scores.clip(-MAX_SCORE, MAX_SCORE)
    return scores


class WindowSearch:
    """Find the top-k candidates in each anchor's score windows, by descending score, then lowest ID.

    Once a window is full, its lower bound rises to its k-th score, which prunes more candidates.

    Args:
        anchors: The query points. An anchor never matches itself.
        lows: The minimum score of each window, with a row per anchor and a column per window.
        highs: The maximum score of each window, in the same shape.
        keep: The number of candidates to keep per window (k).
        same_label: If true, a candidate must have its anchor's label; otherwise it must not.
    """

    def __init__(
        self,
        anchors: Points,
        lows: np.ndarray,
        highs: np.ndarray,
        keep: int,
        same_label: bool,
    ) -> None:
        self._anchors = anchors
        self._same_label = same_label
        self._lows, self._highs = lows.copy(), highs
        self._scores = np.full((*lows.shape, keep), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        self.pairs_scored = 0

    def scan(self, candidates: Points) -> None:
        """Update all windows with the candidates, in batches ordered by angle to the first pivot."""
        sorted_indices = np.lexsort((candidates.ids, candidates.angles[:, 0]))
        norms = self._anchors.norms
        angles = self._anchors.angles[:, None]
        for start in range(0, len(sorted_indices), _ROW_BATCH_SIZE):
            batch_indices = sorted_indices[start : start + _ROW_BATCH_SIZE]
            batch = candidates.at(
                batch_indices[candidates.ids[batch_indices].argsort()]
            )
            bounds = compute_score_bounds(norms, angles, batch.together())
            anchor_indices = np.flatnonzero(overlaps(bounds, self._lows, self._highs))
            for anchor_start in range(0, len(anchor_indices), _ANCHOR_BATCH_SIZE):
                self._offer(
                    anchor_indices[anchor_start : anchor_start + _ANCHOR_BATCH_SIZE],
                    batch,
                )

    def found(self) -> tuple[np.ndarray, ...]:
        """Return the anchor ID, window index, candidate ID and score of each match."""
        is_found = self._scores != _NO_SCORE
        anchor_indices, window_indices, _ = is_found.nonzero()
        return (
            self._anchors.ids[anchor_indices],
            window_indices,
            self._ids[is_found],
            self._scores[is_found],
        )

    def _offer(self, anchor_indices: np.ndarray, candidates: Points) -> None:
        """Score anchors and candidates with any eligible pair. Candidates must be sorted by ID."""
        anchors = self._anchors.at(anchor_indices)
        bounds = compute_score_bounds(
            anchors.norms, anchors.angles[:, None], candidates.each()
        )
        is_eligible = overlaps(
            bounds, self._lows[anchor_indices], self._highs[anchor_indices]
        )
        is_eligible &= (
            anchors.labels[:, None] == candidates.labels
        ) == self._same_label
        is_eligible &= anchors.ids[:, None] != candidates.ids
        has_candidate = is_eligible.any(axis=1)
        has_anchor = is_eligible.any(axis=0)
        anchor_indices = anchor_indices[has_candidate]
        candidates = candidates.at(has_anchor)
        scores = compute_integer_scores(anchors.at(has_candidate), candidates)
        scores[~is_eligible[np.ix_(has_candidate, has_anchor)]] = _NO_SCORE
        self.pairs_scored += scores.size
        for window in range(self._lows.shape[1]):
            low = self._lows[anchor_indices, window, None]
            high = self._highs[anchor_indices, window, None]
            in_window = (scores >= low) & (scores <= high)
            if (has_match := in_window.any(axis=1)).any():
                match_scores = np.where(
                    in_window[has_match], scores[has_match], _NO_SCORE
                )
                self._admit(
                    (anchor_indices[has_match], window), match_scores, candidates.ids
                )

    def _admit(
        self,
        windows: tuple[np.ndarray, int],
        match_scores: np.ndarray,
        candidate_ids: np.ndarray,
    ) -> None:
        keep = self._scores.shape[-1]
        row_indices = np.arange(len(match_scores))
        merged_scores = [*self._scores[windows].T]
        merged_ids = [*self._ids[windows].T]
        for _ in range(keep):
            best_indices = match_scores.argmax(axis=1)
            merged_scores.append(match_scores[row_indices, best_indices])
            merged_ids.append(candidate_ids[best_indices])
            match_scores[row_indices, best_indices] = _NO_SCORE
        merged_scores = np.stack(merged_scores, axis=1)
        merged_ids = np.stack(merged_ids, axis=1)
        top_k_indices = np.lexsort((merged_ids, ~merged_scores))[:, :keep]
        self._scores[windows] = np.take_along_axis(merged_scores, top_k_indices, axis=1)
        self._ids[windows] = np.take_along_axis(merged_ids, top_k_indices, axis=1)
        self._lows[windows] = np.maximum(
            self._lows[windows], self._scores[windows][:, -1]
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
