"""NumPy array helpers shared by the task-local indexes."""

from __future__ import annotations

import numpy as np


def find_nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the previous and next smaller value for each element.

    Values must be non-negative, and the first and last must be zero. Zeros map to their own index.
    """
    results = []
    for direction in (-1, 1):
        pending = np.flatnonzero(values)
        nearest = np.arange(len(values), dtype=np.int32)
        nearest[pending] += direction
        while len(pending):
            pending = pending[values[nearest[pending]] >= values[pending]]
            nearest[pending] = nearest[nearest[pending]]
        results.append(nearest)
    return results[0], results[1]


def concatenated_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into a single array."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(stops - np.cumsum(sizes), sizes)
