"""Deterministic, size-limited sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(
    df: DataFrame, key_col: str, sample_size: int, n_keys: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest hashes of ``key_col``.

    ``n_keys``, the approximate number of distinct keys, is used to prefilter rows to the low end of
    the hash range before sorting. Otherwise every task would send a full sample to a single node.
    """
    key_hash = F.xxhash64(key_col)
    fraction = min(2 * (sample_size + 100) / max(n_keys, 1), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )
