"""Equi-joins that stay parallel when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUTE_COLUMN = "_route"
_MAX_IN_LIST_KEYS = 100


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join on shared column names so that adaptive query execution can always split a hot key.

    Spark splits a skewed join partition into multiple tasks only if both sides come directly from
    a shuffle and no downstream operator relies on their partitioning. Neither holds for the usual
    plans here, where one side is aggregated by the join key and the result is grouped by it
    again, so the most popular package would be processed by a single task. A second, redundant
    join key gives the join its own partitioning and restores both conditions. A side that turns
    out to be small is still broadcast.

    Args:
        left: The side that may be skewed; for an inner join, either may be.
        right: The lookup side.
        on: Join keys. Nulls never match.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: Additional join keys, compared with null-safe equality.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # A single bit is enough, and adds negligible size to the compressed shuffle.
    route_key = F.hash(F.col(keys[0]).cast("string")).bitwiseAND(1)
    if null_safe:
        # Struct comparison treats null fields as equal.
        route_key = F.struct(route_key.alias("hash"), *null_safe)
    left = left.withColumn(_ROUTE_COLUMN, route_key)
    right = right.withColumn(_ROUTE_COLUMN, route_key)
    if null_safe:
        right = right.drop(*null_safe)
    return left.join(right, [*keys, _ROUTE_COLUMN], how).drop(_ROUTE_COLUMN)


def null_safe_semi_join(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys``, or anti-join if ``how`` is ``left_anti``.

    Keys are compared with null-safe equality.
    """
    join_key = F.struct(keys.columns).alias("_key")
    joined = skew_join(
        df.select("*", join_key), keys.select(join_key).distinct(), "_key", how
    )
    return joined.select(df.columns)


def filter_by_batch_keys(
    existing: DataFrame,
    batch: DataFrame,
    key: str,
    max_in_list_keys: int = _MAX_IN_LIST_KEYS,
) -> DataFrame:
    """Return the existing rows whose ``key``, a numeric or string column, occurs in ``batch``.

    Small key sets use an IN filter, which lets the scan skip most of a long history. Larger sets
    use a semi-join.
    """
    keys = batch.select(key).distinct()
    key_values = [row[key] for row in keys.take(max_in_list_keys + 1)]
    if len(key_values) <= max_in_list_keys:
        return existing.filter(F.col(key).isin(key_values))
    return skew_join(existing, keys, key, "left_semi")
