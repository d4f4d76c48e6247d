"""Order-dependent operations that avoid sorting an entire group in a single task.

A window function moves each group to one executor, which fails on skewed data, such as when one
package or advisory accounts for a third of a table. These operators instead range-partition the
rows with a distributed sort, then run a second window over per-partition aggregates to carry
results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over all preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    after: bool = False


def running_total(value: Column, *, after: bool = False) -> RunningAggregate:
    """Define a sum over the preceding or following rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset),
        after,
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over preceding rows. Acts as ``lag`` on a struct with the sort key first."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over following rows. Acts as ``lead`` on a struct with the sort key first."""
    return RunningAggregate(value, F.min, F.least, after=True)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def with_sequence_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str = "id"
) -> DataFrame:
    """Add an ID that increases in ``order_by`` order, materializing the result to keep it stable.

    IDs have gaps between range partitions. ``<output_col>_range`` holds the partition ID.
    """
    id_cols = {
        output_col: F.monotonically_increasing_id(),
        f"{output_col}_range": F.spark_partition_id(),
    }
    return materialize(rows.orderBy(*order_by).withColumns(id_cols))


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates for each non-null ``key``, ordered by ``order_by``."""
    sorted_df = with_sequence_number(rows, [key, *order_by], "_place")
    partition_keys = [key, "_place_range"]

    def apply_window(
        spec: RunningAggregate,
        value: Column,
        partition_by: Sequence[str],
        sort_col: str,
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            F.desc(sort_col) if spec.after else sort_col
        )
        return spec.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_aggs = []
    offset_cols = []
    merged_cols = []
    for name, spec in aggregates.items():
        partition_aggs.append(spec.aggregate(spec.value).alias(name))
        offset_cols.append(
            apply_window(spec, F.col(name), [key], "_place_range").alias(name)
        )
        local_agg = apply_window(spec, spec.value, partition_keys, "_place")
        merged_cols.append(spec.merge(local_agg, F.col(name)).alias(name))
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(*partition_aggs)
        .select(*partition_keys, *offset_cols)
    )
    return sorted_df.join(offsets, partition_keys).select(*rows.columns, *merged_cols)


def with_lag_lead(
    rows: DataFrame, key: str, time_col: str, lag_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a row index and lag/lead values per key. Rows must be unique on ``key`` and ``time_col``.

    Adds ``position`` (zero-based), ``previous`` (a struct of the previous row's ``time_col`` and
    ``lag_cols``) and ``next_time``.
    """
    return with_running_aggregates(
        rows,
        key,
        [time_col],
        position=running_total(F.lit(1)),
        previous=max_before(F.struct(time_col, *lag_cols)),
        next_time=min_after(F.col(time_col)),
    )


def with_competition_rank(
    rows: DataFrame, count_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Rank rows by the non-null ``count_cols`` descending, handling ties like SQL ``RANK``."""
    tie_counts = rows.groupBy(F.lit(True).alias("_all"), *count_cols).agg(
        F.count("*").alias("_rows")
    )
    order_by = [F.desc(name) for name in count_cols]
    ranks = with_running_aggregates(
        tie_counts, "_all", order_by, _ahead=running_total(F.col("_rows"))
    )
    return skew_join(rows, ranks, count_cols).select(
        *rows.columns, (F.col("_ahead") + 1).alias(output_col)
    )


def weighted_quantiles(
    rows: DataFrame, key: str, quantiles: Mapping[str, float], *, interpolate: bool
) -> DataFrame:
    """Compute exact quantiles of ``value`` per key, using ``weight`` as each row's frequency.

    Quantile ``q`` is at zero-based position ``q * (total - 1)``. If that falls between two values,
    the result is interpolated when ``interpolate`` is set and is the lower value otherwise.

    Returns:
        ``key``, the ``total`` weight, and one column for each name in ``quantiles``.
    """
    weight = F.col("weight")
    histogram = rows.groupBy(key, "value").agg(F.sum(weight).alias("weight"))
    cumulative_weights = {
        "below": running_total(weight),
        "above": running_total(weight, after=True),
    }

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col("value")))

    def compute_quantile(probability: float) -> Column:
        position = (F.col("total") - 1) * probability
        lower = get_value_at(F.floor(position))
        if not interpolate:
            return lower
        return lower + (get_value_at(F.ceil(position)) - lower) * (
            position - F.floor(position)
        )

    return (
        with_running_aggregates(histogram, key, ["value"], **cumulative_weights)
        .withColumn("total", F.col("below") + weight + F.col("above"))
        .groupBy(key, "total")
        .agg(
            *(
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )
