"""Helpers that control where and how often Spark evaluates expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, blocking predicate pushdown on them.

    The optimizer inlines a projected expression into every filter on it and pushes those filters
    below joins, repeating expensive work such as parsing. A generator acts as a barrier to this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def repartition_for_fanout(rows: DataFrame) -> DataFrame:
    """Repartition before a fan-out, since a small input would otherwise run in a single task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
