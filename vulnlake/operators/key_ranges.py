"""Partition a table into similarly sized files with non-overlapping key ranges.

Range partitioning would give sizes only as even as its sample, and would leave the hottest key in
a single task. Instead, rows are counted per key and the running total assigns each key to a file.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import running_total, with_running_aggregates
from vulnlake.session import materialize, get_observed_metrics

FILE_NO = "file_no"

# Approximate rows sorted per task, regardless of table size. A larger file still goes to one task.
_ROWS_PER_TASK = 200_000


class FileLayout(NamedTuple):
    """The file assignment of each key, or chunk of a hot key, in a table with ``total`` rows."""

    units: DataFrame
    pieces: DataFrame
    total: int


def plan_file_layout(
    df: DataFrame, keys: Sequence[str], target_rows: int
) -> FileLayout:
    """Count the rows per key and assign each key a ``file_no``, starting at 1.

    A key with at most ``target_rows`` rows is assigned entirely to the file that its first row
    falls in; a larger key is assigned the same way chunk by chunk. Every file therefore has fewer
    than twice that many rows, and there are no more files than an even split would produce.

    Args:
        df: Rows with a ``place`` struct of the source ``file_path`` and ``row_index``. Hot keys
            are chunked by this position, since the rows of a key may all be identical.
        keys: The columns to order by. Nulls come first.
        target_rows: The target number of rows per file.
    """
    if target_rows < 1:
        raise ValueError("a file must have room for at least one row")
    keyed = _with_layout_keys(df, keys, target_rows)

    counts = keyed.groupBy(F.lit(True).alias("_all"), "_key").agg(
        F.count("*").alias("_rows")
    )
    totals = with_running_aggregates(
        counts, "_all", ["_key"], _before=running_total(F.col("_rows"))
    )
    observation = Observation()
    offsets = materialize(
        totals.drop("_all").observe(observation, F.sum("_rows").alias("total"))
    )
    hot_keys = materialize(offsets.filter(F.col("_rows") > target_rows).select("_key"))
    # Each window partition has one row per source file chunk that contains the key.
    key_window = Window.partitionBy("_key").orderBy("_piece")
    chunks = materialize(
        skew_join(keyed, hot_keys, "_key", "left_semi")
        .groupBy("_key", "_piece")
        .agg(F.count("*").alias("_piece_rows"))
        .withColumn(
            "_within", F.sum("_piece_rows").over(key_window) - F.col("_piece_rows")
        )
    )

    row_offset = F.col("_before") + F.zeroifnull("_within")
    assignments = offsets.join(chunks, "_key", "left").select(
        "_key",
        "_within",
        F.coalesce("_piece_rows", "_rows").alias("_rows"),
        (F.floor(row_offset / target_rows) + 1).cast("int").alias(FILE_NO),
    )
    return FileLayout(
        assignments,
        chunks.drop("_piece_rows"),
        get_observed_metrics(observation).get("total") or 0,
    )


def repartition_by_file(
    df: DataFrame,
    keys: Sequence[str],
    target_rows: int,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Add ``file_no`` and repartition so that each file's rows are in one partition, sorted by key.

    ``layout`` is an optional precomputed :func:`plan_file_layout` result for the other arguments.
    """
    assignments, chunks, total_rows = layout or plan_file_layout(df, keys, target_rows)
    keyed = _with_layout_keys(df, keys, target_rows)
    num_partitions = total_rows // _ROWS_PER_TASK + 1
    # Each key or chunk has at most ``target_rows`` rows, so this join has no hot key.
    join_keys = ["_key", "_within"]
    records, file_numbers = (
        side.withColumn("_within", F.zeroifnull("_within")).repartition(
            num_partitions, *join_keys
        )
        for side in (
            keyed.join(chunks, ["_key", "_piece"], "left").drop("_piece", *keys),
            assignments.select(*join_keys, FILE_NO),
        )
    )
    return (
        records.join(file_numbers.hint("merge"), join_keys)
        .select("*", "_key.*")
        .select(*df.drop("place").columns, FILE_NO)
        .repartitionById(num_partitions, FILE_NO)
        .sortWithinPartitions(FILE_NO, *keys)
    )


def file_ranges(layout: FileLayout) -> DataFrame:
    """Return the ``first_key``, ``last_key`` and number of ``rows`` for each ``file_no``."""
    return layout.units.groupBy(FILE_NO).agg(
        F.min("_key").alias("first_key"),
        F.max("_key").alias("last_key"),
        F.sum("_rows").alias("rows"),
    )


def _with_layout_keys(
    df: DataFrame, keys: Sequence[str], target_rows: int
) -> DataFrame:
    chunk_index = F.floor(F.col("place.row_index") / target_rows)
    chunk_id = F.struct(
        F.xxhash64("place.file_path").alias("file"), chunk_index.alias("stretch")
    )
    return df.withColumns({"_key": F.struct(*keys), "_piece": chunk_id}).drop("place")
