"""Import plain tables into silver and compact it to keep it sorted as it grows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.times import date_key, utc_day
from vulnlake.operators.joins import skew_join
from vulnlake.operators.key_ranges import FILE_NO
from vulnlake.schemas import GRAPH_TABLES, SILVER_SCHEMAS
from vulnlake.session import for_each_concurrently, run_concurrently, new_scratch_path
from vulnlake.sources.silver import SORT_KEYS, open_silver_table
from vulnlake.sources.tables import read_table

TARGET_ROWS_PER_FILE = 50_000

_TIMESTAMP_COLUMNS = {
    "components": "last_update",
    "dependency_relations": "detected_at",
    "advisories": "updated_at",
}


def import_history(
    spark: SparkSession,
    history_dir: str,
    silver: str,
    tables: Sequence[str] = tuple(SILVER_SCHEMAS),
    *,
    daily_batches: bool = False,
) -> None:
    """Run a one-time import of the silver tables in ``history_dir`` into a warehouse, unchanged.

    Each day becomes a load with the ID YYYYMMDD, and child rows inherit their revision's load ID.
    With ``daily_batches``, each load is a separate batch, so consumers can read them incrementally.
    """

    def read_with_load_id(name: str) -> DataFrame:
        df = read_table(spark, history_dir, name)
        if name in _TIMESTAMP_COLUMNS:
            return df.withColumn(
                "load_id",
                date_key(utc_day(F.col(_TIMESTAMP_COLUMNS[name]))).cast("bigint"),
            )
        parents = read_with_load_id("advisories").groupBy(
            F.col("_row_id").alias("_parent_id")
        )
        return skew_join(
            df, parents.agg(F.min("load_id").alias("load_id")), "_parent_id", "left"
        )

    def import_table(name: str) -> None:
        table = open_silver_table(spark, silver, name)
        (table.append_loads if daily_batches else table.append)(
            read_with_load_id(name), "history"
        )

    for_each_concurrently(spark, import_table, tables)


def run_compaction(
    spark: SparkSession,
    silver: str,
    target_rows: int = TARGET_ROWS_PER_FILE,
    *,
    remove: bool = True,
) -> list[str]:
    """Compact the batches of each silver table into files with disjoint key ranges.

    Safe to run concurrently with ingestion; batches appended during the run are compacted by the
    next call. Tables without new batches are skipped.

    Args:
        spark: The Spark session.
        silver: Path to the silver folder.
        target_rows: Target row count per file. A key spans files only if it has more rows.
        remove: Whether to delete the replaced folders that this process wrote. In-flight queries
            planned before the compaction would find those folders missing.

    Returns:
        Paths of the replaced folders that were not deleted. New readers do not need them, so a
        storage lifecycle policy may expire them.
    """
    tables = [open_silver_table(spark, silver, name) for name in SILVER_SCHEMAS]
    replaced = run_concurrently(
        spark, *(partial(table.compact, target_rows) for table in tables)
    )
    folders = (folder for table_folders in replaced for folder in table_folders)
    return [folder.path for folder in folders if not (remove and folder.remove_own())]


def compact_silver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_rows: int = TARGET_ROWS_PER_FILE,
) -> DataFrame:
    """Import the graph tables into the silver folder ``output`` as daily batches and compact them.

    Returns per-key statistics for the compacted files: row count, first and last seen timestamps,
    and first and last file number. ``key_2`` is empty for tables with a single sort key.
    """
    silver = output or new_scratch_path(spark, "silver")
    import_history(spark, data_dir, silver, GRAPH_TABLES, daily_batches=True)
    run_compaction(spark, silver, target_rows)

    def compute_key_stats(name: str) -> DataFrame:
        key_1, key_2, *_ = *map(F.col, SORT_KEYS[name]), F.lit("")
        return (
            open_silver_table(spark, silver, name)
            .compacted()
            .groupBy(
                F.lit(name).alias("table_name"),
                key_1.alias("key_1"),
                key_2.alias("key_2"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.min(_TIMESTAMP_COLUMNS[name]).alias("first_seen"),
                F.max(_TIMESTAMP_COLUMNS[name]).alias("last_seen"),
                F.min(FILE_NO).alias("first_file"),
                F.max(FILE_NO).alias("last_file"),
            )
        )

    return reduce(DataFrame.union, map(compute_key_stats, GRAPH_TABLES))
