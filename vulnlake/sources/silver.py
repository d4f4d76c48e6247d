"""The silver layer: five typed Parquet tables, appended to by load without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.schemas import SILVER_SCHEMAS, STRING, record
from vulnlake.sources.loads import LoadTable
from vulnlake.sources.stores import AppendTable

# Sort order within each data file, which lets lookups skip row groups.
SORT_KEYS = {
    "components": ("id",),
    "dependency_relations": ("parent_id", "child_id"),
    "advisories": ("_row_id",),
    "advisories_cwes": ("_parent_id",),
    "advisories_vulnerabilities": ("_parent_id",),
}

_REJECTED_LINE_SCHEMA = record(file_name=STRING, line=STRING, problem=STRING)


def open_silver_table(spark: SparkSession, silver_dir: str, name: str) -> LoadTable:
    """Open a silver table by name. Any report can use ``silver_dir`` as its data folder."""
    return LoadTable(
        spark, f"{silver_dir}/{name}.parquet", SILVER_SCHEMAS[name], SORT_KEYS[name]
    )


def quarantine_table(spark: SparkSession, silver_dir: str, name: str) -> LoadTable:
    """Open a table's quarantine: rejected lines with their source file and rejection reason."""
    return LoadTable(spark, f"{silver_dir}/quarantine/{name}", _REJECTED_LINE_SCHEMA)


def open_backfilled_files_table(
    spark: SparkSession, silver_dir: str, name: str
) -> AppendTable:
    """Open the list of a table's backfilled bronze files, which streaming jobs must skip."""
    return AppendTable(
        spark, f"{silver_dir}/backfilled/{name}", record(file_name=STRING)
    )


def append_silver(df: DataFrame, silver_dir: str, name: str, batch: str) -> None:
    """Append typed rows, which must include ``load_id``, to a silver table in sort key order."""
    open_silver_table(df.sparkSession, silver_dir, name).append(df, batch)
