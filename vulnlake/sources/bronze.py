"""The bronze layer: append-only JSON Lines, plain or gzipped, with one directory per table.

A load is an entry in that directory named ``<load id>.<anything>`` with ``.jsonl`` in its name.
External producers land single files. This package writes a directory of part files per table and
commits them atomically with one marker, so an interrupted load is not visible in any table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnlake.session import limit_listing_tasks, for_each_concurrently
from vulnlake.sources.files import (
    ATTEMPT_INFIX,
    Folder,
    FolderEntry,
    CommitMetadata,
    escape_glob_path,
)

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Default writer name for loads created by :func:`write_bronze_tables`.
ROUTED_WRITER = "routed"

# Gzip is not splittable. Above this size, a file's lines are rebalanced for parallel parsing.
_LARGE_GZIP_BYTES = 32 << 20

# Limits for coalescing small files. This many files of this size fill one default-sized split.
_SMALL_FILES_PER_TASK = 1024
_SMALL_FILE_BYTES = 128 << 10

_LINES_SCHEMA = (
    "folder string, file_name string, load_id bigint, landed_at timestamp, line string"
)


class LandedFile(NamedTuple):
    """A file in a load, identified by its path relative to the table directory."""

    file_name: str
    size: int


class PendingLoad:
    """An in-progress load that has not been committed yet."""

    def __init__(self, bronze: Folder, attempt_name: str) -> None:
        self._bronze, self._attempt = bronze, attempt_name
        self.folders: list[Folder] = []

    def write(self, rows: DataFrame, table: str) -> None:
        """Write this load's rows for one table, without merging or deduplicating."""
        self._save(rows.write.format("json").options(**JSON_OPTIONS), table)

    def write_lines(self, rows: DataFrame, table: str) -> None:
        """Like :meth:`write`, but for rows already serialized as JSON in the ``line`` column."""
        self._save(rows.select("line").write.format("text"), table)

    def _save(self, df_writer: DataFrameWriter, table: str) -> None:
        folder = self._bronze / table / self._attempt
        self.folders.append(folder)
        df_writer.save(folder.path, compression="gzip")


def commit_load(
    bronze: Folder,
    load_id: int,
    writer: str,
    write_fn: Callable[[PendingLoad], None],
    note: CommitMetadata | None = None,
) -> None:
    """Write a load with ``write_fn`` and commit it with ``note``, unless ``writer`` already has.

    Retries must be idempotent, because a streaming reader would ingest rewritten files again.
    """
    if load_note(bronze, load_id, writer) is not None:
        return
    with bronze.creating(_format_load_name(load_id, writer), note) as attempt:
        pending_load = PendingLoad(bronze, attempt.name)
        try:
            write_fn(pending_load)
        except BaseException:
            for folder in pending_load.folders:
                folder.remove_own()
            raise


def load_note(bronze: Folder, load_id: int, writer: str) -> CommitMetadata | None:
    """Return a load's commit metadata, or None if it has not been committed."""
    return bronze.note(_format_load_name(load_id, writer))


def write_bronze(rows: DataFrame, bronze: str, table: str, load_id: int) -> None:
    """Write ``rows`` as a single-table load, unless that load is already committed."""
    root = Folder(rows.sparkSession, bronze)
    commit_load(
        root, load_id, table, lambda pending_load: pending_load.write(rows, table)
    )


def write_bronze_tables(
    tables: Mapping[str, DataFrame],
    bronze: str,
    load_id: int,
    writer: str = ROUTED_WRITER,
    note: CommitMetadata | None = None,
) -> None:
    """Write all tables of a load atomically. Callers should materialize any shared source first."""
    spark = next(iter(tables.values())).sparkSession

    def write_tables(pending_load: PendingLoad) -> None:
        for_each_concurrently(
            spark, lambda name: pending_load.write(tables[name], name), tables
        )

    commit_load(Folder(spark, bronze), load_id, writer, write_tables, note)


def read_bronze(
    spark: SparkSession,
    bronze: str,
    table: str,
    schema: StructType,
    load_id: int | None = None,
) -> DataFrame:
    """Read one or all loads of a table with the given schema, without validation.

    Unknown fields are dropped, unparseable values become null, and text after a line's first JSON
    value is ignored. Silver does not rely on this reader; it validates raw lines so that it can
    quarantine invalid ones.
    """
    root = Folder(spark, bronze)
    prefix = "" if load_id is None else f"{load_id}."
    names = (
        entry.name
        for entry in _list_committed_entries(root, table, prefix)
        if ".jsonl" in entry.name
    )
    paths = [escape_glob_path((root / table / name).path) for name in names]
    limit_listing_tasks(spark)
    return spark.read.schema(schema).option("timeZone", "UTC").json(paths)


def read_bronze_lines(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the raw lines of all bronze tables, with their source file and landing time."""
    root = Folder(spark, bronze)
    tables = sorted(entry.name for entry in root.entries() if entry.is_folder)
    dfs = [_read_table_lines(root, table) for table in tables]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else spark.createDataFrame([], _LINES_SCHEMA)
    )


def read_landed_lines(
    spark: SparkSession, bronze: str, table: str, names: Sequence[str]
) -> DataFrame:
    """Read selected files or directories of a table, with the :func:`read_bronze_lines` schema.

    Spark assumes an open cost of 4 MB per file, so every few small files would get their own task,
    each adding driver overhead and an output file. Small files are coalesced into fewer tasks.
    """
    paths = [escape_glob_path(f"{bronze}/{table}/{name}") for name in names]
    limit_listing_tasks(spark)
    parallelism = spark.sparkContext.defaultParallelism
    small_file_tasks = max(parallelism, math.ceil(len(paths) / _SMALL_FILES_PER_TASK))
    return _with_file_metadata(
        spark.read.text(paths, recursiveFileLookup=True), table, small_file_tasks
    )


def list_landed_files(
    spark: SparkSession, bronze: str, table: str
) -> Iterator[LandedFile]:
    """Yield the data files of a table's loads, skipping in-progress uploads."""

    def walk_files(path: str, entry: FolderEntry) -> Iterator[LandedFile]:
        if entry.is_folder:
            for child in (root / table / path).entries():
                yield from walk_files(f"{path}/{child.name}", child)
        elif entry.size and not entry.name.endswith("._COPYING_"):
            if ".jsonl" in entry.name or entry.name.startswith("part-"):
                yield LandedFile(path, entry.size)

    root = Folder(spark, bronze)
    for load in _list_committed_entries(root, table):
        yield from walk_files(load.name, load)


def _list_committed_entries(
    bronze: Folder, table: str, prefix: str = ""
) -> Iterator[FolderEntry]:
    entries = (
        entry for entry in (bronze / table).entries() if entry.name.startswith(prefix)
    )
    return (
        entry
        for entry in entries
        if not (entry.is_folder and bronze.is_unfinished(entry.name))
    )


def _format_load_name(load_id: int, writer: str) -> str:
    return f"{load_id}.{writer}.jsonl"


def _read_table_lines(bronze: Folder, table: str) -> DataFrame:
    """Read a table's lines with one directory listing, which is much faster than per-file paths.

    Only attempts committed before the listing are read, because others may be incomplete.
    """
    folder = bronze / table
    committed_attempts = [
        name for name in folder.attempts() if not bronze.is_unfinished(name)
    ]
    limit_listing_tasks(bronze.spark)
    text_df = bronze.spark.read.text(
        escape_glob_path(folder.path), recursiveFileLookup=True
    )
    hidden_or_attempt_regex = rf"^(_|[^/]*{re.escape(ATTEMPT_INFIX)}[^/]*(?=/))"
    # This filter prunes at the file level, so excluded files are never opened.
    is_landed = F.regexp_extract(_file_name(table), hidden_or_attempt_regex, 1).isin(
        "", *committed_attempts
    )
    return _with_file_metadata(text_df.filter(is_landed), table)


def _file_name(folder: str) -> Column:
    # The path is a URI, so "+" is literal and must not be decoded as a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substring_index(path, f"/{folder}/", -1)


def _with_file_metadata(
    text_df: DataFrame, folder: str, small_file_tasks: int | None = None
) -> DataFrame:
    file_name = _file_name(folder)
    columns = [
        F.lit(folder).alias("folder"),
        file_name.alias("file_name"),
        F.substring_index(file_name, ".", 1).try_cast("bigint").alias("load_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    ]
    # These filters prune at the file level, so no file is read twice.
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    is_large_gzip = is_gzipped & (F.col("_metadata.file_size") > _LARGE_GZIP_BYTES)
    rebalanced_df = text_df.filter(is_large_gzip).select(columns).hint("rebalance")
    remaining_df = text_df.filter(~is_large_gzip)
    if small_file_tasks is None:
        return remaining_df.select(columns).union(rebalanced_df)
    # Coalesce only the small files, because coalesce() ignores partition sizes.
    is_small = F.col("_metadata.file_size") <= _SMALL_FILE_BYTES
    coalesced_df = (
        remaining_df.filter(is_small).select(columns).coalesce(small_file_tasks)
    )
    return (
        remaining_df.filter(~is_small)
        .select(columns)
        .union(coalesced_df)
        .union(rebalanced_df)
    )
