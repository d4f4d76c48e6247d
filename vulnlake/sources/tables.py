"""Read landing and silver tables by name from a data folder.

A data folder holds ``<name>.parquet`` for each table that a job reads: a single file, a folder of
plain Parquet files, or a table managed by this package, from which only committed data is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, cached_property, lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructField, StructType

from vulnlake.functions.times import parse_timestamp
from vulnlake.operators.findings import package_matches
from vulnlake.operators.history import get_active_revisions
from vulnlake.operators.manifests import drop_failed_snapshots, explode_dependencies
from vulnlake.schemas import (
    SILVER_SCHEMAS,
    SNAPSHOT_SOURCES_SCHEMA,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
)
from vulnlake.settings import Settings
from vulnlake.sources.files import Folder
from vulnlake.sources.silver import open_silver_table
from vulnlake.sources.stores import AppendTable


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table exists in ``data_dir``."""
    return Folder(spark, _get_table_path(data_dir, name)).exists() or _has_commit_log(
        spark, data_dir, name
    )


def table_version(
    spark: SparkSession, data_dir: str, name: str
) -> int | list[int] | None:
    """Return a version for change detection, or None if the table is missing.

    This is the log position of a warehouse table, or the size and modification time of plain files.
    """
    if _has_commit_log(spark, data_dir, name):
        return open_silver_table(spark, data_dir, name).position()
    table_dir = Folder(spark, _get_table_path(data_dir, name))
    return [*table_dir.extent(), table_dir.modified()] if table_dir.exists() else None


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, with_file: bool = False
) -> DataFrame:
    """Read a table and conform it to its declared schema.

    For plain Parquet tables, ``with_file`` adds a ``file`` column with each row's source path.

    Raises:
        FileNotFoundError: The table is not in the folder.
        ValueError: The table is missing a declared column.
    """
    if _has_commit_log(spark, data_dir, name):
        return open_silver_table(spark, data_dir, name).read().drop("load_id")
    paths, stored_schema = _resolve_paths_and_schema(spark, data_dir, name)
    df = spark.read.schema(stored_schema).parquet(*paths)
    columns = _conform_columns(name, stored_schema)
    if with_file:
        columns.append(F.col("_metadata.file_path").alias("file"))
    return df.select(columns)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a plain Parquet table as a stream that picks up files as they are added.

    Raises:
        ValueError: The table is a warehouse silver table, whose files can be rewritten or removed.
    """
    if _has_commit_log(spark, data_dir, name):
        raise ValueError(f"table {name} has a log; stream it with follow_table")
    path, (_, stored_schema) = _get_table_path(
        data_dir, name
    ), _resolve_paths_and_schema(spark, data_dir, name)
    # The file source only accepts a single file if its path is a glob pattern.
    source_path = (
        path if Folder(spark, path).is_folder() else f"{data_dir}/{{{name}}}.parquet"
    )
    stream_df = (
        spark.readStream.schema(stored_schema).options(**options).parquet(source_path)
    )
    return stream_df.select(_conform_columns(name, stored_schema))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List each ``file`` of a plain Parquet table, with a ``stamp`` for change detection.

    The stamp is a hash of the file's size and modification time; file contents are not read.
    """
    files_df = spark.read.load(
        _get_table_path(data_dir, name), "binaryFile", recursiveFileLookup=True
    )
    fingerprint = F.xxhash64("length", "modificationTime")
    return files_df.select(
        F.col("_metadata.file_path").alias("file"), fingerprint.alias("stamp")
    )


class Tables:
    """Lazily opened tables from one or more data folders.

    Rows from additional folders are unioned with those of the first, which must contain every
    table that is read. This lets new loads extend historical data without copying or modifying it.
    A warehouse table is pinned to its log position at first use, so later appends are not visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *extra_dirs: str,
        settings: Settings = Settings(),
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._data_dir = data_dir
        self._additions = extra_dirs
        self._version = cache(partial(table_version, spark))

    def read(self, name: str) -> DataFrame:
        """Read a table by name, unioned across the data folders."""

        def read_from_folder(folder: str) -> DataFrame:
            if not _has_commit_log(self.spark, folder, name):
                return read_table(self.spark, folder, name)
            table = open_silver_table(self.spark, folder, name)
            return table.read(self._version(folder, name)).drop("load_id")

        extra_dirs = [f for f in self._additions if has_table(self.spark, f, name)]
        return reduce(
            DataFrame.union, map(read_from_folder, (self._data_dir, *extra_dirs))
        )

    def versions(self) -> dict[str, dict[str, int | list[int] | None]]:
        """Return the :func:`table_version` of each silver table, keyed by folder location."""
        return {
            Folder(self.spark, folder).location(): {
                name: self._version(folder, name) for name in SILVER_SCHEMAS
            }
            for folder in (self._data_dir, *self._additions)
        }

    @cached_property
    def requests(self) -> DataFrame:
        """One row per crawl request."""
        return self.read("crawl_requests")

    @cached_property
    def snapshots(self) -> DataFrame:
        """One parsed response per repository fetch."""
        return self.read("dependency_snapshots")

    @cached_property
    def snapshot_sources(self) -> DataFrame:
        """Snapshots with each entry pruned to its source repository, which is all that links need.

        Spark does not prune fields inside nested arrays, so the scan uses a narrower schema.
        """
        paths, _ = _resolve_paths_and_schema(
            self.spark, self._data_dir, "dependency_snapshots"
        )
        return self.spark.read.schema(SNAPSHOT_SOURCES_SCHEMA).parquet(*paths)

    @cached_property
    def pages(self) -> DataFrame:
        """One row per page returned by the advisory feed."""
        return self.read("advisory_pages")

    @cached_property
    def lines(self) -> DataFrame:
        """One row per line of a landed bronze file."""
        return self.read("bronze_lines")

    @cached_property
    def components(self) -> DataFrame:
        """One row per observation of a repository or package."""
        return self.read("components")

    @cached_property
    def relations(self) -> DataFrame:
        """One edge per manifest entry per fetch."""
        return self.read("dependency_relations")

    @cached_property
    def advisories(self) -> DataFrame:
        """One row per loaded revision of an advisory."""
        return self.read("advisories")

    @cached_property
    def cwes(self) -> DataFrame:
        """One row per CWE of a revision."""
        return self.read("advisories_cwes")

    @cached_property
    def vulnerabilities(self) -> DataFrame:
        """One row per affected-package entry of a revision."""
        return self.read("advisories_vulnerabilities")

    @cached_property
    def entries(self) -> DataFrame:
        """The flattened entries of all successful snapshots."""
        successful_df = drop_failed_snapshots(self.snapshots)
        return explode_dependencies(successful_df, self.settings.manifest_rules)

    @cached_property
    def matches(self) -> DataFrame:
        """Package matches against all advisory revisions. Computed on first use."""
        return self.matches_with(self.advisories)

    @cached_property
    def live_matches(self) -> DataFrame:
        """Package matches against active advisory revisions. Computed on first use."""
        return self.matches_with(get_active_revisions(self.advisories))

    def matches_with(
        self, revisions_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Match packages against ``revisions_df``, passing through its ``keep`` columns."""
        aliases = self.settings.aliases
        return package_matches(
            self.components, self.vulnerabilities, revisions_df, keep, aliases
        )


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _has_commit_log(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in SILVER_SCHEMAS and open_silver_table(spark, data_dir, name).exists()


def _resolve_paths_and_schema(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[list[str], StructType]:
    table_dir = Folder(spark, _get_table_path(data_dir, name))
    if not table_dir.exists():
        raise FileNotFoundError(f"table {name} is missing from {data_dir}")
    append_table = AppendTable(spark, table_dir.path, TABLE_SCHEMAS[name])
    folders = [append_table.batch(batch) for batch in append_table.batches()] or [
        table_dir
    ]
    stored_schema = _stored_schema(spark, folders[0].path, folders[0].modified())
    missing_columns = [
        column
        for column in TABLE_SCHEMAS[name].names
        if column not in stored_schema.names
    ]
    if missing_columns:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing_columns)}")
    return [folder.path for folder in folders], stored_schema


@lru_cache(maxsize=64)
def _stored_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Infer the Parquet schema. This runs a Spark job, so it is cached until the table changes."""
    return spark.read.parquet(path).schema


def _conform_columns(name: str, stored_schema: StructType) -> list[Column | str]:
    return [
        _cast_to_declared_type(field, stored_schema[field.name].dataType)
        for field in TABLE_SCHEMAS[name]
    ]


def _cast_to_declared_type(field: StructField, stored_type: DataType) -> Column | str:
    # Don't cast nested types: their fields are read by name, but a cast matches them by position.
    if stored_type == field.dataType or not isinstance(field.dataType, AtomicType):
        return field.name
    if (stored_type, field.dataType) == (STRING, TIMESTAMP):
        return parse_timestamp(F.col(field.name)).alias(field.name)
    return F.col(field.name).cast(field.dataType)
