"""Parquet tables with retry-safe append, overwrite and upsert.

Each table expects one writer at a time; a concurrent writer fails rather than corrupting it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnlake.operators.joins import null_safe_semi_join
from vulnlake.session import new_scratch_path
from vulnlake.sources.files import Folder, CommitMetadata

_NUM_BUCKETS = 256


def scan_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[Folder]
) -> DataFrame:
    """Read the Parquet files in ``folders``, or return an empty DataFrame if none are given."""
    return spark.read.schema(schema).parquet(*(folder.path for folder in folders))


class BucketedTable:
    """Intermediate ``rows``, materialized once and hash-partitioned by ``key`` for fast lookups."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        path = new_scratch_path(rows.sparkSession, "step")
        bucketed_df = rows.withColumn("split", self._split(F.col(key)))
        bucketed_df.write.partitionBy("split").parquet(path)
        self._key = key
        self._stored = rows.sparkSession.read.schema(bucketed_df.schema).parquet(path)
        self.rows = self._stored.drop("split")

    def part(self, value: str) -> DataFrame:
        """Return the rows whose key equals ``value``."""
        matches_key = (F.col("split") == self._split(F.lit(value))) & (
            F.col(self._key) == value
        )
        return self._stored.filter(matches_key).drop("split")

    @staticmethod
    def _split(key: Column) -> Column:
        """Return the key's hash bucket. Keys can be any text, so they cannot name folders."""
        return F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))


class AppendTable:
    """An append-only table of named batches, each committed at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema

    def batches(self) -> list[str]:
        """Return the names of the committed batches in lexicographic order."""
        return self.folder.commits("batch=")

    def batch(self, batch_name: str) -> Folder | None:
        """Return the folder of a batch, or None if it has not been committed."""
        return self.folder.committed(f"batch={batch_name}")

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append ``rows`` as a named batch. Idempotent per batch name."""
        if self.batch(batch_name) is None:
            with self.folder.creating(f"batch={batch_name}") as attempt_dir:
                rows.select(*self.schema.names).write.parquet(attempt_dir.path)

    def read(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (all by default), skipping any that are not committed."""
        folders = map(
            self.batch, self.batches() if batch_names is None else batch_names
        )
        return scan_folders(self.folder.spark, self.schema, list(filter(None, folders)))


class VersionedTable:
    """A table where each write is a full overwrite that creates a new numbered version.

    Earlier versions are retained so that in-flight queries can finish.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def note(self) -> CommitMetadata | None:
        """Return the commit metadata of the current version, if there is one."""
        return self.folder.note(f"version={self.folder.last_commit('version=')}")

    def current(self) -> Folder | None:
        """Return the folder of the current version, if there is one."""
        metadata = self.note()
        return self.folder / metadata["folder"] if metadata else None

    def next_version(
        self, metadata: CommitMetadata | None = None
    ) -> AbstractContextManager[Folder]:
        """Return a context manager whose folder is committed as the next version on success."""
        return self.folder.creating(
            f"version={self.folder.last_commit('version=') + 1}", metadata
        )

    def replace(
        self, rows: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Write ``rows`` as the new current version and return a scan of it."""
        with self.next_version(metadata) as attempt_dir:
            rows.write.parquet(attempt_dir.path)
        return scan_folders(self.folder.spark, rows.schema, [attempt_dir])

    def read(self) -> DataFrame:
        """Read the current version."""
        current_dir = self.current()
        if current_dir is None:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        return self.folder.spark.read.parquet(current_dir.path)


class UpsertTable:
    """A keyed merge-on-read table that upserts each batch at most once, in any order.

    ``reduce_fn`` reduces rows of the table's schema to one per key, and must be associative and
    commutative. A merge then only needs to store the reduced batch, so its cost scales with the
    batch rather than the table. The table is compacted once ``rewrite_after`` batches have
    accumulated; until then, :meth:`read` merges them at query time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        reduce_fn: Callable[[DataFrame], DataFrame],
        rewrite_after: int = 16,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._fold = reduce_fn
        self._rewrite_after = rewrite_after
        self._table = VersionedTable(spark, f"{path}/table")
        self._changes = AppendTable(spark, f"{path}/changes", schema)

    def merge(self, rows: DataFrame, batch_name: str) -> None:
        """Upsert ``rows`` as a named batch. Idempotent per batch name."""
        self._changes.append(self._fold(rows), batch_name)
        batch_names, folders = self._contents()
        if len(folders) > self._rewrite_after:
            self._table.replace(self._read(folders), {"batches": batch_names})

    def reset(self, keys: DataFrame, rows: DataFrame, batch_name: str) -> None:
        """Like :meth:`merge`, but first delete the stored rows that match any of ``keys``."""
        batch_names, folders = self._contents()
        if batch_name not in batch_names:
            retained_df = null_safe_semi_join(
                scan_folders(self._spark, self._schema, folders), keys, "left_anti"
            )
            merged_df = self._fold(retained_df.unionByName(rows)).select(
                self._schema.names
            )
            self._table.replace(merged_df, {"batches": [*batch_names, batch_name]})

    def read(self) -> DataFrame:
        """Return one row per key, covering all batches merged so far."""
        return self._read(self._contents()[1])

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        df = scan_folders(self._spark, self._schema, folders)
        return self._fold(df).select(*self._schema.names) if len(folders) > 1 else df

    def _contents(self) -> tuple[list[str], list[Folder]]:
        """Return the names of all batches so far and the folders that hold their data."""
        metadata = self._table.note()
        compacted_batches = metadata["batches"] if metadata else []
        pending_batches = sorted(set(self._changes.batches()) - set(compacted_batches))
        base_dirs = [self._table.folder / metadata["folder"]] if metadata else []
        return [*compacted_batches, *pending_batches], [
            *base_dirs,
            *map(self._changes.batch, pending_batches),
        ]
