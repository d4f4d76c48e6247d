"""A load-tracked table with a change feed that spans appends, load replacements and compaction.

Each batch gets the next sequence number in the table's commit log, and a reader's *position* is
the last number it has consumed. Every row keeps the number of the batch that inserted it, even
after it is rewritten. Changes between any two positions can therefore always be read, and a
consumer only needs to checkpoint one number.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from vulnlake.operators import changes as signed_rows
from vulnlake.operators.changes import DELTA, expand_inserts, filter_retractions
from vulnlake.operators.joins import skew_join, null_safe_semi_join
from vulnlake.operators.key_ranges import (
    FILE_NO,
    repartition_by_file,
    plan_file_layout,
    file_ranges,
)
from vulnlake.schemas import BIGINT, STRING, record
from vulnlake.session import (
    create_literal_df,
    materialize,
    release_materialized,
    write_and_reread,
)
from vulnlake.sources.files import Folder, find_last_marker_number
from vulnlake.sources.stores import scan_folders

_REPLACED_LOAD_SCHEMA = record(stored_in=STRING, load_id=BIGINT)
_COMPACTED_PREFIX = "compacted="


class Batch(NamedTuple):
    """A commit log entry. A batch that ``replaces`` loads contains all their remaining rows."""

    name: str
    folder: str
    replaces: bool = False
    number: int = 0


class Compaction(NamedTuple):
    """The compacted folder for all batches up to ``position``, and the replacement batch numbers."""

    folder: str | None = None
    position: int = 0
    replacements: Sequence[int] = ()


class LoadTable:
    """A Parquet table that tags each row with its ``load_id`` so that a load can be reprocessed.

    One process at a time may add batches, from any number of threads, while another compacts.
    The commit log is stored in ``<path>.log``. ``<path>.details`` holds the change rows of each
    replacement and the key ranges of each compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_keys: tuple[str, ...] = (),
    ) -> None:
        self.schema = record(schema, load_id=BIGINT)
        self._spark = spark
        self._data, self._log, self._details = (
            Folder(spark, path + suffix) for suffix in ("", ".log", ".details")
        )
        # ``added_in`` is null while a row is still stored in the batch that inserted it.
        self._stored_schema = record(self.schema, stored_in=STRING, added_in=BIGINT)
        self._sort_keys = sort_keys

    def exists(self) -> bool:
        """Return whether the table has a commit log. Plain Parquet files alone do not count."""
        return self._log.exists()

    def create(self) -> None:
        """Create the commit log, so that readers can tell an empty table from a missing one.

        Raises:
            FileExistsError: The table path contains plain files, which the log would hide.
        """
        if self._data.exists() and not self.exists():
            raise FileExistsError(
                f"{self._data.path} has no log; import it into a new folder"
            )
        self._log.create()

    def position(self) -> int:
        """Return the sequence number of the latest batch."""
        return find_last_marker_number(
            lambda number: self._marker(number).read_marker()
        )

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows`` as a named batch. Idempotent per batch name."""
        if self._data.note(f"batch={batch}") is None:
            self.create()
            with self._data.creating(
                f"batch={batch}", {"after": self.position()}
            ) as attempt_dir:
                self._write(rows.select(self.schema.names), F.lit(batch), attempt_dir)
        self._enter_stored(batch)

    def append_loads(self, rows: DataFrame, name: str) -> None:
        """Append one batch per ``load_id`` in ``rows``, in one pass. Idempotent per ``name``."""
        if self._data.note(f"loads={name}") is None:
            self.create()
            batch = F.concat_ws("-", F.lit(name), "load_id")
            rebalanced_df = rows.select(*self.schema.names, batch.alias("batch")).hint(
                "rebalance", "batch"
            )
            with self._data.creating(
                f"loads={name}", {"after": self.position()}
            ) as attempt_dir:
                self._write(rebalanced_df, batch, attempt_dir, "batch")
        metadata = self._data.note(f"loads={name}")
        partitions = sorted(
            entry.name for entry in (self._data / metadata["folder"]).entries()
        )
        batches = [
            Batch(subdir.partition("=")[2], f"{metadata['folder']}/{subdir}")
            for subdir in partitions
        ]
        self._enter(batches, metadata["after"])

    def replace_loads(self, rows: DataFrame, loads_df: DataFrame) -> None:
        """Overwrite each ``load_id`` in ``loads_df`` with ``rows``, leaving other loads intact."""
        batch = f"loads-{uuid.uuid4().hex}"
        rows = rows.select(self.schema.names)
        if not self.position():
            self.append(rows, batch)
            return
        changed_loads_df = _find_changed_loads(
            rows, _filter_by_loads(self.read(), loads_df)
        )
        if not changed_loads_df.isEmpty():
            new_df = _filter_by_loads(rows, changed_loads_df)
            old_df = _filter_by_loads(self.read(), changed_loads_df)
            changes_df = materialize(signed_rows.compute_changes(new_df, old_df))
            self.apply(changes_df, batch)
            release_materialized(changes_df)

    def apply(self, changes_df: DataFrame, batch: str) -> None:
        """Apply net change rows as a named batch. Idempotent per batch name.

        For insert-only loads, just the new rows are appended. A load with retractions is
        rewritten, and its changes are saved for the change feed. Other loads are not touched.
        """
        if (
            self._data.note(f"batch={batch}") is not None
            or filter_retractions(changes_df).isEmpty()
        ):
            self.append(expand_inserts(changes_df), batch)
            return
        position = self.position()
        old_df = materialize(
            _filter_by_loads(self._dated(position), filter_retractions(changes_df))
        )
        base_df = old_df.drop("stored_in")
        versioned_changes_df = signed_rows.get_retractions_with_age(
            base_df, changes_df, "added_in"
        ).unionByName(changes_df.filter(F.col(DELTA) > 0), allowMissingColumns=True)
        metadata = {"after": position, "replaces": True}
        with self._data.creating(f"batch={batch}", metadata) as attempt_dir:
            details_dir = self._details / attempt_dir.name
            versioned_changes_df = write_and_reread(
                versioned_changes_df, f"{details_dir.path}/changes"
            )
            old_df.select(_REPLACED_LOAD_SCHEMA.names).distinct().write.parquet(
                f"{details_dir.path}/replaced"
            )
            self._write(
                signed_rows.apply_changes(base_df, versioned_changes_df),
                F.lit(batch),
                attempt_dir,
            )
        self._enter_stored(batch)
        release_materialized(old_df)

    def compact(self, target_rows: int) -> list[Folder]:
        """Compact all batches into sorted files of about ``target_rows`` rows, if any batch is new.

        Readers switch to the new files atomically, and the change feed is unaffected.

        Returns:
            The obsolete folders, which subsequent readers do not need.
        """
        compaction_number = self._data.last_commit(_COMPACTED_PREFIX)
        previous = self._compaction()
        position = self.position()
        new_batches = self._batches(previous.position, position)
        if not new_batches:
            return []
        replacements = [
            *previous.replacements,
            *(batch.number for batch in new_batches if batch.replaces),
        ]
        row_location = F.struct("_metadata.file_path", "_metadata.row_index").alias(
            "place"
        )
        df = self._dated(position, row_location)
        layout = plan_file_layout(df, self._sort_keys, target_rows)
        partitioned_df = repartition_by_file(df, self._sort_keys, target_rows, layout)
        metadata = {"position": position, "replacements": replacements}
        with self._data.creating(
            f"{_COMPACTED_PREFIX}{compaction_number + 1}", metadata
        ) as attempt_dir:
            partitioned_df.write.partitionBy(FILE_NO).option(
                "maxRecordsPerFile", 0
            ).parquet(attempt_dir.path)
            file_ranges(layout).write.parquet(
                (self._details / attempt_dir.name / "ranges").path
            )
        return self._spent_folders(
            [source.folder for source in (previous, *new_batches) if source.folder]
        )

    def read(self, position: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of an earlier ``position``."""
        through = self.position() if position is None else position
        return self._added(0, through).select(self.schema.names)

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the change rows between the snapshots at positions ``after`` and ``through``."""
        changes_df = signed_rows.to_changes(
            self._added(after, through).select(self.schema.names)
        )
        if replacements := self.replacements(after, through):
            retractions_df = self._retracted(replacements).filter(
                F.col("added_in") <= after
            )
            changes_df = changes_df.union(retractions_df.select(changes_df.columns))
        return changes_df

    def replacements(self, after: int, through: int) -> list[Batch]:
        """Return the batches in ``(after, through]`` that retracted rows."""
        compaction = self._compaction()
        compacted = (
            self._batch(number)
            for number in compaction.replacements
            if after < number <= through
        )
        uncompacted = self._batches(max(after, compaction.position), through)
        return [*compacted, *(batch for batch in uncompacted if batch.replaces)]

    def lookup(self, *key: object) -> DataFrame:
        """Return the rows whose leading sort keys equal ``key``.

        Compacted files are pruned by key range, so only those that can match are opened.
        """
        compaction = self._compaction()
        key_columns = self._sort_keys[: len(key)]
        compacted_paths = []
        if compaction.folder:
            lookup_key = F.struct(
                *(F.lit(value).alias(name) for name, value in zip(key_columns, key))
            )
            min_key, max_key = (
                F.struct(*(f"{bound}.{name}" for name in key_columns))
                for bound in ("first_key", "last_key")
            )
            ranges_df = self._spark.read.parquet(
                (self._details / compaction.folder / "ranges").path
            )
            matching_files = (
                ranges_df.filter(lookup_key.between(min_key, max_key))
                .select(FILE_NO)
                .collect()
            )
            compacted_paths = [
                f"{compaction.folder}/{FILE_NO}={number}"
                for (number,) in matching_files
            ]
        df = self._scan(
            compacted_paths, self._batches(compaction.position, self.position())
        )
        for name, value in zip(key_columns, key, strict=True):
            df = df.filter(F.col(name).eqNullSafe(value))
        return df.select(self.schema.names)

    def compacted(self) -> DataFrame:
        """Return the rows of the latest compaction, each with its file number."""
        folder = self._compaction().folder
        schema = record(self.schema, **{FILE_NO: IntegerType()})
        return scan_folders(
            self._spark, schema, [self._data / folder] if folder else []
        )

    def log_stream(self, max_batches_per_trigger: int) -> DataFrame:
        """Stream the ``number`` of each batch from the commit log."""
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", max_batches_per_trigger
        )
        return reader.schema(record(number=BIGINT)).json(self._log.path)

    def _added(self, after: int, through: int, *extra_columns: Column) -> DataFrame:
        """Return the rows inserted in ``(after, through]`` that are still live at ``through``."""
        compaction = self._compaction()
        compacted_paths = (
            [compaction.folder] if after < min(compaction.position, through) else []
        )
        df = self._scan(
            compacted_paths,
            self._batches(max(after, compaction.position), through),
            *extra_columns,
        )
        if through < compaction.position and (
            later_replacements := self.replacements(through, compaction.position)
        ):
            restored_df = expand_inserts(
                signed_rows.invert_changes(self._retracted(later_replacements))
            )
            df = df.unionByName(restored_df, allowMissingColumns=True)
        if after or through < compaction.position:
            added_in = F.col("added_in")
            df = df.filter(added_in.isNull() | added_in.between(after + 1, through))
        return df

    def _dated(self, position: int, *extra_columns: Column) -> DataFrame:
        """Return the stored rows as of ``position``, with ``added_in`` populated on every row."""
        batches = self._batches(self._compaction().position, position)
        batch_numbers = [
            {"stored_in": batch.name, "number": batch.number} for batch in batches
        ]
        batch_numbers_df = create_literal_df(
            self._spark, record(stored_in=STRING, number=BIGINT), batch_numbers
        )
        df = skew_join(
            self._added(0, position, *extra_columns),
            batch_numbers_df,
            "stored_in",
            "left",
        )
        return df.withColumn("added_in", F.coalesce("added_in", "number")).drop(
            "number"
        )

    def _scan(
        self,
        compacted_paths: Sequence[str],
        batches: Sequence[Batch],
        *extra_columns: Column,
    ) -> DataFrame:
        """Read compacted files and batches, excluding the rows that those batches replace."""
        paths = [
            (self._data / name).path
            for name in (*compacted_paths, *(batch.folder for batch in batches))
        ]
        reader = self._spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*paths).select("*", *extra_columns)
        if tombstone_dirs := [
            self._details / batch.folder / "replaced"
            for batch in batches
            if batch.replaces
        ]:
            tombstones_df = scan_folders(
                self._spark, _REPLACED_LOAD_SCHEMA, tombstone_dirs
            )
            df = skew_join(
                df, tombstones_df, "stored_in", "left_anti", null_safe=["load_id"]
            )
        return df

    def _spent_folders(self, source_paths: Sequence[str]) -> list[Folder]:
        """Return the folders made obsolete by compacting ``source_paths``.

        Loads written together share a folder, which is obsolete only once the last is compacted.
        """
        last_partitions = dict(path.partition("/")[::2] for path in source_paths)
        return [
            self._data / name
            for name, partition in last_partitions.items()
            if not partition
            or partition == max(entry.name for entry in (self._data / name).entries())
        ]

    def _retracted(self, replacements: Iterable[Batch]) -> DataFrame:
        schema = record(self.schema, added_in=BIGINT, **{DELTA: BIGINT})
        folders = [self._details / batch.folder / "changes" for batch in replacements]
        return filter_retractions(scan_folders(self._spark, schema, folders))

    def _write(
        self,
        rows: DataFrame,
        batch: Column,
        attempt_dir: Folder,
        *partition_columns: str,
    ) -> None:
        if sort_columns := (*partition_columns, *self._sort_keys):
            rows = rows.sortWithinPartitions(*sort_columns)
        rows.withColumn("stored_in", batch).write.partitionBy(
            *partition_columns
        ).parquet(attempt_dir.path)

    def _enter_stored(self, batch: str) -> None:
        metadata = self._data.note(f"batch={batch}")
        self._enter(
            [Batch(batch, metadata["folder"], "replaces" in metadata)],
            metadata["after"],
        )

    def _enter(self, batches: Iterable[Batch], after: int) -> None:
        """Log each batch under the next free number, unless it was logged since ``after``."""
        number = after
        for batch in batches:
            logged_folder = None
            while logged_folder != batch.folder:
                number += 1
                try:
                    self._marker(number).write_marker(
                        batch._replace(number=number)._asdict()
                    )
                    logged_folder = batch.folder
                except FileExistsError:
                    logged_folder = self._batch(number).folder

    def _compaction(self) -> Compaction:
        metadata = self._data.note(
            f"{_COMPACTED_PREFIX}{self._data.last_commit(_COMPACTED_PREFIX)}"
        )
        return Compaction(**metadata or {})

    def _batches(self, after: int, through: int) -> list[Batch]:
        return [self._batch(number) for number in range(after + 1, through + 1)]

    def _batch(self, number: int) -> Batch:
        return Batch(**self._marker(number).read_marker())

    def _marker(self, number: int) -> Folder:
        return self._log / f"{number:010d}.json"


def _filter_by_loads(rows: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``load_id`` is in ``loads_df``, treating null IDs as a single load."""
    # Materializing shows Spark that the ID set is small, which avoids shuffling the rows.
    return null_safe_semi_join(rows, materialize(loads_df.select("load_id").distinct()))


def _find_changed_loads(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each ``load_id`` whose row count or sum of row hashes differs between the inputs."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    null_flags = (F.col(name).isNull() for name in rows.columns)
    row_hash = (
        F.xxhash64(*rows.columns, *null_flags).cast("decimal(19)").alias("digest")
    )
    signed_dfs = [
        df.select("load_id", F.lit(sign).alias("sign"), row_hash)
        for df, sign in ((rows, 1), (stored_df, -1))
    ]
    has_changed = (F.sum("sign") != 0) | (F.sum(F.col("sign") * F.col("digest")) != 0)
    comparison_df = (
        DataFrame.union(*signed_dfs)
        .groupBy("load_id")
        .agg(has_changed.alias("differs"))
    )
    return materialize(comparison_df.filter("differs").select("load_id"))
