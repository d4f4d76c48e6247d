"""Discover new bronze files without tracking every file name in driver memory.

Spark's file source either retains the name of every file it has seen or skips files by age. This
module instead persists the names in a *ledger* and finds new files with an anti-join against it.
New files are recorded in manifests, one per micro-batch, and Spark streams those manifests. They
are written in chronological order, so Spark can safely age out old manifests regardless of how old
the files in a new one are.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.schemas import BIGINT, STRING, record
from vulnlake.session import get_checkpoint_dir
from vulnlake.sources.bronze import LandedFile, list_landed_files, read_landed_lines
from vulnlake.sources.files import Folder, find_last_marker_number
from vulnlake.sources.stores import VersionedTable, scan_folders
from vulnlake.streaming.runner import NotificationStream, Pace

_LEDGER_ENTRY_SCHEMA = record(file_name=STRING, size=BIGINT)

# Maximum number of file listing entries held in driver memory at a time.
_NAMES_AT_ONCE = 50_000

# Compact manifests into one table once this many accumulate, so the join need not open them all.
_LISTS_PER_FOLD = 32


class FileLedger:
    """A persistent record of the files registered for processing by one stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._lists = Folder(spark, f"{path}/lists")
        self._folded = VersionedTable(spark, f"{path}/folded")

    def take_on(self, files: Iterator[LandedFile], trigger: Pace) -> None:
        """Register files that are not yet in the ledger, writing one manifest per micro-batch."""
        manifest_count = find_last_marker_number(
            lambda manifest_id: {} if self._list(manifest_id).exists() else None
        )
        new_files = self._unknown(files, manifest_count) if manifest_count else files
        for manifest_id, batch in enumerate(
            _batches(new_files, trigger), manifest_count + 1
        ):
            # A line truncated by an interrupted write yields no file name, so that file is
            # rediscovered by the next listing.
            _write_entries(batch, self._list(manifest_id))

    def stream(self) -> DataFrame:
        """Stream the registered ``file_name`` values, one manifest per micro-batch."""
        self._lists.create()
        reader = self._spark.readStream.schema(_LEDGER_ENTRY_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        return reader.json(self._lists.path).select("file_name")

    def _unknown(
        self, files: Iterator[LandedFile], manifest_count: int
    ) -> Iterator[LandedFile]:
        """Yield files not in the ledger, staging the listing in pages to bound driver memory."""
        staging_dir = Folder(self._spark, get_checkpoint_dir(self._spark)).attempt(
            "vulnlake-listing"
        )
        staging_dir.create()
        try:
            for page_number, page in enumerate(
                itertools.batched(files, _NAMES_AT_ONCE)
            ):
                _write_entries(page, staging_dir / f"{page_number}.json")
            listed_files = self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).json(
                staging_dir.path
            )
            new_files = listed_files.join(
                self._known(manifest_count), "file_name", "left_anti"
            )
            yield from itertools.starmap(LandedFile, new_files.toLocalIterator())
        finally:
            staging_dir.remove_own()

    def _known(self, manifest_count: int) -> DataFrame:
        metadata = self._folded.note()
        compacted_count, compacted_dirs = (
            (metadata["lists"], [self._folded.current()]) if metadata else (0, [])
        )
        uncompacted_paths = [
            self._list(manifest_id).path
            for manifest_id in range(compacted_count + 1, manifest_count + 1)
        ]
        known_files = scan_folders(self._spark, _LEDGER_ENTRY_SCHEMA, compacted_dirs)
        known_files = known_files.union(
            self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).json(uncompacted_paths)
        )
        if len(uncompacted_paths) < _LISTS_PER_FOLD:
            return known_files
        return self._folded.replace(known_files, {"lists": manifest_count})

    def _list(self, manifest_id: int) -> Folder:
        return self._lists / f"{manifest_id:010d}.json"


def stream_bronze_files(
    spark: SparkSession,
    bronze: str,
    table: str,
    ledger_path: str,
    trigger: Pace = Pace(),
) -> NotificationStream[DataFrame]:
    """Stream the lines of a table's bronze files exactly once, regardless of arrival order or age.

    Args:
        spark: The Spark session.
        bronze: The bronze directory.
        table: The table to watch.
        ledger_path: The directory of the stream's file ledger. It must be kept together with the
            stream's checkpoint.
        trigger: The batch size limits, and whether to keep polling for new files.
    """
    ledger = FileLedger(spark, ledger_path)

    def read_batch(notifications: DataFrame, _: str) -> DataFrame | None:
        if file_names := [name for (name,) in notifications.collect() if name]:
            return read_landed_lines(spark, bronze, table, file_names)
        if trigger.every:
            ledger.take_on(list_landed_files(spark, bronze, table), trigger)
        return None

    ledger.take_on(list_landed_files(spark, bronze, table), trigger)
    notifications = ledger.stream()
    if trigger.every:
        # Use a rate source as a heartbeat so that an idle stream still polls for new files.
        heartbeats = spark.readStream.format("rate").option("numPartitions", 1).load()
        notifications = notifications.union(heartbeats.select(F.lit("")))
    return NotificationStream(notifications, read_batch)


def _batches(files: Iterable[LandedFile], trigger: Pace) -> Iterator[list[LandedFile]]:
    batch, batch_bytes = [], 0
    for file in files:
        batch.append(file)
        batch_bytes += file.size
        if len(batch) >= trigger.files_at_once or batch_bytes >= trigger.max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _write_entries(files: Iterable[LandedFile], target: Folder) -> None:
    target.write_text("".join(json.dumps(file._asdict()) + "\n" for file in files))
