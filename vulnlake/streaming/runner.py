"""Run file streams in micro-batches with exactly-once output.

Spark replays an uncommitted batch with the same input and batch ID, and writes to the tables in
:mod:`vulnlake.sources.stores` are idempotent per batch name. Arbitrarily late data is accepted, so
state can never be evicted and is kept in those tables instead of the executors' state stores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 1
_FILES_AT_ONCE = 10_000


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a file stream.

    Attributes:
        every: A processing-time interval such as ``"1 minute"``. If unset, the stream processes
            all available files and stops.
        max_files: Maximum number of files per batch. If unset, ``max_bytes`` applies.
        max_bytes: Soft limit on bytes per batch. Executors may need to cache this much data.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 16 << 30

    @property
    def files_at_once(self) -> int:
        """Maximum number of files per batch when file names are collected on the driver."""
        return self.max_files or _FILES_AT_ONCE

    def source_options(self) -> dict[str, str]:
        """Return the reader options for a streaming file source."""
        # By default Spark would skip files that are a week older than the newest it has seen.
        options = {"maxFileAge": "36500d"}
        if self.max_files:
            return options | {"maxFilesPerTrigger": str(self.max_files)}
        return options | {"maxBytesPerTrigger": str(self.max_bytes)}


@dataclass(frozen=True)
class NotificationStream[Batch]:
    """A stream of notifications, such as file names, that reference the data to read.

    Attributes:
        notices: The streaming DataFrame of notifications that Spark checkpoints.
        read: Takes a batch of notifications and the batch name, and returns the referenced data,
            or ``None`` if there is none.
    """

    notices: DataFrame
    read: Callable[[DataFrame, str], Batch | None]


def start_foreach_batch[Batch](
    stream: DataFrame | NotificationStream[Batch],
    batch_handler: Callable[[Batch, str], None],
    checkpoint_location: str,
    trigger: Pace,
) -> StreamingQuery:
    """Start a query that passes ``batch_handler`` each batch and a name that sorts by batch ID."""
    if isinstance(stream, DataFrame):
        stream = NotificationStream(stream, lambda batch_df, _: batch_df)

    def process_batch(notifications: DataFrame, batch_id: int) -> None:
        batch_name = f"{batch_id:010d}"
        if (batch := stream.read(notifications, batch_name)) is not None:
            batch_handler(batch, batch_name)

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return (
        stream.notices.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger_options)
        .start()
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait until all queries end. If one fails, or fails to start, stop the others and raise."""
    with ExitStack() as stack:
        running = []
        for query in queries:
            stack.callback(query.stop)
            running.append(query)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]


def run_foreach_batch[Batch](
    stream: DataFrame | NotificationStream[Batch],
    batch_handler: Callable[[Batch, str], None],
    output: str,
    trigger: Pace,
) -> None:
    """Run one stream until it terminates, checkpointing under its ``output`` directory."""
    await_all(
        [start_foreach_batch(stream, batch_handler, f"{output}/checkpoint", trigger)]
    )
