"""State that the feed loader persists between invocations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from vulnlake.operators.feed import OUTCOMES
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import latest_per_key
from vulnlake.schemas import BIGINT, INT, STRING, TIMESTAMP, record
from vulnlake.sources.files import Folder
from vulnlake.sources.stores import AppendTable

_PAGE_KEY_SCHEMA = record(run_at=TIMESTAMP, page_id=BIGINT)
_RUN_SCHEMA = record(
    run_at=TIMESTAMP,
    pages=BIGINT,
    bad_pages=BIGINT,
    cursor_before=TIMESTAMP,
    cursor_after=TIMESTAMP,
    **dict.fromkeys([*OUTCOMES, "load_id"], BIGINT),
)

# State stored for each loaded or quarantined record.
PROCESSED_RECORD_SCHEMA = record(
    _PAGE_KEY_SCHEMA, position=INT, updated=TIMESTAMP, fingerprint=STRING
)

_RECOVERED_RECORD_SCHEMA = record(
    PROCESSED_RECORD_SCHEMA,
    copies=BIGINT,
    reason=STRING,
    listed=ArrayType(VariantType()),
)


class FeedState:
    """Small state tables with one batch per load. A batch takes effect once its load finishes.

    Regular loads have positive IDs. Recovery IDs count down from -1, and their records are staged
    in ``recoveries`` before being written to bronze.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.recoveries = self._table("recovered", _RECOVERED_RECORD_SCHEMA)

    def finished_loads(self) -> list[int]:
        """Return the IDs of loads that have been fully written to bronze."""
        return sorted(
            int(entry.name) for entry in (self._folder / "finished").entries()
        )

    def index(self, since: datetime) -> DataFrame:
        """Return the ``fingerprint`` and run of each landed record updated at or after ``since``.

        ``run_at`` is null for recovered records. Each load covers a narrow time range, so its
        files are skipped once the cursor has moved past that range.
        """
        loaded_df = self.read("records", PROCESSED_RECORD_SCHEMA).select(
            "fingerprint", "updated", "run_at"
        )
        recovered_df = self.recoveries.read().select(
            "fingerprint", "updated", F.lit(None)
        )
        return loaded_df.union(recovered_df).filter(F.col("updated") >= since)

    def with_progress(self, pages_df: DataFrame) -> DataFrame:
        """Add ``is_judged`` (run already evaluated) and ``is_claimed`` (page in a pending load)."""
        _, claimed_df = self.unfinished_load() or (None, pages_df.limit(0))
        evaluated_df = (
            self.read("runs", _RUN_SCHEMA)
            .select("run_at", F.lit(True).alias("is_judged"))
            .distinct()
        )
        claimed_df = claimed_df.select("page_id", F.lit(True).alias("is_claimed"))
        flagged_df = skew_join(pages_df, evaluated_df, "run_at", "left").join(
            claimed_df, "page_id", "left"
        )
        return flagged_df.fillna(False, ["is_judged", "is_claimed"])

    def add_recovery(self, records_df: DataFrame) -> None:
        """Stage the records for the next recovery. They appear in the index immediately."""
        self.recoveries.append(records_df, str(-1 - len(self.recoveries.batches())))

    def unfinished_recoveries(self) -> list[int]:
        """Return the IDs of recoveries not yet written to bronze."""
        return sorted(
            set(map(int, self.recoveries.batches())) - set(self.finished_loads())
        )

    def unfinished_load(self) -> tuple[int, DataFrame] | None:
        """Return an unfinished load's ID and page keys (``run_at``, ``page_id``), or None."""
        claims = self._table("claims", _PAGE_KEY_SCHEMA)
        unfinished_ids = set(claims.batches()) - set(map(str, self.finished_loads()))
        return next(
            ((int(batch_id), claims.read([batch_id])) for batch_id in unfinished_ids),
            None,
        )

    def unseen(self, pages_df: DataFrame) -> DataFrame:
        """Return the pages not yet processed by a finished load."""
        return pages_df.join(
            self.read("claims", _PAGE_KEY_SCHEMA), _PAGE_KEY_SCHEMA.names, "left_anti"
        )

    def claim(self, pages_df: DataFrame, load_id: int) -> None:
        """Record which pages belong to a load before writing any of its output.

        Otherwise a restart could write the remaining tables from more pages than the first attempt.
        """
        self._table("claims", _PAGE_KEY_SCHEMA).append(pages_df, str(load_id))

    def report(self, table: str, df: DataFrame, load_id: int) -> None:
        """Idempotently append a load's rows to a state table."""
        self._table(table, df.schema).append(df, str(load_id))

    def save(self, load_id: int) -> None:
        """Mark a load as finished, atomically advancing the cursor to that of its last run."""
        (self._folder / "finished" / str(load_id)).write_text("")

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a state table, including only rows from finished loads."""
        return self._table(table, schema).read(list(map(str, self.finished_loads())))

    def runs(self) -> DataFrame:
        """Return each run with its start and end cursors, from the latest load to process it."""
        return latest_per_key(
            self.read("runs", _RUN_SCHEMA), ["run_at"], ["load_id"]
        ).drop("load_id")

    def _table(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self._folder.spark, (self._folder / name).path, schema)
