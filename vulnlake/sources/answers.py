"""Storage for ingested dependency API responses."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators.responses import (
    parse_responses,
    filter_unusable_responses,
    extract_usable_snapshots,
)
from vulnlake.schemas import LANDED_SCHEMAS, STRING, record
from vulnlake.session import cached, run_concurrently
from vulnlake.sources.stores import AppendTable


class ResponseStore:
    """Stores usable responses as ``snapshots`` and unusable ones in ``quarantine``.

    A snapshot's ID is its response ID. The directory can be used as a crawl's data directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        snapshot_schema = record(LANDED_SCHEMAS["dependency_snapshots"], status=STRING)
        response_schema = record(LANDED_SCHEMAS["dependency_responses"], status=STRING)
        self.snapshots = AppendTable(
            spark, f"{path}/dependency_snapshots.parquet", snapshot_schema
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", response_schema)

    def add(self, responses_df: DataFrame) -> None:
        """Parse and append responses that are not already in either table.

        If a crash leaves one table unwritten, the next call still treats its responses as new.
        """
        if self.snapshots.batches() or self.quarantine.batches():
            existing_ids_df = self.quarantine.read().select("response_id")
            existing_ids_df = existing_ids_df.union(
                self.snapshots.read().select("snapshot_id")
            )
            responses_df = responses_df.join(
                existing_ids_df, "response_id", "left_anti"
            )
            if responses_df.isEmpty():
                return
        batch_id = uuid.uuid4().hex
        with cached(parse_responses(responses_df)) as parsed_df:
            run_concurrently(
                responses_df.sparkSession,
                partial(
                    self.snapshots.append, extract_usable_snapshots(parsed_df), batch_id
                ),
                partial(
                    self.quarantine.append,
                    filter_unusable_responses(parsed_df),
                    batch_id,
                ),
            )
