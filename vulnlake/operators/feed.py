"""Incremental loading of the paginated advisory feed using an ``updated_at`` cursor.

Runs are processed together, without a loop. A successful run advances the cursor to its latest
timestamp and never moves it back, so the cursor is a running maximum over one summary row per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.times import try_parse_timestamp
from vulnlake.operators.documents import fingerprint, with_parsed_document
from vulnlake.operators.evaluation import with_columns_no_pushdown
from vulnlake.operators.joins import skew_join
from vulnlake.operators.nested import assign_row_lineage, unnest_child_tables
from vulnlake.operators.responses import successful_body
from vulnlake.schemas import ADVISORY_RECORD_SCHEMA
from vulnlake.session import materialize, release_materialized

# Start time used when no cursor has been saved.
INITIAL_CURSOR = datetime(2026, 1, 1, tzinfo=UTC)

# Possible load outcomes for a record, in order of precedence.
OUTCOMES = ("undated", "late", "already_seen", "loaded")

# The columns that locate a record in the feed.
ORIGIN_COLUMNS = ("run_at", "page_id", "position")


@dataclass(frozen=True)
class Cursor:
    """The high-water mark of the feed load.

    The bound is inclusive, because more records may still arrive with the same timestamp.
    ``index`` holds the ``fingerprint`` of every landed record at or after ``time``, with the
    ``run_at`` of the run that loaded it, or null if it was recovered.
    """

    time: datetime = INITIAL_CURSOR
    index: DataFrame | None = None


@dataclass(frozen=True)
class FeedLoadResult:
    """The result of loading a batch of feed runs.

    Attributes:
        runs: Per ``run_at``: ``pages``, ``bad_pages``, ``cursor_before`` and ``cursor_after``.
        records: Records from successful runs, with their ``outcome`` and payload (``element``).
    """

    runs: DataFrame
    records: DataFrame

    def with_outcome(self, *outcomes: str) -> DataFrame:
        """Return the records with any of the given :data:`OUTCOMES`."""
        return self.records.filter(F.col("outcome").isin(*outcomes))

    def run_log(self) -> DataFrame:
        """Return the runs with their record counts per outcome."""
        counts = self.records.groupBy("run_at").agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            )
        )
        return self.runs.join(counts, "run_at", "left").fillna(0, OUTCOMES)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``document``, which is null unless the page has status 200 and a JSON array body."""
    return with_parsed_document(pages, successful_body(), "array", exact_numbers=True)


def parse_pages_with_timestamps(
    pages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each page once into ``elements`` and their update ``times``, and materialize them."""
    return materialize(
        parse_pages(pages)
        .select("run_at", "page_id", *keep, F.col("document").alias("elements"))
        .withColumn("times", F.transform("elements", _parse_updated_at))
    )


def explode_page_records(
    parsed_pages: DataFrame, fields: Sequence[str] = tuple(ADVISORY_RECORD_SCHEMA.names)
) -> DataFrame:
    """Explode valid pages into one row per record, keeping the page metadata.

    Adds ``position``, the declared ``fields``, ``updated`` (``updated_at`` as a timestamp) and the
    full record as the variant ``element``.
    """
    records = parsed_pages.select(
        "*", F.posexplode("document").alias("position", "element")
    )
    timestamped = records.withColumn("updated", _parse_updated_at(F.col("element")))
    return with_typed_fields(timestamped.drop("body", "document"), fields)


def with_typed_fields(
    records: DataFrame, fields: Sequence[str] = tuple(ADVISORY_RECORD_SCHEMA.names)
) -> DataFrame:
    """Extract the given schema fields from ``element`` as typed columns."""
    return records.withColumns(
        {
            name: F.try_variant_get(
                "element",
                f"$.{name}",
                ADVISORY_RECORD_SCHEMA[name].dataType.simpleString(),
            )
            for name in fields
        }
    )


def track_cursor(pages: DataFrame, start_time: datetime) -> DataFrame:
    """Compute the cursor before and after each run. A run with a bad page does not advance it.

    Each page has its ``run_at`` and its records' ``times``, which is null for a bad page.
    """
    runs = pages.groupBy("run_at").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("times").isNull()).alias("bad_pages"),
        F.max(F.array_max("times")).alias("newest"),
    )
    max_updated = F.max(F.when(F.col("bad_pages") == 0, F.col("newest")))
    # An unpartitioned window is safe: one row per run is twelve a day, regardless of feed size.
    run_window = Window.orderBy("run_at")
    prior_runs_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    return runs.select(
        "run_at",
        "pages",
        "bad_pages",
        F.greatest(F.lit(start_time), max_updated.over(prior_runs_window)).alias(
            "cursor_before"
        ),
        F.greatest(F.lit(start_time), max_updated.over(run_window)).alias(
            "cursor_after"
        ),
    )


def dedup_cursor_boundary(records: DataFrame, index: DataFrame | None) -> DataFrame:
    """Set ``outcome`` to ``already_seen`` for records that have landed outside their own run.

    Each ``fingerprint`` is attributed to its entry in the :class:`Cursor` ``index``, if any, or
    else to the earliest run that contains it. Duplicates within that run keep their outcome.
    """
    occurrences = records.select("fingerprint", F.lit(True).alias("is_new"), "run_at")
    if index is not None:
        occurrences = occurrences.union(
            index.select("fingerprint", F.lit(False), "run_at")
        )
    first_run_at = F.min(F.struct("is_new", "run_at"))["run_at"]
    is_first_run = F.col("owner") == F.col("run_at")
    return (
        skew_join(
            records,
            occurrences.groupBy("fingerprint").agg(first_run_at.alias("owner")),
            "fingerprint",
        )
        .withColumn(
            "outcome", F.when(is_first_run, F.col("outcome")).otherwise("already_seen")
        )
        .drop("owner")
    )


def incremental_load(pages: DataFrame, cursor: Cursor = Cursor()) -> FeedLoadResult:
    """Assign a load outcome to the records of each successful run, starting from ``cursor``.

    Each page is parsed once, and every record at or after the cursor gets a ``fingerprint``.
    Within a batch, duplicates across runs can only occur exactly at a cursor boundary, so without
    an index only those records are shuffled. Late records have a null ``element``.
    """
    parsed = parse_pages_with_timestamps(pages)
    runs = materialize(track_cursor(parsed, cursor.time))

    updated = F.col("updated")
    cursor_before = F.col("cursor_before")
    outcome = (
        F.when(updated.isNull(), "undated")
        .when(updated < cursor_before, "late")
        .otherwise("loaded")
    )
    # Wrap the variant in an array to avoid schema inference when it is written to Parquet.
    wrapped_element = F.when(
        outcome != "late", F.array(F.col("elements")[F.col("position")])
    )
    needs_dedup = outcome == "loaded"
    if cursor.index is None:
        needs_dedup &= updated.isin(cursor_before, F.col("cursor_after"))
    element = F.get("listed", 0)
    records = (
        skew_join(parsed, runs.filter(F.col("bad_pages") == 0), "run_at")
        .select("*", F.posexplode("times").alias("position", "updated"))
        .withColumns(
            {"outcome": outcome, "listed": wrapped_element, "may_repeat": needs_dedup}
        )
        .select(
            *ORIGIN_COLUMNS, updated, cursor_before, "outcome", "listed", "may_repeat"
        )
    )
    record_hash = fingerprint(element)
    dedup_candidates = with_columns_no_pushdown(
        records.filter("may_repeat"), fingerprint=record_hash
    )
    classified = materialize(
        records.filter("NOT may_repeat").unionByName(
            dedup_cursor_boundary(dedup_candidates, cursor.index),
            allowMissingColumns=True,
        )
    )
    release_materialized(parsed)
    # The remaining fingerprints are computed lazily, only when a query reads them.
    record_hash = F.coalesce(
        "fingerprint", F.when(F.col("outcome") == "loaded", record_hash)
    )
    fingerprinted = classified.withColumns(
        {"element": element, "fingerprint": record_hash}
    )
    return FeedLoadResult(runs, fingerprinted.drop("listed", "may_repeat"))


def build_advisory_tables(
    records: DataFrame, inherit: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Normalize records into ``advisories`` and its two child tables, linked by row IDs."""
    records_with_ids = assign_row_lineage(
        records.select(*ORIGIN_COLUMNS, *ADVISORY_RECORD_SCHEMA.names), ORIGIN_COLUMNS
    )
    return unnest_child_tables(records_with_ids, "advisories", inherit)


def with_child_counts(
    advisories: DataFrame, child_tables: dict[str, DataFrame]
) -> DataFrame:
    """Add a column for each name in ``child_tables`` with that table's row count per revision."""
    for name, child_df in child_tables.items():
        counts = child_df.groupBy(F.col("_parent_id").alias("_row_id")).agg(
            F.count("*").alias(name)
        )
        advisories = skew_join(advisories, counts, "_row_id", "left")
    return advisories.fillna(0, list(child_tables))


def _parse_updated_at(element: Column) -> Column:
    return try_parse_timestamp(F.try_variant_get(element, "$.updated_at", "string"))
