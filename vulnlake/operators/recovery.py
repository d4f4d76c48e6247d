"""Detection of feed records that the cursor skipped without loading.

The feed only resends a record when it changes. Records that arrive after the cursor has advanced,
or during a failed run, would otherwise be lost permanently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.documents import fingerprint
from vulnlake.operators.feed import (
    ORIGIN_COLUMNS,
    parse_pages_with_timestamps,
    track_cursor,
    with_typed_fields,
)
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize, release_materialized


def find_missed_records(
    pages: DataFrame,
    landed_fingerprints: DataFrame,
    advisories: DataFrame,
    since: datetime,
    initial_cursor: datetime,
) -> DataFrame:
    """Return the first occurrence of each record that is neither loaded nor pending a load.

    The search shuffles only fingerprints and source locations. Payloads are joined back afterwards.

    Args:
        pages: Landed pages, flagged with whether the loader has evaluated their run (``is_judged``)
            and whether an unfinished load has claimed them (``is_claimed``).
        landed_fingerprints: The ``fingerprint`` of every landed record.
        advisories: Silver revisions. Records matching one on ID and timestamp are excluded.
        since: Records older than this are ignored.
        initial_cursor: The loader's starting cursor.

    Returns:
        A materialized DataFrame with each record's source location, ``updated`` timestamp,
        ``fingerprint``, number of ``copies``, ``reason`` (``failed_run`` or ``late``), and
        ``listed``, a single-element array containing the record.
    """
    parsed_pages = parse_pages_with_timestamps(pages, ["is_judged", "is_claimed"])
    runs = materialize(track_cursor(parsed_pages, initial_cursor))
    updated = F.col("updated")
    element = F.col("elements")[F.col("position")]
    records = (
        skew_join(parsed_pages, runs, "run_at")
        .select("*", F.posexplode("times").alias("position", "updated"))
        .filter(updated >= since)
        .withColumns({"element": element, "is_failed": F.col("bad_pages") > 0})
    )
    will_load = (
        ~F.col("is_judged") & ~F.col("is_failed") & (updated >= F.col("cursor_before"))
    )
    candidates = (
        with_typed_fields(records, ["ghsa_id"])
        .groupBy(
            fingerprint(F.col("element")).alias("fingerprint"), "ghsa_id", "updated"
        )
        .agg(
            F.min(F.struct(*ORIGIN_COLUMNS, "is_failed")).alias("first"),
            F.count("*").alias("copies"),
            F.bool_or(will_load | F.col("is_claimed")).alias("is_pending"),
        )
        .filter("NOT is_pending")
    )
    revisions = advisories.select("ghsa_id", F.col("updated_at").alias("updated"))
    missed_records = (
        candidates.join(
            landed_fingerprints.select("fingerprint").distinct(),
            "fingerprint",
            "left_anti",
        )
        .join(
            revisions.filter(updated >= since).distinct(),
            ["ghsa_id", "updated"],
            "left_anti",
        )
        .select("first.*", "updated", "fingerprint", "copies")
    )
    reason = F.when(F.col("is_failed"), "failed_run").otherwise("late")
    result = materialize(
        skew_join(missed_records, parsed_pages.select("page_id", "elements"), "page_id")
        .withColumns({"reason": reason, "listed": F.array(element)})
        .drop("is_failed", "elements")
    )
    release_materialized(parsed_pages, runs)
    return result
