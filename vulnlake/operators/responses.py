"""Parsing and classification of raw dependency API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.documents import has_value, cast_document, with_parsed_document
from vulnlake.schemas import (
    BIGINT,
    DEPENDENCY_RESPONSE_SCHEMA,
    LANDED_SCHEMAS,
    STRING,
    record,
)

USABLE_STATUSES = ("ok", "no_repository")

# A snapshot's source (pre-parsed snapshot or raw response) and its ID within that source.
SNAPSHOT_ORIGIN = record(origin=STRING, origin_id=BIGINT)


def successful_body() -> Column:
    """Return the response ``body`` if the HTTP status is 200, otherwise null."""
    return F.when(F.col("http_status") == 200, F.col("body"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into typed ``errors`` and ``data`` columns and add a ``status``.

    The status is the first of ``fetch_failed``, ``unreadable``, ``api_error``,
    ``no_repository`` and ``ok`` that applies. Malformed bodies never fail the job.
    """
    document = F.col("document")
    status = (
        F.when(~F.col("http_status").eqNullSafe(200), "fetch_failed")
        .when(document.isNull(), "unreadable")
        .when(has_value(document, "$.errors"), "api_error")
        .when(~has_value(document, "$.data.repository"), "no_repository")
        .otherwise("ok")
    )
    return (
        with_parsed_document(responses, successful_body(), "object")
        .withColumns(
            {
                "status": status,
                "answer": cast_document(document, DEPENDENCY_RESPONSE_SCHEMA),
            }
        )
        .select(*responses.columns, "status", "answer.*")
    )


def extract_usable_snapshots(parsed_responses: DataFrame) -> DataFrame:
    """Return usable responses in the ``dependency_snapshots`` schema, plus their ``status``."""
    return (
        parsed_responses.filter(F.col("status").isin(*USABLE_STATUSES))
        .withColumnRenamed("response_id", "snapshot_id")
        .select(*LANDED_SCHEMAS["dependency_snapshots"].names, "status")
    )


def filter_unusable_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return unusable responses in their raw form, with the rejection reason in ``status``."""
    return parsed_responses.filter(~F.col("status").isin(*USABLE_STATUSES)).drop(
        *DEPENDENCY_RESPONSE_SCHEMA.names
    )


def union_response_snapshots(
    snapshots: DataFrame | None, response_snapshots: DataFrame
) -> DataFrame:
    """Union pre-parsed and response-derived snapshots, tagging each with :data:`SNAPSHOT_ORIGIN`.

    The two sources assign IDs independently, so ``snapshot_id`` becomes a composite key that is
    unique across both and sorts every response after every pre-parsed snapshot.
    """

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        origin_id = F.col("snapshot_id")
        composite_id = F.struct(
            F.lit(origin == "response").alias("is_response"), origin_id.alias("id")
        )
        return df.select(LANDED_SCHEMAS["dependency_snapshots"].names).withColumns(
            {
                "snapshot_id": composite_id,
                "origin": F.lit(origin),
                "origin_id": origin_id,
            }
        )

    responses = with_origin(response_snapshots, "response")
    return (
        responses
        if snapshots is None
        else responses.unionByName(with_origin(snapshots, "snapshot"))
    )
