"""Readers for API responses landed as JSON files rather than tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.documents import has_value, cast_document, with_parsed_document
from vulnlake.schemas import LANDED_SCHEMAS

_RUN_FOLDER_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"


def build_crawl_request(
    spark: SparkSession, owner: str, repo: str, max_depth: int | None = None
) -> DataFrame:
    """Build a single-row crawl request DataFrame for one repository."""
    return spark.range(1, 2, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(owner).alias("owner"),
        F.lit(repo).alias("repo"),
        F.lit(max_depth).cast("int").alias("max_depth"),
    )


def read_dependency_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshots from JSON Lines. Each line is expected to have a unique ``snapshot_id``.

    Lines that are truncated or missing an identifying field become failed snapshots.
    """
    schema = LANDED_SCHEMAS["dependency_snapshots"]
    document = F.col("document")
    snapshot = F.col("snapshot")
    key_fields = ["snapshot_id", "owner", "repo", "fetched_at"]
    has_null_key = F.array_contains(
        F.array(*(snapshot[name].isNull() for name in key_fields)), True
    )
    parse_errors = F.array(F.struct(F.lit("unreadable snapshot").alias("message")))
    errors = F.coalesce(
        snapshot.errors,
        F.when(has_null_key | has_value(document, "$.errors"), parse_errors),
    )
    return (
        with_parsed_document(spark.read.text(path), F.col("value"), "object")
        .withColumn("snapshot", cast_document(document, schema))
        .withColumn("snapshot", snapshot.withField("errors", errors))
        .select("snapshot.*")
    )


def read_advisory_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read feed pages from files laid out as ``<path>/20260701T020000Z/<page no>.json``.

    The directory name is the run timestamp and each file holds one page's response body. The HTTP
    status is not stored, so a failed page is identified by a body that is not a JSON array.
    """
    path_parts = F.split("_metadata.file_path", "/")
    run_dir = F.element_at(path_parts, -2)
    file_name = F.element_at(path_parts, -1)
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(run_dir, file_name).alias("page_id"),
        F.to_timestamp(run_dir, _RUN_FOLDER_FORMAT).alias("run_at"),
        F.substring_index(file_name, ".", 1).try_cast("int").alias("page_no"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
