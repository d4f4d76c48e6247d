"""Queries over dependency API responses and the snapshots parsed from them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import UNKNOWN
from vulnlake.functions.times import utc_day
from vulnlake.operators import manifests
from vulnlake.operators.manifests import (
    MANIFESTS_PATH,
    PAGE_SIZE,
    entry_count,
    repository_name,
)
from vulnlake.operators.responses import USABLE_STATUSES, parse_responses
from vulnlake.session import new_scratch_path
from vulnlake.settings import Settings
from vulnlake.sources.answers import ResponseStore
from vulnlake.sources.tables import Tables, read_table


def read_dependency_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw responses and return the status, manifest count and entry count of each.

    Usable responses are appended to the ``dependency_snapshots`` table in ``output``, ready to
    crawl; the rest are written to ``<output>/quarantine`` with their body. Rerunning with the same
    ``output`` ingests only new responses but reports on all stored responses.
    """
    store = ResponseStore(spark, output or new_scratch_path(spark, "responses"))
    store.add(read_table(spark, data_dir, "dependency_responses"))
    usable = store.snapshots.read().select(
        F.col("snapshot_id").alias("response_id"),
        "owner",
        "repo",
        "status",
        F.zeroifnull(F.array_size(MANIFESTS_PATH)).alias("manifest_count"),
        entry_count(F.col(MANIFESTS_PATH)).alias("entry_count"),
    )
    quarantined = store.quarantine.read().select(
        "response_id", "owner", "repo", "status"
    )
    return usable.unionByName(quarantined, allowMissingColumns=True)


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repository fetch outcomes per day to show how effective retries are.

    For a given day, a repository is ``fetched_at_once`` if a response with its earliest attempt
    timestamp was usable, ``recovered`` if only a later response was, and ``lost`` otherwise.
    """
    responses = parse_responses(read_table(spark, data_dir, "dependency_responses"))
    fetch_ts = F.col("fetched_at")
    first_success = F.col("first_success")
    return (
        responses.groupBy(utc_day(fetch_ts).alias("fetched_on"), repository_name())
        .agg(
            F.count("*").alias("attempts"),
            F.min(fetch_ts).alias("first_attempt"),
            F.min(F.when(F.col("status").isin(*USABLE_STATUSES), fetch_ts)).alias(
                "first_success"
            ),
        )
        .groupBy("fetched_on")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count_if(first_success == F.col("first_attempt")).alias(
                "fetched_at_once"
            ),
            F.count_if(first_success > F.col("first_attempt")).alias("recovered"),
            F.count_if(first_success.isNull()).alias("lost"),
        )
    )


def cap_manifest_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_manifests: int = PAGE_SIZE,
    max_entries: int = PAGE_SIZE,
) -> DataFrame:
    """Write the snapshots truncated to the API limits and return counts before and after."""
    snapshots = Tables(spark, data_dir).snapshots
    with_counts = snapshots.select(
        "*",
        F.zeroifnull(F.array_size(MANIFESTS_PATH)).alias("manifests"),
        entry_count(F.col(MANIFESTS_PATH)).alias("entries"),
    )
    capped = manifests.cap_manifest_entries(with_counts, max_manifests, max_entries)
    output = output or new_scratch_path(spark, "capped")
    capped.select(*snapshots.columns).write.parquet(
        f"{output}/dependency_snapshots.parquet"
    )

    kept_entries = F.flatten(F.array_compact(f"{MANIFESTS_PATH}.dependencies.nodes"))
    return (
        manifests.drop_failed_snapshots(capped)
        .select(
            "snapshot_id",
            "manifests",
            "entries",
            F.zeroifnull(F.array_size(MANIFESTS_PATH)).alias("kept_manifests"),
            entry_count(F.col(MANIFESTS_PATH)).alias("kept_entries"),
            F.try_element_at(kept_entries, F.lit(-1)).packageName.alias(
                "last_kept_package"
            ),
        )
        .withColumn(
            "truncated",
            (F.col("kept_manifests") < F.col("manifests"))
            | (F.col("kept_entries") < F.col("entries")),
        )
    )


def manifest_entries(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per dependency declared in each successful snapshot."""
    entries = Tables(spark, data_dir, settings=settings).entries
    return entries.drop("owner", "repo", "fetched_at", "source")


def repository_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository-to-repository edges traversed by crawls and graph jobs."""
    return manifests.repository_links(Tables(spark, data_dir).snapshot_sources)


def unknown_manifest_report(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report manifest file names that match no ecosystem rule, with counts of unscanned data."""
    file_name = F.lower(F.substring_index(F.coalesce("manifest", F.lit("")), "/", -1))
    return (
        Tables(spark, data_dir, settings=settings)
        .entries.filter(F.col("ecosystem") == UNKNOWN)
        .groupBy(file_name.alias("file_name"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("entry_no") == 0).alias("manifests"),
            F.count_distinct(repository_name()).alias("repositories"),
            F.count_distinct("name").alias("packages"),
        )
    )


def recrawl_backlog(
    spark: SparkSession, data_dir: str, max_age: timedelta = timedelta(days=5)
) -> DataFrame:
    """List requested or linked repositories that are ``missing``, always ``failed`` or ``stale``.

    Age is relative to the latest snapshot across all repositories, not to wall-clock time.
    """
    tables = Tables(spark, data_dir)
    snapshots = tables.snapshot_sources
    requested = tables.requests.select(
        repository_name(),
        F.lit(True).alias("is_request"),
        F.lit(False).alias("is_dependent"),
    )
    linked = manifests.repository_links(snapshots).select(
        "dst", F.lit(False), F.col("src") != F.col("dst")
    )
    candidates = (
        requested.union(linked)
        .groupBy("repository")
        .agg(
            F.count_if("is_request").alias("requests"),
            F.count_if("is_dependent").alias("dependents"),
        )
    )
    max_ts = snapshots.select(F.max(F.unix_micros("fetched_at"))).scalar()
    reason = (
        F.when(F.col("was_tried").isNull(), "missing")
        .when(F.col("fetched_at").isNull(), "failed")
        .when(
            max_ts - F.unix_micros("fetched_at") > max_age // timedelta(microseconds=1),
            "stale",
        )
    )
    outcomes = manifests.get_fetch_outcomes(snapshots).withColumn(
        "was_tried", F.lit(True)
    )
    return (
        candidates.join(outcomes, "repository", "left")
        .select(
            "repository",
            reason.alias("reason"),
            F.col("fetched_at").alias("last_fetched_at"),
            "requests",
            "dependents",
        )
        .filter(F.col("reason").isNotNull())
    )
