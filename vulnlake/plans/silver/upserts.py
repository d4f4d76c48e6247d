"""Latest-state tables with one row per key, maintained alongside the append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.feed import (
    ORIGIN_COLUMNS,
    Cursor,
    incremental_load,
    with_typed_fields,
)
from vulnlake.operators.joins import skew_join
from vulnlake.operators.lines import accepted, validate_lines
from vulnlake.operators.ordering import latest_per_key
from vulnlake.session import run_concurrently, new_scratch_path
from vulnlake.settings import Settings
from vulnlake.sources.stores import VersionedTable
from vulnlake.sources.tables import Tables

_COMPONENT_ATTRIBUTES = ("purl", "name", "ecosystem", "github_url")
_FILE_KEY = ("file_name", "load_id")
_REVISION_COLUMNS = ("ghsa_id", "cve_id", "severity", "summary")


def upsert_current_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert bronze lines into a table holding the latest observation of each component.

    The first run for an ``output`` initializes the table from silver. Each table version tracks
    its merged files, so reprocessing a load is idempotent and late-arriving files from a known
    load are still ingested.
    """
    table = VersionedTable(
        spark, output or new_scratch_path(spark, "current-components")
    )
    tables = Tables(spark, data_dir)
    lines = tables.lines.filter(F.col("folder") == "components")

    def write_version(components: DataFrame, files: DataFrame) -> None:
        with table.next_version() as pending_version:
            run_concurrently(
                spark,
                lambda: merge_component_observations(components).write.parquet(
                    f"{pending_version.path}/components"
                ),
                lambda: files.distinct().write.parquet(
                    f"{pending_version.path}/merged_files"
                ),
            )

    def read_current(dataset: str) -> DataFrame:
        return spark.read.parquet(f"{table.current().path}/{dataset}")

    if table.current() is None:
        silver_observations = _to_observations(tables.components, "stored")
        write_version(
            silver_observations, lines.select(*_FILE_KEY).filter(F.lit(False))
        )
    merged_files = read_current("merged_files")
    new_lines = skew_join(lines, merged_files, _FILE_KEY, "left_anti")
    if not new_lines.isEmpty():
        updates = _to_observations(
            accepted(validate_lines(new_lines, "components")), "new"
        )
        write_version(
            read_current("components").unionByName(updates),
            merged_files.union(new_lines.select(*_FILE_KEY)),
        )
    return read_current("components")


def merge_component_observations(observations: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its latest attributes, regardless of input order."""
    aggregates = [
        F.max("last_update").alias("last_update"),
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
    ]
    origin = F.when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
        "both"
    )
    latest = F.max(F.struct("last_update", *_COMPONENT_ATTRIBUTES))
    # Most observations differ only by timestamp, so a hash aggregate reduces the sort aggregate's input.
    return (
        observations.groupBy("id", *_COMPONENT_ATTRIBUTES, "origin")
        .agg(*aggregates)
        .groupBy("id")
        .agg(latest.alias("newest"), *aggregates, origin.alias("origin"))
        .select(
            "id",
            *(f"newest.{name}" for name in _COMPONENT_ATTRIBUTES),
            "last_update",
            "first_seen",
            "sightings",
            "origin",
        )
    )


def upsert_latest_advisories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert feed records into a table of the latest advisory revisions, initialized from silver.

    Timestamp ties prefer the feed over silver, then the last record served. ``action`` indicates
    whether the advisory was ``inserted``, ``updated`` or ``kept`` unchanged by the feed. The table
    stores the origin of each selected revision, so the merge is idempotent.
    """
    table = VersionedTable(
        spark, output or new_scratch_path(spark, "latest-advisories")
    )
    tables = Tables(spark, data_dir)
    cursor = Cursor(settings.first_cursor)
    is_withdrawn = F.col("withdrawn_at").isNotNull().alias("is_withdrawn")

    def read_or_initialize_target() -> DataFrame:
        if table.current() is not None:
            return table.read()
        revisions = tables.advisories.select(
            *_REVISION_COLUMNS, "cvss__score", "updated_at", is_withdrawn, "_row_id"
        )
        latest = latest_per_key(revisions, ["ghsa_id"], ["updated_at", "_row_id"])
        return table.replace(
            latest.drop("_row_id").withColumn("was_stored", F.lit(True))
        )

    def read_feed_updates() -> DataFrame:
        loaded = incremental_load(tables.pages, cursor).with_outcome("loaded")
        return (
            with_typed_fields(loaded, [*_REVISION_COLUMNS, "cvss", "withdrawn_at"])
            .filter(F.col("ghsa_id").isNotNull())
            .select(
                *_REVISION_COLUMNS,
                F.col("cvss.score").alias("cvss__score"),
                F.col("updated").alias("updated_at"),
                is_withdrawn,
                F.lit(False).alias("was_stored"),
                *ORIGIN_COLUMNS,
            )
        )

    target, updates = run_concurrently(
        spark, read_or_initialize_target, read_feed_updates
    )
    candidates = target.unionByName(updates, allowMissingColumns=True)
    payload_columns = [
        name for name in candidates.columns if name not in ("ghsa_id", "was_stored")
    ]
    merged = candidates.groupBy("ghsa_id").agg(
        F.max_by(
            F.struct(*payload_columns), F.struct("updated_at", *ORIGIN_COLUMNS)
        ).alias("winner"),
        F.bool_or("was_stored").alias("was_stored"),
    )
    action = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("run_at").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        table.replace(merged.select("ghsa_id", "winner.*", "was_stored"))
        .withColumn("action", action)
        .drop("was_stored", *ORIGIN_COLUMNS)
    )


def _to_observations(components: DataFrame, origin: str) -> DataFrame:
    return components.select(
        "id",
        *_COMPONENT_ATTRIBUTES,
        "last_update",
        F.col("last_update").alias("first_seen"),
        F.lit(1).cast("bigint").alias("sightings"),
        F.lit(origin).alias("origin"),
    )
