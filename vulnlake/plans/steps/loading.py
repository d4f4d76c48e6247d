"""Steps that load feed records and bronze lines into the storage layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vulnlake.functions.times import truncate_to_milliseconds
from vulnlake.operators.evolution import (
    evolve_schema,
    build_field_catalog,
    iter_folder_schemas,
    extract_line_fields,
)
from vulnlake.operators.feed import (
    ORIGIN_COLUMNS,
    incremental_load,
    explode_page_records,
    parse_pages,
    with_typed_fields,
)
from vulnlake.operators.history import get_active_revisions
from vulnlake.operators.lines import accepted, validate_lines, parse_json_lines
from vulnlake.operators.nested import (
    assign_row_lineage,
    flatten_structs,
    union_tables,
    unnest_child_tables,
)
from vulnlake.schemas import ADVISORY_RECORD_SCHEMA, SILVER_SCHEMAS
from vulnlake.session import materialize, for_each_concurrently, new_scratch_path
from vulnlake.sources.bronze import read_bronze, write_bronze
from vulnlake.sources.gold import replace_table
from vulnlake.sources.silver import SORT_KEYS, append_silver, open_silver_table
from vulnlake.sources.tables import Tables, read_table, stream_table
from vulnlake.streaming.ingest import stream_to_silver
from vulnlake.streaming.runner import Pace, await_all


def stored_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the components table by name with its declared schema, as every job does."""
    return read_table(spark, data_dir, "components")


def flat_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-array fields of every parseable feed record, with structs flattened."""
    non_array_columns = [
        field.name
        for field in ADVISORY_RECORD_SCHEMA
        if not isinstance(field.dataType, ArrayType)
    ]
    return flatten_structs(
        _read_feed_records(spark, data_dir).select(*ORIGIN_COLUMNS, *non_array_columns)
    )


def feed_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row ID of each parseable feed record, whether or not it is loaded."""
    return assign_row_lineage(
        _read_feed_records(spark, data_dir).select(*ORIGIN_COLUMNS, "ghsa_id"),
        ORIGIN_COLUMNS,
    )


def unnested_snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply generic unnesting to snapshots and return the innermost child table (manifest entries)."""
    snapshots = Tables(spark, data_dir).snapshots.select(
        F.col("snapshot_id").cast("string").alias("_row_id"),
        F.col("data.repository.dependencyGraphManifests.nodes").alias("manifests"),
    )
    return unnest_child_tables(snapshots, "snapshots")[
        "snapshots_manifests_dependencies__nodes"
    ]


def loadable_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass the cursor filter, with their run's starting cursor."""
    loaded = incremental_load(Tables(spark, data_dir).pages).with_outcome("loaded")
    return with_typed_fields(loaded, ["ghsa_id"]).select(
        *ORIGIN_COLUMNS, "ghsa_id", "updated", "cursor_before"
    )


def cursor_boundary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records updated exactly at their run's cursor, marked ``loaded`` or ``already_seen``."""
    records = with_typed_fields(
        incremental_load(Tables(spark, data_dir).pages).records, ["ghsa_id"]
    )
    boundary_records = records.filter(F.col("updated") == F.col("cursor_before"))
    return boundary_records.select(*ORIGIN_COLUMNS, "ghsa_id", "updated", "outcome")


def landed_edge_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze edge's timestamp at fact table precision (ms), or null if unparseable."""
    edges = validate_lines(Tables(spark, data_dir).lines, "dependency_relations")
    return edges.select(
        "line_id", truncate_to_milliseconds(F.col("detected_at")).alias("detected_at")
    )


def evolved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze lines in one table, with the schema merged across all loads."""
    lines = materialize(
        extract_line_fields(parse_json_lines(Tables(spark, data_dir).lines))
    )
    catalog = build_field_catalog(lines.withColumn("folder", F.lit("all")))
    return evolve_schema(lines, dict(iter_folder_schemas(catalog)).get("all", []))


def exported_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the silver edges as a bronze load to seed another warehouse, and read them back."""
    output = output or new_scratch_path(spark, "bronze")
    edges = read_table(spark, data_dir, "dependency_relations")
    write_bronze(edges, output, "dependency_relations", load_id=1)
    return read_bronze(spark, output, "dependency_relations", edges.schema)


def appended_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append valid bronze lines to the five silver tables and return their rows.

    ``stored_by`` lists the table's sort keys, and ``is_in_order`` indicates whether the row
    follows that sort order within its file.
    """
    output, lines = (
        output or new_scratch_path(spark, "silver"),
        Tables(spark, data_dir).lines,
    )

    def append_valid_lines(table: str) -> None:
        append_silver(
            accepted(validate_lines(lines, table)), output, table, batch="landed"
        )

    def read_with_sort_check(table: str) -> DataFrame:
        sort_key = F.struct(*SORT_KEYS[table])
        file_window = Window.partitionBy("_metadata.file_path").orderBy(
            "_metadata.row_index"
        )
        return (
            open_silver_table(spark, output, table)
            .read()
            .select(
                *SILVER_SCHEMAS[table].names,
                F.lit(",".join(SORT_KEYS[table])).alias("stored_by"),
                F.coalesce(
                    F.lag(sort_key).over(file_window) <= sort_key, F.lit(True)
                ).alias("is_in_order"),
            )
        )

    for_each_concurrently(spark, append_valid_lines, SILVER_SCHEMAS)
    df = union_tables({table: read_with_sort_check(table) for table in SILVER_SCHEMAS})
    check_columns = ["stored_by", "is_in_order"]
    return df.select(*df.drop(*check_columns).columns, *check_columns)


def streamed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream ``bronze_lines`` into the five silver tables and return their rows."""
    output = output or new_scratch_path(spark, "silver")
    lines = stream_table(spark, data_dir, "bronze_lines", pace.source_options())
    await_all(
        stream_to_silver(lines, output, table, source="bronze_lines", pace=pace)
        for table in SILVER_SCHEMAS
    )
    return union_tables(
        {table: read_table(spark, output, table) for table in SILVER_SCHEMAS}
    )


def published_live_advisories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the gold table ``live_advisories`` with the active revisions and return it."""
    active_revisions = get_active_revisions(Tables(spark, data_dir).advisories).drop(
        "withdrawn_at"
    )
    return replace_table(
        active_revisions, output or new_scratch_path(spark, "gold"), "live_advisories"
    )


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_page_records(parse_pages(Tables(spark, data_dir).pages))
