"""Queries that run the feed loader or inspect its input pages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.times import try_parse_timestamp
from vulnlake.operators.documents import is_number_placeholder, json_kind, storage_type
from vulnlake.operators.feed import (
    Cursor,
    build_advisory_tables,
    incremental_load,
    explode_page_records,
    parse_pages,
    with_child_counts,
)
from vulnlake.operators.lines import parse_json_lines
from vulnlake.operators.whole_records import METADATA_COLUMNS
from vulnlake.plans.feed.loader import run_feed_load
from vulnlake.schemas import BIGINT, INT, SILVER_SCHEMAS, STRING, TIMESTAMP, record
from vulnlake.session import cached, new_scratch_path, write_and_reread
from vulnlake.settings import Settings
from vulnlake.sources.bronze import read_bronze, read_bronze_lines
from vulnlake.sources.lake import Lake
from vulnlake.sources.tables import Tables


def load_advisory_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the declared fields of new records; return all bronze records with child row counts."""
    lake = Lake.under(output or new_scratch_path(spark, "feed"))
    load_settings = replace(settings, whole_records=False)
    run_feed_load(Tables(spark, data_dir).pages, lake.state, lake.bronze, load_settings)
    return read_landed_revisions(spark, lake.bronze)


def read_landed_revisions(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the bronze records loaded with their declared fields and add child row counts."""

    def read_bronze_table(table: str) -> DataFrame:
        column_types = {
            field.name: field.dataType for field in SILVER_SCHEMAS[table]
        } | {"updated_at": STRING}
        schema = record(page_id=BIGINT, position=INT, run_at=TIMESTAMP, **column_types)
        return read_bronze(spark, bronze, table, schema)

    child_tables = {
        "cwe_count": read_bronze_table("advisories_cwes"),
        "vulnerability_count": read_bronze_table("advisories_vulnerabilities"),
    }
    records = (
        read_bronze_table("advisories")
        .withColumn("updated_at", try_parse_timestamp(F.col("updated_at")))
        .drop("published_at", "withdrawn_at", "description")
    )
    return with_child_counts(records, child_tables).select(
        *records.columns, *(F.col(name).cast("int") for name in child_tables)
    )


def land_whole_advisories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load new records in full, including undeclared fields and arrays; return the bronze values.

    Returns:
        One row per string, number or boolean value, with its record's ``page_id`` and
        ``position``, its ``table_name``, its array index path (``item``), its ``column_name``,
        its ``kind``, and its ``text_value`` or ``number_value``.
    """
    lake = Lake.under(output or new_scratch_path(spark, "feed"))
    load_settings = replace(settings, whole_records=True)
    run_feed_load(Tables(spark, data_dir).pages, lake.state, lake.bronze, load_settings)

    members = F.col("members")
    value = F.col("value")
    kind = F.col("kind")
    value_type = F.when(is_number_placeholder(value), "DOUBLE").otherwise(
        storage_type(value)
    )
    return (
        parse_json_lines(read_bronze_lines(spark, lake.bronze))
        .select(F.col("document").cast("map<string, variant>").alias("members"))
        .select(
            members["_page_id"].cast("bigint").alias("page_id"),
            members["_position"].cast("int").alias("position"),
            members["_table"].cast("string").alias("table_name"),
            members["_item"].cast("string").alias("item"),
            F.map_filter(members, lambda name, _: ~name.isin(*METADATA_COLUMNS)).alias(
                "cells"
            ),
        )
        .filter(F.col("table_name").isNotNull())
        .select("*", F.explode("cells").alias("column_name", "value"))
        .withColumn("kind", json_kind(value_type))
        .withColumn("text_value", F.when(kind != "number", value.cast("string")))
        .withColumn("number_value", F.when(kind == "number", value.cast("double")))
        .drop("cells", "value")
    )


def advisory_cursor_log(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the cursor position and record outcomes for each run, without loading any data."""
    return incremental_load(
        Tables(spark, data_dir).pages, Cursor(settings.first_cursor)
    ).run_log()


def unnest_advisory_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all parseable records to a parent table and two child tables, ignoring the cursor.

    Malformed pages go to ``<output>/quarantine``. Returns the union of both child tables.
    """
    output = output or new_scratch_path(spark, "unnested")
    with cached(parse_pages(Tables(spark, data_dir).pages)) as pages:
        tables = build_advisory_tables(
            explode_page_records(pages), inherit=["page_id", "position", "ghsa_id"]
        )
        tables["quarantine"] = pages.filter(F.col("document").isNull()).drop("document")
        written_tables = {
            name: write_and_reread(df, f"{output}/{name}")
            for name, df in tables.items()
        }
    cwes, vulnerabilities = (
        written_tables[f"advisories_{name}"].withColumn("list_name", F.lit(name))
        for name in ("cwes", "vulnerabilities")
    )
    return cwes.unionByName(vulnerabilities, allowMissingColumns=True).select(
        "page_id",
        "position",
        "list_name",
        "list_index",
        "_parent_id",
        "ghsa_id",
        "cwe_id",
        "package__ecosystem",
        "package__name",
        "first_patched_version",
        "vulnerable_version_range",
    )
