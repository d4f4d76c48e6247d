"""Validate bronze lines against the schema of their target silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, VariantType

from vulnlake.functions.identity import canonical_uuid
from vulnlake.functions.times import try_parse_timestamp
from vulnlake.operators.documents import (
    MAX_DOCUMENT_BYTES,
    cast_document,
    with_parsed_document,
)
from vulnlake.operators.evaluation import with_columns_no_pushdown
from vulnlake.schemas import FEED_WRITER, INT, SILVER_SCHEMAS, STRING, TIMESTAMP, record

# A line is rejected if any of these fields is missing.
REQUIRED_FIELDS = {
    "components": ("id", "purl", "name", "ecosystem", "last_update"),
    "dependency_relations": ("parent_id", "child_id", "depth", "detected_at"),
    "advisories": ("_row_id", "ghsa_id", "summary", "updated_at"),
    "advisories_cwes": ("_parent_id",),
    "advisories_vulnerabilities": ("_parent_id",),
}

# The feed does not redeliver a record once the cursor has passed it, so records written by the
# feed loader must reach silver even if these fields are missing.
_OPTIONAL_FEED_FIELDS = ("ghsa_id", "summary")


def is_data_file() -> Column:
    """Check whether ``file_name`` is a JSON Lines file rather than an incomplete upload."""
    return F.col("file_name").contains(".jsonl")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse data file lines into a ``document`` column, keeping only JSON objects."""
    parsed = with_parsed_document(lines.filter(is_data_file()), F.col("line"), "object")
    return parsed.filter(F.col("document").isNotNull())


def validate_lines(lines: DataFrame, table: str) -> DataFrame:
    """Validate the lines for ``table``, adding its typed columns and ``problem`` (null if valid).

    Only rejected lines keep their raw text.

    Args:
        lines: A batch or stream with ``folder``, ``file_name`` and ``line``. Other columns are
            passed through.
        table: The name of a silver table.
    """
    schema = SILVER_SCHEMAS[table]
    raw_types = {TIMESTAMP: STRING, INT: VariantType()}
    raw_schema = record(
        **{f.name: raw_types.get(f.dataType, f.dataType) for f in schema}
    )
    parse_error = F.when(
        F.octet_length("line") > MAX_DOCUMENT_BYTES, "too large to parse"
    )
    reject_reason = F.when(
        F.col("document").isNull(), parse_error.otherwise("not a JSON object")
    )
    for name in REQUIRED_FIELDS[table]:
        is_missing = F.col(name).isNull()
        if name in _OPTIONAL_FEED_FIELDS:
            is_missing &= ~F.col("file_name").contains(f".{FEED_WRITER}.jsonl")
        reject_reason = reject_reason.when(
            is_missing, f"{name} is missing or unreadable"
        )

    table_lines = lines.filter((F.col("folder") == table) & is_data_file())
    parsed = with_parsed_document(table_lines, F.col("line"), "object")
    raw = parsed.withColumn("raw", cast_document(F.col("document"), raw_schema))
    typed_cols = {
        field.name: _normalize_field(field, F.col("raw")[field.name])
        for field in schema
    }
    return (
        with_columns_no_pushdown(raw, **typed_cols)
        .select(*lines.columns, *schema.names, reject_reason.alias("problem"))
        .withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation and can be loaded into silver."""
    return validated.filter(F.col("problem").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return validated.filter(F.col("problem").isNotNull())


def _normalize_field(field: StructField, raw: Column) -> Column:
    if field.dataType == TIMESTAMP:
        return try_parse_timestamp(raw)
    if field.dataType == INT:
        # A cast alone would also accept "2", 2.5 and true.
        return F.when(F.schema_of_variant(raw) == "BIGINT", raw.try_cast("int"))
    return canonical_uuid(raw) if field.name == "id" else raw
