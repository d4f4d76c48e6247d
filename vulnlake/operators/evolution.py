"""Schema inference and evolution for JSON loads whose fields are added, dropped or change type."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.documents import json_kind, storage_type
from vulnlake.operators.joins import skew_join

LINEAGE_COLUMNS = ("_folder", "_load_id", "_file_name", "_landed_at")

# A double preserves any decimal number of up to this many digits.
_DOUBLE_PRECISION_DIGITS = 15


def extract_line_fields(documents: DataFrame) -> DataFrame:
    """Replace ``line`` and ``document`` with ``fields``, a map of the document's non-null values.

    Each value has its ``text`` and ``stored_as`` type, so later steps need not reparse the JSON.
    """
    non_null_fields = F.map_filter(
        F.col("document").cast("map<string, variant>"),
        lambda _, value: ~F.is_variant_null(value),
    )
    fields = F.transform_values(
        non_null_fields,
        lambda _, value: F.struct(
            value.cast("string").alias("text"), storage_type(value).alias("stored_as")
        ),
    )
    return documents.withColumn("fields", fields).drop("line", "document")


def build_field_catalog(lines: DataFrame) -> DataFrame:
    """Profile each folder's top-level fields that have at least one non-null value.

    Args:
        lines: Output of :func:`extract_line_fields`, with ``folder`` and ``landed_at``.

    Returns:
        ``folder``, ``field``, its JSON ``kinds``, ``first_landed_at``, ``filled_rows``,
        ``null_rows``, and the narrowest lossless ``column_type``.
    """
    stored_as = F.col("stored_as")
    kind = json_kind(stored_as)
    text_length = F.length("text")
    fits_double = (stored_as == "DOUBLE") | (
        (kind == "number") & (text_length <= _DOUBLE_PRECISION_DIGITS)
    )
    column_type = (
        F.when(F.bool_and(stored_as == "BOOLEAN"), "boolean")
        .when(F.bool_and(stored_as == "BIGINT"), "bigint")
        .when(F.bool_and("fits_double"), "double")
        .otherwise("string")
    )
    catalog = (
        lines.select("folder", "landed_at", F.explode("fields").alias("field", "value"))
        .select("folder", "landed_at", "field", "value.*")
        .groupBy("folder", "field", "stored_as", fits_double.alias("fits_double"))
        .agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("rows"))
        .groupBy("folder", "field")
        .agg(
            F.array_join(F.sort_array(F.collect_set(kind)), ",").alias("kinds"),
            F.min("landed_at").alias("first_landed_at"),
            F.sum("rows").alias("filled_rows"),
            column_type.alias("column_type"),
        )
    )
    return (
        skew_join(catalog, lines.groupBy("folder").count(), "folder")
        .withColumn("null_rows", F.col("count") - F.col("filled_rows"))
        .drop("count")
    )


def iter_folder_schemas(
    catalog: DataFrame,
) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Yield each folder in the catalog with its (field, type) pairs in first-seen order."""
    columns = F.sort_array(
        F.collect_list(F.struct("first_landed_at", "field", "column_type"))
    )
    for folder, fields in catalog.groupBy("folder").agg(columns).toLocalIterator():
        yield folder, [(field, column_type) for _, field, column_type in fields]


def evolve_schema(lines: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Select :data:`LINEAGE_COLUMNS` and a typed column per field from :func:`iter_folder_schemas`.

    A field is null in rows that predate it, and a field whose JSON type changes becomes a string.
    """
    lineage = [F.col(name.removeprefix("_")).alias(name) for name in LINEAGE_COLUMNS]
    return lines.select(*lineage, *_build_field_columns(fields))


def _build_field_columns(fields: Sequence[tuple[str, str]]) -> list[Column]:
    """Build typed columns, appending underscores to resolve case-insensitive name collisions."""
    used_names = {"", *LINEAGE_COLUMNS}
    columns = []
    for field, column_type in fields:
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(F.col("fields")[field]["text"].cast(column_type).alias(name))
    return columns
