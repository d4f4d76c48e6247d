"""Normalize nested records into flat parent and child tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def flatten_structs(df: DataFrame, separator: str = "__") -> DataFrame:
    """Flatten struct columns recursively, so that ``cvss.score`` becomes ``cvss__score``."""

    def iter_leaves(column: Column, name: str, data_type: DataType) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from iter_leaves(
                column[field.name], name + separator + field.name, field.dataType
            )

    return df.select(
        [
            leaf
            for root in df.schema
            for leaf in iter_leaves(_quoted_col(root.name), root.name, root.dataType)
        ]
    )


def assign_row_lineage(df: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Add ``_row_id``, a hash of ``lineage_cols``, which together identify one source record.

    Hashing a record's source location rather than its content gives duplicate records distinct
    IDs without a shuffle, and is deterministic across retries.
    """
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = F.sha2(F.to_json(F.struct(*lineage_cols), json_options), 256)
    return df.withColumn("_row_id", digest.substr(1, 32))


def unnest_child_tables(
    df: DataFrame, name: str, inherit: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Split records with a ``_row_id`` into the flat table ``name`` and a child table per array.

    Array ``items`` becomes the table ``<name>_items`` with one row per element, including null
    elements: ``_parent_id``, ``list_index``, its own ``_row_id``, the parent's ``inherit``
    columns, and the element's fields (or ``value``). Nested arrays are unnested recursively.
    """
    flat_df = flatten_structs(df)
    array_fields = [
        field for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    ]
    tables = {name: flat_df.drop(*(field.name for field in array_fields))}
    for field in array_fields:
        is_struct_array = isinstance(field.dataType.elementType, StructType)
        child_df = flat_df.select(
            F.col("_row_id").alias("_parent_id"),
            *inherit,
            F.posexplode(_quoted_col(field.name)).alias("list_index", "value"),
        ).select(
            "_parent_id",
            "list_index",
            F.concat_ws("/", "_parent_id", F.lit(field.name), "list_index").alias(
                "_row_id"
            ),
            *inherit,
            "value.*" if is_struct_array else "value",
        )
        tables |= unnest_child_tables(child_df, f"{name}_{field.name}", inherit)
    return tables


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding ``table_name`` and filling missing columns with null."""
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
