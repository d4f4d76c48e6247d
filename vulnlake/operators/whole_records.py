"""Normalization of JSON records into flat tables without a predefined schema.

Nested object fields are flattened into columns such as ``cvss__score``. Each array becomes a child
table named after its parent table and column, with one row per element. Non-object elements go in
the ``value`` column. Values are processed individually and keep their JSON types, which tolerates
schema drift (added, removed or retyped fields) and avoids inferring a global schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.documents import scalar_to_json
from vulnlake.operators.joins import skew_join
from vulnlake.schemas import STRING, record
from vulnlake.session import materialize

# Metadata added to every row. ``_item`` is the dot-separated path of array indices to the row.
METADATA_COLUMNS = (
    *("_table", "_row_id", "_parent_id", "_list_index", "_item"),
    *("_run_at", "_page_id", "_position"),
)

# Maps a ``path`` to a table name if ``scope`` is empty, otherwise to a column name in table ``scope``.
NAME_MAPPING_SCHEMA = record(scope=STRING, path=STRING, name=STRING)


def explode_record_nodes(records: DataFrame) -> DataFrame:
    """Return a node for every record, object, array and scalar, with its target ``row`` and ``table``.

    ``column`` is the key path from the row to the node, and ``table`` lists the key paths of its
    enclosing arrays. ``json`` is the serialized string, number or boolean. Runs one pass per
    nesting level.

    Args:
        records: ``_row_id``, ``run_at``, ``page_id``, ``position`` and the variant ``element``.
    """
    row = F.struct(
        "_row_id",
        F.lit(None).cast("string").alias("_parent_id"),
        F.lit(None).cast("int").alias("_list_index"),
        F.lit("").alias("_item"),
        *(F.col(name).alias(f"_{name}") for name in ("run_at", "page_id", "position")),
    )
    root_table_path = F.array().cast("array<array<string>>")
    root_column_path = F.array().cast("array<string>")
    levels = [
        _build_nodes(records, row, root_table_path, root_column_path, F.col("element"))
    ]
    while not (containers := levels[-1].filter(F.array_size("children") > 0)).isEmpty():
        levels.append(_expand_next_level(containers))
    return reduce(DataFrame.union, (level.drop("children") for level in levels))


def assign_new_names(
    nodes: DataFrame, root_table: str, existing_names: DataFrame
) -> DataFrame:
    """Return :data:`NAME_MAPPING_SCHEMA` rows for tables and columns not named by earlier loads.

    Different paths can produce the same name: ``a__b`` may be a single field or a field ``b``
    nested in ``a``. If a name is already taken, a hash of the path is appended.
    """
    path_parts = F.transform("table", lambda keys: F.array_join(keys, "__"))
    table_mapping = F.struct(
        F.lit(""), F.to_json("table"), F.concat_ws("_", F.lit(root_table), path_parts)
    )
    column_mapping = F.struct(
        F.to_json("table"), F.to_json("keys"), F.array_join("keys", "__")
    )
    new_names = (
        nodes.select(
            "table", F.when(F.col("json").isNotNull(), _column_path()).alias("keys")
        )
        .distinct()
        .select(
            F.inline(
                F.array(
                    table_mapping.cast(NAME_MAPPING_SCHEMA),
                    column_mapping.cast(NAME_MAPPING_SCHEMA),
                )
            )
        )
        .dropna()
        .distinct()
        .join(existing_names, ["scope", "path"], "left_anti")
    )
    all_names = new_names.withColumn("is_new", F.lit(True)).union(
        existing_names.select("*", F.lit(False))
    )
    name_window = Window.partitionBy("scope", "name").orderBy("is_new", "path")
    has_collision = (F.row_number().over(name_window) > 1) | F.col("name").isin(
        *METADATA_COLUMNS
    )
    suffix = F.when(has_collision, F.md5("path").substr(1, 12))
    resolved_names = all_names.withColumn("name", F.concat_ws("~", "name", suffix))
    return resolved_names.filter("is_new").select(NAME_MAPPING_SCHEMA.names)


def serialize_rows(nodes: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Serialize each flattened row to a JSON ``line``, paired with its ``table_name``."""
    cells = nodes.filter(F.col("json").isNotNull() | (F.size("column") == 0)).select(
        "row",
        F.to_json("table").alias("scope"),
        F.to_json(_column_path()).alias("path"),
        "json",
    )
    field_json = F.concat(F.to_json(F.col("name").cast("variant")), F.lit(":"), "json")
    rows = (
        skew_join(cells, name_mapping, ["path", "scope"], "left")
        .groupBy("row", "scope")
        .agg(F.sort_array(F.collect_list(field_json)).alias("members"))
    )
    table_names = (
        name_mapping.filter(F.col("scope") == "")
        .select("path", "name")
        .toDF("scope", "table_name")
    )
    metadata_json = F.to_json(F.col("row").withField("_table", F.col("table_name")))
    json_prefix = F.left(metadata_json, F.length(metadata_json) - 1)
    line = F.concat(F.concat_ws(",", json_prefix, "members"), F.lit("}"))
    return skew_join(rows, table_names, "scope").select(
        "table_name", line.alias("line")
    )


def _expand_next_level(containers: DataFrame) -> DataFrame:
    """Explode one nesting level. Object fields stay in their row; array elements become child rows."""
    row = F.col("row")
    index = F.col("index")
    key = F.col("child.key")
    child_row_key = F.to_json(F.struct(row["_row_id"], _column_path(), index))
    child_row = (
        row.withField("_row_id", F.sha2(child_row_key, 256).substr(1, 32))
        .withField("_parent_id", row["_row_id"])
        .withField("_list_index", index)
        .withField("_item", F.concat_ws(".", F.nullif(row["_item"], F.lit("")), index))
    )
    return _build_nodes(
        containers.select("*", F.posexplode("children").alias("index", "child")),
        F.when(key.isNull(), child_row).otherwise(row),
        F.when(key.isNull(), F.concat("table", F.array(_column_path()))).otherwise(
            F.col("table")
        ),
        F.when(key.isNull(), F.array()).otherwise(F.concat("column", F.array(key))),
        F.col("child.value"),
    )


def _build_nodes(
    df: DataFrame, row: Column, table_path: Column, column_path: Column, value: Column
) -> DataFrame:
    def to_null_key_entry(element: Column) -> Column:
        return F.struct(F.lit(None).cast("string").alias("key"), element.alias("value"))

    children = F.coalesce(
        F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")),
        F.transform(F.try_variant_get(value, "$", "array<variant>"), to_null_key_entry),
    )
    is_scalar = F.col("below").isNull() & ~F.is_variant_null(value)
    return materialize(
        df.withColumn("below", children).select(
            row.alias("row"),
            table_path.alias("table"),
            column_path.alias("column"),
            F.when(is_scalar, scalar_to_json(value)).alias("json"),
            F.col("below").alias("children"),
        )
    )


def _column_path() -> Column:
    return F.when(F.size("column") == 0, F.lit(["value"])).otherwise(F.col("column"))
