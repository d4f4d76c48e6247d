"""Shared conventions and helpers for document operators.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator says otherwise:

- It returns every input row once, with all its columns, and adds its result columns. An input
  column with the same name as a result is replaced; no other name is reserved.
- Null text is treated as empty, and text is never truncated.
- A ``doc_id`` may be null or duplicated, and so may an entire row.
- An empty input produces an empty output with the same result columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from vulnlake.operators.joins import skew_join

# Arrow batches are processed, and their results yielded, in slices of this many rows.
_ROW_BATCH_SIZE = 256


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the ``document`` join key, which distinguishes different texts that share an ID."""
    # Keep the hash nullable to match the schema of a stored key. A type mismatch would add a cast
    # to each join and prevent Spark from reusing one shuffle of the texts across two steps.
    text_hash = F.when(text_or_empty() != "", F.xxhash64(text_or_empty())).alias(
        "text_hash"
    )
    return F.struct(F.col("doc_id").alias("doc_id"), text_hash).alias("document")


def apply_text_udf(
    ddl: str, row_fn_factory: Callable[[], Callable[..., Any]], *extra_cols: Column
) -> Column:
    """Apply a Python function to each row's ``text`` using an Arrow UDF.

    Args:
        ddl: The return type as a DDL string.
        row_fn_factory: Called once per task. The function it returns is called for each row, with
            the text as UTF-8 bytes followed by the values of ``extra_cols``.
        extra_cols: Additional columns to pass as arguments.
    """
    spark_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = row_fn_factory()
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                columns = batch.slice(start, _ROW_BATCH_SIZE).flatten()
                values = map(row_fn, *(column.to_pylist() for column in columns))
                yield pa.array(list(values), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(
        F.struct(text_or_empty().cast("binary"), *extra_cols)
    )


def cache_per_worker(
    docs: DataFrame, data: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Return a factory for :func:`apply_text_udf` that computes ``build(data)`` once per worker.

    ``data`` must be bounded in size because it is broadcast. Python workers retain broadcasts
    across tasks, so the built object and anything it has memoised are reused as well.
    """
    broadcast_cache = docs.sparkSession.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column.

    Using a generator prevents the optimiser from copying the expensive expression into every
    filter and projection that references one of its fields.
    """
    field_names = docs.select(struct_col).schema[0].dataType.names
    renames = {unique_column_name(docs, name): name for name in field_names}
    expanded_df = docs.select("*", F.inline(F.array(struct_col)).alias(*renames))
    return expanded_df.drop(*field_names).withColumnsRenamed(renames)


def join_document_results(
    docs: DataFrame, results_df: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df`` onto ``docs`` and add the fields of ``build_struct(value)``.

    ``results_df`` must have ``document`` and ``value`` columns and at most one row per document.
    Unmatched documents get a null value.
    """
    aliases = [
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    ]
    keyed_df = docs.select(document_key(), "*").toDF("document", *aliases)
    # Restore the ID from the join key to avoid shuffling a second copy.
    restored_cols = [
        "document.doc_id" if name.lower() == "doc_id" else alias
        for name, alias in zip(docs.columns, aliases, strict=True)
    ]
    value_col = unique_column_name(docs, "value")
    joined_df = skew_join(keyed_df, results_df, "document", "left").select(
        *restored_cols, "value"
    )
    return with_struct_fields(
        joined_df.toDF(*docs.columns, value_col), build_struct(F.col(value_col))
    ).drop(value_col)
