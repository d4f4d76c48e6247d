"""Helpers for evaluating column expressions, overriding Spark config and inspecting plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any
from unittest import mock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each input and return the results in input order."""
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return input_df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, reflecting execution so far."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written by a completed query. AQE must be disabled."""

    def sum_shuffle_records(node: Any) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_count = metric.get().value() if metric.isDefined() else 0
        return node_count + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of each write in the block, from any thread."""
    plans = []

    def with_plan_capture(write: Callable) -> Callable:
        def record_and_write(
            writer: DataFrameWriter, *args: object, **options: object
        ) -> None:
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            write(writer, *args, **options)

        return record_and_write

    with ExitStack() as stack:
        for method_name in ("parquet", "json", "save"):
            patched = with_plan_capture(getattr(DataFrameWriter, method_name))
            stack.enter_context(
                mock.patch.object(DataFrameWriter, method_name, patched)
            )
        yield plans
