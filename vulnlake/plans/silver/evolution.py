"""Schema inference and evolution for bronze loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators.evolution import (
    evolve_schema,
    build_field_catalog,
    iter_folder_schemas,
    extract_line_fields,
)
from vulnlake.operators.lines import parse_json_lines
from vulnlake.session import materialize, for_each_concurrently, new_scratch_path
from vulnlake.sources.files import encode_entry_name
from vulnlake.sources.stores import BucketedTable
from vulnlake.sources.tables import Tables


def evolve_bronze_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each folder as a table with its loads' merged schema and return the field catalog.

    Tables are written to ``<output>/folder=<name>``. This exposes schema drift: fields that
    producers have started sending but the declared silver schemas still ignore.
    """
    output = output or new_scratch_path(spark, "evolved")
    lines = BucketedTable(
        extract_line_fields(parse_json_lines(Tables(spark, data_dir).lines)), "folder"
    )
    catalog = materialize(build_field_catalog(lines.rows))

    def write_table(folder_schema: tuple[str, list]) -> None:
        folder, fields = folder_schema
        table = evolve_schema(lines.part(folder), fields)
        table.write.parquet(f"{output}/folder={encode_entry_name(folder)}")

    for_each_concurrently(spark, write_table, iter_folder_schemas(catalog))
    return catalog.drop("column_type")
