"""Batch backfill from bronze to silver."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.lines import accepted, validate_lines, is_data_file, rejected
from vulnlake.schemas import SILVER_SCHEMAS
from vulnlake.session import cached, materialize, run_concurrently
from vulnlake.sources.silver import (
    open_backfilled_files_table,
    quarantine_table,
    open_silver_table,
)


def backfill_silver(lines: DataFrame, silver: str) -> DataFrame:
    """Load bronze lines into the five silver tables, using the same rules as streaming ingestion.

    Each input load overwrites its existing rows in silver and quarantine, so it must be complete.
    Other loads are unaffected, and unchanged loads are not rewritten. Stop the streams during the
    backfill; once restarted, they skip the backfilled files.

    Returns:
        Per ``folder`` and ``load_id``, the number of input ``lines`` and how many of them were
        ``ignored``, are in quarantine (``rejected``) and are in silver (``appended``).
    """
    spark = lines.sparkSession
    is_ignored = ~(is_data_file() & F.col("folder").isin(*SILVER_SCHEMAS))
    input_files = materialize(
        lines.groupBy("folder", "load_id", "file_name").agg(
            F.count("*").alias("lines"), F.count_if(is_ignored).alias("ignored")
        )
    )
    stored_rows = run_concurrently(
        spark,
        *(
            partial(_backfill_table, lines, input_files, silver, name)
            for name in SILVER_SCHEMAS
        ),
    )
    count_columns = ["lines", "ignored", "rejected", "appended"]
    return (
        input_files.unionByName(
            reduce(DataFrame.union, stored_rows), allowMissingColumns=True
        )
        .groupBy("folder", "load_id")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .filter(F.col("lines") > 0)
    )


def _backfill_table(
    lines: DataFrame, given: DataFrame, silver: str, name: str
) -> DataFrame:
    """Backfill one table and return a row for each line now in the table or its quarantine."""
    spark = lines.sparkSession
    table = open_silver_table(spark, silver, name)
    quarantine = quarantine_table(spark, silver, name)
    files = given.filter(F.col("folder") == name)
    with cached(validate_lines(lines, name)) as validated:
        table.replace_loads(accepted(validated), files)
        quarantine.replace_loads(rejected(validated), files)
    backfilled = open_backfilled_files_table(spark, silver, name)
    backfilled.append(
        files.join(backfilled.read(), "file_name", "left_anti"), uuid.uuid4().hex
    )

    load_key = [F.lit(name).alias("folder"), "load_id"]
    appended = table.read().select(
        *load_key, F.lit(1).alias("appended"), F.lit(0).alias("rejected")
    )
    return appended.union(quarantine.read().select(*load_key, F.lit(0), F.lit(1)))
