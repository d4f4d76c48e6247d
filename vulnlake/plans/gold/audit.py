"""Referential integrity and uniqueness checks for the star schema's join keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.identity import dependency_key
from vulnlake.functions.times import date_key
from vulnlake.operators.findings import build_fact_edges
from vulnlake.operators.joins import skew_join
from vulnlake.plans.gold.build import DIMENSION_BUILDERS
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables

# The key analysts use to join the fact table to each dimension.
_JOIN_COLUMNS = {
    "dim_repository": "repo_id",
    "dim_dependency": "unique_id",
    "dim_advisory": "advisory_id",
    "dim_date": "date_id",
}


def gold_key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count the findings that a join to each dimension would drop or duplicate.

    Compares per-key row counts on both sides without building the fact table or the joins.
    """
    tables = Tables(spark, data_dir, settings=settings)
    dimension_keys = [
        DIMENSION_BUILDERS[name](tables).select(
            F.lit(name), F.col(key).cast("string"), F.lit(0), F.lit(1)
        )
        for name, key in _JOIN_COLUMNS.items()
    ]
    # Ensure each dimension has an output row even if both it and the fact table are empty.
    dimension_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(_JOIN_COLUMNS)))
    )
    placeholder_rows = dimension_names.select("*", F.lit(None), F.lit(0), F.lit(0))

    finding_count = F.col("findings")
    dim_row_count = F.col("partners")
    return (
        reduce(
            DataFrame.union,
            [_count_findings_by_key(tables), *dimension_keys, placeholder_rows],
        )
        .groupBy("dimension", "key")
        .agg(
            F.sum(finding_count).alias("findings"),
            F.sum(dim_row_count).alias("partners"),
        )
        .groupBy("dimension")
        .agg(
            F.sum(F.when(dim_row_count == 0, finding_count).otherwise(0)).alias(
                "unmatched_findings"
            ),
            F.sum(F.when(dim_row_count > 1, finding_count).otherwise(0)).alias(
                "multiplied_findings"
            ),
            F.sum(finding_count * dim_row_count).alias("joined_rows"),
            F.count_if(dim_row_count > 1).alias("repeated_keys"),
            F.count_if((dim_row_count > 0) & (finding_count == 0)).alias("unused_keys"),
        )
    )


def _count_findings_by_key(tables: Tables) -> DataFrame:
    matches_per_package = tables.matches.groupBy("dependency_id").agg(
        F.count("*").alias("findings")
    )
    edges = build_fact_edges(tables.relations)
    requirement_key = dependency_key(F.col("dependency_id"), F.col("version"))
    edge_key_counts = (
        skew_join(edges, matches_per_package, "dependency_id")
        .select(
            "findings",
            F.col("repo_id").alias("dim_repository"),
            requirement_key.cast("string").alias("dim_dependency"),
            date_key(F.col("scanned_on")).cast("string").alias("dim_date"),
        )
        .unpivot("findings", None, "dimension", "key")
        .select("dimension", "key", "findings")
    )
    edges_per_package = edges.groupBy("dependency_id").count()
    advisory_key_counts = skew_join(
        tables.matches, edges_per_package, "dependency_id"
    ).select(F.lit("dim_advisory"), "advisory_id", "count")
    return edge_key_counts.union(advisory_key_counts).withColumn("partners", F.lit(0))
