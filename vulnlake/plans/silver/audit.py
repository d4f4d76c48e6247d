"""Data quality checks to run on the silver tables before building gold."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.identity import component_id
from vulnlake.operators.findings import filter_malformed_edges
from vulnlake.operators.joins import skew_join
from vulnlake.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    write_and_reread,
)
from vulnlake.sources.tables import Tables

# A (checked table, failed rows) pair.
_IntegrityCheck = tuple[DataFrame, DataFrame]


def silver_integrity_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows with invalid IDs, referential integrity violations or exact duplicates.

    Each check's failed rows are written to ``<output>/<check name>``. The ``copies`` column holds
    the number of source rows that each output row represents.
    """
    output = output or new_scratch_path(spark, "audit")
    checks = _build_checks(Tables(spark, data_dir))

    def run_check(name: str) -> DataFrame:
        checked_rows, failed_rows = checks[name]
        if "copies" not in failed_rows.columns:
            failed_rows = failed_rows.withColumn("copies", F.lit(1))
        return write_and_reread(failed_rows, f"{output}/{name}").select(
            F.lit(name).alias("check_name"),
            checked_rows.select(F.count("*")).scalar().alias("checked_rows"),
            F.zeroifnull(F.sum("copies")).alias("failed_rows"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(run_check, name) for name in checks)),
    )


def _build_checks(tables: Tables) -> dict[str, _IntegrityCheck]:
    components = tables.components
    edges = tables.relations
    advisories = tables.advisories
    vulnerabilities = tables.vulnerabilities
    row_count = F.count("*").alias("copies")
    identities = materialize(
        components.groupBy("id", "purl", "name", "ecosystem").agg(row_count)
    )
    mismatched_ids = identities.filter(F.col("id") != component_id(F.col("purl")))
    ambiguous_ids = (
        identities.groupBy("id")
        .agg(F.count_distinct("name", "ecosystem").alias("names"))
        .filter(F.col("names") > 1)
    )
    duplicate_counts = edges.groupBy(*edges.columns).agg(
        (F.count("*") - 1).alias("copies")
    )

    def check_references(
        df: DataFrame, key: str, ref_df: DataFrame, ref_key: str
    ) -> _IntegrityCheck:
        valid_keys = ref_df.select(F.col(ref_key).alias(key)).distinct()
        return df, skew_join(df, valid_keys, key, "left_anti")

    return {
        "id_not_from_purl": (components, mismatched_ids),
        "id_with_several_names": (
            components,
            skew_join(identities, ambiguous_ids, "id", "left_semi"),
        ),
        "malformed_parent": (edges, filter_malformed_edges(edges)),
        "unknown_parent": check_references(edges, "parent_id", identities, "id"),
        "unknown_child": check_references(edges, "child_id", identities, "id"),
        "repeated_edge": (edges, duplicate_counts.filter(F.col("copies") > 0)),
        "no_affected_package": check_references(
            advisories, "_row_id", vulnerabilities, "_parent_id"
        ),
        "orphan_cwe": check_references(
            tables.cwes, "_parent_id", advisories, "_row_id"
        ),
        "orphan_vulnerability": check_references(
            vulnerabilities, "_parent_id", advisories, "_row_id"
        ),
    }
