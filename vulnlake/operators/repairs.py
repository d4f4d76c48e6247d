"""Change sets that remove duplicate loads and fix invalid IDs in the silver tables.

Inputs have their table's columns plus ``load_id``. Outputs are net signed changes with the same
columns, and each retraction also records its reason in ``problem``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from vulnlake.functions.identity import canonical_uuid, is_uuid
from vulnlake.operators.bloom import bloom_might_contain
from vulnlake.operators.changes import (
    DELTA,
    compute_changes,
    consolidate_changes,
    to_changes,
)
from vulnlake.operators.evaluation import with_columns_no_pushdown
from vulnlake.operators.joins import skew_join
from vulnlake.schemas import DOUBLE, SILVER_SCHEMAS, TIMESTAMP
from vulnlake.session import materialize


def compute_edge_repairs(edges: DataFrame) -> DataFrame:
    """Return changes that drop edges with a non-UUID ``parent_id``, lowercase the rest and deduplicate.

    Among duplicates, prefer a row that needs no repair, then the row from the earliest load.
    """
    parent_id = F.col("parent_id")
    normalized_parent_id = F.coalesce(canonical_uuid(parent_id), parent_id).alias(
        "parent_id"
    )
    other_cols = [
        name
        for name in SILVER_SCHEMAS["dependency_relations"].names
        if name != "parent_id"
    ]
    edge_key = F.struct(normalized_parent_id, *other_cols)
    is_invalid = ~F.coalesce(canonical_uuid(parent_id) == parent_id, F.lit(False))
    candidates = _find_repair_candidates(edges, edge_key, is_invalid).withColumn(
        "edge", edge_key
    )
    preferred_row = F.min(F.struct(is_invalid.alias("is_flawed"), "load_id"))
    edges_to_repair = materialize(
        candidates.groupBy("edge")
        .agg(F.count("*").alias("copies"), preferred_row.alias("best"))
        .filter("copies > 1 OR best.is_flawed")
    )
    repaired_edges = edges_to_repair.select("edge.*", "best.load_id").filter(
        is_uuid(parent_id)
    )
    existing_edges = skew_join(
        candidates, edges_to_repair.select("edge"), "edge", "left_semi"
    ).select(edges.columns)
    problem = (
        F.when(canonical_uuid(parent_id).isNull(), "malformed parent_id")
        .when(is_invalid, "upper-case parent_id")
        .otherwise("repeated edge")
    )
    return compute_changes(repaired_edges, existing_edges).withColumn(
        "problem", F.when(F.col(DELTA) < 0, problem)
    )


def compute_revision_repairs(
    advisories: DataFrame, child_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Retract duplicate revisions and their child rows, keeping the greatest ``_row_id``.

    Revisions are duplicates if they and their rows in each child table are equal apart from row
    IDs. Child rows are compared as multisets. Returns the changes keyed by table name.
    """
    duplicate_ids = materialize(_find_duplicate_revisions(advisories, child_tables))

    def build_retractions(df: DataFrame, join_key: str) -> DataFrame:
        duplicates = skew_join(
            df, duplicate_ids.toDF(join_key), join_key, "left_semi"
        ).select(df.columns)
        return consolidate_changes(to_changes(duplicates, -1)).withColumn(
            "problem", F.lit("repeated revision")
        )

    child_changes = {
        name: build_retractions(df, "_parent_id") for name, df in child_tables.items()
    }
    return {"advisories": build_retractions(advisories, "_row_id")} | child_changes


def _find_repair_candidates(
    df: DataFrame, dedup_key: Column, is_invalid: Column
) -> DataFrame:
    """Return all rows that are invalid or share a ``dedup_key``, plus a few possible false positives.

    The search shuffles only a hash of each row.
    """
    hashed_df = with_columns_no_pushdown(df, digest=F.xxhash64(dedup_key))
    candidate_digests = materialize(
        hashed_df.groupBy("digest")
        .agg(((F.count("*") > 1) | F.bool_or(is_invalid)).alias("is_suspect"))
        .filter("is_suspect")
        .select("digest")
    )
    return materialize(
        hashed_df.filter(
            bloom_might_contain(F.col("digest"), candidate_digests)
        ).select(df.columns)
    )


def _find_duplicate_revisions(
    advisories: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``_row_id`` of each duplicate revision to remove.

    Child rows are compared using two hash sums, so no task has to collect all of a revision's rows.
    """

    def hash_child_rows(table_name: str) -> DataFrame:
        row_json = _content(
            [
                field
                for field in SILVER_SCHEMAS[table_name]
                if field.name != "_parent_id"
            ]
        )
        hashes = (
            F.xxhash64(F.lit(f"{table_name} {seed}"), row_json).cast("decimal(19)")
            for seed in (1, 2)
        )
        return (
            child_tables[table_name]
            .select("_parent_id", *hashes)
            .toDF("_row_id", "first", "second")
        )

    child_checksums = (
        reduce(DataFrame.union, map(hash_child_rows, child_tables))
        .groupBy("_row_id")
        .agg(F.struct(F.sum("first"), F.sum("second")).alias("lists"))
    )
    fields = [
        field for field in SILVER_SCHEMAS["advisories"] if field.name != "_row_id"
    ]
    parent_hashes = advisories.select(
        "_row_id", F.sha2(_content(fields), 256).alias("fields")
    )
    dedup_key = F.struct("fields", "lists").alias("content")
    revisions = materialize(
        parent_hashes.join(child_checksums, "_row_id", "left").select(
            "_row_id", dedup_key
        )
    )
    duplicate_groups = (
        revisions.groupBy("content")
        .agg(F.max("_row_id").alias("kept"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = skew_join(revisions, duplicate_groups, "content").filter(
        "_row_id < kept"
    )
    return duplicates.select("_row_id").distinct()


def _content(fields: Sequence[StructField]) -> Column:
    """Serialize ``fields`` to JSON that is equal for two rows if and only if all the values are."""

    def normalize_value(field: StructField) -> Column:
        value = F.col(field.name)
        if field.dataType == TIMESTAMP:
            return F.unix_micros(value)
        # Adding zero normalizes -0.0 to 0.0, so these equal values serialize identically.
        return value + 0.0 if field.dataType == DOUBLE else value

    return F.to_json(
        F.struct(*(normalize_value(field).alias(field.name) for field in fields))
    )
