"""Similarity and co-occurrence analysis for packages and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.dimensions import join_edge_children
from vulnlake.operators.history import get_current_edges
from vulnlake.operators.similarity import (
    find_frequent_pairs,
    find_one_edit_pairs,
    find_similar_sets,
)
from vulnlake.session import materialize
from vulnlake.sources.tables import Tables


def package_co_usage(
    spark: SparkSession, data_dir: str, min_together: int = 5
) -> DataFrame:
    """Find package pairs that frequently co-occur in current dependencies, with their lift."""
    basket_items = _get_current_packages(spark, data_dir)
    repository_count = basket_items.select(
        F.count_distinct("basket").cast("double")
    ).scalar()
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return find_frequent_pairs(basket_items, min_together).select(
        F.col("item_a").alias("package_a"),
        F.col("item_b").alias("package_b"),
        "together",
        F.col("baskets_a").alias("repositories_a"),
        F.col("baskets_b").alias("repositories_b"),
        (F.col("together") * repository_count / support_product).alias("lift"),
    )


def similar_repositories(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.8,
    min_packages: int = 10,
) -> DataFrame:
    """Find all repository pairs with near-identical current package sets, such as forks."""
    pairs = find_similar_sets(
        _get_current_packages(spark, data_dir), min_similarity, min_packages
    )
    return pairs.withColumnsRenamed({"basket_a": "repo_a", "basket_b": "repo_b"})


def typosquat_candidates(
    spark: SparkSession, data_dir: str, min_users: int = 10, min_ratio: float = 5
) -> DataFrame:
    """Find rarely used packages whose name is one edit from a popular one in the same ecosystem.

    The popular package has at least ``min_users`` users and at least ``min_ratio`` times as many
    as the candidate.
    """
    tables = Tables(spark, data_dir)
    edges = tables.relations.select("parent_id", "child_id").distinct()
    packages = materialize(
        join_edge_children(tables.components, edges)
        .groupBy("ecosystem", "name")
        .agg(F.count_distinct("parent_id").alias("users"))
    )
    popular = packages.filter(F.col("users") >= min_users)
    return (
        find_one_edit_pairs(packages, popular, "ecosystem")
        .join(packages, ["ecosystem", "name"])
        .join(
            popular.toDF("ecosystem", "other_name", "popular_users"),
            ["ecosystem", "other_name"],
        )
        .filter(F.col("popular_users") >= F.col("users") * min_ratio)
        .select(
            "ecosystem",
            F.col("name").alias("suspect_name"),
            F.col("other_name").alias("popular_name"),
            F.col("users").alias("suspect_users"),
            "popular_users",
        )
    )


def _get_current_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    current_edges = get_current_edges(
        Tables(spark, data_dir).relations, "repo_id", "dependency_id"
    )
    return materialize(current_edges.toDF("basket", "item"))
