"""Distinct counts, quantiles and frequent items from bounded-size sketches and histograms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.severity import valid_score_or_null
from vulnlake.operators.findings import build_fact_edges
from vulnlake.operators.graphs import estimate_ancestors, with_degrees
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import weighted_quantiles
from vulnlake.plans.graph.structure import build_snapshot_graph
from vulnlake.session import new_scratch_path
from vulnlake.settings import Settings
from vulnlake.sources.stores import UpsertTable
from vulnlake.sources.tables import Tables

# 2 ** 13 registers give a standard error of about 1.1% using at most 8 KB.
_HLL_PRECISION = 13

# The error of a frequent-items sketch is bounded by factor * row count / items tracked.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_NUM_SKETCH_GROUPS = 256


def approx_package_dependents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_name: str = "history",
) -> DataFrame:
    """Estimate how many repositories have ever declared each package, with its exact edge count.

    One HyperLogLog sketch per package is stored in ``output``. To merge a later load, pass its
    directory with the same ``output`` and a new ``load_name``; reusing a name is a no-op.
    """
    sketches = (
        Tables(spark, data_dir)
        .relations.groupBy(F.col("child_id").alias("dependency_id"))
        .agg(F.count("*").alias("edges"), _hll_sketch("parent_id"))
    )

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("dependency_id").agg(
            F.sum("edges").alias("edges"), F.hll_union_agg("sketch").alias("sketch")
        )

    table = UpsertTable(
        spark,
        output or new_scratch_path(spark, "dependents"),
        sketches.schema,
        merge_sketches,
    )
    table.merge(sketches, load_name)
    repo_count = F.least(F.hll_sketch_estimate("sketch"), "edges")
    return table.read().select(
        "dependency_id", "edges", repo_count.alias("repositories")
    )


def approx_rolling_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count findings per day and severity, with a rolling 30-day estimate of exposed repositories.

    Each day is sketched once, and only the sketches are replicated across the 30 windows.
    """
    tables = Tables(spark, data_dir, settings=settings)
    label_col = "severity_label"
    weights = tables.matches.groupBy("dependency_id", label_col).agg(
        F.count("*").alias("findings")
    )
    return (
        skew_join(build_fact_edges(tables.relations), weights, "dependency_id")
        .groupBy("scanned_on", label_col)
        .agg(F.sum("findings").alias("findings"), _hll_sketch("repo_id"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("scanned_on", "age").alias("full_date"), label_col)
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("findings"))).alias("findings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("repositories_30d"),
        )
        .filter(F.col("findings").isNotNull())
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the p50, p90 and p99 severity scores of each ecosystem's findings.

    Uses a histogram in which each match is weighted by its package's edge count. Scores have low
    cardinality, so the histogram is smaller than a quantile sketch and has no rank error.
    """
    tables = Tables(spark, data_dir, settings=settings)
    scored = tables.matches.select(
        "dependency_id",
        "ecosystem",
        valid_score_or_null(F.col("severity_score")).alias("value"),
    ).dropna()
    edge_counts = build_fact_edges(tables.relations).groupBy("dependency_id").count()
    weighted = skew_join(
        scored, edge_counts.withColumnRenamed("count", "weight"), "dependency_id"
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = weighted_quantiles(
        weighted, "ecosystem", probabilities, interpolate=False
    )
    return quantiles.withColumnRenamed("total", "scored_findings")


def approx_frequent_requirements(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the requirements declared by at least ``min_share`` of all edges in a single pass.

    Only frequent-items sketches are shuffled, not the high-cardinality requirements. Counts are
    never underestimated, and are overestimated by less than ``min_share / 2`` of the edge count.
    As a result, no frequent requirement is missed and none below ``min_share / 2`` is reported.
    """
    requirements = Tables(spark, data_dir).relations.select(
        F.col("child_id").alias("dependency_id"), "version"
    )
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR_FACTOR / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("item"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    # Both aggregations use groupBy because merging zero sketches fails on an empty table.
    return (
        requirements.select(
            F.to_json(F.struct("*")).alias("item"),
            (F.spark_partition_id() % _NUM_SKETCH_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(F.lit("all").alias("group"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select("total", F.inline(estimates))
        .filter(F.col("count") / F.col("total") >= min_share)
        .withColumn("item", F.from_json("item", requirements.schema))
        .select("item.*", F.col("count").alias("edges"))
    )


def approx_transitive_dependents(
    spark: SparkSession, data_dir: str, precision: int = 10
) -> DataFrame:
    """Estimate each repository's transitive dependent count, alongside its direct count."""
    graph = build_snapshot_graph(Tables(spark, data_dir).snapshot_sources)
    return (
        with_degrees(graph)
        .join(estimate_ancestors(graph, precision), "id")
        .select(
            F.col("name").alias("repository"),
            F.col("incoming").alias("direct_dependents"),
            F.greatest("ancestors", "incoming").alias("all_dependents"),
        )
    )


def _hll_sketch(column: str) -> Column:
    # Hash first because HLL sketches ignore empty strings, which are valid identifiers here.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION).alias("sketch")
