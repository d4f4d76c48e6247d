"""Reports on advisory revisions, severities and patches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.severity import (
    normalize_severity,
    score_band,
    severity_rank,
    parse_severity,
)
from vulnlake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from vulnlake.operators.history import get_latest_revisions, build_revision_timeline
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import weighted_quantiles
from vulnlake.session import materialize
from vulnlake.sources.tables import Tables


def advisory_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each advisory's SCD Type 2 history, with contiguous validity periods and severity changes."""
    revisions = Tables(spark, data_dir).advisories.select(
        "ghsa_id",
        "updated_at",
        "_row_id",
        normalize_severity(F.col("severity")).alias("severity_label"),
        "cvss__score",
        F.col("withdrawn_at").isNotNull().alias("is_withdrawn"),
    )
    rank_delta = severity_rank(F.col("severity_label")) - severity_rank(
        F.col("previous.severity_label")
    )
    severity_change = (
        F.when(rank_delta.isNull(), "first")
        .when(rank_delta > 0, "raised")
        .when(rank_delta < 0, "lowered")
    )
    return build_revision_timeline(revisions, ["severity_label"]).select(
        F.col("ghsa_id").alias("advisory_id"),
        F.col("updated_at").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        (F.col("position") + 1).cast("int").alias("revision_no"),
        F.col("_row_id").alias("internal_id"),
        "severity_label",
        "cvss__score",
        "is_withdrawn",
        severity_change.otherwise("same").alias("severity_change"),
    )


def duplicate_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CVE IDs shared by the latest revisions of multiple advisories."""
    rank = severity_rank(normalize_severity(F.col("severity")))
    return (
        get_latest_revisions(Tables(spark, data_dir).advisories)
        .filter(F.col("cve_id") != "")
        .groupBy("cve_id")
        .agg(
            F.sort_array(F.collect_list("ghsa_id")).alias("advisory_ids"),
            F.count("withdrawn_at").alias("withdrawn"),
            (F.min(rank) != F.max(rank)).alias("severities_differ"),
            F.max("cvss__score").alias("max_score"),
        )
        .filter(F.size("advisory_ids") > 1)
    )


def severity_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions by severity label and score band. ``is_fallback`` flags labels defaulted to low."""
    severity = F.col("severity")
    return (
        Tables(spark, data_dir)
        .advisories.groupBy(
            normalize_severity(severity).alias("severity_label"),
            parse_severity(severity).isNull().alias("is_fallback"),
            score_band(F.col("cvss__score")).alias("score_band"),
        )
        .agg(
            F.count("*").alias("revisions"),
            F.count_distinct("ghsa_id").alias("advisories"),
        )
    )


def patch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected packages per feed ecosystem that were patched immediately, later or never.

    For packages patched later, also compute the exact median and 90th percentile latency in days.
    """
    tables = Tables(spark, data_dir)
    revision_times = tables.advisories.select(
        F.col("_row_id").alias("_parent_id"),
        "ghsa_id",
        F.unix_micros("updated_at").alias("time"),
    )
    group_keys = ["ghsa_id", "package__ecosystem", "package__name"]
    patched_at = F.min(
        F.when(F.col("first_patched_version").isNotNull(), F.col("time"))
    )
    latency_days = (patched_at - F.min("time")) / (SECONDS_PER_DAY * MICROS_PER_SECOND)
    latency_histogram = materialize(
        skew_join(tables.vulnerabilities, revision_times, "_parent_id")
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(latency_days.alias("value"))
        .groupBy(F.col("package__ecosystem").alias("ecosystem"), "value")
        .agg(F.count("*").alias("weight"))
    )
    days = F.col("value")
    status_conditions = {
        "patched_at_once": days == 0,
        "patched_later": days > 0,
        "unpatched": days.isNull(),
    }
    weights = {
        name: F.when(condition, F.col("weight")).otherwise(0)
        for name, condition in status_conditions.items()
    }
    counts = latency_histogram.groupBy("ecosystem").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    probabilities = {"median_days": 0.5, "p90_days": 0.9}
    quantiles = weighted_quantiles(
        latency_histogram.filter(days > 0), "ecosystem", probabilities, interpolate=True
    )
    return counts.join(quantiles.drop("total"), "ecosystem", "left")
