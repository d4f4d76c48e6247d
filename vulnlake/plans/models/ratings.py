"""Severity and CVSS score prediction for unrated advisories.

Models are trained on latest revisions dated before the split (``train``). Later rated revisions
(``test``) are scored along with the ``unrated`` ones, so accuracy can be measured from the output.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.severity import valid_score_or_null, parse_severity
from vulnlake.operators.dimensions import attach_cwes, collect_cwes
from vulnlake.operators.history import get_latest_revisions
from vulnlake.operators.learning import (
    classify,
    logistic_regression,
    regress,
    tokenize_words,
)
from vulnlake.session import materialize
from vulnlake.sources.tables import Tables

SPLIT = datetime(2026, 5, 15, tzinfo=UTC)


def predict_severity(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Predict each advisory's severity label from its text and CWEs, using logistic regression."""
    known_label = parse_severity(F.col("severity"))
    examples = _examples(Tables(spark, data_dir), known_label, F.array(), split)
    return classify(examples, logistic_regression, fallback="low").select(
        "advisory_id",
        "role",
        F.col("target").alias("known_label"),
        F.col("prediction").alias("predicted_label"),
    )


def estimate_cvss_score(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Estimate each advisory's CVSS score from severity, text and CWEs, using linear regression."""
    severity_token = F.concat(F.lit("severity:"), parse_severity(F.trim("severity")))
    known_score = valid_score_or_null(F.col("cvss__score"))
    examples = _examples(
        Tables(spark, data_dir),
        known_score,
        F.array_compact(F.array(severity_token)),
        split,
    )
    score = F.round(F.least(F.greatest("prediction", F.lit(0.0)), F.lit(10.0)), 1)
    return regress(examples, fallback=5.0).select(
        "advisory_id",
        "role",
        F.col("target").alias("known_score"),
        score.alias("estimated_score"),
    )


def _examples(
    tables: Tables, target: Column, extra_tokens: Column, split: datetime
) -> DataFrame:
    revisions = get_latest_revisions(tables.advisories).withColumnRenamed(
        "_row_id", "internal_id"
    )
    role = F.when(target.isNull(), "unrated").when(F.col("updated_at") < split, "train")
    tokens = F.concat(
        tokenize_words(F.col("summary"), "summary"),
        tokenize_words(F.col("description"), "description"),
        F.array_distinct(F.transform("cwe_list", lambda cwe: F.lower(cwe))),
        extra_tokens,
    )
    return materialize(
        attach_cwes(revisions, collect_cwes(tables.cwes.distinct())).select(
            F.col("ghsa_id").alias("advisory_id"),
            role.otherwise("test").alias("role"),
            target.alias("target"),
            tokens.alias("tokens"),
        )
    )
