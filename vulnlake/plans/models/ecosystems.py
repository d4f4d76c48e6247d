"""Ecosystem inference for manifests that the path rules do not cover."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import UNKNOWN, classify_ecosystem
from vulnlake.operators.learning import classify, tokenize_words
from vulnlake.operators.manifests import MANIFESTS_PATH, drop_failed_snapshots
from vulnlake.session import materialize
from vulnlake.sources.tables import read_table

TRAIN_TEST_CUTOFF = datetime(2026, 7, 6, tzinfo=UTC)


def infer_manifest_ecosystem(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict each manifest's ecosystem from its entries alone, using naive Bayes.

    The model is trained on rule-classified manifests fetched before ``split``. Features are the
    words in package names plus the punctuation patterns of names and requirements, which
    generalize to unseen packages.
    """
    snapshots = drop_failed_snapshots(
        read_table(spark, data_dir, "dependency_snapshots")
    )
    entries = F.col("file.dependencies.nodes")
    ecosystem = F.col("target")
    role = F.when(ecosystem == UNKNOWN, "unlabelled").when(
        F.col("fetched_at") < split, "train"
    )
    exploded_manifests = F.posexplode(MANIFESTS_PATH).alias("manifest_no", "file")
    examples = materialize(
        snapshots.select("snapshot_id", "fetched_at", exploded_manifests)
        .filter(F.array_size(entries) > 0)
        .withColumn("target", classify_ecosystem(F.col("file.filename")))
        .select(
            "snapshot_id",
            "manifest_no",
            role.otherwise("test").alias("role"),
            "target",
            F.array_distinct(F.flatten(F.transform(entries, _tokenize_entry))).alias(
                "tokens"
            ),
        )
    )
    return classify(
        examples, lambda _: NaiveBayes(smoothing=0.005), fallback=UNKNOWN
    ).select(
        "snapshot_id",
        "manifest_no",
        "role",
        ecosystem.alias("rule_ecosystem"),
        F.col("prediction").alias("predicted_ecosystem"),
    )


def _tokenize_entry(entry: Column) -> Column:
    name = F.coalesce(entry.packageName, F.lit(UNKNOWN))
    shape_tokens = [
        F.concat(F.lit(f"{field}:"), F.regexp_replace(text, r"[\p{L}\p{N}]+", "w"))
        for field, text in (
            ("name", name),
            ("version", F.coalesce(entry.requirements, F.lit(""))),
        )
    ]
    return F.concat(tokenize_words(name, "word"), F.array(*shape_tokens))
