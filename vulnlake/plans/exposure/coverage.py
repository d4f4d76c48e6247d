"""Coverage gaps in exact package-to-advisory matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import UNKNOWN, accepted_ecosystems, loose_name
from vulnlake.operators.dimensions import distinct_packages
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables

_LOOSE_ECOSYSTEM_ALIASES = {"go": "golang"}


def missed_matches(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find advisories that match a declared package loosely but not under the fact table's rules.

    Loose matching normalizes case and separators in names, lowercases the feed's ecosystem, maps
    ``go`` to ``golang``, and lets a package from an unclassified manifest match any ecosystem.
    """
    tables = Tables(spark, data_dir, settings=settings)
    revisions = tables.advisories.select(
        F.col("_row_id").alias("_parent_id"), F.col("ghsa_id").alias("advisory_id")
    )
    feed_ecosystem = F.col("package__ecosystem")
    lowercase_aliases = {
        name.lower(): alias for name, alias in settings.aliases.items()
    }
    loose_ecosystems = F.array_union(
        accepted_ecosystems(
            F.lower(feed_ecosystem), _LOOSE_ECOSYSTEM_ALIASES | lowercase_aliases
        ),
        F.lit([UNKNOWN]),
    )
    entries = (
        skew_join(tables.vulnerabilities, revisions, "_parent_id")
        .select("advisory_id", "package__name", feed_ecosystem)
        .dropna(subset=["package__name", "package__ecosystem"])
        .withColumn("loose_name", loose_name(F.col("package__name")))
        .withColumn("ecosystem", F.explode(loose_ecosystems))
    )
    packages = distinct_packages(tables.components)
    packages = packages.withColumn("loose_name", loose_name(F.col("name")))

    package_key = ["ecosystem", "name"]
    same_name = F.col("name") == F.col("package__name")
    strict_ecosystems = accepted_ecosystems(feed_ecosystem, settings.aliases)
    is_strict_match = same_name & F.array_contains(
        strict_ecosystems, F.col("ecosystem")
    )
    missed = materialize(
        skew_join(entries, packages, ["loose_name", "ecosystem"])
        .groupBy("dependency_id", *package_key, "advisory_id")
        .agg(
            F.bool_or(same_name).alias("same_name"),
            F.bool_or(is_strict_match).alias("is_found"),
        )
        .filter(~F.col("is_found"))
    )
    package_ids = missed.select(
        F.col("dependency_id").alias("child_id"), *package_key
    ).distinct()
    repo_counts = (
        skew_join(tables.relations, package_ids, "child_id")
        .groupBy(*package_key)
        .agg(F.count_distinct("parent_id").alias("repositories"))
    )
    return skew_join(
        missed.select(*package_key, "advisory_id", "same_name").distinct(),
        repo_counts,
        package_key,
    )
