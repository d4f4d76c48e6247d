"""Select successful dependency snapshots and flatten their manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.ecosystems import (
    MANIFEST_RULES,
    UNKNOWN,
    ManifestRules,
    classify_ecosystem,
)
from vulnlake.functions.identity import (
    full_name,
    package_url,
    repository_url,
    source_repository_name,
)
from vulnlake.functions.versions import normalize_requirement

_RELATIVE_MANIFESTS_PATH = "repository.dependencyGraphManifests.nodes"
MANIFESTS_PATH = f"data.{_RELATIVE_MANIFESTS_PATH}"

# The dependency API returns at most this many manifests, and this many entries per manifest.
PAGE_SIZE = 100


def repository_name() -> Column:
    """Return the ``owner/repo`` of a snapshot or crawl request, aliased as ``repository``."""
    return full_name(F.col("owner"), F.col("repo")).alias("repository")


def drop_failed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots with an ``errors`` list, even if it is empty or comes with partial data."""
    return snapshots.filter(F.col("errors").isNull())


def get_fetch_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return ``snapshot_id`` and ``fetched_at`` of the latest successful fetch per ``repository``.

    Both are null if every fetch failed. The manifests are not read.
    """
    successful_fetch = F.when(
        F.col("errors").isNull(), F.struct("fetched_at", "snapshot_id")
    )
    return (
        snapshots.groupBy(repository_name())
        .agg(F.max(successful_fetch).alias("latest"))
        .select("repository", "latest.*")
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest successful snapshot of each repository."""
    return snapshots.join(get_fetch_outcomes(snapshots), "snapshot_id", "left_semi")


def cap_manifest_entries(
    snapshots: DataFrame, max_manifests: int = PAGE_SIZE, max_entries: int = PAGE_SIZE
) -> DataFrame:
    """Truncate each snapshot's manifests and each manifest's entries, as the API does."""

    def truncate_entries(manifest: Column) -> Column:
        first_entries = F.slice(manifest.dependencies.nodes, 1, max_entries)
        return manifest.withField("dependencies.nodes", first_entries)

    truncated = F.transform(F.slice(MANIFESTS_PATH, 1, max_manifests), truncate_entries)
    return snapshots.withColumn(
        "data", F.col("data").withField(_RELATIVE_MANIFESTS_PATH, truncated)
    )


def entry_count(manifests: Column) -> Column:
    """Count the entries in an array of manifests, treating null arrays as empty."""
    return F.zeroifnull(
        F.aggregate(
            manifests,
            F.lit(0),
            lambda total, manifest: total
            + F.zeroifnull(F.array_size(manifest.dependencies.nodes)),
        )
    )


def explode_dependencies(
    snapshots: DataFrame, rules: ManifestRules = MANIFEST_RULES
) -> DataFrame:
    """Explode snapshots to one row per manifest entry, keeping duplicates and metadata columns.

    Adds ``manifest_no``, ``entry_no``, ``manifest``, ``ecosystem``, ``name``, ``purl``,
    ``version``, ``has_dependencies``, and the package's ``source`` repository and ``github_url``.
    """
    metadata_cols = [
        name for name in snapshots.columns if name not in ("data", "errors")
    ]
    files = snapshots.select(
        *metadata_cols, F.posexplode(MANIFESTS_PATH).alias("manifest_no", "file")
    )
    manifests = files.select(
        *metadata_cols,
        "manifest_no",
        F.col("file.filename").alias("manifest"),
        classify_ecosystem(F.col("file.filename"), rules).alias("ecosystem"),
        F.col("file.dependencies.nodes").alias("entries"),
    )
    name = F.coalesce("entry.packageName", F.lit(UNKNOWN))
    source = _entry_source_repository()
    return manifests.select(
        "*", F.posexplode("entries").alias("entry_no", "entry")
    ).select(
        *metadata_cols,
        "manifest_no",
        "entry_no",
        "manifest",
        "ecosystem",
        name.alias("name"),
        package_url(F.col("ecosystem"), name).alias("purl"),
        normalize_requirement(F.col("entry.requirements")).alias("version"),
        F.col("entry.hasDependencies").alias("has_dependencies"),
        source.alias("source"),
        repository_url(source).alias("github_url"),
    )


def repository_links(snapshots: DataFrame) -> DataFrame:
    """Build edges from each repository (``src``) to its dependencies' repositories (``dst``).

    Uses the latest snapshots. ``entries`` counts manifest entries per edge. Self-loops are kept.
    """
    return (
        get_latest_snapshots(snapshots)
        .select(
            repository_name(),
            F.explode(f"{MANIFESTS_PATH}.dependencies.nodes").alias("entries"),
        )
        .withColumn("entry", F.explode("entries"))
        .groupBy(
            F.col("repository").alias("src"), _entry_source_repository().alias("dst")
        )
        .agg(F.count("*").alias("entries"))
        .filter(F.col("dst").isNotNull())
    )


def _entry_source_repository() -> Column:
    return source_repository_name(
        F.col("entry.repository.owner.login"), F.col("entry.repository.name")
    )
