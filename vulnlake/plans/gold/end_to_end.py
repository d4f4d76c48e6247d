"""End-to-end jobs that process raw input through bronze and silver into gold.

Every stage skips completed work, so either job can safely be rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.joins import skew_join
from vulnlake.plans.crawl.job import run_crawl, run_crawl_with_responses
from vulnlake.plans.feed.loader import run_feed_load
from vulnlake.plans.gold.build import IS_NEW, publish_gold
from vulnlake.schemas import ADVISORY_TABLES, GRAPH_TABLES
from vulnlake.session import run_concurrently, new_scratch_path
from vulnlake.settings import Settings
from vulnlake.sources.gold import FACT_TABLE
from vulnlake.sources.lake import Lake
from vulnlake.sources.tables import Tables, read_table
from vulnlake.streaming.ingest import resume_ingest


def run_sync(
    pages: DataFrame,
    lake: Lake,
    history: str | None = None,
    settings: Settings = Settings(),
) -> dict[str, DataFrame]:
    """Load new advisories and refresh the gold tables that depend on them. Runs every two hours.

    The dependency dimension is also rebuilt; otherwise edges to new requirements would be dropped
    from the fact table. Nothing is rebuilt if silver and the settings match the last sync.

    Args:
        pages: Raw feed pages, loaded or not.
        lake: The warehouse to update.
        history: A folder of historical silver tables, which is neither modified nor copied. Gold
            is built from the union of its rows and the warehouse's.
        settings: Settings for the feed load and the gold build.

    Returns:
        DataFrames that read the stored tables, keyed by table name. The fact table's audit column
        distinguishes findings for the warehouse's own revisions from historical ones.
    """
    spark = pages.sparkSession
    silver_folders = [lake.silver]
    if history is not None and str(history).rstrip("/") != lake.silver.rstrip("/"):
        silver_folders.insert(0, history)
    _ingest_feed_to_silver(pages, lake, settings)
    return publish_gold(
        Tables(spark, *silver_folders, settings=settings),
        lake.gold,
        all_dimensions=False,
        new_revisions=read_table(spark, lake.silver, "advisories"),
        only_if_changed=True,
    )


def run_scan(
    requests: DataFrame,
    snapshots: DataFrame | None,
    pages: DataFrame,
    lake: Lake,
    load_id: int,
    settings: Settings = Settings(),
    responses: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Crawl, load the feed, ingest both, and publish the star schema once silver is complete.

    Each crawl into the same warehouse needs a unique ``load_id``. The crawl reads the
    ``snapshots``, the raw ``responses``, or both.

    Returns:
        DataFrames that read the published tables, keyed by table name.
    """
    spark = requests.sparkSession

    def crawl_to_silver() -> None:
        crawl_args = lake, load_id, settings
        if responses is None:
            run_crawl(requests, snapshots, *crawl_args)
        else:
            run_crawl_with_responses(
                requests, responses, lake.answers, *crawl_args, snapshots
            )
        resume_ingest(spark, lake.bronze, lake.silver, GRAPH_TABLES)

    run_concurrently(
        spark, crawl_to_silver, lambda: _ingest_feed_to_silver(pages, lake, settings)
    )
    return publish_gold(Tables(spark, lake.silver, settings=settings), lake.gold)


def sync_advisories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Sync the pages in ``data_dir``, with its silver as history, into the warehouse ``output``.

    Returns the new fact table, with ``is_new`` set on rows whose revision came from the feed.
    """
    lake = Lake.under(output or new_scratch_path(spark, "warehouse"))
    gold = run_sync(Tables(spark, data_dir).pages, lake, data_dir, settings)
    return gold[FACT_TABLE].withColumnRenamed(IS_NEW, "is_new")


def scan_raw_to_gold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: int = 1,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the full pipeline on the raw input in ``data_dir``, writing to the warehouse ``output``.

    Returns the advisories affecting each repository, with their finding counts.
    """
    lake = Lake.under(output or new_scratch_path(spark, "warehouse"))
    raw = Tables(spark, data_dir)
    gold = run_scan(raw.requests, raw.snapshots, raw.pages, lake, load_id, settings)

    repo_names = (
        gold["dim_repository"]
        .groupBy("repo_id")
        .agg(F.min("repo_name").alias("repo_name"))
    )
    group_keys = ["repo_id", "advisory_id", "severity_label"]
    totals = (
        gold[FACT_TABLE]
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("findings"),
            F.sum("has_patch").alias("patched_findings"),
            F.max("severity_score").alias("max_score"),
        )
    )
    return skew_join(totals, repo_names, "repo_id", "left").select(
        *group_keys, "repo_name", "findings", "patched_findings", "max_score"
    )


def _ingest_feed_to_silver(pages: DataFrame, lake: Lake, settings: Settings) -> None:
    run_feed_load(pages, lake.state, lake.bronze, settings)
    resume_ingest(pages.sparkSession, lake.bronze, lake.silver, ADVISORY_TABLES)
