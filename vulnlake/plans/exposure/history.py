"""Reports on historical findings: every fetch matched to every revision, including duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.severity import (
    SEVERITY_LABELS,
    severity_from_rank,
    severity_rank,
)
from vulnlake.functions.times import month_key, utc_day, weekend_flag
from vulnlake.operators.dimensions import build_date_spine
from vulnlake.operators.findings import (
    build_fact_edges,
    compute_finding_totals,
    merge_totals,
    summarise_findings,
)
from vulnlake.operators.history import (
    edges_with_scan_date,
    get_latest_revisions,
    build_revision_timeline,
)
from vulnlake.operators.joins import skew_join
from vulnlake.settings import Settings
from vulnlake.sources.tables import Tables


def exposure_by_severity(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count findings, patched findings, repositories and advisories for every severity label."""
    totals = _compute_totals(
        Tables(spark, data_dir, settings=settings), ["severity_label"]
    )
    labels = spark.range(1, numPartitions=1).select(_explode_severity_labels())
    count_cols = ["findings", "patched_findings", "repositories", "advisories"]
    return (
        labels.join(
            summarise_findings(totals, ["severity_label"]), "severity_label", "left"
        )
        .fillna(0, count_cols)
        .withColumn("severity_rank", severity_rank(F.col("severity_label")))
        .select("severity_label", "severity_rank", *count_cols, "max_score")
    )


def top_exposed_packages(
    spark: SparkSession, data_dir: str, top_n: int = 20, settings: Settings = Settings()
) -> DataFrame:
    """Return the ``top_n`` packages in each ecosystem by number of exposed repositories."""
    keys = ["ecosystem", "name"]
    rank_window = Window.partitionBy("ecosystem").orderBy(
        F.desc("repositories"), F.desc("advisories"), "name"
    )
    return (
        summarise_findings(
            _compute_totals(Tables(spark, data_dir, settings=settings), keys), keys
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("worst_severity", severity_from_rank(F.col("max_rank")))
        .select(
            *keys, "place", "repositories", "advisories", "findings", "worst_severity"
        )
    )


def weakness_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Aggregate findings by the CWEs of their advisory revision, using ``none`` if it has none."""
    tables = Tables(spark, data_dir, settings=settings)
    weaknesses = tables.cwes.dropna().toDF("internal_id", "cwe_id").distinct()
    matches = skew_join(tables.matches, weaknesses, "internal_id", "left")
    matches = matches.fillna({"cwe_id": "none"})
    totals = compute_finding_totals(
        build_fact_edges(tables.relations), matches, [], ["cwe_id"]
    )
    return summarise_findings(totals, ["cwe_id"]).select(
        "cwe_id",
        "findings",
        "severe_findings",
        "repositories",
        "advisories",
        "max_score",
    )


def exposure_cube(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build a cube of finding totals over month, ecosystem and severity.

    A rolled-up dimension is null and sets its bit in ``rolled_up``: 4, 2 and 1 respectively.
    """
    tables = Tables(spark, data_dir, settings=settings)
    edges = build_fact_edges(tables.relations).withColumn(
        "month", month_key(F.col("scanned_on"))
    )
    bits = {"month": 4, "ecosystem": 2, "severity_label": 1}
    totals = compute_finding_totals(
        edges, tables.matches, ["month"], ["ecosystem", "severity_label"]
    )
    base_totals = merge_totals(totals, list(bits))
    rolled_up = F.col("rolled_up")
    cells = base_totals.withColumn(
        "rolled_up", F.explode(F.lit(list(range(8))))
    ).withColumns(
        {
            name: F.when(rolled_up.bitwiseAND(bit) == 0, F.col(name))
            for name, bit in bits.items()
        }
    )
    return summarise_findings(cells, ["rolled_up", *bits]).select(
        rolled_up,
        *bits,
        "findings",
        "repositories",
        "advisories",
        (F.col("patched_findings") / F.col("findings")).alias("patch_share"),
    )


def daily_exposure_trend(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count findings per day and severity, with zero-filled gaps and a rolling 7-day total.

    ``new_repositories`` counts repositories with no finding of that severity on an earlier day.
    Findings outside the range of the date dimension are ignored.
    """
    tables = Tables(spark, data_dir, settings=settings)
    start = settings.calendar_start
    num_days = settings.calendar_days
    date_col = "full_date"
    label_col = "severity_label"
    edges = (
        build_fact_edges(tables.relations)
        .filter(F.datediff("scanned_on", F.lit(start)).between(0, num_days - 1))
        .withColumnRenamed("scanned_on", date_col)
    )
    weights = tables.matches.groupBy("dependency_id", label_col).agg(
        F.count("*").alias("findings")
    )
    daily_totals = (
        skew_join(edges, weights, "dependency_id")
        .groupBy("repo_id", label_col, date_col)
        .agg(F.sum("findings").alias("findings"))
        .withColumn(
            "first_day", F.min(date_col).over(Window.partitionBy("repo_id", label_col))
        )
        .groupBy(date_col, label_col)
        .agg(
            F.sum("findings").alias("findings"),
            F.count("*").alias("repositories"),
            F.count_if(F.col(date_col) == F.col("first_day")).alias("new_repositories"),
        )
    )
    # From here on, the grain is one row per severity label and day of the date dimension.
    daily_max = F.max("findings").over(Window.partitionBy(date_col))
    window = Window.partitionBy(label_col)
    return (
        build_date_spine(spark, start, num_days)
        .select(
            date_col,
            _explode_severity_labels(),
            weekend_flag(F.col(date_col)).alias("is_weekend"),
        )
        .join(daily_totals, [date_col, label_col], "left")
        .fillna(0)
        .withColumn("busy_day", F.when(daily_max > 0, F.col(date_col)))
        .withColumns(
            {
                "findings_7d": F.sum("findings").over(
                    window.orderBy(date_col).rowsBetween(-6, 0)
                ),
                "first_day": F.min("busy_day").over(window),
                "last_day": F.max("busy_day").over(window),
            }
        )
        .filter(F.col(date_col).between(F.col("first_day"), F.col("last_day")))
        .drop("busy_day", "first_day", "last_day")
    )


def superseded_findings(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure how much the fact table overcounts each advisory by retaining every revision.

    Findings count as ``live`` for the active revision, ``withdrawn`` for a latest revision that
    has been withdrawn, and ``superseded`` for any earlier revision.
    """
    tables = Tables(spark, data_dir, settings=settings)
    latest_revisions = get_latest_revisions(tables.advisories).select(
        F.col("_row_id").alias("internal_id"),
        F.when(F.col("withdrawn_at").isNull(), "live")
        .otherwise("withdrawn")
        .alias("standing"),
    )
    matches = skew_join(tables.matches, latest_revisions, "internal_id", "left")
    edge_counts = build_fact_edges(tables.relations).groupBy("dependency_id").count()
    return (
        skew_join(
            matches.fillna({"standing": "superseded"}), edge_counts, "dependency_id"
        )
        .groupBy("advisory_id")
        .pivot("standing", ["live", "withdrawn", "superseded"])
        .sum("count")
        .fillna(0)
    )


def findings_as_of_detection(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return point-in-time findings by joining each fetch to the revisions active at that time.

    Each revision is first expanded to the days in its validity period on which its package was
    seen. Edges then join on package and day, which avoids comparing each edge with an advisory's
    full history.
    """
    tables = Tables(spark, data_dir, settings=settings)
    columns = [
        "_row_id",
        "ghsa_id",
        "updated_at",
        "severity",
        "cvss__score",
        "withdrawn_at",
    ]
    active_revisions = build_revision_timeline(
        tables.advisories.select(*columns)
    ).filter(F.col("withdrawn_at").isNull())
    revision_cols = ["internal_id", "advisory_id", "severity_label"]
    period_cols = ["updated_at", "next_time"]
    matches = tables.matches_with(active_revisions, period_cols)
    periods = matches.select("dependency_id", *revision_cols, *period_cols).distinct()
    start = F.col("updated_at")
    end = F.col("next_time")
    edges = edges_with_scan_date(tables.relations)
    join_keys = ["dependency_id", "scanned_on"]
    daily_matches = skew_join(
        periods, edges.select(*join_keys).distinct(), "dependency_id"
    ).filter(
        (utc_day(start) <= F.col("scanned_on"))
        & (end.isNull() | (F.col("scanned_on") <= utc_day(end)))
    )
    return (
        skew_join(edges, daily_matches, join_keys)
        .filter(
            (start <= F.col("detected_at"))
            & (end.isNull() | (F.col("detected_at") < end))
        )
        .select("repo_id", *join_keys, *revision_cols)
        .distinct()
    )


def _compute_totals(tables: Tables, group_cols: list[str]) -> DataFrame:
    return compute_finding_totals(
        build_fact_edges(tables.relations), tables.matches, [], group_cols
    )


def _explode_severity_labels() -> Column:
    return F.explode(F.lit(list(SEVERITY_LABELS))).alias("severity_label")
