"""Streaming jobs over dependency edges: lifetimes, sessions, hourly volume and resolved endpoints.

Each job stores its tables and checkpoint in ``output``, resumes when restarted with the same
folder, and returns the current state of its table. Retractions in silver are propagated, so a
resumed job produces the same result as a fresh run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.times import SECONDS_PER_HOUR
from vulnlake.functions.versions import normalize_requirement
from vulnlake.operators.changes import (
    DELTA,
    expand_inserts,
    filter_retractions,
    to_changes,
)
from vulnlake.operators.joins import (
    filter_by_batch_keys,
    skew_join,
    null_safe_semi_join,
)
from vulnlake.operators.lines import accepted, validate_lines
from vulnlake.schemas import BIGINT, SILVER_SCHEMAS, STRING, record
from vulnlake.session import (
    create_literal_df,
    materialize,
    release_materialized,
    run_concurrently,
    new_scratch_path,
)
from vulnlake.sources.stores import AppendTable, UpsertTable
from vulnlake.sources.tables import stream_table
from vulnlake.streaming.follow import TableUpdate, follow_table
from vulnlake.streaming.runner import Pace, run_foreach_batch

_EDGES_TABLE = "dependency_relations"
_EDGE_LINE_SCHEMA = record(
    line_id=BIGINT, load_id=BIGINT, parent_id=STRING, child_id=STRING, version=STRING
)
_PURL_SCHEMA = record(load_id=BIGINT, id=STRING, purl=STRING)
_RESOLVED_EDGE_SCHEMA = record(_EDGE_LINE_SCHEMA, parent_purl=STRING, child_purl=STRING)


def stream_edge_lifetimes(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track each declared requirement's first and last seen times, minimum depth and row count."""
    requirement_key = ["parent_id", "child_id", "version"]

    def to_observations(edges_df: DataFrame) -> DataFrame:
        return edges_df.select(
            *requirement_key,
            F.col("detected_at").alias("first_seen"),
            F.col("detected_at").alias("last_seen"),
            F.col("depth").alias("min_depth"),
            _unit_count_column("sightings"),
        )

    def aggregate_lifetimes(df: DataFrame) -> DataFrame:
        return df.groupBy(requirement_key).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("min_depth").alias("min_depth"),
            F.sum("sightings").alias("sightings"),
        )

    output = output or new_scratch_path(spark, "lifetimes")
    lifetimes_table = UpsertTable(
        spark,
        f"{output}/lifetimes",
        to_observations(_create_empty_edges(spark)).schema,
        aggregate_lifetimes,
    )
    process_batch = partial(_upsert, lifetimes_table, to_observations, requirement_key)
    run_foreach_batch(
        follow_table(spark, data_dir, _EDGES_TABLE, output, pace),
        process_batch,
        output,
        pace,
    )
    return lifetimes_table.read()


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = Pace(),
    gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Group each repository's edges into fetch sessions.

    Edges have no crawl ID, so inactivity longer than ``gap`` is assumed to end a session.
    A late-arriving edge may merge two sessions.
    """

    def to_single_edge_sessions(edges_df: DataFrame) -> DataFrame:
        return edges_df.select(
            F.col("parent_id").alias("repo_id"),
            F.col("detected_at").alias("started_at"),
            F.col("detected_at").alias("ended_at"),
            _unit_count_column("edges"),
            F.col("depth").alias("min_depth"),
        )

    output = output or new_scratch_path(spark, "sessions")
    reduce_fn = partial(merge_sessions, gap=gap)
    sessions_table = UpsertTable(
        spark,
        f"{output}/sessions",
        to_single_edge_sessions(_create_empty_edges(spark)).schema,
        reduce_fn,
    )
    process_batch = partial(
        _upsert, sessions_table, to_single_edge_sessions, ["repo_id"]
    )
    run_foreach_batch(
        follow_table(spark, data_dir, _EDGES_TABLE, output, pace),
        process_batch,
        output,
        pace,
    )
    return sessions_table.read()


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each repository's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same ``gap``-wide time bucket always belong together. They are
    pre-aggregated, so the window sorts one row per bucket regardless of the number of edges.
    """
    gap_micros = gap // timedelta(microseconds=1)

    def aggregate_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.withColumn("part", group_key)
            .groupBy("repo_id", "part")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("edges").alias("edges"),
                F.min("min_depth").alias("min_depth"),
            )
            .drop("part")
        )

    start_micros = F.unix_micros("started_at")
    bucketed_df = aggregate_sessions(
        sessions, start_micros - F.pmod(start_micros, F.lit(max(gap_micros, 1)))
    )
    repo_window = Window.partitionBy("repo_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        repo_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "opens", start_micros - F.unix_micros(max_previous_end) > gap_micros
    )
    return aggregate_sessions(flagged_df, F.count_if("opens").over(repo_window))


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count edges, unversioned edges and distinct repositories by detection hour and depth.

    Distinct counts are not additive, so a state table tracks each repository's edge count per hour
    and depth. The repository count is incremented when a repository's first edge is inserted, and
    decremented when its last edge is retracted.
    """
    state_key = ["hour", "depth", "parent_id"]

    def to_volume_deltas(changes_df: DataFrame) -> DataFrame:
        is_unversioned = normalize_requirement(F.col("version")).isNull()
        return changes_df.select(
            F.floor(F.unix_seconds("detected_at") / SECONDS_PER_HOUR).alias("hour"),
            "depth",
            "parent_id",
            F.col(DELTA).alias("edges"),
            (F.col(DELTA) * is_unversioned.cast("int")).alias("unversioned"),
        )

    def sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in keys)
        )

    output = output or new_scratch_path(spark, "volume")
    template_df = to_volume_deltas(to_changes(_create_empty_edges(spark)))
    state_table = AppendTable(spark, f"{output}/visits", template_df.schema)
    counts_schema = record(template_df.drop("parent_id").schema, repositories=BIGINT)
    counts_table = UpsertTable(
        spark,
        f"{output}/counts",
        counts_schema,
        partial(sum_by_keys, keys=state_key[:2]),
    )

    def process_batch(update: TableUpdate, name: str) -> None:
        state_table.append(
            sum_by_keys(
                to_volume_deltas(update.changes), state_key
            ).sortWithinPartitions("hour"),
            name,
        )
        batch_df = state_table.read([name])
        history_df = state_table.read(
            [batch for batch in state_table.batches() if batch < name]
        )
        previous_df = filter_by_batch_keys(history_df, batch_df, "hour").select(
            *state_key, F.col("edges").alias("before")
        )
        previous_count = F.zeroifnull("before")
        repo_delta = (previous_count + F.col("edges") > 0).cast("bigint") - (
            previous_count > 0
        ).cast("bigint")
        deltas_df = batch_df.join(
            sum_by_keys(previous_df, state_key), state_key, "left"
        ).withColumn("repositories", repo_delta)
        counts_table.merge(deltas_df.drop("parent_id", "before"), name)

    run_foreach_batch(
        follow_table(spark, data_dir, _EDGES_TABLE, output, pace),
        process_batch,
        output,
        pace,
    )
    hour_start = F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR)
    return (
        counts_table.read()
        .filter("edges > 0")
        .select(hour_start.alias("hour_start"), "*")
        .drop("hour")
    )


def stream_resolve_edges(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Enrich each landed edge with its endpoints' package URLs, from components in the same load.

    Edge and component files may arrive in either order, and an endpoint's URL is null until its
    component arrives. Each batch upserts its own edges, plus only those earlier edges for which it
    provides a new or lexicographically smaller URL.
    """
    output = output or new_scratch_path(spark, "resolved-edges")
    edges_table = AppendTable(spark, f"{output}/edges", _EDGE_LINE_SCHEMA)
    purls_table = AppendTable(spark, f"{output}/purls", _PURL_SCHEMA)

    def merge_resolved_edges(df: DataFrame) -> DataFrame:
        return df.groupBy(*_EDGE_LINE_SCHEMA.names).agg(
            F.min("parent_purl").alias("parent_purl"),
            F.min("child_purl").alias("child_purl"),
        )

    def get_min_purls(df: DataFrame) -> DataFrame:
        return df.groupBy("load_id", "id").agg(F.min("purl").alias("purl"))

    resolved_table = UpsertTable(
        spark, f"{output}/resolved", _RESOLVED_EDGE_SCHEMA, merge_resolved_edges
    )

    def process_batch(batch_df: DataFrame, name: str) -> None:
        run_concurrently(
            spark,
            lambda: edges_table.append(
                accepted(validate_lines(batch_df, "dependency_relations")), name
            ),
            lambda: purls_table.append(
                get_min_purls(accepted(validate_lines(batch_df, "components"))), name
            ),
        )
        previous_batches = [batch for batch in edges_table.batches() if batch < name]
        new_edges_df = edges_table.read([name])
        new_purls_df = purls_table.read([name])
        loads_df = new_edges_df.select("load_id").union(new_purls_df.select("load_id"))
        purl_lookup_df = materialize(
            filter_by_batch_keys(
                purls_table.read(previous_batches), loads_df, "load_id"
            )
            .withColumn("before", F.col("purl"))
            .unionByName(new_purls_df, allowMissingColumns=True)
            .groupBy("load_id", "id")
            .agg(F.min("purl").alias("purl"), F.min("before").alias("before"))
        )
        upserts_df = _join_endpoint_purls(new_edges_df, purl_lookup_df)
        if previous_batches:
            changed_purls_df = purl_lookup_df.filter(
                ~F.col("purl").eqNullSafe(F.col("before"))
            )
            updated_edges_df = _join_endpoint_purls(
                filter_by_batch_keys(
                    edges_table.read(previous_batches), changed_purls_df, "load_id"
                ),
                changed_purls_df,
            )
            upserts_df = upserts_df.union(
                updated_edges_df.dropna(how="all", subset=["parent_purl", "child_purl"])
            )
        resolved_table.merge(upserts_df, name)
        release_materialized(purl_lookup_df)

    lines_df = stream_table(spark, data_dir, "bronze_lines", pace.source_options())
    run_foreach_batch(lines_df, process_batch, output, pace)
    return resolved_table.read()


def _join_endpoint_purls(edges_df: DataFrame, purls_df: DataFrame) -> DataFrame:
    for endpoint in ("parent", "child"):
        lookup_df = purls_df.select(_PURL_SCHEMA.names).toDF(
            "load_id", f"{endpoint}_id", f"{endpoint}_purl"
        )
        edges_df = skew_join(edges_df, lookup_df, [f"{endpoint}_id", "load_id"], "left")
    return edges_df


def _upsert(
    table: UpsertTable,
    shaped: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    update: TableUpdate,
    name: str,
) -> None:
    """Upsert inserted edges, recomputing any ``key`` with retractions from its remaining edges."""
    inserts_df = shaped(expand_inserts(update.changes))
    if update.whole is None:
        table.merge(inserts_df, name)
        return
    retracted_keys_df = materialize(
        shaped(filter_retractions(update.changes)).select(*key).distinct()
    )
    remaining_df = null_safe_semi_join(shaped(update.whole), retracted_keys_df)
    table.reset(
        retracted_keys_df,
        remaining_df.union(
            null_safe_semi_join(inserts_df, retracted_keys_df, "left_anti")
        ),
        name,
    )
    release_materialized(retracted_keys_df)


def _create_empty_edges(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, SILVER_SCHEMAS[_EDGES_TABLE], [])


def _unit_count_column(name: str) -> Column:
    return F.lit(1).cast("bigint").alias(name)
