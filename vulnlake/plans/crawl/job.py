"""The dependency crawl job and queries over its results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.crawl import build_dependency_graph, compute_crawl_visits
from vulnlake.operators.responses import SNAPSHOT_ORIGIN, union_response_snapshots
from vulnlake.schemas import BIGINT, INT, SILVER_SCHEMAS, STRING, record
from vulnlake.session import materialize, run_concurrently, new_scratch_path
from vulnlake.settings import Settings
from vulnlake.sources.answers import ResponseStore
from vulnlake.sources.bronze import (
    ROUTED_WRITER,
    load_note,
    read_bronze,
    write_bronze_tables,
)
from vulnlake.sources.files import Folder, CommitMetadata, find_last_marker_number
from vulnlake.sources.lake import Lake
from vulnlake.sources.stores import AppendTable
from vulnlake.sources.tables import Tables

_log = logging.getLogger(__name__)

_FAILED_FETCH_SCHEMA = record(
    request_id=BIGINT, repository=STRING, depth=INT, status=STRING
)


def run_crawl(
    requests: DataFrame,
    snapshots: DataFrame,
    lake: Lake,
    load_id: int,
    settings: Settings = Settings(),
    extra_columns: Sequence[str] = (),
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Crawl all requests and write their vertices and edges to bronze as a single load.

    Repositories that could not be fetched are recorded in :func:`failed_fetches` and skipped.
    Loads are idempotent: a rerun completes an interrupted load and otherwise writes nothing.
    Each row includes ``extra_columns`` from its snapshot, and the load is committed with
    ``commit_metadata``.
    """
    spark = requests.sparkSession
    visits = materialize(compute_crawl_visits(requests, snapshots))
    graph = build_dependency_graph(
        visits, snapshots, settings.manifest_rules, extra_columns
    )
    failures = failed_fetches(spark, lake)
    run_concurrently(
        spark,
        lambda: write_bronze_tables(
            graph._asdict(), lake.bronze, load_id, note=commit_metadata
        ),
        lambda: failures.append(
            visits.filter(F.col("status") != "fetched"), str(load_id)
        ),
    )
    _log.info(
        "load %d landed; failed fetches are listed in %s", load_id, failures.folder.path
    )


def run_crawl_with_responses(
    requests: DataFrame,
    responses: DataFrame,
    store_path: str,
    lake: Lake,
    load_id: int | None,
    settings: Settings = Settings(),
    snapshots: DataFrame | None = None,
) -> int:
    """Ingest raw responses into the store at ``store_path``, then crawl all stored snapshots.

    The latest usable response is used for each repository, so a failed fetch never replaces
    earlier data. If pre-parsed ``snapshots`` are also given, the most recent record is used, with
    responses taking precedence on ties. Each bronze row records its origin.

    Returns:
        The load ID. If none is given, loads are numbered from 1, and the latest ID is reused
        unless usable responses have been added since that load.

    Raises:
        ValueError: The given load was built from fewer responses than are currently stored.
    """
    spark = requests.sparkSession
    store = ResponseStore(spark, store_path)
    store.add(responses)
    usable = store.snapshots.read()
    count = usable.count()
    read_metadata = partial(load_note, Folder(spark, lake.bronze), writer=ROUTED_WRITER)

    def is_stale(candidate_id: int) -> bool:
        metadata = read_metadata(candidate_id)
        return metadata is not None and metadata.get("answers") != count

    if load_id is None:
        load_id = max(find_last_marker_number(read_metadata), 1)
        load_id += is_stale(load_id)
    elif is_stale(load_id):
        raise ValueError(
            f"answers have been added since load {load_id}; take a new load ID"
        )
    all_snapshots = union_response_snapshots(snapshots, usable)
    origin_cols = SNAPSHOT_ORIGIN.names
    run_crawl(
        requests,
        all_snapshots,
        lake,
        load_id,
        settings,
        origin_cols,
        {"answers": count},
    )
    return load_id


def failed_fetches(spark: SparkSession, lake: Lake) -> AppendTable:
    """Return the table of ``failed`` and ``missing`` repositories, with one batch per load."""
    return AppendTable(spark, f"{lake.state}/failed_fetches", _FAILED_FETCH_SCHEMA)


def crawl_dependency_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: int = 1,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the crawl and return each request's edges as read back from bronze."""
    return _crawl_and_read_table(
        spark, data_dir, output, load_id, settings, "dependency_relations"
    )


def crawl_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: int = 1,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the crawl and return its repositories and packages as read back from bronze."""
    return _crawl_and_read_table(
        spark, data_dir, output, load_id, settings, "components"
    )


def crawl_raw_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: int | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Crawl the snapshots and raw responses together and return the edges of that load.

    Each edge's ``origin`` is ``snapshot`` or ``response``, and ``origin_id`` is the ID of the
    source record.
    """
    lake = Lake.under(output or new_scratch_path(spark, "crawl"))
    table = "dependency_relations"
    tables = Tables(spark, data_dir)
    responses = tables.read("dependency_responses")
    load_id = run_crawl_with_responses(
        tables.requests,
        responses,
        lake.answers,
        lake,
        load_id,
        settings,
        tables.snapshots,
    )
    schema = record(record(request_id=BIGINT), SILVER_SCHEMAS[table], SNAPSHOT_ORIGIN)
    return read_bronze(spark, lake.bronze, table, schema, load_id)


def crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories reachable from each request, with their depth and fetch status."""
    tables = Tables(spark, data_dir)
    return compute_crawl_visits(tables.requests, tables.snapshot_sources).drop(
        "snapshot_id"
    )


def _crawl_and_read_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    load_id: int,
    settings: Settings,
    table: str,
) -> DataFrame:
    lake = Lake.under(output or new_scratch_path(spark, "crawl"))
    tables = Tables(spark, data_dir)
    run_crawl(tables.requests, tables.snapshots, lake, load_id, settings)
    schema = record(record(request_id=BIGINT), SILVER_SCHEMAS[table])
    return read_bronze(spark, lake.bronze, table, schema, load_id)
