"""The command line, for people and for schedulers."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vulnlake.catalog import all_queries
from vulnlake.plans.crawl.job import run_crawl, run_crawl_with_responses
from vulnlake.plans.feed.loader import run_feed_load
from vulnlake.plans.feed.recovery import run_recovery
from vulnlake.plans.gold.build import build_gold
from vulnlake.plans.gold.correction import correct_gold
from vulnlake.plans.gold.end_to_end import run_scan, run_sync
from vulnlake.plans.silver.backfill import backfill_silver
from vulnlake.plans.silver.compaction import (
    TARGET_ROWS_PER_FILE,
    import_history,
    run_compaction,
)
from vulnlake.plans.silver.repair import run_repair
from vulnlake.session import build_session
from vulnlake.settings import Settings, read_settings
from vulnlake.sources.bronze import read_bronze_lines
from vulnlake.sources.gold import register_gold
from vulnlake.sources.lake import Lake
from vulnlake.sources.landed import (
    read_advisory_pages,
    read_dependency_snapshots,
    build_crawl_request,
)
from vulnlake.sources.tables import has_table, read_table
from vulnlake.streaming.ingest import resume_ingest
from vulnlake.streaming.runner import Pace

_log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status: 0 on success and 1 if the job failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except Exception:
        _log.exception("%s failed", arguments.command)
        return 1
    return 0


def _crawl(spark: SparkSession, arguments: Arguments) -> None:
    """Crawl the requested repositories into bronze."""
    requests = _read_requests(spark, arguments)
    snapshots = _read_snapshots(spark, arguments)
    lake = arguments.warehouse
    responses = _read_responses(spark, arguments)
    target = lake, arguments.load_id, arguments.settings
    if responses is None:
        run_crawl(requests, snapshots, *target)
    else:
        run_crawl_with_responses(requests, responses, lake.answers, *target, snapshots)


def _load_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Load new advisory revisions into bronze."""
    lake = arguments.warehouse
    run_feed_load(
        _read_pages(spark, arguments), lake.state, lake.bronze, arguments.settings
    )


def _recover(spark: SparkSession, arguments: Arguments) -> None:
    """Land the advisory revisions that came late or in a failed run."""
    lake = arguments.warehouse
    pages = _read_pages(spark, arguments)
    silver = arguments.history or lake.silver
    run_recovery(pages, lake.state, silver, lake.bronze, settings=arguments.settings)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Move new bronze files into silver."""
    lake = arguments.warehouse
    resume_ingest(spark, lake.bronze, lake.silver, pace=Pace(every=arguments.every))


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Load all bronze files into silver in one batch, replacing earlier copies of their loads."""
    lake = arguments.warehouse
    _save_or_show(
        backfill_silver(read_bronze_lines(spark, lake.bronze), lake.silver), arguments
    )


def _import_history(spark: SparkSession, arguments: Arguments) -> None:
    """Copy silver tables from plain Parquet files into the warehouse."""
    import_history(spark, arguments.history, arguments.warehouse.silver)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge silver's batches into ordered files, and print the folders that may now expire."""
    for folder in run_compaction(
        spark, arguments.warehouse.silver, arguments.target_rows
    ):
        print(folder)


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Clean silver of doubled loads and broken IDs, and correct gold."""
    lake = arguments.warehouse
    _save_or_show(
        run_repair(spark, lake.silver, lake.gold, arguments.settings), arguments
    )


def _correct_gold(spark: SparkSession, arguments: Arguments) -> None:
    """Carry silver's changes into gold without rebuilding the fact."""
    lake = arguments.warehouse
    _save_or_show(
        correct_gold(spark, lake.silver, lake.gold, arguments.settings), arguments
    )


def _build_gold(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the star schema from silver."""
    build_gold(spark, arguments.silver, arguments.gold, arguments.settings).show(
        truncate=False
    )


def _sync(spark: SparkSession, arguments: Arguments) -> None:
    """Load new advisories and refresh gold; meant to be scheduled every two hours."""
    run_sync(
        _read_pages(spark, arguments),
        arguments.warehouse,
        arguments.history,
        arguments.settings,
    )


def _scan(spark: SparkSession, arguments: Arguments) -> None:
    """Run the crawl, the feed load, the ingestion and the gold build."""
    inputs = (
        _read_requests(spark, arguments),
        _read_snapshots(spark, arguments),
        _read_pages(spark, arguments),
    )
    responses = _read_responses(spark, arguments)
    run_scan(
        *inputs, arguments.warehouse, arguments.load_id, arguments.settings, responses
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a query by name on a data folder."""
    query = all_queries()[arguments.name]
    options = {
        name: getattr(arguments, name) for name in ("output", "settings", "proposed")
    }
    given = {name: value for name, value in options.items() if value is not None}
    if unused := given.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{arguments.name} does not take --{unused.pop()}")
    _save_or_show(query(spark, arguments.data, **given), arguments)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL statement on the star schema."""
    register_gold(spark, arguments.gold)
    _save_or_show(spark.sql(arguments.statement), arguments)


def _read_requests(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.repository:
        return build_crawl_request(spark, *arguments.repository, arguments.depth)
    return _read_landed_table(spark, arguments, "crawl_requests")


def _read_snapshots(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    if arguments.snapshot_files:
        return read_dependency_snapshots(spark, arguments.snapshot_files)
    if arguments.responses and not has_table(
        spark, arguments.data, "dependency_snapshots"
    ):
        return None
    return _read_landed_table(spark, arguments, "dependency_snapshots")


def _read_responses(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    return (
        _read_landed_table(spark, arguments, "dependency_responses")
        if arguments.responses
        else None
    )


def _read_pages(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.page_files:
        return read_advisory_pages(spark, arguments.page_files)
    return _read_landed_table(spark, arguments, "advisory_pages")


def _read_landed_table(
    spark: SparkSession, arguments: Arguments, name: str
) -> DataFrame:
    if not arguments.data:
        raise ValueError(f"give --data, the folder that holds {name}")
    return read_table(spark, arguments.data, name)


def _save_or_show(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.save:
        rows.write.parquet(arguments.save)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, landed, crawl, feed, result, chosen = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    chosen.add_argument(
        "--settings", type=read_settings, default=Settings(), help="a TOML file"
    )
    warehouse.add_argument(
        "--warehouse", required=True, type=Lake.under, help="its root folder"
    )
    landed.add_argument(
        "--data", help="folder of landed tables, for inputs not given otherwise"
    )
    crawl.add_argument(
        "--load-id", required=True, type=int, help="reuse it only to restart"
    )
    crawl.add_argument(
        "--repository", nargs=2, metavar=("OWNER", "REPO"), help="crawl just this"
    )
    crawl.add_argument(
        "--depth", type=int, help="levels to crawl for --repository (default: 2)"
    )
    crawl.add_argument("--snapshot-files", help="snapshots as JSON lines")
    crawl.add_argument(
        "--responses", action="store_true", help="take in the raw answers of --data"
    )
    feed.add_argument(
        "--page-files", help="feed pages as <run time>/<page number>.json"
    )
    result.add_argument(
        "--save", help="write all rows to this new folder instead of showing some"
    )

    parser = argparse.ArgumentParser(prog="vulnlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(run)
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    command(_crawl, warehouse, landed, crawl, chosen)
    command(_load_feed, warehouse, landed, feed, chosen)
    recover = command(_recover, warehouse, landed, feed, chosen)
    recover.add_argument(
        "--history", help="earlier silver tables, whose revisions are not missed"
    )
    command(_ingest, warehouse).add_argument(
        "--every", help='keep running, such as "1 minute"'
    )
    command(_backfill, warehouse, result)
    history = command(_import_history, warehouse)
    history.add_argument("--history", required=True, help="folder of the silver tables")
    compact = command(_compact, warehouse)
    compact.add_argument(
        "--target-rows", type=int, default=TARGET_ROWS_PER_FILE, help="rows per file"
    )
    command(_repair, warehouse, chosen, result)
    command(_correct_gold, warehouse, chosen, result)
    build = command(_build_gold, chosen)
    build.add_argument("--silver", required=True, help="folder of the silver tables")
    build.add_argument("--gold", required=True, help="folder to publish in")
    sync = command(_sync, warehouse, landed, feed, chosen)
    sync.add_argument(
        "--history", help="earlier silver tables to build on, left unchanged"
    )
    command(_scan, warehouse, landed, crawl, feed, chosen)
    query = command(_query, result)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--data", required=True, help="folder of the tables that it reads"
    )
    query.add_argument("--output", help="where a query that keeps tables has them")
    query.add_argument(
        "--settings", type=read_settings, help="a TOML file, for jobs that take one"
    )
    query.add_argument(
        "--proposed", type=read_settings, help="another, for rule_change_impact"
    )
    sql = command(_sql, result)
    sql.add_argument("statement")
    sql.add_argument("--gold", required=True, help="folder of the star schema")
    return parser
