"""Spark session setup and helpers for materializing intermediate results on shared storage."""

from __future__ import annotations

import itertools
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vulnlake.sources.files import resolve_hadoop_path

# None of these affect results, so the library also works with an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Advisory joins fan out, so split skewed partitions at a lower threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # By default, sketch and set aggregates fall back to sorting once a task sees 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With v2, tasks move individual files into place instead of directories. This is safe here
    # because no output directory is read until its job has succeeded.
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    # A single job generates more classes than the default limit of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 16
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("vulnlake").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    limit_listing_tasks(spark)
    return spark


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap file listing parallelism, unless the session already configures it.

    Spark would otherwise launch one task per path, and the per-task overhead sent to the driver
    is many times the size of the listing itself.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(spark.sparkContext.defaultParallelism, 16)
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vulnlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/vulnlake-{app_id}/{label}-{uuid.uuid4().hex}"


def write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[dict]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting a Python worker."""
    rows_array = F.from_json(F.lit(json.dumps(rows)), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage in a way that survives executor loss.

    Unlike a checkpoint, Parquet gives the planner accurate size statistics for choosing join
    strategies, and allows column pruning downstream.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    materialized_df = write_and_reread(rows, path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files :func:`materialize` wrote for DataFrames that will not be read again.

    DataFrames not created by :func:`materialize` are ignored.
    """
    for df in dfs:
        if scratch_dir := _MATERIALIZED_PATHS.pop(df, None):
            fs, path = resolve_hadoop_path(df.sparkSession, scratch_dir)
            fs.delete(path, True)


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a completed action's metrics, or an empty dict if Spark optimized the scan away."""
    return observation.get if observation._jo.getRow().size() else {}


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files as soon as each action finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> None:
    """Run a Spark action for each item in concurrent batches, consuming ``items`` lazily."""
    for batch in itertools.batched(items, _MAX_CONCURRENT_ACTIONS):
        run_concurrently(spark, *(partial(action, item) for item in batch))
