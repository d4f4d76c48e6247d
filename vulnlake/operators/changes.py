"""Change sets for tables that may contain duplicate rows.

A change is a row with a ``delta``: the number of copies inserted or, if negative, retracted.
Changes can be summed in any order and pass through filters and joins like ordinary rows, so derived
tables can be updated incrementally instead of rebuilt. All row comparisons are null-safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.bloom import bloom_might_contain
from vulnlake.operators.evaluation import with_columns_no_pushdown
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize

DELTA = "delta"

_COPIES_PER_CHUNK = 10_000


def to_changes(df: DataFrame, delta: int = 1) -> DataFrame:
    """Convert rows to changes: inserts by default, or retractions if ``delta`` is -1."""
    return df.withColumn(DELTA, F.lit(delta).cast("bigint"))


def consolidate_changes(*change_sets: DataFrame) -> DataFrame:
    """Sum the deltas of each distinct row and drop rows whose net delta is zero."""
    changes = reduce(DataFrame.unionByName, change_sets)
    net_changes = changes.groupBy(changes.drop(DELTA).columns).agg(
        F.sum(DELTA).alias(DELTA)
    )
    return net_changes.filter(F.col(DELTA) != 0)


def compute_changes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Compute the changes that turn ``old_df`` into ``new_df``."""
    return consolidate_changes(to_changes(new_df), to_changes(old_df, -1))


def filter_retractions(changes: DataFrame) -> DataFrame:
    """Return the changes with a negative delta."""
    return changes.filter(F.col(DELTA) < 0)


def invert_changes(changes: DataFrame) -> DataFrame:
    """Negate each delta to produce the changes that undo ``changes``."""
    return changes.withColumn(DELTA, -F.col(DELTA))


def expand_inserts(changes: DataFrame) -> DataFrame:
    """Expand each insert into ``delta`` copies of its row, without the ``delta`` column."""
    remaining_counts = F.sequence(F.col(DELTA), F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    copies = F.array_repeat(
        F.lit(1), F.least(DELTA, F.lit(_COPIES_PER_CHUNK)).cast("int")
    )
    return (
        changes.filter(F.col(DELTA) > 0)
        .withColumn(DELTA, F.explode(remaining_counts))
        .withColumn(DELTA, F.explode(copies))
        .drop(DELTA)
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``df``. Both inputs are read twice.

    Only rows that share a hash with a change are re-aggregated. A Bloom filter on those hashes
    keeps nearly all other rows out of the shuffle, even if there are too many hashes to broadcast.
    """
    row_hash = F.xxhash64(*df.columns)
    changed_hashes = materialize(changes.select(row_hash.alias("_digest")).distinct())
    hashed = with_columns_no_pushdown(df, _digest=row_hash)
    is_candidate = bloom_might_contain(F.col("_digest"), changed_hashes)
    change_flags = changed_hashes.withColumn("_is_touched", F.lit(True))
    candidates = materialize(
        skew_join(hashed.filter(is_candidate), change_flags, "_digest", "left")
    )
    false_positives = candidates.filter(F.col("_is_touched").isNull()).select(
        df.columns
    )
    matched = candidates.filter("_is_touched").select(df.columns)
    unchanged = hashed.filter(~is_candidate).select(df.columns).union(false_positives)
    return unchanged.unionByName(
        expand_inserts(consolidate_changes(to_changes(matched), changes))
    )


def replay_changes(changes: DataFrame) -> DataFrame:
    """Rebuild a table by applying stored changes to an empty one."""
    inserts = expand_inserts(changes)
    retractions = filter_retractions(changes)
    return inserts if retractions.isEmpty() else apply_changes(inserts, retractions)


def get_retractions_with_age(
    df: DataFrame, changes: DataFrame, age_col: str
) -> DataFrame:
    """Return the retractions in net ``changes``, each with the ``age_col`` of the rows it removes.

    ``df`` has that extra column and ``changes`` does not. The latest copies are retracted first.
    """
    content = F.struct(changes.drop(DELTA).columns).alias("_content")
    retractions = materialize(filter_retractions(changes).select(content, DELTA))
    stored = df.select(content, age_col)
    row_hash = F.xxhash64(
        F.col("_content").cast(stored.schema["_content"].dataType.simpleString())
    )
    is_candidate = bloom_might_contain(
        F.col("_digest"), retractions.select(row_hash.alias("_digest"))
    )
    counts_by_age = (
        skew_join(
            with_columns_no_pushdown(stored, _digest=row_hash).filter(is_candidate),
            retractions,
            "_content",
        )
        .groupBy("_content", age_col, DELTA)
        .agg(F.count("*").alias("_copies"))
    )
    # Each window partition has one row per age, regardless of the number of duplicates.
    running_total = F.sum("_copies").over(
        Window.partitionBy("_content").orderBy(F.desc(age_col))
    )
    remaining_delta = F.col(DELTA) + running_total - F.col("_copies")
    age_delta = F.greatest(remaining_delta, -F.col("_copies"))
    return filter_retractions(
        counts_by_age.select("_content.*", age_col, age_delta.alias(DELTA))
    )
