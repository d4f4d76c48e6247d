"""Approximate nearest neighbour search by Euclidean distance, using multi-index hashing.

Input rows need a ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if
its ID is null, or if its vector is null, empty or zero, contains a null or non-finite component,
or does not have the most common dimension. Rows with duplicate IDs remain separate candidates but
are deduplicated as queries, and a query never matches its own ID. The result is empty if there are
no candidates or no queries.

Rows are partitioned into cells by each substring of their binary codes, and a query is sent only to
the cells it probes. If the radius is so large that this would shuffle more data, a single cell is
used instead, with the same result. Each cell is sharded by ID to avoid skew from duplicate vectors.
Each task searches one shard for one block of the cell's queries and emits only their local top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.llm.binary_codes import (
    CODE_BITS,
    TABLE_BITS,
    BinaryEncoder,
    MultiIndex,
    find_first_matching_table,
    fit_binary_encoder,
    build_probe_masks,
)
from vulnlake.llm.sampling import sample_by_hash
from vulnlake.session import materialize

_NUM_CALIBRATION_QUERIES = 256
_CELL_KEY_COLUMNS = ["table", "cell"]
_RESULT_SCHEMA = "query_id long, vec_id long, score double, code_distance int"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` of ``vec_id``, ``embedding`` and ``code``, with the fitted encoder.

    ``other_lengths`` counts the otherwise valid vectors dropped for a dimension mismatch.
    """

    rows: DataFrame
    coder: BinaryEncoder
    shard_rows: int
    other_lengths: int


def build_index(
    vectors: DataFrame, sample_values: int = 2**20, shard_values: int = 2**22
) -> VectorIndex:
    """Build an index by fitting a binary encoder and encoding every valid vector.

    Args:
        vectors: The rows to index.
        sample_values: Maximum number of vector components sampled to fit the rotation.
        shard_values: Approximate number of vector components per index shard and per query block.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    modal_length = F.min_by("length", F.struct(-F.col("count"), "length"))
    stats = length_counts.agg(modal_length, F.max("count"), F.sum("count")).first()
    n_dims, n_indexed, n_valid = stats if stats[0] else (1, 0, 0)
    same_dim_df = valid_df.filter(F.size("embedding") == n_dims)
    sample = sample_by_hash(
        same_dim_df, "vec_id", max(sample_values // n_dims, 1), n_indexed
    ).toArrow()
    encoder = fit_binary_encoder(
        _to_matrix(sample) if len(sample) else np.zeros((1, n_dims))
    )
    encoded_df = materialize(_with_binary_codes(valid_df, encoder))
    return VectorIndex(
        encoded_df, encoder, max(shard_values // n_dims, 1), n_valid - n_indexed
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, radius: int | None = None
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, or all rows if there are fewer.

    Every row within Hamming distance ``radius`` of the query is ranked by exact Euclidean distance.
    The radius defaults to the result of :func:`calibrate_radius`. Queries with fewer than ``k``
    results are retried with a larger radius.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id``, the double-precision distance as ``score``,
        and the Hamming distance as ``code_distance``. Ties are broken by ascending ``vec_id``.
    """
    if k < 1 or (radius or 0) < 0:
        raise ValueError("k must be positive and the radius must not be negative")
    radius = calibrate_radius(index, k) if radius is None else radius
    pending_df = _prepare_queries(queries, index.coder)
    results = []
    while radius < CODE_BITS:
        neighbours_df = materialize(_search(index, pending_df, k, radius))
        completed_ids = neighbours_df.filter(F.col("rank") == k).select("query_id")
        pending_df = materialize(
            pending_df.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.union, results, neighbours_df)
        results.append(neighbours_df.join(completed_ids, "query_id", "left_semi"))
        radius += radius // 2 + 4
    return reduce(DataFrame.union, results, _search(index, pending_df, k, CODE_BITS))


def neighbours_within_radius(
    index: VectorIndex, queries: DataFrame, k: int, radius: int
) -> DataFrame:
    """Like :func:`nearest_neighbours` with a fixed radius; a query may get fewer than ``k`` rows."""
    return _search(index, _prepare_queries(queries, index.coder), k, radius)


def exact_neighbours(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Compute the ground truth for :func:`nearest_neighbours` by brute-force search."""
    return _search(index, _prepare_queries(queries, index.coder), k, radius=None)


def calibrate_radius(index: VectorIndex, k: int = 10, recall: float = 0.97) -> int:
    """Return the smallest radius that reaches the target ``recall`` on 256 sampled rows."""
    sample_queries = sample_by_hash(
        index.rows, "vec_id", _NUM_CALIBRATION_QUERIES, index.rows.count()
    )
    exact_df = exact_neighbours(index, sample_queries, k)
    return math.ceil(
        exact_df.agg(F.percentile("code_distance", recall)).first()[0] or 0
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return recall against the output of :func:`exact_neighbours`, or 1 if that is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = approx_df.select(*join_keys, F.lit(1).alias("hit")).distinct()
    recall = (
        exact_df.join(hits, join_keys, "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    if df.dtypes[1][1] != "array<float>":
        df = df.withColumn("embedding", F.col("embedding").cast("array<double>"))
    # NaN sorts above infinity, and a null component makes the whole condition null.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _with_binary_codes(valid_df: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(encoder(_to_matrix(pa.table({"embedding": embeddings}))))

    same_dim_df = valid_df.filter(F.size("embedding") == len(encoder.center))
    return same_dim_df.withColumn("code", F.arrow_udf(encode, "long")("embedding"))


def _prepare_queries(queries: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    encoded_df = _with_binary_codes(_filter_valid_vectors(queries), encoder)
    deduped_df = encoded_df.groupBy("vec_id").agg(
        F.min(F.struct("embedding", "code")).alias("least")
    )
    return materialize(deduped_df.select("vec_id", "least.*"))


def _search(
    index: VectorIndex, queries: DataFrame, k: int, radius: int | None
) -> DataFrame:
    """Return each query's top ``k`` rows within a Hamming radius, or overall if it is None."""

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _nearest_in_shard(shard, query_block, k, radius)

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "code"), count_col).cast("int")

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col).cast("int") - 1))

    index_df, query_df = _assign_to_cells(index, queries, radius)
    index_df = index_df.withColumn("shard", hash_bucket("shards")).withColumn(
        "block", explode_buckets("blocks")
    )
    query_df = query_df.withColumn("shard", explode_buckets("shards")).withColumn(
        "block", hash_bucket("blocks")
    )
    group_keys = [
        name
        for name in (*_CELL_KEY_COLUMNS, "shard", "block")
        if name in index_df.columns
    ]
    cogrouped = index_df.groupBy(group_keys).cogroup(query_df.groupBy(group_keys))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)
        .select("query_id", rank.alias("rank"), "vec_id", "score", "code_distance")
        .filter(F.col("rank") <= k)
    )


def _assign_to_cells(
    index: VectorIndex, queries: DataFrame, radius: int | None
) -> list[DataFrame]:
    """Replicate index rows and queries to their cells, adding ``shards`` and ``blocks`` counts."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_rows = index.rows.count()
    n_queries = queries.count()
    n_shards = max(math.ceil(n_rows / index.shard_rows), parallelism)
    n_blocks = max(math.ceil(n_queries / index.shard_rows), 1)
    probe_masks = {} if radius is None else build_probe_masks(radius)
    n_shuffled = n_rows * len(probe_masks) + n_queries * sum(
        map(len, probe_masks.values())
    )
    if not probe_masks or n_shuffled >= n_rows * n_blocks + n_queries * n_shards:
        count_cols = {"shards": F.lit(n_shards), "blocks": F.lit(n_blocks)}
        return [df.withColumns(count_cols) for df in (index.rows, queries)]

    def cell_key(table: int, mask: Column) -> Column:
        substring = F.shiftright("code", table * TABLE_BITS).bitwiseAND(
            2**TABLE_BITS - 1
        )
        # A cell averages half a shard, so only skewed cells are split.
        cell_id = F.pmod(F.xxhash64(substring.bitwiseXOR(mask)), F.lit(2 * n_shards))
        return F.struct(F.lit(table).alias("table"), cell_id.alias("cell"))

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(_CELL_KEY_COLUMNS).agg(
            F.ceil(F.count("*") / index.shard_rows).alias(count_col)
        )

    index_cells = F.array(*(cell_key(table, F.lit(0)) for table in probe_masks))
    query_cells = (
        F.transform(F.lit(masks), partial(cell_key, table))
        for table, masks in probe_masks.items()
    )
    index_df = index.rows.select("*", F.inline(index_cells))
    query_df = queries.select("*", F.inline(F.array_distinct(F.concat(*query_cells))))
    # The cell count is bounded by the number of substring values: 262,144 across all tables.
    counts = materialize(
        count_buckets(index_df, "shards").join(
            count_buckets(query_df, "blocks"), _CELL_KEY_COLUMNS
        )
    )
    # Re-alias the columns for each side, because shared columns are ambiguous in a cogroup.
    return [
        df.join(F.broadcast(counts.toDF(*counts.columns)), _CELL_KEY_COLUMNS)
        for df in (index_df, query_df)
    ]


def _nearest_in_shard(
    shard: pa.Table, query_block: pa.Table, k: int, radius: int | None
) -> pa.Table:
    results = [
        [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)]
    ]
    if len(shard) and len(query_block):
        ids = shard["vec_id"].to_numpy()
        codes = shard["code"].to_numpy()
        vectors = _to_matrix(shard)
        multi_index = None if radius is None else MultiIndex(codes, radius)
        table = shard["table"][0].as_py() if "table" in shard.column_names else None
        queries = zip(
            query_block["vec_id"].to_numpy(),
            query_block["code"].to_numpy(),
            _to_matrix(query_block),
        )
        for query_id, code, vector in queries:
            candidates = (
                multi_index.within_radius(code) if multi_index else np.arange(len(ids))
            )
            candidates = candidates[ids[candidates] != query_id]
            if table is not None:
                # A row is in every hash table; emit it only from the first match to avoid duplicates.
                candidates = candidates[
                    find_first_matching_table(codes[candidates] ^ code, radius) == table
                ]
            diffs = vectors[candidates]
            diffs -= vector
            scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            if len(candidates) > k:
                is_top_k = scores <= np.partition(scores, k - 1)[k - 1]
                candidates = candidates[is_top_k]
                scores = scores[is_top_k]
            top_k = np.lexsort((ids[candidates], scores))[:k]
            code_distances = np.bitwise_count(
                (codes[candidates[top_k]] ^ code).view(np.uint64)
            )
            results.append(
                [
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    scores[top_k],
                    code_distances,
                ]
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, ["query_id", "vec_id", "score", "code_distance"])
