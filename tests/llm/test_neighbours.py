"""Test nearest neighbour search against brute-force pairwise distances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import stored
from tests.support.sessions import (
    get_executed_plan,
    create_df,
    settings,
    count_shuffled_rows,
)
from vulnlake.llm.binary_codes import BinaryEncoder, MultiIndex, fit_binary_encoder
from vulnlake.llm.neighbours import (
    build_index,
    calibrate_radius,
    exact_neighbours,
    compute_recall,
    nearest_neighbours,
    neighbours_within_radius,
)
from vulnlake.llm.queries import embedding_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def collect_ranked_results(df):
    return sorted(
        map(tuple, df.select("query_id", "rank", "vec_id", "score").collect())
    )


def brute_force_neighbours(matrix, query_id, k):
    candidate_ids = (i for i in range(len(matrix)) if i != query_id)
    return sorted((math.dist(matrix[query_id], matrix[i]), i) for i in candidate_ids)[
        :k
    ]


@pytest.mark.parametrize("size", [1, 300, 70_000])
@pytest.mark.parametrize("radius", [0, 3, 11, 26, 64])
def test_multi_index_finds_all_codes_within_hamming_radius(size, radius):
    rng = np.random.default_rng(size)
    bits = rng.random((size, 64)) < rng.random((size, 1))
    codes = np.packbits(bits, axis=1).view(np.int64).ravel()
    index = MultiIndex(codes, radius)
    for code in codes[:8]:
        expected = np.flatnonzero(
            np.bitwise_count((codes ^ code).view(np.uint64)) <= radius
        )
        assert index.within_radius(code).tolist() == expected.tolist()


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(1).standard_normal((2000, 64)) * np.geomspace(
        1, 0.05, 64
    )

    def mean_abs_projection(encoder):
        return np.abs((sample - encoder.center) @ encoder.planes).mean()

    fitted = fit_binary_encoder(sample)
    random_rotation = np.linalg.qr(np.random.default_rng(2).standard_normal((64, 64))).Q
    assert np.allclose(fitted.planes.T @ fitted.planes, np.eye(64))
    assert mean_abs_projection(fitted) > 1.02 * mean_abs_projection(
        BinaryEncoder(fitted.center, random_rotation)
    )


def test_recall_on_sample_data(spark, large_sample_dir):
    matrix = [row["embedding"] for row in stored(large_sample_dir, "embeddings")]
    rows = collect_ranked_results(embedding_neighbours(spark, large_sample_dir))
    query_ids = range(0, len(matrix), 100)
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    distances = [
        math.dist(matrix[query_id], matrix[vec_id]) for query_id, _, vec_id, _ in rows
    ]
    assert [row[3] for row in rows] == pytest.approx(distances, rel=1e-14)
    ground_truth = {
        (q, i) for q in query_ids for _, i in brute_force_neighbours(matrix, q, 10)
    }
    assert len(ground_truth & {(row[0], row[2]) for row in rows}) >= 0.9 * len(
        ground_truth
    )


def test_clustered_vectors_across_shards_and_blocks_calibrate_to_small_radius(spark):
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((30, 80))
    matrix = (
        np.repeat(centers, 20, axis=0) + rng.standard_normal((600, 80)) / 10
    ).tolist()
    vectors = create_df(spark, VECTOR_SCHEMA, list(enumerate(matrix)))
    index = build_index(vectors, shard_values=80 * 50)
    queries = vectors.filter("vec_id % 4 = 0")
    ground_truth = exact_neighbours(index, queries, 5)
    assert [row[2] for row in collect_ranked_results(ground_truth)] == [
        i
        for query_id in range(0, 600, 4)
        for _, i in brute_force_neighbours(matrix, query_id, 5)
    ]
    radius = calibrate_radius(index, 5)
    assert radius < 8
    assert (
        compute_recall(nearest_neighbours(index, queries, 5, radius), ground_truth)
        >= 0.9
    )


def make_clustered_vectors(n_vectors):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((n_vectors // 20, 64))
    return np.repeat(centers, 20, axis=0) + rng.standard_normal((n_vectors, 64)) / 10


@pytest.mark.parametrize("radius", [1, 5])
def test_cell_search_returns_each_row_within_radius_once_despite_duplicates(
    spark, radius
):
    matrix = make_clustered_vectors(900)
    matrix[::3] = matrix[0]
    ids = np.append(np.arange(900), 1)
    vectors = create_df(
        spark, VECTOR_SCHEMA, [(int(i), matrix[i].tolist()) for i in ids]
    )
    index = build_index(vectors, shard_values=64 * 15)
    codes = index.coder(matrix).view(np.uint64)
    expected = []
    for query_id in range(0, 900, 5):
        candidate_ids = ids[
            (np.bitwise_count(codes[ids] ^ codes[query_id]) <= radius)
            & (ids != query_id)
        ]
        top_k = sorted(
            (math.dist(matrix[query_id], matrix[i]), i) for i in candidate_ids
        )[:12]
        expected += [(query_id, rank, i) for rank, (_, i) in enumerate(top_k, 1)]
    result = neighbours_within_radius(
        index, vectors.filter("vec_id % 5 = 0"), 12, radius
    )
    assert "cell" in get_executed_plan(result)
    assert [row[:3] for row in collect_ranked_results(result)] == expected


def test_shuffle_size_scales_linearly_with_clustered_rows_and_queries(spark):
    def measure_shuffle(n_vectors):
        vectors = create_df(
            spark,
            VECTOR_SCHEMA,
            list(enumerate(make_clustered_vectors(n_vectors).tolist())),
        )
        index = build_index(vectors, shard_values=64 * 40)
        queries = vectors.filter("vec_id % 5 = 0")
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            result = neighbours_within_radius(index, queries, 5, radius=4)
            assert result.toArrow().num_rows > 0.8 * n_vectors
        return count_shuffled_rows(result)

    assert measure_shuffle(10_000) < 15 * measure_shuffle(1000)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (1, [-9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = create_df(spark, VECTOR_SCHEMA, rows).withColumns(
        {"code": F.lit("x"), "score": F.lit("y")}
    )
    queries = vectors.filter("vec_id NOT IN (2, 3)")
    index = build_index(vectors)
    assert index.other_lengths == 1
    assert collect_ranked_results(nearest_neighbours(index, queries, radius=30)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 10.0),
        (1, 1, 0, 10.0),
        (1, 2, 0, 10.0),
        (1, 3, 2, math.sqrt(104)),
        (1, 4, 3, math.sqrt(104)),
    ]


def test_empty_table_returns_no_neighbours(spark):
    vectors = create_df(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(build_index(vectors), vectors).count() == 0
