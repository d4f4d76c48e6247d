"""Test hard negative mining against brute-force integer scoring. All vectors are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.llm.corpus import stored
from tests.support.comparison import to_multiset
from tests.support.sessions import create_df, written_plans
from vulnlake.llm.angles import (
    MAX_SCORE,
    Points,
    WindowSearch,
    compute_angles,
    fit_reference_directions,
    compute_score_bounds,
)
from vulnlake.llm.angular_index import (
    IndexLayout,
    build_angular_index,
    overlapping_cells,
)
from vulnlake.llm.hard_negatives import mine_hard_negatives

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_triples(rows, anchor_stride):
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label, *(embedding or ())):
            if all(map(math.isfinite, embedding)):
                valid_rows[vec_id] = label, [
                    math.floor(256 * float(np.float32(x))) for x in embedding
                ]
    triples = Counter()
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        label, vector = valid_rows[anchor]
        scores = {
            vec_id: max(
                min(sum(x * y for x, y in zip(vector, other)), MAX_SCORE), -MAX_SCORE
            )
            for vec_id, (_, other) in valid_rows.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            candidate for candidate in ranked if valid_rows[candidate][0] == label
        ][:5]:
            pos_score = scores[positive]
            negatives = [
                candidate
                for candidate in ranked
                if valid_rows[candidate][0] != label
                and 50 * pos_score <= 100 * scores[candidate] <= 95 * pos_score
            ]
            for rank, negative in enumerate(negatives[:3], 1):
                triples[
                    anchor, positive, rank, negative, pos_score, scores[negative]
                ] += 1
    return triples


def mine_triples(vectors, anchor_stride, **options):
    index = build_angular_index(vectors, **options)
    return to_multiset(
        mine_hard_negatives(index, vectors.filter(F.col("vec_id") % anchor_stride == 0))
    )


def make_clustered_vectors(n_vectors, n_clusters, dim, noise_std):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(n_clusters, dim))
    vectors = (
        centers[np.arange(n_vectors) % n_clusters]
        + rng.normal(size=(n_vectors, dim)) * noise_std
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_points(vectors, directions):
    ids = np.arange(len(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    return Points(ids, ids * 0, vectors, norms, compute_angles(vectors, directions))


@settings(max_examples=400, deadline=None, database=None)
@given(
    arrays(np.int64, (6, 3), elements=st.integers(-3, 3) | st.integers(-(10**7), 10**7))
)
def test_score_bounds_contain_all_scores(int_vectors):
    vectors = np.concatenate([int_vectors, int_vectors + 1, -int_vectors]).astype(float)
    points = make_points(vectors, fit_reference_directions(vectors[:3], 2))
    scores = vectors @ vectors.T
    for point_sets in (points.each(), points.together()):
        lower, upper = compute_score_bounds(
            points.norms, points.angles[:, None], point_sets
        )
        assert (lower <= scores).all() and (scores <= upper).all()


def test_sample_matches_reference_without_cross_join(spark, sample_dir):
    rows = [tuple(row.values()) for row in stored(sample_dir, "embeddings")]
    with written_plans() as plans:
        assert (
            mine_triples(create_df(spark, VECTOR_SCHEMA, rows), 50)
            == reference_triples(rows, 50)
            != {}
        )
    assert not any("NestedLoop" in plan or "Cartesian" in plan for plan in plans)


def test_skewed_cell_of_duplicate_vectors_with_small_tasks(spark):
    vectors = make_clustered_vectors(900, 5, 4, 0.5) * np.linspace(0.5, 2, 900)[:, None]
    vectors[::3] = vectors[450]
    rows = [
        (vec_id, vector.tolist(), vec_id % 4)
        for vec_id, vector in enumerate(vectors, -100)
    ]
    layout = IndexLayout(task_components=200, sample_components=400)
    assert mine_triples(
        create_df(spark, VECTOR_SCHEMA, rows), 5, layout=layout
    ) == reference_triples(rows, 5)


def test_handles_edge_case_rows_and_extra_columns(spark):
    regular_rows = [
        (100 + i, vector.tolist(), i % 2)
        for i, vector in enumerate(make_clustered_vectors(30, 2, 3, 1))
    ]
    edge_case_rows = [
        *(
            (1, None, 0),
            (2, [1.0, None, 1.0], 0),
            (3, [1.0, 1.0, 1.0], None),
            (None, [1.0], 0),
        ),
        *((4, [math.nan, 1.0, 1.0], 0), (5, [math.inf, 1.0, 1.0], 1)),
        *((6, [0.0, 0.0, 0.0], 0), (7, [], 1), (8, [1.0], 0), (9, [0.5] * 7, 1)),
        *(
            (10, [-1e-30, 1e-30, 1.0], 2),
            (11, [-1.0, -1.0, -1.0], 2),
            (12, [1.0, 0.0, 0.0], 3),
        ),
        *((13, [3e6, 0.7, 0.1], 4), (14, [3e6, 0.3, 0.9], 4), (15, [2e6, 0.9, 0.2], 5)),
        *(
            (16, [3e38, 1.0, 1.0], 4),
            (17, [-3e38, 1.0, 1.0], 4),
            (18, [1e14, 1.0, 1.0], 0),
        ),
    ]
    rows = [*regular_rows, *edge_case_rows, *regular_rows[:10]]
    extra_columns = (
        F.lit(1).alias(name)
        for name in ("vector", "cell", "score", "rank", "row", "a.b")
    )
    assert mine_triples(
        create_df(spark, VECTOR_SCHEMA, rows).select("*", *extra_columns), 1
    ) == reference_triples(rows, 1)


@pytest.mark.parametrize("rows", [[], [(0, [], 1)]], ids=["empty", "alone"])
def test_too_few_rows_yield_no_triples(spark, rows):
    assert mine_triples(create_df(spark, VECTOR_SCHEMA, rows), 1) == {}


def test_anchors_probe_only_cells_overlapping_score_window(spark):
    rows = [
        (i, vector.tolist(), 0)
        for i, vector in enumerate(make_clustered_vectors(4000, 40, 64, 0.1))
    ]
    index = build_angular_index(
        create_df(spark, VECTOR_SCHEMA, rows), layout=IndexLayout(cell_rows=100)
    )
    score_windows = {
        "lows": F.array(F.lit(2**15).cast("long")),
        "highs": F.array(F.lit(MAX_SCORE)),
    }
    cell_counts = index.rows.withColumns(score_windows).select(
        F.size(overlapping_cells(index)).alias("cells")
    )
    assert len(index.directions) == 40
    assert 1 <= cell_counts.select(F.avg("cells")).first()[0] < 2


def test_window_search_prunes_rows_by_score_bounds():
    vectors = np.floor(256 * make_clustered_vectors(20_000, 20_000, 3, 0))
    points = make_points(vectors, fit_reference_directions(vectors, 3))
    search = WindowSearch(
        points.at([0]), np.array([[50_000]]), np.array([[60_000]]), 3, True
    )
    search.scan(points)
    scores = vectors @ vectors[0]
    assert (
        search.found()[3].tolist() == sorted(scores[scores <= 60_000], reverse=True)[:3]
    )
    n_in_window = np.count_nonzero((scores >= 50_000) & (scores <= 60_000))
    assert search.pairs_scored < 1.2 * n_in_window < len(vectors) / 10
