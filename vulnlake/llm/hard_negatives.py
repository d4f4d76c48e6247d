"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A negative that scores as high as the positive is likely to be mislabelled, and one that scores far
lower gives no training signal. Negatives are therefore selected from a score window relative to
each positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.llm.angles import MAX_SCORE
from vulnlake.llm.angular_index import AngularIndex, overlapping_cells, search_windows
from vulnlake.session import materialize, release_materialized


def mine_hard_negatives(
    index: AngularIndex,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Return the top negatives within the score window of each anchor's top positives.

    A score is an exact integer inner product, clamped to the range of a long. Candidates are ranked
    by descending score, with ties broken by ascending ID. If fewer rows exist than requested, all
    are returned. A positive without negatives, such as any with a score below 0, produces no rows.

    Args:
        index: The index of all vectors. See its builder for how invalid rows are handled.
        anchors: The anchors' ``vec_id`` values. Duplicates and IDs not in the index are ignored.
        n_positives: Number of other rows with the same label to select per anchor.
        n_negatives: Number of rows with a different label to select per positive.
        percent_range: Inclusive bounds on a negative's score, as a percentage of its positive's.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    anchor_ids = anchors.select("vec_id").distinct()
    anchor_rows = materialize(index.rows.join(anchor_ids, "vec_id", "left_semi"))
    positives = materialize(_find_positives(index, anchor_rows, n_positives))

    def scale_score(positive: Column, percent: int) -> Column:
        return positive["score"].cast("decimal(19)") * percent / 100

    min_percent, max_percent = percent_range
    score_bounds = {
        "lows": F.transform(
            "positives",
            lambda positive: F.ceil(scale_score(positive, min_percent)).cast("long"),
        ),
        "highs": F.transform(
            "positives",
            lambda positive: F.floor(scale_score(positive, max_percent)).cast("long"),
        ),
    }
    queries = anchor_rows.join(
        positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )
    queries = queries.withColumns(score_bounds).withColumn(
        "cells", overlapping_cells(index)
    )
    candidates = search_windows(index, queries, n_negatives, same_label=False)
    release_materialized(anchor_rows)
    return (
        positives.select(
            "anchor_id", F.posexplode("positives").alias("window", "positive")
        )
        .join(_take_top_k(candidates, n_negatives), ["anchor_id", "window"])
        .select(
            "anchor_id",
            F.col("positive.vec_id").alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            F.col("positive.score").alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )


def _find_positives(index: AngularIndex, anchors: DataFrame, k: int) -> DataFrame:
    """Return each ``anchor_id`` with an array of its top ``k`` ``positives``.

    The anchor's own cell is searched first. The k-th best score there, if any, is the lower bound
    for searching the other cells.
    """

    def with_min_score(df: DataFrame, min_score: Column) -> DataFrame:
        return df.withColumns(
            {"lows": F.array(min_score), "highs": F.array(F.lit(MAX_SCORE))}
        )

    lowest_score = F.lit(-MAX_SCORE)
    same_cell_queries = with_min_score(anchors, lowest_score).withColumn(
        "cells", F.array("cell")
    )
    same_cell_matches = search_windows(index, same_cell_queries, k, same_label=True)
    kth_scores = (
        _take_top_k(same_cell_matches, k)
        .filter(F.col("rank") == k)
        .select("anchor_id", "score")
    )
    anchors_with_bound = anchors.join(
        kth_scores.toDF("vec_id", "score"), "vec_id", "left"
    )
    other_cell_queries = with_min_score(
        anchors_with_bound, F.coalesce("score", lowest_score)
    ).withColumn("cells", F.array_except(overlapping_cells(index), F.array("cell")))
    other_cell_matches = search_windows(index, other_cell_queries, k, same_label=True)
    positives_agg = F.collect_list(F.struct("vec_id", "score")).alias("positives")
    return (
        _take_top_k(same_cell_matches.union(other_cell_matches), k)
        .groupBy("anchor_id")
        .agg(positives_agg)
    )


def _take_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
