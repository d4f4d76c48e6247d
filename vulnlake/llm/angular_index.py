"""Exact range search for rows whose integer inner product with an anchor is in given score windows.

Each row is assigned to the *cell* of its nearest reference direction and stored with its norm and
its angles to the cell's *pivots*: that direction and its nearest neighbours. The bounds from
:mod:`vulnlake.llm.angles` then prune at three levels: cells, rings within a cell, and individual
rows. An anchor is only compared with those whose score bounds overlap its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.angles import (
    AngularBounds,
    Points,
    WindowSearch,
    compute_angles,
    overlaps,
    fit_reference_directions,
    compute_score_bounds,
)
from vulnlake.llm.sampling import sample_by_hash
from vulnlake.session import materialize, release_materialized

_NUM_PIVOTS = 3
_MIN_CELLS = 8
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IndexLayout:
    """Index partitioning settings. They affect search cost but never the results.

    Attributes:
        cell_rows: Target number of rows per cell. Each cell has one reference direction.
        max_cells: Maximum number of cells, capped because the directions ship with every task.
        sample_components: Size of the sample used to fit the directions, in vector components.
        task_components: Approximate limit on vector components per task, applied separately to
            rows and anchors.
    """

    cell_rows: int = 1024
    max_cells: int = 1024
    sample_components: int = 1 << 20
    task_components: int = 1 << 21


@dataclass(frozen=True)
class AngularIndex:
    """Materialised index rows and their bounded-size cell metadata.

    Attributes:
        rows: ``vec_id``, ``label``, the integer ``vector``, its ``cell``, ``norm`` and ``angles``.
        directions: The reference direction of each cell.
        pivots: Indices of the directions that each cell's angles are measured against.
        extents: Norm and angle bounds of each cell.
        sizes: Row count of each cell.
        task_rows: Approximate limit per task, applied separately to rows and anchors.
    """

    rows: DataFrame
    directions: np.ndarray
    pivots: np.ndarray
    extents: AngularBounds
    sizes: np.ndarray
    task_rows: int


def build_angular_index(
    vectors: DataFrame, scale: float = 256, layout: IndexLayout = IndexLayout()
) -> AngularIndex:
    """Index ``vec_id``, ``label`` and ``embedding`` rows, quantised as ``floor(scale * component)``.

    Rows are dropped if any of the three columns or any component is null, or if the squared norm
    is not a finite double. The rest are deduplicated by ID, keeping the smallest by label and then
    embedding. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored,
    and an empty input produces an index that returns no matches.
    """

    def quantize(component: Column) -> Column:
        scaled = component * scale
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    embedding = F.col("embedding").cast("array<double>").alias("embedding")
    squared_norm = F.aggregate(
        embedding, F.lit(0.0), lambda acc, x: acc + F.pow(x * scale, 2)
    )
    valid_df = materialize(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"
        )
        .dropna()
        .filter(squared_norm < float("inf"))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", embedding)).alias("row"))
        .select(
            "vec_id",
            "row.label",
            F.transform("row.embedding", quantize).alias("vector"),
        )
    )
    row_count, dim = valid_df.select(F.count("*"), F.max(F.size("vector"))).first()
    dim = dim or 1
    sample = sample_by_hash(
        valid_df, "vec_id", max(layout.sample_components // dim, 1), row_count
    )
    num_cells = min(max(row_count // layout.cell_rows, _MIN_CELLS), layout.max_cells)
    directions = fit_reference_directions(
        _to_padded_matrix(sample.toArrow()["vector"], dim), num_cells
    )
    pivots = np.argsort(-directions @ directions.T, axis=1)[:, :_NUM_PIVOTS]

    def assign_cells(batch: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(batch, dim)
        angles = compute_angles(matrix, directions)
        cell = angles.argmin(axis=1).astype(np.int32)
        pivot_angles = np.take_along_axis(angles, pivots[cell], axis=1)
        columns = (
            cell,
            np.linalg.norm(matrix, axis=1),
            _lists(pivot_angles, np.ones(pivot_angles.shape, bool)),
        )
        return pa.StructArray.from_arrays(columns, ["cell", "norm", "angles"])

    assignment = _apply_batched_udf(
        assign_cells, "struct<cell: int, norm: double, angles: array<float>>", "vector"
    )
    rows = materialize(valid_df.select("*", F.inline(F.array(assignment))))
    release_materialized(valid_df)
    task_rows = max(layout.task_components // dim, 1)
    return AngularIndex(
        rows, directions, pivots, *_compute_cell_bounds(rows, pivots.shape), task_rows
    )


def overlapping_cells(index: AngularIndex) -> Column:
    """Return the cells where ``vector`` may score within any window from ``lows`` to ``highs``."""
    directions = index.directions
    pivots = index.pivots
    extents = index.extents
    sizes = index.sizes

    def find_candidate_cells(anchors: pa.StructArray) -> pa.Array:
        vectors, lows, highs = anchors.flatten()
        matrix = _to_padded_matrix(vectors, directions.shape[1])
        angles = compute_angles(matrix, directions)[:, pivots]
        bounds = compute_score_bounds(np.linalg.norm(matrix, axis=1), angles, extents)
        is_candidate = overlaps(bounds, *_pad_windows(lows, highs)) & (sizes > 0)
        return _lists(np.indices(is_candidate.shape, np.int32)[1], is_candidate)

    return _apply_batched_udf(
        find_candidate_cells, "array<int>", F.struct("vector", "lows", "highs")
    )


def search_windows(
    index: AngularIndex, anchors: DataFrame, top_k: int, *, same_label: bool
) -> DataFrame:
    """Return candidates that include the first ``top_k`` rows of each window, by score and then ID.

    A cell's rows are split into shards and the anchors routed to it into blocks, so task size
    stays bounded even for skewed cells. The result is materialised.

    Args:
        index: The index to search.
        anchors: ``vec_id``, ``label`` and ``vector`` as in the index, the inclusive window bounds
            ``lows`` and ``highs``, and the ``cells`` to search.
        top_k: Maximum number of rows that a task returns per window.
        same_label: If true, a row's label must equal its anchor's. If false, it must differ.

    Returns:
        ``anchor_id``, the zero-based ``window`` index, and the row's ``vec_id`` and ``score``.
    """
    directions = index.directions
    pivots = index.pivots
    dim = index.directions.shape[1]

    def search_group(key: tuple, anchor_block: pa.Table, rows: pa.Table) -> pa.Table:
        cell_pivots = directions[pivots[key[0].as_py()]]
        labels = anchor_block["label"].unique()

        def to_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
            label_codes = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
            return (
                table["vec_id"].to_numpy(),
                label_codes,
                _to_padded_matrix(table["vector"], dim),
            )

        *ids_and_labels, matrix = to_arrays(anchor_block)
        anchor_coords = np.linalg.norm(matrix, axis=1), compute_angles(
            matrix, cell_pivots
        )
        points = Points(*ids_and_labels, matrix, *anchor_coords)
        search = WindowSearch(
            points,
            *_pad_windows(anchor_block["lows"], anchor_block["highs"]),
            top_k,
            same_label,
        )
        row_coords = rows["norm"].to_numpy(), _to_padded_matrix(
            rows["angles"], len(cell_pivots)
        )
        search.scan(Points(*to_arrays(rows), *row_coords))
        return pa.table(
            list(search.found()), ["anchor_id", "window", "vec_id", "score"]
        )

    routes_df = materialize(
        anchors.select("vec_id", "label", "vector", "lows", "highs", "cells")
    )
    routed_anchors = routes_df.withColumn("cell", F.explode("cells")).drop("cells")
    anchor_counts = np.zeros_like(index.sizes)
    for cell, count in routed_anchors.groupBy("cell").count().collect():
        anchor_counts[cell] = count

    def salt_and_replicate(
        df: DataFrame, row_counts: np.ndarray, other_counts: np.ndarray, *salt_cols: str
    ) -> DataFrame:
        """Hash each row into a salt bucket and replicate it for every bucket of the other side."""
        num_buckets, num_other_buckets = (
            F.get(F.lit(-(-counts // index.task_rows)), "cell")
            for counts in (row_counts, other_counts)
        )
        salt = F.pmod(F.xxhash64("vec_id", "cell"), num_buckets).alias(salt_cols[0])
        other_salts = F.explode(F.sequence(F.lit(0), num_other_buckets - 1)).alias(
            salt_cols[1]
        )
        return df.filter(num_other_buckets > 0).select("*", salt, other_salts)

    group_keys = ["cell", "shard", "block"]
    blocks = salt_and_replicate(
        routed_anchors, anchor_counts, index.sizes, "block", "shard"
    ).groupBy(group_keys)
    shards = salt_and_replicate(
        index.rows, index.sizes, anchor_counts, "shard", "block"
    ).groupBy(group_keys)
    schema = "anchor_id long, window long, vec_id long, score long"
    candidates_df = materialize(
        blocks.cogroup(shards).applyInArrow(search_group, schema)
    )
    release_materialized(routes_df)
    return candidates_df


def _compute_cell_bounds(
    rows: DataFrame, shape: tuple[int, int]
) -> tuple[AngularBounds, np.ndarray]:
    angles = [F.col("angles")[pivot] for pivot in range(shape[1])]
    cell_stats = rows.groupBy("cell").agg(
        F.min("norm"),
        F.max("norm"),
        F.array(*map(F.min, angles)),
        F.array(*map(F.max, angles)),
        F.count("*"),
    )
    extents = AngularBounds(
        *np.zeros((2, shape[0])), *np.zeros((2, *shape), np.float32)
    )
    sizes = np.zeros(shape[0], np.int64)
    for cell, *values in cell_stats.collect():
        for column, value in zip((*extents, sizes), values, strict=True):
            column[cell] = value
    return extents, sizes


def _apply_batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array], ddl: str, column: Column | str
) -> Column:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                yield batch_fn(batch.slice(start, _ROW_BATCH_SIZE))

    return F.arrow_udf(process_batches, ddl)(column)


def _pad_windows(lows: pa.Array, highs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad all anchors to the same number of windows, using the empty window ``[1, 0]``."""
    max_windows = pc.max(pc.list_value_length(lows)).as_py() or 0
    return _to_padded_matrix(lows, max_windows, filler=1), _to_padded_matrix(
        highs, max_windows
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, filler: int = 0
) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width), filler, values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _lists(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[mask])
