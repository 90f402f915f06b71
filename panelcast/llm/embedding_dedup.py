"""Exact cosine similarity self-join on vectors using the epsilon grid order (Böhm et al., 2001).

For unit vectors, a cosine threshold is equivalent to a Euclidean distance, epsilon. Vectors are sorted by their cell
in a grid of that width over the top principal axes. A pair of intervals in this order is pruned if their cells are
too far apart, and split recursively otherwise. Spark recurses down to block pairs, and each task continues from there.

A block appears in many pairs, so it is written once to shared storage and only the block ids are shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    group_exact_duplicates,
    with_components,
)
from panelcast.llm.prefix_sums import with_prefix_sums
from panelcast.llm.texts import arrow_schema
from panelcast.runtime import (
    checkpoint_dataframe,
    scratch_path,
    ship_package,
    estimate_num_partitions,
)
from panelcast.sources import files, task_files

FAN_OUT = 16
"""Number of sub-intervals Spark splits an interval of blocks into at each level."""

MAX_AXIS_WIDTH = 1024
"""Maximum number of dimensions used for PCA. This bounds the covariance matrix size without missing any links."""

LEAF_ROWS = 512
"""Intervals with at most this many rows are compared in a single matrix multiplication."""

SKETCH_DIM_RATIO = 0.36
"""Fraction of the principal axes used to prefilter vector pairs. Few false positives remain at this ratio."""

PAIRS_PER_TASK = 1024


@dataclass(frozen=True)
class GridSettings:
    """Cosine similarity threshold and tuning options. ``n_axes`` and ``block_rows`` never affect the result."""

    threshold: float = 0.95
    n_axes: int = 8
    block_rows: int = 4096

    @property
    def epsilon(self) -> float:
        """Maximum distance between linked unit vectors, padded so that rounding errors cannot drop a link."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-6


def embedding_dedup(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: GridSettings = GridSettings(),
) -> DataFrame:
    """Flag near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors are linked if their double-precision cosine similarity is at least the threshold; no such pair is
    missed. ``component_id`` is the smallest id in the connected component, and only that vector is marked ``kept``.
    The grid only prunes pairs when the vectors span several cells. Vectors distributed uniformly over many dimensions
    are all compared pairwise, at least on their top principal axes.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Rows with a null id are dropped, and duplicate ids are reduced to their
    maximum vector. Empty input returns an empty DataFrame.
    """
    if not -1 <= settings.threshold <= 1:
        raise ValueError("The threshold must be a cosine.")
    ship_package(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    cleaned = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.when(is_valid, vector).alias("vector"),
    )
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("first", "second"))
    )
    items = checkpoint_dataframe(
        cleaned.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("fingerprint", F.when(F.col("vector").isNotNull(), fingerprint))
    )
    dup_groups = group_exact_duplicates(items, "vec_id")
    nodes = items.select(F.col("vec_id").alias("node"), "vector").join(
        dup_groups.drop("fingerprint"), "node"
    )
    dim_counts = (
        nodes.groupBy(F.size("vector")).count().where(F.col("count") > 1).collect()
    )
    link_stats = [
        _similarity_join(nodes.where(F.size("vector") == dim), dim, n_nodes, settings)
        for dim, n_nodes in dim_counts
    ]
    empty_stats = dup_groups.select(
        "node", F.col("copies").alias("n_links"), F.col("node").alias("anchor")
    ).limit(0)
    result = with_components(
        items.drop("vector"),
        "vec_id",
        dup_groups,
        reduce(DataFrame.union, link_stats, empty_stats),
    )
    return result.select("vec_id", "n_links", "component_id", "kept")


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as matrix rows, each scaled by a power of two to avoid overflow while preserving cosines."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(nodes: DataFrame, dim: int, n_axes: int) -> np.ndarray:
    """Return the top eigenvectors of the normalized vectors' covariance as columns, for the grid and sketches."""
    width = min(dim, MAX_AXIS_WIDTH)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.column_stack(
                [
                    _l2_normalize(_to_scaled_matrix(batch["vector"]))[:, :width],
                    np.ones(len(batch)),
                ]
            )
            sums += rows.T @ rows
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    entries = (
        nodes.select("vector")
        .mapInArrow(compute_moments, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    sums = (
        entries.toArrow().sort_by("entry")[1].to_numpy().reshape(width + 1, width + 1)
    )
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][
        :, : max(n_axes, int(SKETCH_DIM_RATIO * width))
    ]


def _project_vectors(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return _l2_normalize(vectors)[:, : len(axes)] @ axes


def _similarity_join(
    nodes: DataFrame, dim: int, n_nodes: int, settings: GridSettings
) -> DataFrame:
    """Compute link statistics for nodes whose vectors all have dimension ``dim``."""
    spark = nodes.sparkSession
    axes = _compute_principal_axes(nodes, dim, settings.n_axes)
    grid_axes = axes[:, : settings.n_axes]
    output_schema = arrow_schema(LINK_STATS_SCHEMA)
    cell_cols = [f"cell_{axis}" for axis in range(grid_axes.shape[1])]
    block_dir = files.qualify_path(spark, scratch_path(spark, "vector-blocks"))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(
                _project_vectors(_to_scaled_matrix(batch["vector"]), grid_axes)
                / settings.epsilon
            ).astype(np.int32)
            yield pa.record_batch([batch["node"], *cells.T], ["node", *cell_cols])

    def write_block(table):
        with task_files.creating(f"{block_dir}/{table['block'][0].as_py()}") as stream:
            stream.write(
                pickle.dumps(
                    _Block.of(table.sort_by("rank_before"), axes, len(cell_cols))
                )
            )
        return table.select(["block"])[:1]

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(2)
        def load_block(block_id: int) -> _Block:
            return pickle.loads(task_files.read(f"{block_dir}/{block_id}"))

        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            left = load_block(pair["left"])
            right = left if pair["left"] == pair["right"] else load_block(pair["right"])
            yield pa.record_batch(
                _compare_blocks(left, right, settings).rows(), schema=output_schema
            )

    node_cells = checkpoint_dataframe(
        nodes.mapInArrow(
            assign_cells, ", ".join(["node long", *(f"{c} int" for c in cell_cols)])
        )
    )
    ranked = with_prefix_sums(node_cells, [], [*cell_cols, "node"], {"rank": F.lit(1)})
    ranked = checkpoint_dataframe(
        ranked.withColumn("block", F.expr(f"rank_before div {settings.block_rows}"))
    )
    n_blocks = (
        nodes.join(ranked.drop(*cell_cols), "node")
        .groupBy("block")
        .applyInArrow(write_block, "block long")
        .count()
    )
    pairs = checkpoint_dataframe(
        find_candidate_block_pairs(ranked, cell_cols, n_blocks)
    )
    # A pair is only two ids but is expensive to process, so Spark cannot size these partitions by bytes.
    n_tasks = max(
        estimate_num_partitions(spark), math.ceil(pairs.count() / PAIRS_PER_TASK)
    )
    return (
        pairs.repartitionByRange(n_tasks, "left", "right")
        .sortWithinPartitions("left")
        .mapInArrow(compare_pairs, LINK_STATS_SCHEMA)
    )


def find_candidate_block_pairs(
    ranked: DataFrame, cell_cols: list[str], n_blocks: int
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) whose cell ranges overlap or are adjacent on every axis."""

    def explode_children(interval_col: str) -> Column:
        return F.explode(
            F.sequence(
                F.col(interval_col) * FAN_OUT, (F.col(interval_col) + 1) * FAN_OUT - 1
            )
        )

    bounding_box = F.array(
        *(F.struct(F.min(c).alias("low"), F.max(c).alias("high")) for c in cell_cols)
    )
    gaps = F.zip_with(
        "left_box",
        "right_box",
        lambda a, b: F.greatest(a["low"] - b["high"], b["low"] - a["high"]),
    )
    pairs = ranked.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    spans = [1]
    while spans[0] * FAN_OUT < n_blocks:
        spans.insert(0, spans[0] * FAN_OUT)
    for span in spans:
        boxes = ranked.groupBy(F.expr(f"block div {span}")).agg(bounding_box)
        for side in ("left", "right"):
            pairs = pairs.withColumn(side, explode_children(side)).join(
                boxes.toDF(side, f"{side}_box"), side
            )
        pairs = pairs.where(
            (F.col("left") <= F.col("right")) & (F.array_max(gaps) <= 1)
        ).select("left", "right")
    return pairs


class _Interval(NamedTuple):
    """A row range of a block with its bounding box on the grid axes, split into ``halves`` above ``LEAF_ROWS``."""

    rows: slice
    low: np.ndarray
    high: np.ndarray
    halves: list[_Interval]

    @classmethod
    def of(cls, coordinates: np.ndarray, start: int, stop: int) -> _Interval:
        points = coordinates[start:stop]
        mid = (start + stop) // 2
        halves = (
            [cls.of(coordinates, start, mid), cls.of(coordinates, mid, stop)]
            if len(points) > LEAF_ROWS
            else []
        )
        return cls(slice(start, stop), points.min(axis=0), points.max(axis=0), halves)


class _Block(NamedTuple):
    """A contiguous range of vectors in grid order.

    A sketch holds a unit vector's top principal coordinates and the norm of the residual. By the Cauchy-Schwarz
    inequality, the dot product of two sketches is an upper bound on the cosine similarity of their vectors.
    """

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    sketches: np.ndarray
    whole: _Interval

    @classmethod
    def of(cls, table: pa.Table, axes: np.ndarray, n_grid_axes: int) -> _Block:
        vectors = _to_scaled_matrix(table["vector"])
        coordinates = _project_vectors(vectors, axes)
        # Add a small tolerance so that rounding errors cannot underestimate the residual.
        residual_norms = np.sqrt(
            (1 - np.square(coordinates).sum(axis=1)).clip(0) + 1e-12
        )
        return cls(
            nodes=table["node"].to_numpy(),
            copies=table["copies"].to_numpy(),
            vectors=vectors,
            norms=np.linalg.norm(vectors, axis=1),
            sketches=np.column_stack([coordinates, residual_norms]).astype(np.float32),
            whole=_Interval.of(coordinates[:, :n_grid_axes], 0, len(table)),
        )


def _find_candidate_intervals(
    left: _Block, right: _Block, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals whose bounding boxes are within ``epsilon`` of each other."""
    stack = [(left.whole, right.whole)]
    while stack:
        first, second = stack.pop()
        gaps = np.maximum(first.low - second.high, second.low - first.high)
        if (left is right and first.rows.start >= second.rows.stop) or np.linalg.norm(
            gaps.clip(0)
        ) > epsilon:
            continue
        if first.halves or second.halves:
            stack += [
                (a, b)
                for a in first.halves or [first]
                for b in second.halves or [second]
            ]
        else:
            yield first.rows, second.rows


def _compare_blocks(
    left: _Block, right: _Block, settings: GridSettings
) -> LinkAccumulator:
    """Find links by prefiltering on sketches, allowing for worst-case rounding, then verifying on full vectors."""
    links = LinkAccumulator(left.nodes, left.copies, right.nodes, right.copies)
    sketch_threshold = (
        settings.threshold - (left.sketches.shape[1] + 4) * np.finfo(np.float32).eps
    )
    for left_slice, right_slice in _find_candidate_intervals(
        left, right, settings.epsilon
    ):
        upper_bounds = left.sketches[left_slice] @ right.sketches[right_slice].T
        if len(
            candidates := np.flatnonzero(upper_bounds.max(axis=1) >= sketch_threshold)
        ):
            rows = left_slice.start + candidates
            columns = right_slice.start + np.flatnonzero(
                upper_bounds[candidates].max(axis=0) >= sketch_threshold
            )
            cosines = (
                left.vectors[rows]
                @ right.vectors[columns].T
                / np.outer(left.norms[rows], right.norms[columns])
            )
            row_idx, col_idx = np.nonzero(
                (cosines >= settings.threshold)
                & (left is not right or rows[:, None] < columns)
            )
            links.add(rows[row_idx], columns[col_idx])
    return links
