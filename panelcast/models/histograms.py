"""Shared gradient boosting primitives: binning, sampling, histogram construction and split finding.

Residuals are quantized to integer multiples of a small step before they are summed. Integer sums are
order-independent, so training produces the same trees regardless of how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from panelcast import defaults
from panelcast.schemas import FEATURES

# A single double packs a row count (in multiples of _PACKED_COUNT_UNIT) and a residual sum, so one
# pass computes both. They remain exact and separable for up to MAX_BLOCK_ROWS rows.
MAX_BLOCK_ROWS = 2**18
_MAX_RESIDUAL_STEPS = 2**16 - 1
_PACKED_COUNT_UNIT = 2.0**35

# Veltkamp splitting factor: keeps 12 significant bits of any value up to QUANTIZATION_LIMIT.
QUANTIZATION_FACTOR = 2.0**41 + 1
QUANTIZATION_LIMIT = 1e30

# Minimum rows per cell at which a joint histogram of two features is faster than two separate histograms.
_ROWS_PER_JOINT_CELL = 2
_CACHE_CHUNK_ROWS = 2**15
_ROWS_PER_PAIR = 8


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient boosting with squared-error loss.

    The model shared across series grows trees concurrently to reduce passes over the data. Each pass starts up to
    ``trees_per_pass`` trees, with their combined learning rate capped at ``rate_per_pass``. If ``trees_per_pass``
    is 0, trees are grown sequentially, as they always are for per-series models.
    """

    n_trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    l1: float = 0.1
    l2: float = 1.0
    patience: int = defaults.EARLY_STOPPING_ROUNDS
    max_bins: int = 64
    seed: int = defaults.SEED
    trees_per_pass: int = 8
    rate_per_pass: float = 0.4

    def __post_init__(self):
        if (
            min(self.n_trees, self.max_depth, self.patience) < 1
            or min(self.l1, self.l2, self.seed) < 0
        ):
            raise ValueError(
                "Trees, depth and patience must be positive, penalties and seed not negative."
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_sample, self.column_sample)
        ):
            raise ValueError(
                "The learning rate and the sampled shares must lie above 0 and up to 1."
            )
        if not 2 <= self.max_bins <= 255:
            raise ValueError("A feature can have 2 to 255 bins.")
        if min(self.trees_per_pass, self.rate_per_pass) < 0:
            raise ValueError("The overlap of trees cannot be negative.")


def quantize(values):
    """Round an array or column to 12 significant bits to bound its cardinality."""
    scaled = values * QUANTIZATION_FACTOR
    return scaled - (scaled - values)


def bin_edges_from_counts(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Compute bin edges from sorted distinct values and their counts.

    Each value is weighted by the square root of its count. This reserves bins for the rare high volumes
    that dominate squared error, which plain quantiles would merge into one bin.
    """
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_weights = np.sqrt(counts).cumsum()
    edge_indices = np.searchsorted(
        cum_weights, np.arange(1, max_bins) * (cum_weights[-1] / max_bins)
    )
    return midpoints[np.unique(np.minimum(edge_indices, len(midpoints) - 1))]


def compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(
        quantize(column.clip(-QUANTIZATION_LIMIT, QUANTIZATION_LIMIT)),
        return_counts=True,
    )
    return bin_edges_from_counts(values, counts, max_bins)


def bin_features(
    columns: Sequence[np.ndarray], bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the bin index for each feature and row: the number of edges at or below the value."""
    return np.array(
        [
            edges.searchsorted(column, "right")
            for column, edges in zip(columns, bin_edges)
        ],
        np.uint8,
    )


def look_up(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``table[..., places]`` for in-range indices. Skipping the bounds check is more than twice as fast."""
    return table.take(places, axis=-1, mode="wrap")


def cache_sized_slices(n_rows: int) -> Iterator[slice]:
    """Yield row slices small enough to stay in the CPU cache between array operations."""
    return (
        slice(start, start + _CACHE_CHUNK_ROWS)
        for start in range(0, n_rows, _CACHE_CHUNK_ROWS)
    )


def gather_add(totals: np.ndarray, table: np.ndarray, places: np.ndarray) -> None:
    """Compute ``totals += table[places]`` without allocating full-length temporary arrays.

    Large uint8 index arrays are read two indices at a time, using a lookup table of all value pairs.
    """
    if places.dtype == np.uint8 and len(places) >= _ROWS_PER_PAIR * len(table) ** 2:
        pairs = np.empty((len(table), 256, 2))
        even_len = len(places) // 2 * 2
        pairs[:, : len(table), 0], pairs[:, : len(table), 1] = table, table[:, None]
        totals[even_len:] += table[places[even_len:]]
        totals = totals[:even_len].view(complex)
        table = pairs.view(complex).ravel()
        places = places[:even_len].view("<u2")
    for chunk in cache_sized_slices(len(totals)):
        totals[chunk] += look_up(table, places[chunk])


@lru_cache(maxsize=8192)
def _draw_sampling_state(
    settings: TreeSettings, tree_no: int
) -> tuple[np.ndarray, np.uint32]:
    rng = np.random.default_rng([settings.seed, tree_no])
    n_features = max(1, int(settings.column_sample * len(FEATURES)))
    return np.sort(rng.permutation(len(FEATURES))[:n_features]), np.uint32(
        rng.integers(2**32) | 1
    )


def sample_features(settings: TreeSettings, tree_no: int) -> np.ndarray:
    return _draw_sampling_state(settings, tree_no)[0]


def sample_row_mask(
    settings: TreeSettings, tree_no: int, row_hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows sampled for a tree, based on a 32-bit hash of each row's keys."""
    return row_hashes * _draw_sampling_state(settings, tree_no)[1] <= np.uint32(
        settings.row_sample * (2**32 - 1)
    )


def residual_step(sales_range):
    """Return the residual quantization step, sized to cover twice the sales range."""
    return np.maximum(sales_range, 1) * 2 / _MAX_RESIDUAL_STEPS


def pack_residuals(scaled_residuals: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
    """Round each residual, given in quantization steps, without bias and pack it with a row count of 1."""
    return make_residual_packer(row_hashes)(scaled_residuals)


def make_residual_packer(
    row_hashes: np.ndarray, max_steps: float = math.inf
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a reusable ``pack_residuals`` for a fixed set of rows. Each call overwrites the previous result.

    Clipping is skipped if ``max_steps``, an upper bound on residual magnitude, guarantees that all values fit.
    """
    dither = row_hashes * 2.0**-32
    packed = np.empty(len(row_hashes))

    def pack(scaled_residuals: np.ndarray) -> np.ndarray:
        for chunk in cache_sized_slices(len(packed)):
            buffer = np.add(dither[chunk], scaled_residuals[chunk], out=packed[chunk])
            np.floor(buffer, out=buffer)
            if max_steps + 1 > _MAX_RESIDUAL_STEPS:
                buffer.clip(-_MAX_RESIDUAL_STEPS, _MAX_RESIDUAL_STEPS, out=buffer)
            buffer += _PACKED_COUNT_UNIT
        return packed

    return pack


def unpack_totals(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack sums of ``pack_residuals`` values into residual sums and row counts."""
    counts = np.rint(totals * (1 / _PACKED_COUNT_UNIT))
    return totals - counts * _PACKED_COUNT_UNIT, counts


def accumulator_dtype(n_rows: int) -> type:
    """Return int32 if it can hold the unpacked sums of ``n_rows`` rows, otherwise int64."""
    return np.int32 if n_rows * _MAX_RESIDUAL_STEPS < 2**31 else np.int64


def cumulative_histograms(
    bins: Sequence[np.ndarray],
    n_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    packed: np.ndarray,
) -> np.ndarray:
    """Return each node's cumulative sums of ``packed`` by bin, concatenated across the given features."""
    totals = np.empty((n_nodes, n_bins.sum()))
    for histogram, end in zip(
        _build_histograms(bins, n_bins, nodes, n_nodes, packed), n_bins.cumsum()
    ):
        histogram.cumsum(axis=1, out=totals[:, end - histogram.shape[1] : end])
    return totals


def _build_histograms(
    bins: Sequence[np.ndarray],
    n_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    packed: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each feature's totals by node and bin. With enough rows, two features are aggregated in one pass."""
    pending = list(zip(bins, n_bins.tolist()))
    while pending:
        joint_cells = n_nodes * math.prod(width for _, width in pending[:2])
        n_features = 2 if joint_cells * _ROWS_PER_JOINT_CELL <= len(nodes) else 1
        batch, pending = pending[:n_features], pending[n_features:]
        shape = (n_nodes, *(width for _, width in batch))
        cell_indices = nodes.astype(
            np.promote_types(np.uint16, np.min_scalar_type(math.prod(shape)))
        )
        for column, width in batch:
            cell_indices *= width
            cell_indices += column
        histogram = np.bincount(cell_indices, packed, math.prod(shape)).reshape(shape)
        yield from (
            [histogram]
            if len(batch) == 1
            else [histogram.sum(axis=2), histogram.sum(axis=1)]
        )


class BestSplits(NamedTuple):
    """Best split per node: feature, first bin of the right child, gain and cumulative histogram column."""

    feature: np.ndarray
    first_bin: np.ndarray
    gain: np.ndarray
    left_is_smaller: np.ndarray
    column: np.ndarray


def _soft_threshold(
    sums: np.ndarray, l1: float, step: np.ndarray | float = 1.0
) -> np.ndarray:
    return sums - sums.clip(-l1 / step, l1 / step) if l1 else sums


def leaf_gain(
    sums: np.ndarray,
    counts: np.ndarray,
    settings: TreeSettings,
    step: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the loss reduction for leaves with the given residual sums and row counts."""
    return np.square(_soft_threshold(sums, settings.l1, step)) / (
        counts + max(settings.l2, 1e-12)
    )


def find_best_splits(
    sums: np.ndarray,
    counts: np.ndarray,
    step,
    features: np.ndarray,
    n_bins: np.ndarray,
    settings: TreeSettings,
) -> BestSplits:
    """Find each node's best split from unpacked cumulative histograms. Gain is exactly 0 if a child is empty."""
    scores = leaf_gain(sums, counts, settings, step) + leaf_gain(
        sums[:, -1:] - sums, counts[:, -1:] - counts, settings, step
    )
    best = scores.argmax(axis=1)
    nodes = np.arange(len(scores))
    offsets = n_bins[features].cumsum() - n_bins[features]
    feature_idx = offsets.searchsorted(best, "right") - 1
    gain = (scores[nodes, best] - scores[:, -1]) * np.ravel(step) ** 2
    return BestSplits(
        features[feature_idx],
        best - offsets[feature_idx] + 1,
        gain,
        2 * counts[nodes, best] < counts[:, -1],
        best,
    )


def leaf_values(
    sums: np.ndarray, counts: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Return each leaf's regularized mean residual, scaled by the learning rate."""
    return (
        settings.learning_rate
        * _soft_threshold(sums, settings.l1)
        / (counts + max(settings.l2, 1e-12))
    )
