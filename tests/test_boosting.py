"""Check that the tree learners match a brute-force reference and are independent of data layout."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from panelcast.models import histograms
from panelcast.models.histograms import TreeSettings
from panelcast.schemas import DAY_KEYS, FEATURES
from panelcast.sources.tables import write_table
from tests.tables import date_of

NO_SAMPLING_SETTINGS = TreeSettings(
    n_trees=12, max_depth=3, row_sample=1.0, column_sample=1.0
)


def make_synthetic_data(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate features (one constant) and a sales target that depends on three of them."""
    rng = np.random.default_rng(seed)
    features = rng.integers(-2, 9, (len(FEATURES), n_rows)).astype(float)
    features[11] = 2021
    return features, rng.poisson(
        3 + 9 * (features[0] > 3) + 6 * (features[3] > 1) * (features[15] < 4)
    ).astype(float)


def make_feature_matrix(spark, features: np.ndarray, sales: np.ndarray) -> DataFrame:
    """Build a feature matrix of 100-day series, skewed so that one store has 60% of the series."""
    row_indices = np.arange(len(sales))
    return write_table(
        spark.createDataFrame(
            pa.table(
                {
                    "store_id": [f"store {min(i // 100 % 5, 2)}" for i in row_indices],
                    "item_id": [f"item {i // 100}" for i in row_indices],
                    "date": [date_of(int(i % 100)) for i in row_indices],
                    "sales": sales.astype(int),
                    **dict(zip(FEATURES, features)),
                }
            )
        )
    )


@pytest.fixture(scope="module")
def matrix(spark) -> DataFrame:
    features, sales = make_synthetic_data(2000)
    features[4] = np.random.default_rng(1).lognormal(size=2000)
    features[5, :2] = 1e300, -1e300
    return make_feature_matrix(spark, features, sales)


@pytest.mark.parametrize("n_rows", [0, 50, 100_000])
def test_cumulative_histograms_match_reference_with_and_without_feature_pairing(n_rows):
    rng = np.random.default_rng(n_rows)
    n_bins = np.array([64, 1, 255, 255, 7, 2, 3])
    bins = [rng.integers(0, bin_count, n_rows, np.uint8) for bin_count in n_bins]
    node_ids = rng.integers(0, 3, n_rows)
    packed_residuals = histograms.pack_residuals(
        rng.normal(0, 1e4, n_rows), np.zeros(n_rows)
    )
    expected = [
        np.hstack(
            [
                np.bincount(
                    bin_ids, packed_residuals * (node_ids == node_id), bin_count
                ).cumsum()
                for bin_ids, bin_count in zip(bins, n_bins)
            ]
        )
        for node_id in range(3)
    ]
    np.testing.assert_array_equal(
        histograms.cumulative_histograms(bins, n_bins, node_ids, 3, packed_residuals),
        expected,
    )


@pytest.mark.parametrize(
    "changes",
    [{"n_trees": 0}, {"learning_rate": 0}, {"row_sample": 1.5}, {"max_bins": 256}],
)
def test_invalid_tree_settings_raise(changes):
    with pytest.raises(ValueError):
        TreeSettings(**changes)
