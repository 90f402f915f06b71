"""Check that the optimizations in a boosting pass exactly match the naive computation."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.models import histograms
from panelcast.schemas import FEATURES


@pytest.mark.parametrize("n_rows, n_values", [(9, 1), (70_000, 64), (70_001, 37)])
def test_gather_add_looks_up_leaf_values_in_row_pairs(monkeypatch, n_rows, n_values):
    rng = np.random.default_rng(0)
    lookup_sizes = []
    original_look_up = histograms.look_up
    monkeypatch.setattr(
        histograms,
        "look_up",
        lambda table, indices: lookup_sizes.append(len(indices))
        or original_look_up(table, indices),
    )
    totals = rng.normal(size=n_rows)
    leaf_values = rng.normal(size=n_values)
    leaf_indices = rng.integers(0, n_values, n_rows, np.uint8)
    expected = totals + leaf_values[leaf_indices]
    histograms.gather_add(totals, leaf_values, leaf_indices)
    np.testing.assert_array_equal(totals, expected)
    assert sum(lookup_sizes) == n_rows // 2
