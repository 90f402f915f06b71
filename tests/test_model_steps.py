"""Check that individual model steps match the end-to-end jobs they belong to."""

from __future__ import annotations

from dataclasses import replace

import pytest
from panelcast.models.histograms import TreeSettings
from panelcast.plans.steps.scores import run_params
from panelcast.schemas import DAY_KEYS

FAST_SETTINGS = TreeSettings(n_trees=8, max_depth=2)


def test_run_params_are_recorded_as_strings(spark, awkward_dir):
    assert ("nightly", "baseline_active", "horizon", "28") in run_params(
        spark, awkward_dir
    ).collect()
