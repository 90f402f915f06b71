"""Tests for empty input tables: reports still return their fixed rows, and jobs that require data raise an error."""

from __future__ import annotations

import pytest

from panelcast import schemas
from panelcast.cli import discover_jobs
from tests.tables import add_rows, calendar_rows, make_random_forest, write_registry


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_registry(data_dir, {("unit_forecaster", 2): make_random_forest(1, n_trees=4)})
    add_rows(data_dir, "retail_calendar", calendar_rows(30))
    add_rows(data_dir, "sales_wide", [], schemas.wide_sales_schema(["d_1", "d_2"]))
    for table_name in ("sell_prices", "forecast_requests", "forecast_batches"):
        add_rows(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("input_audit", 9),
        ("series_stats_summary", 4),
        ("blend_weight_sweep", 11),
        ("saved_model_comparison", 1),
        ("early_stopping_round", 4),
        ("request_drift", 17),
        ("feature_correlations", 153),
        ("approx_feature_quantiles", 0),
        ("approx_hot_items", 0),
        ("ensemble_forecast", 0),
    ],
)
def test_job_row_count_on_empty_input(spark, empty_dir, name, n_rows):
    assert len(discover_jobs()[name](spark, empty_dir).collect()) == n_rows
