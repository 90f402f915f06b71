"""Test predictions, recursive forecasts and feature contributions against brute-force implementations."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from panelcast.models.trees import Forest
from panelcast.plans import evaluation, forecasting
from panelcast.schemas import FEATURES
from panelcast.sources.registry import Registry
from tests import brute_force
from tests.tables import (
    N_DAYS,
    edge_case_prices,
    edge_case_sales,
    calendar_rows,
    date_of,
    make_random_forest,
    retail_week_key,
)


@pytest.fixture(scope="module")
def pinned(spark, awkward_dir) -> Forest:
    return Registry(spark, awkward_dir).load().forest


def random_columns(n_rows: int) -> np.ndarray:
    return (
        np.random.default_rng(n_rows)
        .integers(-1, 6, (len(FEATURES), n_rows))
        .astype(float)
    )


def reference_forecast(
    forest: Forest, n_history_days: int, horizon: int
) -> dict[tuple, float]:
    calendar = {row[1]: row for row in calendar_rows(N_DAYS + 56)}
    price_lookup = {
        row[:3]: row[3]
        for row in edge_case_prices()
        if row[3] is not None and np.isfinite(row[3])
    }
    forecasts = {}
    for (store, item), units in edge_case_sales().items():
        sales = list(units[:n_history_days])
        prices = [None]
        for day in range(1, n_history_days + horizon + 1):
            prices.append(
                price_lookup.get((store, item, retail_week_key(day)), prices[-1])
            )
            if day <= n_history_days or None in sales[-28:]:
                continue
            _, date, _, event, _, *snap = calendar[date_of(day)]
            row = [
                sales[-7],
                sales[-14],
                sales[-28],
                statistics.mean(sales[-7:]),
                statistics.mean(sales[-28:]),
                statistics.stdev(sales[-7:]),
                statistics.stdev(sales[-28:]),
                date.weekday(),
                date.day,
                date.isocalendar().week,
                date.month,
                date.year,
                date.weekday() >= 5,
                event is not None,
                dict(zip(["CA", "TX", "NV"], snap)).get(store[:2]) or 0,
                prices[-1] or 0,
                0 if prices[-2] is None else prices[-1] - prices[-2],
            ]
            sales.append(max(brute_force.predict(forest, row), 0))
            forecasts[store, item, date] = sales[-1]
    return forecasts


@pytest.mark.parametrize("max_depth", [1, 4, 14])
def test_predictions_match_brute_force_tree_traversal(max_depth):
    forest = make_random_forest(3, max_depth=max_depth)
    columns = random_columns(200)
    assert forest.predict(columns).tolist() == [
        brute_force.predict(forest, row) for row in columns.T
    ]


def test_forest_round_trips_through_node_records():
    forest = make_random_forest(1)
    assert Forest.from_nodes(forest.base_score, reversed(forest.nodes())) == forest


@pytest.mark.parametrize("horizon", [1, 28, 40])
def test_recursive_forecast_uses_prior_predictions_as_inputs(
    spark, awkward_dir, pinned, horizon
):
    forecast = forecasting.recursive_forecast(
        spark, awkward_dir, horizon=horizon
    ).collect()
    assert {row[:3]: row.prediction for row in forecast} == pytest.approx(
        reference_forecast(pinned, N_DAYS, horizon)
    )
    assert all(row.date == date_of(N_DAYS + row.horizon) for row in forecast)


def test_recursive_forecast_rejects_horizon_beyond_calendar(spark, awkward_dir):
    with pytest.raises(ValueError, match="calendar ends"):
        forecasting.recursive_forecast(spark, awkward_dir, horizon=57)


def test_horizon_backtest_evaluates_both_forecasts_on_same_rows(
    spark, awkward_dir, pinned
):
    recursive = reference_forecast(pinned, N_DAYS - 28, 28)
    scored_rows = [
        row
        for row in forecasting.score_feature_table(spark, awkward_dir).collect()
        if row[:3] in recursive
    ]
    report = evaluation.horizon_backtest(spark, awkward_dir).collect()
    assert len(report) == 28
    for horizon, *metrics in report:
        day_rows = [
            row for row in scored_rows if row.date == date_of(N_DAYS - 28 + horizon)
        ]
        sales = np.array([row.sales for row in day_rows])
        expected = [len(sales), (sales > 0).sum()]
        for errors in (
            sales - [recursive[row[:3]] for row in day_rows],
            sales - [row.prediction for row in day_rows],
        ):
            expected += [
                np.sqrt(np.mean(errors**2)),
                np.mean(abs(errors[sales > 0]) / sales[sales > 0]),
            ]
        assert metrics == pytest.approx(expected)
