"""Tests for the seasonal model on known synthetic patterns and on sparse or degenerate series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.holidays import holiday_name
from panelcast.models import seasonal
from panelcast.plans import forecasting
from panelcast.schemas import HOLIDAY_DATES
from tests.comparing import assert_same_rows
from tests.tables import add_rows, date_of, write_history

DAYS = np.arange(1095 + 28)


def make_series_df(spark, **sales) -> DataFrame:
    rows = [
        ("store", item, date_of(day), None if units is None else round(float(units)))
        for item, history in sales.items()
        for day, units in enumerate(history)
    ]
    return spark.createDataFrame(
        rows, "store_id string, item_id string, date date, sales long"
    )


def test_extrapolates_piecewise_trend_with_weekly_and_yearly_seasonality(spark):
    trend = 1000 + DAYS - 2 * np.maximum(DAYS - 560, 0)
    sales = trend * (
        1 + 0.3 * np.sin(2 * np.pi * DAYS / 7) + 0.2 * np.cos(2 * np.pi * DAYS / 365.25)
    )
    forecast = (
        seasonal.history_and_forecast(make_series_df(spark, tea=sales[:1095]))
        .orderBy("ds")
        .collect()
    )
    assert [row.is_future for row in forecast] == [False] * 1095 + [True] * 28
    np.testing.assert_allclose([row.yhat for row in forecast], sales, rtol=0.02)


def test_holiday_effect_is_attributed_only_to_affected_holiday(spark):
    is_labor_day = holiday_name("date").eqNullSafe("labor")
    sales_df = make_series_df(spark, tea=np.random.default_rng(0).normal(100, 2, 1095))
    fitted_df = seasonal.fitted_history(
        sales_df.withColumn("sales", F.col("sales") + 50 * is_labor_day.cast("int"))
    )
    effects = dict(fitted_df.groupBy("holiday").agg(F.max(F.abs("holidays"))).collect())
    assert effects.pop("labor") == pytest.approx(0.5, abs=0.05)
    assert effects.pop(None) == 0 and max(effects.values()) < 0.05


def test_prediction_intervals_cover_about_80_percent_of_holdout(spark):
    rng = np.random.default_rng(1)
    sales_df = make_series_df(
        spark,
        **{f"item{n}": rng.poisson(20 + 10 * (DAYS[:758] % 7 == 0)) for n in range(30)},
    )
    models_df = seasonal.fit_seasonal_models(
        sales_df.where(F.col("date") < date_of(730))
    )
    holdout_df = seasonal.forecast_horizon(models_df).join(
        sales_df.withColumnRenamed("date", "ds"), ["item_id", "ds"]
    )
    (coverage,) = holdout_df.agg(
        F.avg(F.expr("int(sales BETWEEN yhat_lower AND yhat_upper)"))
    ).first()
    assert 0.74 < coverage < 0.86


def test_degenerate_series_produce_finite_forecasts(spark):
    sales_df = make_series_df(
        spark,
        zero=[0] * 200,
        single=[5],
        short=[1, 2, 6],
        returns=[-2] * 99,
        unknown=[None] * 99,
        balanced=[1, -1] * 50,
        spike=[0] * 99 + [10**15],
        ended=[3, 4] * 40 + [None] * 9,
    )
    forecast = seasonal.forecast_horizon(
        seasonal.fit_seasonal_models(sales_df)
    ).collect()
    assert all(
        -np.inf < row.yhat_lower <= row.yhat <= row.yhat_upper < np.inf
        for row in forecast
    )
    one_step_forecasts = {row.item_id: row for row in forecast if row.horizon == 1}
    assert [
        one_step_forecasts[item].yhat for item in ("zero", "single", "short", "returns")
    ] == [0, 5, 3, -2]
    assert "unknown" not in one_step_forecasts and one_step_forecasts[
        "ended"
    ].ds == date_of(89)


def test_failed_fit_falls_back_to_mean(monkeypatch):
    def raise_linalg_error(*_):
        raise np.linalg.LinAlgError

    monkeypatch.setattr(np.linalg, "solve", raise_linalg_error)
    no_holidays = np.zeros((100, 1), bool)
    model = seasonal.fit_series(
        DAYS[:100], DAYS[:100] % 2.0, no_holidays, seasonal.SeasonalSettings()
    )
    assert (model["method"], model["level"]) == ("mean", 0.5)


def test_multiplicative_components_reconstruct_fitted_values(spark, awkward_dir):
    pdf = forecasting.seasonal_components(spark, awkward_dir).toPandas()
    np.testing.assert_allclose(
        pdf.fitted, (pdf.trend * (1 + pdf.weekly + pdf.yearly + pdf.holidays)).clip(0)
    )
    weekly = pdf.groupby(
        ["store_id", "item_id", pdf.date.map(lambda date: date.weekday())]
    ).weekly
    assert weekly.nunique().max() == 1
    np.testing.assert_allclose(weekly.first().groupby(level=[0, 1]).sum(), 0, atol=1e-9)


def test_saved_models_forecast_without_sales_history(spark, awkward_dir, tmp_path):
    summary_df = forecasting.seasonal_model_table(
        spark, awkward_dir, output=str(tmp_path / "models")
    )
    assert {row.method for row in summary_df.collect()} == {"mean", "seasonal"}
    actual_df = forecasting.seasonal_forecast_all(
        spark, str(tmp_path), models=str(tmp_path / "models")
    )
    assert_same_rows(
        actual_df, forecasting.seasonal_forecast_all(spark, awkward_dir), tolerance=0
    )


def test_custom_holidays_can_overlap_and_have_no_effect_unless_seen_in_training(
    spark, tmp_path
):
    fair_days = range(40, 230, 17)
    promo_days = range(40, 230, 30)
    days = np.arange(1, 201)
    sales = (
        np.random.default_rng(0).normal(100, 1, 200)
        + 50 * np.isin(days, fair_days)
        + 20 * np.isin(days, promo_days)
    )
    data_dir = write_history(
        tmp_path,
        {("CA_1", "tea"): sales.astype(int).tolist(), ("CA_1", "flat"): [2] * 200},
    )
    days_by_holiday = {
        "fair": [*fair_days, *fair_days],
        "Fair": promo_days,
        "to come": [205],
        None: [50],
    }
    holiday_rows = [
        (date_of(day), name)
        for name, holiday_days in days_by_holiday.items()
        for day in holiday_days
    ]
    add_rows(tmp_path, "holidays", [*holiday_rows, (None, "fair")], HOLIDAY_DATES)
    add_rows(tmp_path, "no_holidays", [], HOLIDAY_DATES)

    rows = forecasting.own_holiday_forecast(
        spark, data_dir, holidays=f"{tmp_path}/holidays.parquet"
    ).collect()
    effects = {
        row.ds: (row.n_holidays, row.yhat - row.yhat_plain)
        for row in rows
        if row.item_id == "tea"
    }
    assert len(rows) == 2 * 200 and (effects[date_of(50)], effects[date_of(205)]) == (
        (0, 0),
        (1, 0),
    )
    np.testing.assert_allclose(
        [effects[date_of(day)] for day in (40, 210, 220)],
        [(2, 70), (1, 50), (1, 20)],
        rtol=0.1,
    )
    no_holidays_df = forecasting.own_holiday_forecast(
        spark, data_dir, holidays=f"{tmp_path}/no_holidays.parquet"
    )
    assert no_holidays_df.where(
        "yhat = yhat_plain AND yhat BETWEEN yhat_lower AND yhat_upper"
    ).count() == len(rows)
