"""Check that models trained with default settings outperform naive baselines on the sample tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from panelcast.plans import forecasting
from panelcast.schemas import SERIES_KEYS
from tests.comparing import run_sql


def rmse(pdf: pd.DataFrame, forecast_col: str) -> float:
    return float(np.sqrt(np.mean((pdf.sales - pdf[forecast_col]) ** 2)))


def test_custom_holidays_improve_fit_on_event_days(spark, small_dir):
    forecast_pdf = (
        forecasting.own_holiday_forecast(spark, small_dir)
        .withColumnRenamed("y", "sales")
        .dropna()
        .toPandas()
    )
    forecast_pdf["mean"] = forecast_pdf.groupby(SERIES_KEYS).sales.transform("mean")
    event_days = run_sql(
        "SELECT date AS ds FROM retail_calendar WHERE event_name_1 IS NOT NULL",
        small_dir,
    )
    events_pdf = forecast_pdf.merge(event_days.to_pandas())
    assert rmse(forecast_pdf, "yhat") <= 0.95 * rmse(forecast_pdf, "mean") and rmse(
        events_pdf, "yhat"
    ) <= 0.95 * rmse(events_pdf, "yhat_plain")
