"""Steps that compute each feature group for every panel row, and the subsequent cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.datasets import load_histories
from panelcast.functions.history import LAGS, WINDOWS
from panelcast.functions.numbers import floor_at_zero
from panelcast.operators.features import drop_warm_up, zero_fill_exprs
from panelcast.operators.histories import day_range
from panelcast.schemas import DAY_KEYS, HISTORY_FEATURES, PRICE_FEATURES


def _select_daily_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Select ``columns`` for every series and day, reading sales and prices only if the columns need them."""
    with_prices = any(name in PRICE_FEATURES for name in columns)
    with_sales = any(name in ("sales", *HISTORY_FEATURES) for name in columns)
    histories = load_histories(
        spark, data_dir, with_prices=with_prices, with_sales=with_sales
    )
    return histories.features_at(day_range(0, histories.n_days)).select(
        *DAY_KEYS, *columns
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lagged by one, two and four weeks."""
    return _select_daily_features(spark, data_dir, *(f"lag_{lag}" for lag in LAGS))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales over the preceding one and four weeks, or null if any day in the window is missing."""
    return _select_daily_features(
        spark, data_dir, *(f"rolling_mean_{size}" for size in WINDOWS)
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample standard deviation of sales over the same windows as ``rolling_mean``."""
    return _select_daily_features(
        spark, data_dir, *(f"rolling_std_{size}" for size in WINDOWS)
    )


def carried_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' forward-filled price."""
    return _select_daily_features(spark, data_dir, "sell_price")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day difference in the forward-filled price."""
    return _select_daily_features(spark, data_dir, "price_change")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return _select_daily_features(spark, data_dir, "day_of_week")


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the month, starting at 1."""
    return _select_daily_features(spark, data_dir, "day_of_month")


def week_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week number, from 1 to 53."""
    return _select_daily_features(spark, data_dir, "week_of_year")


def month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and the calendar year, which can differ from the ISO week year around New Year."""
    return _select_daily_features(spark, data_dir, "month", "year")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flag that is 1 on Saturdays and Sundays."""
    return _select_daily_features(spark, data_dir, "is_weekend")


def has_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flag that is 1 on days with a calendar event."""
    return _select_daily_features(spark, data_dir, "has_event")


def snap_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flag that is 1 on SNAP (food benefit) days in the store's state."""
    return _select_daily_features(spark, data_dir, "snap_flag")


def drop_warmup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null lag or rolling feature."""
    return drop_warm_up(_select_daily_features(spark, data_dir, *HISTORY_FEATURES))


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing feature values with 0."""
    return (
        load_histories(spark, data_dir)
        .features()
        .selectExpr(*DAY_KEYS, *zero_fill_exprs())
    )


def clip_negative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative daily sales (net returns) to 0, preserving nulls."""
    return _select_daily_features(spark, data_dir, "sales").withColumn(
        "sales", floor_at_zero("sales")
    )
