"""Column expressions for cleaning, rounding and blending numeric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast import defaults


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def floor_at_zero(value: Column | str) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def clip_and_round_prediction(prediction: Column | str) -> Column:
    """Prepare a prediction for serving: clip at 0 and round half to even at 2 decimal places."""
    return F.rint(floor_at_zero(prediction) * 100) / 100


def blend(
    first: Column | str,
    second: Column | str,
    first_weight: Column | float = defaults.TREE_WEIGHT,
    second_weight: Column | float = defaults.SEASONAL_WEIGHT,
) -> Column:
    """Return the weighted sum of two forecasts. The weights need not sum to 1."""
    return as_column(first) * first_weight + as_column(second) * second_weight
