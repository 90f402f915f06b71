"""Lag and rolling features, defined independently of how the sales history is stored."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lag offsets and rolling window sizes, in days.
LAGS = (7, 14, 28)
WINDOWS = (7, 28)
WARM_UP_DAYS = max(*LAGS, *WINDOWS)

LagExpression = Callable[[int], str]
"""Maps a lag in days to the SQL expression for sales at that lag from the current row."""


def mean_sales(lag_expr: LagExpression, offsets: Sequence[int]) -> Column:
    """Return mean sales over the lags in ``offsets`` (in days), or null if any value is missing."""
    return F.expr(
        " + ".join(f"double({lag_expr(offset)})" for offset in offsets)
    ) / len(offsets)


def _rolling_stddev(lag_expr: LagExpression, size: int) -> Column:
    # Shifting by the first value keeps both sums small, and therefore exact for integer sales.
    first, *others = (f"double({lag_expr(offset)})" for offset in range(1, size + 1))
    shifted_sum = f"({' + '.join([first, *others])}) - {size} * {first}"
    shifted_sum_sq = " + ".join(f"pow({value} - {first}, 2)" for value in others)
    return F.expr(
        f"sqrt(({size} * ({shifted_sum_sq}) - pow({shifted_sum}, 2)) / {size * (size - 1)})"
    )


def history_features(lag_expr: LagExpression) -> dict[str, Column]:
    """Return lags, rolling means and rolling sample standard deviations over the days before the current row.

    A rolling value is null if any day in its window is missing.
    """
    return {
        **{f"lag_{lag}": F.expr(f"double({lag_expr(lag)})") for lag in LAGS},
        **{
            f"rolling_mean_{size}": mean_sales(lag_expr, range(1, size + 1))
            for size in WINDOWS
        },
        **{f"rolling_std_{size}": _rolling_stddev(lag_expr, size) for size in WINDOWS},
    }
