"""Row-level and aggregate forecast error metrics, computed against the ``sales`` column.

Percentage errors are defined only on days with sales, so they reward under-forecasting slow-moving items.
Reports therefore show RMSE, which covers every day, alongside MAPE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numbers import as_column

ERROR_SUM_COLUMNS = ["n_test", "n_scored", "percentage_error", "squared_error"]


def percentage_error(prediction: Column | str) -> Column:
    """Return the absolute error as a fraction of sales, or null on days without sales."""
    sales = F.col("sales")
    return F.when(sales > 0, F.abs(sales - as_column(prediction)) / sales)


def squared_error(prediction: Column | str) -> Column:
    return F.pow(F.col("sales") - as_column(prediction), 2)


def mape(prediction: Column | str) -> Column:
    """Return the mean absolute percentage error as a fraction, or null if no day has sales."""
    return F.avg(percentage_error(prediction))


def rmse(prediction: Column | str) -> Column:
    """Return the root mean squared error over all rows."""
    return F.sqrt(F.avg(squared_error(prediction)))


def n_test() -> Column:
    """Count the rows included in RMSE."""
    return F.count("sales").alias("n_test")


def n_scored() -> Column:
    """Count the rows included in MAPE."""
    return F.count_if(F.col("sales") > 0).alias("n_scored")


def error_sums(prediction: Column | str) -> list[Column]:
    """Return partial aggregates that ``pooled_metrics`` can combine over any set of groups."""
    return [
        n_test(),
        n_scored(),
        F.sum(percentage_error(prediction)).alias("percentage_error"),
        F.sum(squared_error(prediction)).alias("squared_error"),
    ]


def pooled_metrics() -> list[Column]:
    """Combine the partial aggregates from ``error_sums`` into row counts, MAPE and RMSE."""
    return [
        total("n_test").alias("n_test"),
        total("n_scored").alias("n_scored"),
        F.try_divide(F.sum("percentage_error"), F.sum("n_scored")).alias("mape"),
        F.sqrt(F.try_divide(F.sum("squared_error"), F.sum("n_test"))).alias("rmse"),
    ]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def accuracy_pct(error: Column | str) -> Column:
    """Return accuracy as ``(1 - MAPE) * 100``, which can be negative."""
    return (1 - as_column(error)) * 100


def improvement_pct(baseline_error: Column | str, new_error: Column | str) -> Column:
    """Return the percentage reduction in error, or null if the baseline error is 0."""
    return (
        F.try_divide(as_column(baseline_error) - as_column(new_error), baseline_error)
        * 100
    )
