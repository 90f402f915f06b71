"""Steps for series selection and date-based train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.datasets import load_histories
from panelcast.operators.histories import Histories
from panelcast.operators.selection import (
    top_series_by_sales,
    filter_by_series,
    sales_totals,
)
from panelcast.operators.splits import (
    fold_bounds,
    fold_role,
    explode_folds,
    with_date_ordinal,
    with_holdout,
)
from panelcast.plans.profiling import series_stats
from panelcast.schemas import DAY_KEYS, SERIES_KEYS


def _load_sales_histories(spark: SparkSession, data_dir: str) -> Histories:
    return load_histories(spark, data_dir, with_prices=False)


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each series' feature rows with exactly zero sales."""
    return series_stats(spark, data_dir).select(*SERIES_KEYS, "zero_pct")


def active_series(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = defaults.ZERO_RATIO_THRESHOLD,
) -> DataFrame:
    """Return the series whose zero-sales ratio is strictly below ``threshold``."""
    return (
        _load_sales_histories(spark, data_dir)
        .active(threshold)
        .series.select(SERIES_KEYS)
    )


def active_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales from the feature rows of the active series."""
    return filter_by_series(
        _load_sales_histories(spark, data_dir).features().select(*DAY_KEYS, "sales"),
        active_series(spark, data_dir),
    )


def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct items, series and active series that have feature rows."""
    return series_stats(spark, data_dir).agg(
        F.count_distinct("item_id").alias("n_items"),
        F.count("*").alias("n_series"),
        F.count_if("active").alias("n_active"),
    )


def series_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' total sales over its feature rows."""
    return sales_totals(_load_sales_histories(spark, data_dir).features())


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-selling active series, net of returns."""
    return top_series_by_sales(
        _load_sales_histories(spark, data_dir).active().features(), 1
    )


def top_k_series(
    spark: SparkSession, data_dir: str, *, count: int = defaults.TOP_SERIES
) -> DataFrame:
    """Return the ``count`` top-selling active series across all stores, with negative daily sales clipped to 0."""
    return top_series_by_sales(
        _load_sales_histories(spark, data_dir).active().matrix(), count
    )


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the feature matrix."""
    return _load_sales_histories(spark, data_dir).matrix().select("date").distinct()


def date_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature matrix date with the zero-based ordinal used by the walk-forward folds."""
    return with_date_ordinal(distinct_dates(spark, data_dir)).select("date", "ordinal")


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test rows of every walk-forward fold."""
    sales_df = (
        _load_sales_histories(spark, data_dir).matrix().select(*DAY_KEYS, "sales")
    )
    folds_df = explode_folds(sales_df, fold_bounds(sales_df)).select(
        "fold", fold_role().alias("role"), *sales_df.columns
    )
    return folds_df.dropna(subset="role")


def holdout_roles(
    spark: SparkSession, data_dir: str, *, horizon: int = defaults.HORIZON
) -> DataFrame:
    """Label each matrix row with its train/test role and split date, ``horizon`` days before its series ends."""
    return with_holdout(
        _load_sales_histories(spark, data_dir).matrix(), horizon
    ).select(*DAY_KEYS, "split_date", "role")
