"""Filter, rank and sample series and rows for modelling and analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.functions.metrics import total
from panelcast.schemas import DAY_KEYS, SERIES_KEYS


def is_active(
    n_zero: Column | str,
    n_days: Column | str,
    threshold: float = defaults.ZERO_RATIO_THRESHOLD,
) -> Column:
    """Return whether the ratio of zero-sales days is strictly below ``threshold``; false if there are no days."""
    return F.coalesce(F.try_divide(n_zero, n_days) < threshold, F.lit(False))


def summarize_series(
    features: DataFrame, threshold: float = defaults.ZERO_RATIO_THRESHOLD
) -> DataFrame:
    """Compute sales volume and zero-sales ratio per series. Null and negative sales count as non-zero."""
    return (
        features.groupBy(SERIES_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("sales").alias("n_sales"),
            F.count_if(F.col("sales") == 0).alias("n_zero"),
            total("sales").alias("total_sales"),
        )
        .withColumns(
            {
                "mean_sales": F.try_divide("total_sales", "n_sales"),
                "zero_pct": F.try_divide("n_zero", "n_rows"),
                "active": is_active("n_zero", "n_rows", threshold),
            }
        )
    )


def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose series keys appear in ``series``."""
    return df.join(series.select(SERIES_KEYS), SERIES_KEYS, "left_semi").select(
        df.columns
    )


def sales_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(SERIES_KEYS).agg(total("sales").alias("total_sales"))


def top_series_by_sales(df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` series by total sales, breaking ties by ascending series key."""
    return sales_totals(df).orderBy(F.desc("total_sales"), *SERIES_KEYS).limit(n)


def best_sellers_per_store(df: DataFrame, n: int) -> DataFrame:
    """Return each store's top ``n`` series by total sales, with their ``sales_rank``.

    Spark also applies the rank limit before the shuffle, so a large store does not overload one task.
    """
    store_window = Window.partitionBy("store_id").orderBy(
        F.desc("total_sales"), "item_id"
    )
    ranked = sales_totals(df).withColumn(
        "sales_rank", F.row_number().over(store_window)
    )
    return ranked.where(F.col("sales_rank") <= n)


def with_row_numbers(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``row_no`` (one-based, in date order per series) and ``rows_after`` (the number of later rows)."""
    date_window = Window.partitionBy(SERIES_KEYS).orderBy(date_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_no = F.row_number().over(date_window)
    return df.withColumns(
        {
            "row_no": row_no,
            "rows_after": (F.count("*").over(full_window) - row_no).cast("int"),
        }
    )


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement. The result depends on the keys and seed, not on partitioning."""
    return df.orderBy(F.xxhash64(F.lit(seed).cast("long"), *DAY_KEYS), *DAY_KEYS).limit(
        size
    )
