"""Data quality and profiling reports to review before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults, schemas
from panelcast.datasets import load_histories
from panelcast.functions.metrics import total
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.features import has_full_history
from panelcast.operators.histories import day_range
from panelcast.operators.ordering import describe
from panelcast.operators.selection import (
    best_sellers_per_store,
    summarize_series,
    with_row_numbers,
)
from panelcast.operators.statistics import correlations, percentiles
from panelcast.schemas import DAY_KEYS, FEATURES, PRICE_KEYS, SERIES_KEYS
from panelcast.sources.tables import read_input, read_wide_sales

PROFILED_COLUMNS = [*FEATURES, "sales"]


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw inputs that would drop, duplicate or corrupt panel rows."""
    histories = load_histories(spark, data_dir)
    calendar_df = read_input(spark, data_dir, "retail_calendar")
    sales = F.col("sales")
    sales_checks_df = histories.days().agg(
        F.count_if(sales.isNull()).alias("null_cells"),
        F.count_if(sales < 0).alias("negative_cells"),
        F.count_if((sales > 0) & F.col("sell_price").isNull()).alias("unpriced_sales"),
    )
    snap_flags = F.array(*schemas.SNAP_COLUMNS.values())
    calendar_checks_df = calendar_df.agg(
        F.count_if(F.exists(snap_flags, F.isnull)).alias("null_snap_days")
    )

    weeks_df = calendar_df.select(
        "wm_yr_wk", F.lit(True).alias("is_known_week")
    ).distinct()
    price_counts_df = (
        read_input(spark, data_dir, "sell_prices")
        .groupBy(PRICE_KEYS)
        .agg(
            F.count("*").alias("n_copies"),
            F.max(finite_or_null("sell_price")).alias("price"),
        )
        .join(F.broadcast(weeks_df), "wm_yr_wk", "left")
        .groupBy(SERIES_KEYS)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_weeks"),
            F.count("price").alias("n_prices"),
            F.count("is_known_week").alias("n_known_weeks"),
        )
    )
    n_weeks = F.col("n_weeks")
    sales_series_df = read_wide_sales(spark, data_dir).select("id", *SERIES_KEYS)
    price_checks_df = price_counts_df.join(sales_series_df, SERIES_KEYS, "full").agg(
        total(F.col("n_rows") - n_weeks).alias("repeated_prices"),
        total(n_weeks - F.col("n_prices")).alias("missing_prices"),
        total(F.when(F.col("id").isNull(), n_weeks)).alias("unknown_series_prices"),
        total(n_weeks - F.col("n_known_weeks")).alias("unknown_week_prices"),
        (F.count("id") - F.count(F.when(F.col("n_prices") > 0, F.col("id")))).alias(
            "unpriced_series"
        ),
    )
    check_results = (
        df.unpivot([], df.columns, "check_name", "n_found")
        for df in (sales_checks_df, calendar_checks_df, price_checks_df)
    )
    return reduce(DataFrame.unionByName, check_results)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store: row counts, date range, null counts, dropped warm-up rows and active series."""
    histories = load_histories(spark, data_dir).with_activity()
    daily_df = histories.features_at(day_range(0, histories.n_days))
    # The panel is dense, so counting first-day rows counts each series exactly once.
    is_first_day = F.col("day_no") == 0
    return daily_df.groupBy("store_id").agg(
        F.count_if(is_first_day).alias("n_series"),
        F.count("*").alias("n_rows"),
        F.expr("count(*) div count_if(day_no = 0)").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("sales").isNull()).alias("n_null_sales"),
        F.count_if(F.get("week_prices", "week_no").isNull()).alias("n_null_prices"),
        F.count_if(has_full_history()).alias("n_feature_rows"),
        F.count_if(~has_full_history()).alias("n_dropped"),
        F.count_if(is_first_day & F.col("active")).alias("n_active"),
    )


def series_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = defaults.ZERO_RATIO_THRESHOLD,
) -> DataFrame:
    """Compute total sales, mean sales, zero-sales ratio and an active flag over each series' feature rows."""
    return summarize_series(
        load_histories(spark, data_dir, with_prices=False).features(), threshold
    ).drop("n_zero")


def series_stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of the sales mean, total, count and zero-sales ratio across series."""
    stat_columns = ["mean_sales", "total_sales", "n_sales", "zero_pct"]
    unpivoted_df = series_stats(spark, data_dir).unpivot(
        [], stat_columns, "statistic", "value"
    )
    summary_df = describe(
        unpivoted_df, ["statistic"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    )
    stat_names_df = spark.range(1).select(
        F.explode(F.lit(stat_columns)).alias("statistic")
    )
    return stat_names_df.join(summary_df, "statistic", "left").select(
        "statistic",
        F.coalesce("n", F.lit(0)).alias("n"),
        *(F.bround(name, 2).alias(name) for name in summary_df.columns[2:]),
    )


def top_series_per_store(
    spark: SparkSession, data_dir: str, *, count: int = defaults.TOP_SERIES
) -> DataFrame:
    """Return the top-selling active items in each store."""
    matrix_df = load_histories(spark, data_dir, with_prices=False).active().matrix()
    return best_sellers_per_store(matrix_df, count).select(
        "store_id", "sales_rank", "item_id", "total_sales"
    )


def series_head_tail(
    spark: SparkSession, data_dir: str, *, head: int = 3, tail: int = 10
) -> DataFrame:
    """Return the first and last feature rows of every series, to check where histories start and end."""
    numbered_df = with_row_numbers(
        load_histories(spark, data_dir, with_prices=False).features()
    )
    is_head_or_tail = (F.col("row_no") <= head) | (F.col("rows_after") < tail)
    return numbered_df.where(is_head_or_tail).select(
        *DAY_KEYS, "row_no", "rows_after", "sales"
    )


def active_threshold_sweep(
    spark: SparkSession, data_dir: str, *, step_pct: int = 10
) -> DataFrame:
    """Count the series, rows and units retained per store at each zero-sales ratio threshold."""
    stats_df = summarize_series(
        load_histories(spark, data_dir, with_prices=False).features()
    )
    is_active = 100 * F.col("n_zero") < F.col("threshold_pct") * F.col("n_rows")
    return (
        stats_df.withColumn(
            "threshold_pct",
            F.explode(F.sequence(F.lit(step_pct), F.lit(100), F.lit(step_pct))),
        )
        .groupBy("store_id", "threshold_pct")
        .agg(
            F.count("*").alias("n_series"),
            F.count_if(is_active).alias("n_kept"),
            total(F.when(is_active, F.col("n_rows"))).alias("rows_kept"),
            total(F.when(is_active, F.col("total_sales"))).alias("units_kept"),
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and sales to find redundant and informative features."""
    return correlations(load_histories(spark, data_dir).matrix(), PROFILED_COLUMNS)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, sketch_size: int = 4000
) -> DataFrame:
    """Estimate the percentiles of every feature and of sales, for split candidates and range checks.

    At the default ``sketch_size``, the rank error is less than 0.1% of the row count.
    """
    return percentiles(
        load_histories(spark, data_dir).matrix(), PROFILED_COLUMNS, sketch_size
    )
