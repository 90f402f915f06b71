"""Reports on sales patterns and the calendar and price effects that the models need to capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.datasets import load_histories
from panelcast.functions.history import WARM_UP_DAYS, mean_sales
from panelcast.functions.metrics import total
from panelcast.operators.hierarchy import explode_levels
from panelcast.operators.histories import days_back
from panelcast.schemas import DAY_KEYS, SERIES_KEYS

DAYS_PER_WEEK = 7


def weekly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by retail week at every level of the store and product hierarchy.

    Prices are not forward-filled here: units sold in a week without a price are reported in ``unpriced_units``.
    """
    sales, price = F.col("sales"), F.col("sell_price")
    measures = {
        "units": sales,
        "revenue": sales * price,
        "unpriced_units": F.when(price.isNull(), sales),
        "n_null_days": sales.isNull().cast("int"),
    }
    weekly_df = (
        load_histories(spark, data_dir)
        .days()
        .groupBy("state_id", "store_id", "cat_id", "dept_id", "wm_yr_wk")
        .agg(
            F.min("date").alias("date"),
            *(F.sum(value).alias(name) for name, value in measures.items()),
        )
    )
    return (
        explode_levels(weekly_df, "state", "store", "category", "department")
        .groupBy("level", "member", "wm_yr_wk")
        .agg(
            F.min("date").alias("week_start"),
            *(total(name).alias(name) for name in measures),
        )
    )


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift of active series on weekends, event days and SNAP days, by state and department."""
    flag_columns = ["is_weekend", "has_event", "snap_flag"]
    is_flag_set = F.col("value") != 0

    def count_rows_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("n_rows")))

    def average_sales_if(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("units"))), count_rows_if(condition)
        )

    return (
        load_histories(spark, data_dir, with_prices=False, by_series=False)
        .active()
        .matrix()
        .groupBy("state_id", "dept_id", *flag_columns)
        .agg(F.count("*").alias("n_rows"), F.sum("sales").alias("units"))
        .unpivot(
            ["state_id", "dept_id", "n_rows", "units"], flag_columns, "flag", "value"
        )
        .groupBy("state_id", "dept_id", "flag")
        .agg(
            count_rows_if(is_flag_set).alias("n_on"),
            count_rows_if(~is_flag_set).alias("n_off"),
            average_sales_if(is_flag_set).alias("mean_on"),
            average_sales_if(~is_flag_set).alias("mean_off"),
        )
        .withColumn("lift", F.try_divide("mean_on", "mean_off"))
    )


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales in the week before and the week starting on each price change of an active series."""
    return (
        load_histories(spark, data_dir)
        .active()
        .feature_days()
        .where(F.col("price_change") != 0)
        .select(
            *DAY_KEYS,
            F.col("previous_price").alias("old_price"),
            F.col("sell_price").alias("new_price"),
            F.col("rolling_mean_7").alias("mean_before"),
            mean_sales(days_back, range(0, -DAYS_PER_WEEK, -1)).alias("mean_after"),
        )
        .withColumn(
            "sales_ratio",
            F.when(
                F.col("mean_before") > 0, F.col("mean_after") / F.col("mean_before")
            ),
        )
    )


def zero_sales_runs(
    spark: SparkSession, data_dir: str, *, min_days: int = 28
) -> DataFrame:
    """Find long runs of consecutive zero-sales days in active series, which suggest stockouts or late launches."""
    histories = load_histories(spark, data_dir, with_prices=False)
    is_run_start, is_run_end = (
        ~F.expr(days_back(offset)).eqNullSafe(0) for offset in (1, -1)
    )
    # The filter keeps only run boundaries, so the row after the start of a multi-day run is its last day.
    next_boundary_date = F.lead("date").over(
        Window.partitionBy(SERIES_KEYS).orderBy("date")
    )
    return (
        histories.active()
        .days()
        .where((F.col("sales") == 0) & (is_run_start | is_run_end))
        .select(
            *DAY_KEYS,
            is_run_start.alias("opens"),
            is_run_end.alias("closes"),
            mean_sales(days_back, range(1, WARM_UP_DAYS + 1)).alias("mean_before"),
        )
        .withColumn(
            "last_date",
            F.when(F.col("closes"), F.col("date")).otherwise(next_boundary_date),
        )
        .where("opens")
        .select(
            *SERIES_KEYS,
            F.col("date").alias("first_date"),
            "last_date",
            (F.datediff("last_date", "date") + 1).alias("n_days"),
            "mean_before",
            (F.col("last_date") == histories.last_date).alias("ongoing"),
        )
        .where(F.col("n_days") >= min_days)
    )


def approx_selling_items(
    spark: SparkSession, data_dir: str, *, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct items sold each month per store, per state and chain-wide.

    Store-level HyperLogLog sketches are merged up the hierarchy. The standard error is about 1% at 14 bits.
    """
    monthly_df = (
        load_histories(spark, data_dir, with_prices=False, by_series=False)
        .days()
        .where(F.col("sales") > 0)
        .groupBy(
            "state_id", *SERIES_KEYS, F.trunc("date", "month").alias("month_start")
        )
        .count()
        .groupBy("state_id", "store_id", "month_start")
        .agg(
            F.sum("count").alias("n_days"),
            F.hll_sketch_agg(F.xxhash64("item_id"), precision_bits).alias("items"),
        )
    )
    return (
        explode_levels(monthly_df, "state", "store")
        .groupBy("level", "member", "month_start")
        .agg(
            F.sum("n_days").alias("n_selling_days"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
        )
    )
