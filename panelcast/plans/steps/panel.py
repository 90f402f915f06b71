"""Steps that reshape the wide table into the long panel, and filter, preview or export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults, schemas
from panelcast.datasets import load_histories
from panelcast.operators.selection import top_series_by_sales, with_row_numbers
from panelcast.runtime import scratch_path
from panelcast.schemas import DAY_KEYS, ID_COLUMNS, SERIES_KEYS
from panelcast.sources.csv_files import write_csv
from panelcast.sources.tables import read_wide_sales


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_histories(spark, data_dir).panel()


def _load_panel_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_histories(spark, data_dir, with_prices=False).panel()


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the series keys and day columns from the wide table."""
    sales_df = read_wide_sales(spark, data_dir)
    return sales_df.selectExpr(*SERIES_KEYS, *schemas.day_columns(sales_df.columns))


def unpivot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table to one row per series and day, keeping zeros and nulls."""
    return _load_panel_without_prices(spark, data_dir).select(*ID_COLUMNS, "d", "sales")


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales to the calendar to add the date, retail week, event and SNAP flags."""
    return _load_panel_without_prices(spark, data_dir).select(
        *SERIES_KEYS, "sales", *schemas.CALENDAR.names
    )


def join_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day to its weekly price, leaving null where that week has no price."""
    return (
        load_histories(spark, data_dir, with_sales=False)
        .days()
        .select(*DAY_KEYS, "wm_yr_wk", "sell_price")
    )


def filter_store(
    spark: SparkSession, data_dir: str, *, store: str = defaults.STORE
) -> DataFrame:
    """Filter the panel to one store. The predicate is pushed down to both the sales and price scans."""
    return load_histories(spark, data_dir).where(F.col("store_id") == store).panel()


def filter_series(
    spark: SparkSession, data_dir: str, *, item: str | None = None
) -> DataFrame:
    """Return one item's sales history in every store, defaulting to the item of the top-selling series."""
    sales_df = _load_panel_without_prices(spark, data_dir).select(*DAY_KEYS, "sales")
    if item is not None:
        return sales_df.where(F.col("item_id") == item)
    return sales_df.join(
        F.broadcast(top_series_by_sales(sales_df, 1)), "item_id", "left_semi"
    ).select(sales_df.columns)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort daily sales by series and date, with row numbers within each series."""
    numbered_df = with_row_numbers(_load_panel_without_prices(spark, data_dir))
    return numbered_df.select(*DAY_KEYS, "row_no", "sales").orderBy(DAY_KEYS)


def head_rows(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Preview the first ``count`` rows of the sorted panel."""
    return _load_panel(spark, data_dir).orderBy(DAY_KEYS).limit(count)


def write_panel_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the panel for all stores as CSV, compressed if it is large."""
    histories = load_histories(spark, data_dir)
    return write_csv(
        histories.panel(),
        output or scratch_path(spark, "panel"),
        n_rows=histories.n_rows,
    )
