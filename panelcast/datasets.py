"""Load input datasets for jobs and quarantine rejected rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast import defaults, schemas
from panelcast.operators.histories import Histories
from panelcast.operators.requests import check_batches, check_requests
from panelcast.operators.selection import filter_by_series
from panelcast.sources.csv_files import read_csv, read_header
from panelcast.sources.tables import (
    read_input,
    read_table,
    read_wide_sales,
    table_path,
    write_table,
)

MODEL_COLUMNS = [*schemas.DAY_KEYS, "sales", *schemas.FEATURES]

Sink = tuple[str | None, list[Column | str]]
"""An output table path and the columns to write to it."""


@dataclass(frozen=True)
class CsvFiles:
    """File names and ``read_csv`` options for the three raw CSV inputs."""

    sales_file: str = "sales_wide.csv"
    calendar_file: str = "retail_calendar.csv"
    prices_file: str = "sell_prices.csv"
    infer_types: bool = False
    multiline: bool | None = None


def read_prices(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read weekly prices from ``path`` (e.g. an incrementally updated table), or from ``data_dir`` by default."""
    return read_table(
        spark, path or table_path(data_dir, "sell_prices"), schemas.PRICES
    )


def load_histories(
    spark: SparkSession,
    data_dir: str,
    with_prices: bool = True,
    prices_path: str | None = None,
    by_series: bool = True,
    with_sales: bool = True,
    series_keys: DataFrame | None = None,
) -> Histories:
    """Load series histories from the raw tables, optionally filtered to ``series_keys``.

    Disable ``with_prices`` or ``with_sales`` to skip reading prices or daily sales columns that a job does not use.
    """

    def apply_series_filter(df: DataFrame) -> DataFrame:
        return df if series_keys is None else filter_by_series(df, series_keys)

    return Histories.from_tables(
        apply_series_filter(read_wide_sales(spark, data_dir)),
        read_input(spark, data_dir, "retail_calendar"),
        (
            apply_series_filter(read_prices(spark, data_dir, prices_path))
            if with_prices
            else None
        ),
        by_series,
        with_sales,
    )


def read_raw_csv(
    spark: SparkSession, data_dir: str, csv: CsvFiles
) -> dict[str, DataFrame]:
    """Read the sales, calendar and price CSV files into DataFrames keyed by table name."""

    def read(name: str, schema: StructType) -> DataFrame:
        return read_csv(
            spark,
            f"{data_dir}/{name}",
            schema,
            infer_types=csv.infer_types,
            multiline=csv.multiline,
        )

    sales_schema = schemas.wide_sales_schema(
        read_header(spark, f"{data_dir}/{csv.sales_file}")
    )
    return {
        "sales_wide": read(csv.sales_file, sales_schema),
        "retail_calendar": read(csv.calendar_file, schemas.CALENDAR),
        "sell_prices": read(csv.prices_file, schemas.PRICES),
    }


def load_features(
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    columns: list[str] = MODEL_COLUMNS,
) -> DataFrame:
    """Load ``columns`` from the feature table at ``path``. With no path, materialize them from the raw tables."""
    if path:
        return read_table(spark, path, schemas.FEATURE_TABLE).select(columns)
    return write_table(load_histories(spark, data_dir).feature_days().select(columns))


def load_active_features(
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    columns: list[str] = MODEL_COLUMNS,
    threshold: float = defaults.ZERO_RATIO_THRESHOLD,
) -> DataFrame:
    """Load or materialize the feature table for active series. See ``load_features``."""
    if path:
        return load_features(spark, data_dir, path, columns)
    histories = load_histories(spark, data_dir, with_prices="sell_price" in columns)
    return write_table(histories.active(threshold).feature_days().select(columns))


def load_validated_requests(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load and validate single requests with ``extra_columns``. Redeliveries are dropped as exact duplicates."""
    requests = read_input(spark, data_dir, "forecast_requests").select(
        "request_id", *extra_columns, "body"
    )
    return check_requests(requests.distinct())


def load_validated_batches(
    spark: SparkSession, data_dir: str, keep_empty: bool = False
) -> DataFrame:
    """Load and validate the records in each batch request. Redeliveries are dropped as exact duplicates."""
    batches = (
        read_input(spark, data_dir, "forecast_batches")
        .select("batch_id", "body")
        .distinct()
    )
    return check_batches(batches, keep_empty)


def write_with_quarantine(
    df: DataFrame, valid_sink: Sink, quarantine_sink: Sink
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` once, then write valid rows and rows with an ``error`` to separate tables.

    The existing partitioning is preserved. Coalescing would process many partitions in one task, which holds
    the memory for each partition's aggregation and Python operators until the last one finishes.
    """
    df, has_error = write_table(df), F.col("error").isNotNull()
    return tuple(
        write_table(df.where(condition).select(columns), path)
        for condition, (path, columns) in (
            (~has_error, valid_sink),
            (has_error, quarantine_sink),
        )
    )
