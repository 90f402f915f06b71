"""Streaming tables built from daily sales reports, handling duplicates, corrections and late data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.datasets import load_histories
from panelcast.functions.history import WARM_UP_DAYS, history_features
from panelcast.operators.histories import Histories
from panelcast.operators.reports import is_usable, latest_report
from panelcast.operators.selection import is_active
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe, scratch_path
from panelcast.schemas import DAY_KEYS, HISTORY_FEATURES, SERIES_KEYS
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.feeds import (
    Feed,
    create_append_writer,
    create_update_writer,
    deduplicate_stream,
)

_SERIES_PER_PARTITION = 1_000_000


def daily_sales_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Upsert the latest sales for each reported series and day into ``output``/daily_sales.

    Use the latest report by event time, regardless of arrival order. Incomplete reports go to ``output``/quarantine.
    """
    output = output or scratch_path(spark, "daily-sales")
    reports_df = feed.read(spark, data_dir, "sales_reports")
    daily_sales_df = (
        deduplicate_stream(reports_df.where(is_usable()), "report_id")
        .groupBy(DAY_KEYS)
        .agg(latest_report(), F.count("*").alias("n_reports"))
        .select(
            *DAY_KEYS,
            F.col("report.units").alias("sales"),
            "report.report_id",
            "report.reported_at",
            "n_reports",
        )
    )
    table = VersionedTable(
        spark, f"{output}/daily_sales", DAY_KEYS, F.unix_date("date")
    )
    table.create_if_absent(daily_sales_df.schema)
    rejected_df = deduplicate_stream(reports_df.where(~is_usable()), "report_id")
    feed.run(
        spark,
        data_dir,
        output,
        daily_sales=create_update_writer(daily_sales_df, table.merge),
        quarantine=create_append_writer(rejected_df, f"{output}/quarantine"),
    )
    return table.read().select(daily_sales_df.columns)


def _maintain_series_table(
    histories: Histories,
    data_dir: str,
    output: str,
    feed: Feed,
    initial_df: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally update and return a table with one row per series, initialized from ``initial_df``.

    ``update_fn`` receives the existing rows of series with new reports, plus a ``reported`` column mapping
    day index to the latest reported units. Reports for unknown series or dates are ignored.
    """
    spark = initial_df.sparkSession
    table = VersionedTable(spark, f"{output}/series", SERIES_KEYS)
    n_partitions = (
        table.notes()["n_partitions"]
        if table.exists()
        else initial_df.count() // _SERIES_PER_PARTITION + 1
    )
    table = replace(table, partition=F.pmod(F.xxhash64(*SERIES_KEYS), n_partitions))
    if not table.exists():
        table.create(initial_df, n_partitions=n_partitions)
    day_index = F.datediff("date", F.lit(histories.first_date))
    latest_reports_df = (
        feed.read(spark, data_dir, "sales_reports")
        .where(is_usable() & day_index.between(0, histories.n_calendar_days - 1))
        .groupBy(DAY_KEYS)
        .agg(latest_report())
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        units_by_day = F.map_from_entries(
            F.collect_list(F.struct(day_index, "report.units"))
        )
        updates_df = checkpoint_dataframe(
            batch_df.groupBy(SERIES_KEYS).agg(units_by_day.alias("reported"))
        )
        existing_df = table.read(table.partitions_of(updates_df))
        table.merge(
            update_fn(
                existing_df.join(broadcast_if_small(updates_df), SERIES_KEYS)
            ).select(initial_df.columns)
        )

    feed.run(
        spark,
        data_dir,
        output,
        series=create_update_writer(latest_reports_df, upsert_batch),
    )
    return table.read()


def online_features_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain lag and rolling features for the day after each series' latest known sales in ``output``/series.

    The feature date never moves backward, so only the preceding 28 days are retained per series.
    """
    histories = load_histories(spark, data_dir, with_prices=False)

    def with_features(
        series_df: DataFrame, last_day: str, sales_on_day: str
    ) -> DataFrame:
        window_expr = f"sequence(latest - {WARM_UP_DAYS - 1}, latest)"
        return (
            series_df.withColumn("latest", F.expr(last_day))
            .selectExpr(
                *SERIES_KEYS,
                "latest AS last_day",
                f"transform({window_expr}, day -> {sales_on_day}) AS recent",
            )
            .withColumns(
                {
                    "date": histories.date_of(F.col("last_day") + 1),
                    **history_features(
                        lambda offset: f"recent[{WARM_UP_DAYS - offset}]"
                    ),
                }
            )
        )

    def update_features(series_df: DataFrame) -> DataFrame:
        return with_features(
            series_df,
            last_day="greatest(last_day, array_max(map_keys(reported)))",
            sales_on_day=f"coalesce(reported[day], get(recent, day - last_day + {WARM_UP_DAYS - 1}))",
        )

    initial_df = with_features(
        histories.series,
        last_day="array_max(transform(history, (units, day) -> if(units IS NULL, NULL, day)))",
        sales_on_day="get(history, day)",
    )
    features_df = _maintain_series_table(
        histories,
        data_dir,
        output or scratch_path(spark, "features"),
        feed,
        initial_df,
        update_features,
    )
    return features_df.where(F.col("date").isNotNull()).select(
        *DAY_KEYS, *HISTORY_FEATURES
    )


def active_status_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = defaults.ZERO_RATIO_THRESHOLD,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain each series' zero-sales ratio and its current and initial active status in ``output``/series.

    Only days with known sales after the warm-up period are counted. A zero-sales flag is stored per day
    so that a corrected report can overwrite the previous value.
    """
    histories = load_histories(spark, data_dir, with_prices=False)

    def with_status(series_df: DataFrame, zero_days_expr: str) -> DataFrame:
        def count_days(condition: str) -> Column:
            return F.expr(
                f"bigint(size(filter(zero_days, (is_zero, day) -> day >= {WARM_UP_DAYS} AND {condition})))"
            )

        return (
            series_df.withColumn("zero_days", F.expr(zero_days_expr))
            .withColumns(
                {
                    "n_days": count_days("is_zero IS NOT NULL"),
                    "n_zero": count_days("is_zero"),
                }
            )
            .withColumn("zero_pct", F.try_divide("n_zero", "n_days"))
            .withColumn("active", is_active("n_zero", "n_days", threshold))
        )

    def update_status(series_df: DataFrame) -> DataFrame:
        days_expr = (
            "sequence(0, greatest(size(zero_days) - 1, array_max(map_keys(reported))))"
        )
        return with_status(
            series_df,
            f"transform({days_expr}, day -> coalesce(reported[day] = 0, get(zero_days, day)))",
        )

    status_cols = [*SERIES_KEYS, "n_days", "n_zero", "zero_pct", "active"]
    initial_df = with_status(
        histories.series, "transform(history, units -> units = 0)"
    ).select(*status_cols, F.col("active").alias("was_active"), "zero_days")
    status_df = _maintain_series_table(
        histories,
        data_dir,
        output or scratch_path(spark, "status"),
        feed,
        initial_df,
        update_status,
    )
    return status_df.select(*status_cols, "was_active")
