"""Streaming jobs that score forecast requests and monitor traffic and accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions import metrics
from panelcast.functions.calendar import year_month_key
from panelcast.functions.numbers import floor_at_zero
from panelcast.operators.reports import is_usable, latest_report
from panelcast.operators.requests import MALFORMED, answer, check_requests, is_valid
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe, scratch_path
from panelcast.schemas import DATE, DAY_KEYS, DOUBLE, LONG, STRING
from panelcast.sources.registry import load_scoring_model
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.feeds import (
    Feed,
    create_append_writer,
    create_update_writer,
    deduplicate_stream,
)

_ACCURACY_SCHEMA = schemas.build_schema(
    store_id=STRING, date=DATE, n_matched=LONG, n_scored=LONG, mape=DOUBLE, rmse=DOUBLE
)
_SECONDS_PER_HOUR = 3600
_HOURS_PER_PARTITION = 24 * 366


def _build_response_stream(
    spark: SparkSession, data_dir: str, model: str | None, feed: Feed
) -> DataFrame:
    scorer = load_scoring_model(spark, data_dir, model)
    return answer(
        check_requests(
            deduplicate_stream(
                feed.read(spark, data_dir, "forecast_requests"), "request_id"
            )
        ),
        scorer,
    )


def score_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Append a prediction or validation error for each request to ``output``/responses, exactly once."""
    output = output or scratch_path(spark, "responses")
    responses_df = _build_response_stream(spark, data_dir, model, feed).select(
        "request_id", "received_at", "item_id", "predicted_sales", "model", "error"
    )
    feed.run(
        spark,
        data_dir,
        output,
        responses=create_append_writer(responses_df, f"{output}/responses"),
    )
    return spark.read.schema(responses_df.schema).parquet(f"{output}/responses")


def request_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Aggregate scored and rejected request counts and predicted units by UTC hour into ``output``/hourly."""
    output = output or scratch_path(spark, "traffic")
    epoch_seconds = F.unix_seconds("received_at")
    hourly_df = (
        _build_response_stream(spark, data_dir, model, feed)
        .groupBy(
            F.timestamp_seconds(
                epoch_seconds - F.pmod(epoch_seconds, _SECONDS_PER_HOUR)
            ).alias("hour_start")
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("error") == MALFORMED).alias("n_malformed"),
            F.count_if(F.col("error") != MALFORMED).alias("n_invalid"),
            F.count_if(is_valid()).alias("n_scored"),
            # Round to whole hundredths so the floating-point sum does not depend on row order.
            (metrics.total(F.rint(F.col("predicted_sales") * 100)) / 100).alias(
                "predicted_total"
            ),
        )
    )
    partition_expr = F.floor(
        F.unix_seconds("hour_start") / (_SECONDS_PER_HOUR * _HOURS_PER_PARTITION)
    )
    table = VersionedTable(spark, f"{output}/hourly", ["hour_start"], partition_expr)
    table.create_if_absent(hourly_df.schema)
    feed.run(
        spark, data_dir, output, hourly=create_update_writer(hourly_df, table.merge)
    )
    return table.read().select(hourly_df.columns)


def _request_target_date() -> Column:
    """Return the forecast date from a request's calendar features, or null if the date is invalid."""
    year, month, day = (
        F.col(name).try_cast("int") for name in ("year", "month", "day_of_month")
    )
    midnight = [F.lit(0)] * 3
    return F.when(
        year.between(1, 9999), F.try_make_timestamp_ntz(year, month, day, *midnight)
    ).cast("date")


def _daily_accuracy(facts_df: DataFrame) -> DataFrame:
    """Join predictions to reported sales in ``facts_df`` and compute error metrics by store and date."""
    n_requests = F.col("n_requests")
    predictions_df = facts_df.where(n_requests > 0).select(
        *DAY_KEYS, "predicted_sales", n_requests
    )
    actuals_df = facts_df.where(n_requests == 0).select(
        *DAY_KEYS, floor_at_zero("report.units").alias("sales")
    )
    errors_df = predictions_df.join(actuals_df, DAY_KEYS).withColumns(
        {
            "n_test": n_requests,
            "n_scored": F.when(F.col("sales") > 0, n_requests),
            "percentage_error": n_requests
            * metrics.percentage_error("predicted_sales"),
            "squared_error": n_requests * metrics.squared_error("predicted_sales"),
        }
    )
    return (
        errors_df.groupBy("store_id", "date")
        .agg(*metrics.pooled_metrics())
        .withColumnRenamed("n_test", "n_matched")
    )


def live_accuracy_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Compare served predictions with reported sales and upsert daily accuracy per store into ``output``/accuracy.

    Predictions and reports may arrive in either order, and corrected reports update the metrics.
    A stream-stream join would retain every request in state, so ``output``/facts instead stores the
    latest report and the request count of each distinct prediction for every series and day.
    """
    output = output or scratch_path(spark, "accuracy")
    predictions_df = (
        _build_response_stream(spark, data_dir, model, feed)
        .where(is_valid())
        .select(
            "store_id",
            "item_id",
            _request_target_date().alias("date"),
            "predicted_sales",
        )
        .dropna(subset=DAY_KEYS)
    )
    fact_keys = [*DAY_KEYS, "predicted_sales"]
    updates_df = (
        predictions_df.unionByName(
            feed.read(spark, data_dir, "sales_reports").where(is_usable()),
            allowMissingColumns=True,
        )
        .groupBy(fact_keys)
        .agg(F.count("predicted_sales").alias("n_requests"), latest_report())
    )
    facts_table = VersionedTable(
        spark, f"{output}/facts", fact_keys, F.unix_date("date")
    )
    accuracy_table = VersionedTable(
        spark, f"{output}/accuracy", ["store_id", "date"], year_month_key()
    )
    facts_table.create_if_absent(updates_df.schema)
    accuracy_table.create_if_absent(_ACCURACY_SCHEMA)

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        facts_table.merge(batch_df)
        changed_keys_df = broadcast_if_small(
            batch_df.select(*accuracy_table.keys).distinct()
        )
        facts_df = facts_table.read(facts_table.partitions_of(batch_df))
        accuracy_table.merge(
            _daily_accuracy(
                facts_df.join(changed_keys_df, accuracy_table.keys, "left_semi")
            )
        )

    feed.run(
        spark, data_dir, output, accuracy=create_update_writer(updates_df, upsert_batch)
    )
    return accuracy_table.read().select(_ACCURACY_SCHEMA.names)
