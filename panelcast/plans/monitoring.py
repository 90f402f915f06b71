"""Monitoring reports for forecast service requests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.datasets import (
    load_validated_batches,
    load_validated_requests,
    load_histories,
)
from panelcast.operators.requests import is_valid
from panelcast.operators.statistics import name_at, stacked
from panelcast.runtime import create_local_dataframe
from panelcast.schemas import FEATURES

_TOLERANCE = 1e-9


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between valid requests and the active series used for training.

    Requests are not range-checked, so ``n_outside`` counts the values outside the training range.
    """
    value = F.col("value")
    summary_df = (
        stacked(load_histories(spark, data_dir).active().matrix(), FEATURES)
        .groupBy("position")
        .agg(
            F.count("*").alias("n_train"),
            F.avg(value).alias("train_mean"),
            F.stddev_samp(value).alias("train_std"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    stats_by_position = {row.position: row.asDict() for row in summary_df.collect()}
    feature_stats = [
        stats_by_position.get(position, dict(position=position, n_train=0))
        for position in range(len(FEATURES))
    ]
    train_stats_df = create_local_dataframe(
        spark, feature_stats, summary_df.schema.toNullable()
    )

    is_out_of_range = (value < F.col("low") - _TOLERANCE) | (
        value > F.col("high") + _TOLERANCE
    )
    request_stats_df = (
        stacked(load_validated_requests(spark, data_dir).where(is_valid()), FEATURES)
        .join(F.broadcast(train_stats_df), "position")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_requests"),
            F.avg(value).alias("request_mean"),
            F.stddev_samp(value).alias("request_std"),
            F.count_if(is_out_of_range).alias("n_outside"),
        )
    )
    return (
        train_stats_df.join(request_stats_df, "position", "left")
        .fillna(0, ["n_requests", "n_outside"])
        .select(
            name_at(FEATURES).alias("feature"),
            "n_train",
            "n_requests",
            "train_mean",
            "request_mean",
            "train_std",
            "request_std",
            F.try_divide(
                F.col("request_mean") - F.col("train_mean"), "train_std"
            ).alias("shift"),
            "n_outside",
        )
    )


def approx_hot_items(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Estimate the most frequently requested items across single and batch requests.

    A mergeable top-k sketch finds every item with at least ``min_share`` of the valid records. It may return
    false positives near the threshold, but none with less than half that share.
    """
    requests_df = load_validated_requests(spark, data_dir).unionByName(
        load_validated_batches(spark, data_dir), allowMissingColumns=True
    )
    top_k = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k(item_id, {top_k}, {20 * top_k})")
    return (
        requests_df.where(is_valid())
        .agg(sketch.alias("top"), F.count("*").alias("n_records"))
        .select(F.inline("top").alias("item_id", "approx_count"), "n_records")
        .where(F.col("approx_count") >= 0.75 * min_share * F.col("n_records"))
    )
