"""Window operations for groups that may be too large for a single task.

A regular window processes a whole group in one task. These operators range-partition the rows instead:
each partition is scanned independently, and one summary row per range propagates its result to later ranges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.runtime import checkpoint_dataframe, estimate_num_partitions


def _range_partition(df: DataFrame, by: list[str], order_cols: list[str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable for downstream steps.
    partitioned = df.repartitionByRange(
        estimate_num_partitions(df.sparkSession, df), *by, *order_cols
    )
    return checkpoint_dataframe(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )


def _before(by: list[str], order_cols: list[str]):
    return (
        Window.partitionBy(*by)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_rank(df: DataFrame, by: list[str], order_cols: list[str]) -> DataFrame:
    """Add ``rank``, the one-based row number within each group, and ``group_size``."""
    partitioned = _range_partition(df, by, order_cols)
    range_keys = [*by, "range_no"]
    offsets = (
        partitioned.groupBy(range_keys)
        .count()
        .select(
            *range_keys,
            F.coalesce(F.sum("count").over(_before(by, ["range_no"])), F.lit(0)).alias(
                "offset"
            ),
            F.sum("count").over(Window.partitionBy(*by)).alias("group_size"),
        )
    )
    rank = F.col("offset") + F.row_number().over(
        Window.partitionBy(range_keys).orderBy(*order_cols)
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn("rank", rank)
        .drop("range_no", "offset")
    )


def with_previous_value(
    df: DataFrame, by: list[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` from the preceding rows in each group."""
    partitioned = _range_partition(df, by, [order_col])
    range_keys = [*by, "range_no"]
    last_value = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col))
    ).alias("closing")
    initial_values = (
        partitioned.groupBy(range_keys)
        .agg(last_value)
        .select(
            *range_keys,
            F.last("closing", True).over(_before(by, ["range_no"])).alias("opening"),
        )
    )
    previous = F.coalesce(
        F.last(value_col, True).over(_before(range_keys, [order_col])), "opening"
    )
    return (
        partitioned.join(initial_values, range_keys)
        .withColumn(output_col, previous)
        .drop("range_no", "opening")
    )


def describe(df: DataFrame, by: list[str], quantiles: Mapping[str, float]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact interpolated quantiles of ``value`` per group."""

    def quantile(probability: float) -> Column:
        distance = F.abs(F.col("rank") - 1 - probability * (F.col("group_size") - 1))
        return F.sum(F.when(distance < 1, (1 - distance) * F.col("value")))

    # Break ties with a row ID so that a very frequent value spans several partitions, avoiding skew.
    non_null = df.where(F.col("value").isNotNull()).withColumn(
        "tie", F.monotonically_increasing_id()
    )
    return (
        with_rank(checkpoint_dataframe(non_null), by, ["value", "tie"])
        .groupBy(by)
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("minimum"),
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max("value").alias("maximum"),
        )
    )
