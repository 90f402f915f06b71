"""Distributed prefix sums within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.runtime import checkpoint_dataframe


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``NAME_before`` (exclusive prefix sum) and ``NAME_total`` per group for each entry in ``values``.

    Rows are range-partitioned and each partition is summed independently. One subtotal row per group and partition
    provides the offsets for later partitions. Null keys form their own group. ``df`` is scanned twice, so it should
    be materialized.
    """
    range_key = F.struct(*group_cols, F.spark_partition_id().alias("_no"))
    # Range boundaries are sampled, so checkpoint to keep them stable for downstream steps.
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", range_key)
    )
    group_window = Window.partitionBy(*(F.col("_range")[name] for name in group_cols))
    preceding_ranges = group_window.orderBy("_range._no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_range",
            *(
                F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0)).alias(
                    f"{name}_before"
                )
                for name in values
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
        )
    )
    return (
        partitioned.join(range_offsets, "_range")
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before")
                + F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
                for name, value in values.items()
            }
        )
        .drop("_range")
    )
