"""Rollups over the store and product hierarchies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType

from panelcast.runtime import ship_package
from panelcast.schemas import DOUBLE, STRING, build_schema

LEVELS = {
    "state": "state_id",
    "store": "store_id",
    "category": "cat_id",
    "department": "dept_id",
    "item": "item_id",
}
CROSSED_KEYS = ["place_level", "product_level", "place", "product"]
_GROUPS_PER_BATCH = 1000


def explode_levels(df: DataFrame, *levels: str) -> DataFrame:
    """Explode each row across ``levels`` and the grand total, adding ``level`` and ``member`` columns.

    Pre-aggregate the input as far as possible to limit row fan-out.
    """
    members = {
        "total": F.lit("all"),
        **{level: F.col(LEVELS[level]) for level in levels},
    }
    level_structs = (
        F.struct(F.lit(level).alias("level"), member.alias("member"))
        for level, member in members.items()
    )
    return df.select("*", F.inline(F.array(*level_structs)))


def explode_crossed_levels(df: DataFrame) -> DataFrame:
    """Explode each row across all ``place_level`` and ``product_level`` pairs, adding ``place`` and ``product``."""
    for dimension, levels in (
        ("place", ["state", "store"]),
        ("product", ["category", "department", "item"]),
    ):
        df = explode_levels(df, *levels).withColumnsRenamed(
            {"level": f"{dimension}_level", "member": dimension}
        )
    return df


def naive_scales(series_df: DataFrame, n_partitions: int) -> DataFrame:
    """Compute each crossed group's ``scale``: the RMSE of a one-step naive forecast of its total daily sales.

    ``series_df`` holds the ID columns and ``units``, equal-length arrays of daily sales in which returns count as 0.
    A group's history starts at its first sale, and a day is missing only if it is missing in all of its series. Arrays
    are summed element-wise, first within each partition, to avoid exploding or shuffling daily rows.
    """
    ship_package(series_df.sparkSession)
    partial_sums_df = _aggregate_partition_units(
        explode_crossed_levels(series_df), "units", ArrayType(DOUBLE), np.asarray
    )
    return _aggregate_partition_units(
        partial_sums_df.repartition(n_partitions, *CROSSED_KEYS),
        "scale",
        DOUBLE,
        _naive_rmse,
    )


def _aggregate_partition_units(
    df: DataFrame,
    output_col: str,
    dtype: DataType,
    finalize: Callable[[np.ndarray], object],
) -> DataFrame:
    """Sum ``units`` and apply ``finalize`` to the result, returning one row per partition and group."""
    schema = build_schema(**dict.fromkeys(CROSSED_KEYS, STRING), **{output_col: dtype})

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_group_units(batches), itemgetter(0))
        totals = (
            (*keys, finalize(reduce(_add_ignoring_nan, map(itemgetter(1), group))))
            for keys, group in groups
        )
        while batch_rows := list(islice(totals, _GROUPS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), to_arrow_schema(schema))

    return (
        df.select(*CROSSED_KEYS, "units")
        .sortWithinPartitions(CROSSED_KEYS)
        .mapInArrow(aggregate_partition, schema)
    )


def _iter_group_units(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each row's group key and units, floored at 0 and with NaN for missing days."""
    for batch in filter(len, batches):
        units = np.maximum(batch["units"].flatten().to_numpy(zero_copy_only=False), 0.0)
        yield from zip(
            zip(*(batch[name].tolist() for name in CROSSED_KEYS)),
            units.reshape(len(batch), -1),
        )


def _add_ignoring_nan(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    # Values are non-negative, so fmax picks the sum wherever neither operand is NaN.
    return np.fmax(first + second, np.fmax(first, second))


def _naive_rmse(units: np.ndarray) -> float | None:
    diffs = np.diff(units[np.logical_or.accumulate(units > 0)])
    diffs = diffs[~np.isnan(diffs)]
    return float(np.sqrt(np.square(diffs).mean())) if len(diffs) else None
