"""Score DataFrames with tree models. A single model is broadcast to avoid shuffling the rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.functions.numbers import floor_at_zero
from panelcast.models.trees import Forest, error_totals
from panelcast.runtime import (
    broadcast_if_small,
    checkpoint_dataframe,
    ship_package,
    estimate_num_partitions,
)
from panelcast.schemas import DOUBLE, FEATURES, INT, LONG, build_schema, column_types

MAX_BROADCAST_NODES = 1_000_000  # 500 full trees of depth 6 have 63,500 nodes
ROWS_PER_MODEL_COPY = 200_000

_ERROR_SUMS_SCHEMA = build_schema(
    model_id=LONG,
    n_trees=INT,
    n_test=LONG,
    n_scored=LONG,
    percentage_error=DOUBLE,
    squared_error=DOUBLE,
)


def broadcast_forests(spark: SparkSession, *forests: Forest) -> Broadcast:
    """Broadcast models to the executors after checking that they are within the size limit."""
    n_nodes = sum(
        len(tree.splits) + len(tree.values)
        for forest in forests
        for tree in forest.trees
    )
    if n_nodes > MAX_BROADCAST_NODES:
        raise ValueError(
            f"{n_nodes} tree nodes are too many to broadcast; the limit is {MAX_BROADCAST_NODES}."
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(forests)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def raw_prediction(spark: SparkSession, forest: Forest) -> Column:
    """Return a column that scores each row's features with the model, without flooring or rounding."""
    forests_bc = broadcast_forests(spark, forest)

    @F.arrow_udf(DOUBLE)
    def predict(*features: pa.Array) -> pa.Array:
        return pa.array(
            forests_bc.value[0].predict(
                [feature.fill_null(0).to_numpy() for feature in features]
            )
        )

    return predict(*FEATURES)


def with_prediction(df: DataFrame, forest: Forest) -> DataFrame:
    """Add a ``prediction`` column, floored at 0."""
    return df.withColumn(
        "prediction", floor_at_zero(raw_prediction(df.sparkSession, forest))
    )


def predict_by_store(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``raw_prediction`` to a materialized ``df`` using each store's model, or null if the store has none.

    ``models_df`` follows ``schemas.STORE_MODELS`` and may be too large to broadcast, so it is cogrouped with the
    rows. Each store's rows are salted into buckets of bounded size, and its model is replicated to every bucket.
    """
    spark = df.sparkSession
    ship_package(spark)

    def predict(bucket: pa.Table, nodes: pa.Table) -> pa.Table:
        forest = Forest.from_nodes(nodes["base_score"][0].as_py(), nodes.to_pylist())
        columns = [bucket[name].fill_null(0).to_numpy() for name in FEATURES]
        return bucket.append_column("raw_prediction", pa.array(forest.predict(columns)))

    def group_by_salted_key(input_df: DataFrame, salt: Column):
        salted_df = (
            input_df.join(stores_df, "store_id")
            .withColumn("share", salt)
            .drop("n_shares")
        )
        return salted_df.repartition(
            estimate_num_partitions(spark, df, models_df), "store_id", "share"
        ).groupBy("store_id", "share")

    bucket_counts_df = df.groupBy("store_id").agg(
        F.ceil(F.count("*") / ROWS_PER_MODEL_COPY).alias("n_shares")
    )
    stores_df = broadcast_if_small(
        checkpoint_dataframe(
            bucket_counts_df.join(models_df.select("store_id").distinct(), "store_id")
        )
    )
    grouped_rows = group_by_salted_key(
        df, F.pmod(F.xxhash64(*df.columns), F.col("n_shares"))
    )
    grouped_models = group_by_salted_key(
        models_df, F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    schema = build_schema(**column_types(df.schema), share=LONG, raw_prediction=DOUBLE)
    predictions_df = (
        grouped_rows.cogroup(grouped_models).applyInArrow(predict, schema).drop("share")
    )
    return predictions_df.unionByName(
        df.join(stores_df, "store_id", "left_anti"), allowMissingColumns=True
    )


def error_curves(matrix_df: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Compute row counts, MAPE and RMSE for each ``model_id`` truncated to each ``n_trees``, in a single pass."""
    spark = matrix_df.sparkSession
    forests_bc = broadcast_forests(spark, *forests.values())
    stages = [
        (model_id, n + 1)
        for model_id, forest in forests.items()
        for n in range(len(forest.trees))
    ]

    def sum_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(stages), 4))
        for batch in batches:
            sales, *columns = (column.to_numpy() for column in batch.columns)
            totals += [
                error_totals(stage, sales)
                for forest in forests_bc.value
                for stage in forest.stages(columns)
            ]
        yield pa.record_batch(
            [*zip(*stages), *totals.T], to_arrow_schema(_ERROR_SUMS_SCHEMA)
        )

    def sum_sorted(name: str) -> Column:
        # One value per input partition. Sorting makes the float sum deterministic, so tied errors stay exactly equal.
        return F.aggregate(
            F.sort_array(F.collect_list(name)), F.lit(0.0), lambda acc, x: acc + x
        )

    partial_sums_df = matrix_df.select("sales", *FEATURES).mapInArrow(
        sum_errors, _ERROR_SUMS_SCHEMA
    )
    zero_sums_df = spark.createDataFrame(
        pa.Table.from_batches(sum_errors([])), _ERROR_SUMS_SCHEMA
    )
    return (
        partial_sums_df.unionByName(zero_sums_df)
        .groupBy("model_id", "n_trees")
        .agg(
            F.sum("n_test").alias("n_test"),
            F.sum("n_scored").alias("n_scored"),
            F.sqrt(F.try_divide(sum_sorted("squared_error"), F.sum("n_test"))).alias(
                "rmse"
            ),
            F.try_divide(F.sum("percentage_error"), F.sum("n_scored")).alias("mape"),
        )
    )
