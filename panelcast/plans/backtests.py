"""Train/test splits for backtesting, and baseline forecasts for benchmarking the models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.datasets import load_histories
from panelcast.functions import metrics
from panelcast.functions.numbers import blend, floor_at_zero
from panelcast.models.ensemble import series_scores
from panelcast.operators.selection import is_active
from panelcast.operators.splits import (
    collect_folds,
    expanding_folds,
    fold_bounds,
    fold_role,
    score_folds,
    explode_folds,
    with_holdout,
)
from panelcast.runtime import create_local_dataframe, scratch_path, temporary_settings
from panelcast.schemas import DAY_KEYS, SERIES_KEYS
from panelcast.sources.tables import write_table

log = logging.getLogger(__name__)

_MAX_OPEN_FILES = 16


def _write_partitioned_split(
    df: DataFrame, output: str | None, partition_cols: list[str]
) -> DataFrame:
    output = output or scratch_path(df.sparkSession, "split")
    log.info("The rows of the split go to %s.", output)
    # There are few output partitions, so each task keeps a writer open for each to avoid sorting by partition columns.
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
    ):
        return write_table(df, output, partition_by=partition_cols)


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    n_splits: int = defaults.N_SPLITS,
    horizon: int = defaults.HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Split the feature matrix into expanding training windows, each followed by a test period.

    The rows are written to ``output`` for downstream jobs, partitioned by ``fold`` and ``role``.
    """
    matrix = load_histories(spark, data_dir).matrix()
    folds = expanding_folds(matrix, n_splits, horizon)
    bounds = collect_folds(folds)
    split_df = (
        explode_folds(matrix, bounds)
        .withColumn("role", fold_role())
        .dropna(subset="role")
    )
    _write_partitioned_split(split_df, output, ["fold", "role"])
    return create_local_dataframe(
        spark, [fold.asDict() for fold in bounds], folds.schema
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = defaults.HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Hold out the last ``horizon`` calendar days of each series.

    The rows are written to ``output`` for downstream jobs, partitioned by ``role``.
    """
    matrix = load_histories(spark, data_dir).with_activity().matrix()
    split_df = _write_partitioned_split(with_holdout(matrix, horizon), output, ["role"])
    is_test = F.col("role") == "test"
    return split_df.groupBy(*SERIES_KEYS, "active", "split_date").agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & (F.col("sales") > 0)).alias("n_scored"),
    )


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    n_splits: int = defaults.N_SPLITS,
    horizon: int = defaults.HORIZON,
) -> DataFrame:
    """Evaluate the 28-day rolling mean baseline on active series, per store and walk-forward fold."""
    matrix = load_histories(spark, data_dir, with_prices=False).active().matrix()
    return score_folds(
        matrix, floor_at_zero("rolling_mean_28"), n_splits, horizon, by=["store_id"]
    )


def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    n_splits: int = defaults.N_SPLITS,
    horizon: int = defaults.HORIZON,
    threshold: float = defaults.ZERO_RATIO_THRESHOLD,
) -> DataFrame:
    """Backtest the rolling mean on the series that were active as of each fold's last training day.

    ``n_added`` and ``n_missed`` show how this selection differs from one based on the full history.
    """
    histories = load_histories(spark, data_dir, with_prices=False).with_activity(
        threshold
    )
    bounds = fold_bounds(histories.matrix(), n_splits, horizon)
    is_train = fold_role() == "train"
    days = histories.feature_days().select(
        *DAY_KEYS, "active", "sales", "rolling_mean_28"
    )
    series_errors = (
        explode_folds(days, bounds)
        .withColumns(
            {
                "is_zero": is_train & (F.col("sales") == 0),
                "sales": F.when(fold_role() == "test", floor_at_zero("sales")),
            }
        )
        .groupBy(*SERIES_KEYS, "active", "fold", "train_end")
        .agg(
            is_active(F.count_if("is_zero"), F.count_if(is_train), threshold).alias(
                "chosen"
            ),
            *metrics.error_sums(floor_at_zero("rolling_mean_28")),
        )
    )
    selected = F.col("chosen")
    active = F.col("active")
    return (
        series_errors.withColumns(
            {name: F.when(selected, F.col(name)) for name in metrics.ERROR_SUM_COLUMNS}
        )
        .groupBy("fold", "train_end")
        .agg(
            F.count_if(selected).alias("n_chosen"),
            F.count_if(selected & ~active).alias("n_added"),
            F.count_if(active & ~selected).alias("n_missed"),
            *metrics.pooled_metrics(),
        )
    )


def naive_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    level_weight: float = defaults.TREE_WEIGHT,
    weekly_weight: float = defaults.SEASONAL_WEIGHT,
) -> DataFrame:
    """Return rolling mean, weekly seasonal naive and blended forecasts for each active series' holdout period."""
    return (
        load_histories(spark, data_dir, with_prices=False)
        .active()
        .holdout()
        .withColumns(
            {
                "level": floor_at_zero("rolling_mean_28"),
                "weekly": floor_at_zero("lag_7"),
            }
        )
        .withColumn("blend", blend("level", "weekly", level_weight, weekly_weight))
        .select(*DAY_KEYS, "sales", "level", "weekly", "blend")
    )


def naive_blend_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    level_weight: float = defaults.TREE_WEIGHT,
    weekly_weight: float = defaults.SEASONAL_WEIGHT,
) -> DataFrame:
    """Evaluate the three ``naive_forecasts`` for each active series, as a baseline for the ensemble."""
    forecasts = naive_forecasts(
        spark, data_dir, level_weight=level_weight, weekly_weight=weekly_weight
    )
    return series_scores(
        forecasts, {name: name for name in ("level", "weekly", "blend")}
    )
