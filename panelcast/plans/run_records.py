"""Experiment tracking jobs that record backtests in the run log and compare runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.datasets import load_histories
from panelcast.functions.metrics import accuracy_pct
from panelcast.functions.numbers import finite_or_null, floor_at_zero
from panelcast.operators.ordering import with_rank
from panelcast.operators.splits import collect_folds, score_folds
from panelcast.runtime import checkpoint_dataframe, scratch_path
from panelcast.sources.runs import RunLog, active_dataset_params, backtest_metrics
from panelcast.sources.tables import copy_tables_if_absent, read_input


def record_backtest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: str | None = None,
    experiment: str = "nightly",
    run_name: str = "baseline_active",
    run_key: str | None = None,
    n_splits: int = defaults.N_SPLITS,
    horizon: int = defaults.HORIZON,
    threshold: float = defaults.ZERO_RATIO_THRESHOLD,
) -> DataFrame:
    """Backtest the rolling-mean baseline on the active series and append the run to the run log idempotently.

    The log in ``runs`` is initialized from the input run log if absent. ``run_key`` defaults to the last
    sales date plus the backtest parameters, so rerunning with the same history and parameters adds no entries.
    """
    histories = load_histories(spark, data_dir, with_prices=False).active(threshold)
    folds = collect_folds(
        score_folds(
            histories.matrix(), floor_at_zero("rolling_mean_28"), n_splits, horizon
        )
    )
    run_log = RunLog(spark, runs or scratch_path(spark, "runs"))
    copy_tables_if_absent(spark, data_dir, run_log.folder, "run_log")
    run_id = run_log.record(
        experiment,
        run_name,
        params={
            "n_splits": n_splits,
            "horizon": horizon,
            **active_dataset_params(threshold),
        },
        metrics=backtest_metrics([fold.mape for fold in folds]),
        run_key=run_key or f"{histories.last_date}/{n_splits}/{horizon}/{threshold}",
    )
    return (
        run_log.entries().where(F.col("run_id") == run_id).drop("entry_id", "logged_at")
    )


def run_comparison(
    spark: SparkSession, data_dir: str, *, n_splits: int = defaults.N_SPLITS
) -> DataFrame:
    """Pivot the run log to one row per run and rank complete runs by mean MAPE within each experiment.

    Duplicate entries resolve to the latest one, even if its value is null.
    """
    param_names = ["max_depth", "learning_rate", "dataset"]
    fold_columns = [f"fold_{fold}_mape" for fold in range(1, n_splits + 1)]
    order_key = F.struct("logged_at", "entry_id")

    def get_latest_value(kind: str, name: str) -> Column:
        return F.max_by(
            f"{kind}_value",
            F.when((F.col("kind") == kind) & (F.col("entry_name") == name), order_key),
        )

    fold_mapes = F.array_compact(F.array(*fold_columns))
    runs_df = (
        read_input(spark, data_dir, "run_log")
        .groupBy("run_id")
        .agg(
            *(
                F.max_by(name, order_key).alias(name)
                for name in ("experiment", "run_name")
            ),
            *(get_latest_value("param", name).alias(name) for name in param_names),
            *(
                finite_or_null(get_latest_value("metric", name)).alias(name)
                for name in fold_columns
            ),
        )
        .withColumn("n_folds", F.size(fold_mapes))
        .withColumn(
            "mean_mape",
            F.try_divide(
                F.aggregate(fold_mapes, F.lit(0.0), lambda acc, x: acc + x), "n_folds"
            ),
        )
        .withColumn("accuracy_pct", accuracy_pct("mean_mape"))
    )
    scored_df = runs_df.withColumns(
        {"is_complete": F.col("n_folds") == n_splits, "score": F.round("mean_mape", 9)}
    )
    ranked_df = with_rank(
        checkpoint_dataframe(scored_df),
        ["experiment", "is_complete"],
        ["score", "run_id"],
    )
    return ranked_df.select(
        *runs_df.columns,
        F.when(F.col("is_complete"), F.col("rank").cast("int")).alias("run_rank"),
    )
