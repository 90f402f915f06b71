"""Steps that compute evaluation metrics and run records, using the naive baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.datasets import load_histories
from panelcast.functions import metrics
from panelcast.functions.numbers import floor_at_zero, clip_and_round_prediction
from panelcast.models.ensemble import series_scores, summarize_scores
from panelcast.operators.splits import score_folds
from panelcast.plans.backtests import naive_blend_backtest, naive_forecasts
from panelcast.plans.run_records import record_backtest_run
from panelcast.schemas import DAY_KEYS, SERIES_KEYS


def scored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout days with positive sales, the only days for which percentage error is defined."""
    return (
        naive_forecasts(spark, data_dir)
        .where(F.col("sales") > 0)
        .select(*DAY_KEYS, "sales")
    )


def rounded_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling-mean forecast for the holdout days, clipped and rounded as in a service response."""
    return naive_forecasts(spark, data_dir).select(
        *DAY_KEYS, clip_and_round_prediction("level").alias("predicted_sales")
    )


def series_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling-mean baseline's MAPE per active series over holdout days with positive sales."""
    return series_scores(naive_forecasts(spark, data_dir), {"level": "level"})


def series_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unclipped rolling-mean baseline's RMSE per active series over all holdout days."""
    holdout_by_series = (
        load_histories(spark, data_dir, with_prices=False)
        .active()
        .holdout()
        .groupBy(SERIES_KEYS)
    )
    return holdout_by_series.agg(
        metrics.n_test(), metrics.rmse("rolling_mean_28").alias("rmse")
    )


def fold_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rolling-mean baseline on each walk-forward fold, pooled over all active series."""
    matrix_df = load_histories(spark, data_dir, with_prices=False).active().matrix()
    return score_folds(matrix_df, floor_at_zero("rolling_mean_28"))


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fold's MAPE to an accuracy percentage."""
    return fold_results(spark, data_dir).select(
        "fold", "mape", metrics.accuracy_pct("mape").alias("accuracy_pct")
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean MAPE across folds."""
    return fold_results(spark, data_dir).agg(
        F.count("mape").alias("n_folds"), F.avg("mape").alias("mean_mape")
    )


def blend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean MAPE across series for both baselines and their blend."""
    return summarize_scores(
        naive_blend_backtest(spark, data_dir), single="mape_level", blended="mape_blend"
    )


def blend_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blend's percentage reduction in mean MAPE relative to the rolling-mean baseline, per store."""
    scores_df = naive_blend_backtest(spark, data_dir)
    return summarize_scores(scores_df, ["store_id"], "mape_level", "mape_blend").select(
        "store_id", "improvement_pct"
    )


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a backtest run and return its logged parameters."""
    params_df = record_backtest_run(spark, data_dir).where(F.col("kind") == "param")
    return params_df.select("experiment", "run_name", "entry_name", "param_value")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a backtest run and return its logged metrics."""
    metrics_df = record_backtest_run(spark, data_dir).where(F.col("kind") == "metric")
    return metrics_df.select("experiment", "run_name", "entry_name", "metric_value")
