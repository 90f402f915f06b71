"""Evaluate registered models on each series' most recent holdout period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.datasets import load_histories
from panelcast.functions import metrics
from panelcast.functions.numbers import blend, floor_at_zero
from panelcast.models.recursive import forecast_recursively
from panelcast.models.scoring import error_curves, with_prediction
from panelcast.operators.features import drop_warm_up, to_feature_matrix
from panelcast.operators.hierarchy import (
    CROSSED_KEYS,
    LEVELS,
    explode_crossed_levels,
    explode_levels,
    naive_scales,
)
from panelcast.operators.histories import day_range
from panelcast.operators.tree_tables import with_stopping_point
from panelcast.runtime import checkpoint_dataframe
from panelcast.schemas import DAY_KEYS, SERIES_KEYS
from panelcast.sources.registry import ModelNotFoundError, Registry, load_scoring_model


def _load_validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for every registered model after each boosting round."""
    registry = Registry(spark, data_dir)
    holdout = load_histories(spark, data_dir).holdout()
    curves = [error_curves(holdout, forests) for forests in registry.cohorts()]
    if not curves:
        raise ModelNotFoundError(f"The registry in {data_dir} has no models.")
    model_versions = registry.versions().select(
        "model_id", "model_name", "model_version"
    )
    return reduce(DataFrame.unionByName, curves).join(model_versions, "model_id")


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank every registered model to help decide which version to pin."""
    reverse_rank = F.row_number().over(
        Window.partitionBy("model_id").orderBy(F.desc("n_trees"))
    )
    final_scores = (
        _load_validation_curves(spark, data_dir)
        .withColumn("place", reverse_rank)
        .where("place = 1")
    )
    return final_scores.select(
        "model_name",
        "model_version",
        "n_test",
        "n_scored",
        "rmse",
        "mape",
        metrics.accuracy_pct("mape").alias("accuracy_pct"),
        F.row_number().over(Window.orderBy("rmse", "model_id")).alias("model_rank"),
    )


def early_stopping_round(
    spark: SparkSession,
    data_dir: str,
    *,
    patience: int = defaults.EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Return each registered model's error per boosting round and flag the round selected by early stopping."""
    curves = with_stopping_point(_load_validation_curves(spark, data_dir), patience)
    return curves.select(
        "model_name", "model_version", "n_trees", "rmse", "reached", "is_best"
    )


def error_by_hierarchy(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Break the scoring model's error down by state, store, category, department and item."""
    forest = load_scoring_model(spark, data_dir, model).forest
    series_errors = (
        with_prediction(load_histories(spark, data_dir).holdout(), forest)
        .groupBy(*LEVELS.values())
        .agg(
            *metrics.error_sums("prediction"),
            F.sum("sales").alias("actual"),
            F.sum("prediction").alias("predicted"),
        )
    )
    return (
        explode_levels(series_errors, *LEVELS)
        .groupBy("level", "member")
        .agg(
            *metrics.pooled_metrics(),
            F.sum("actual").alias("actual_total"),
            F.sum("predicted").alias("predicted_total"),
        )
        .select(
            "level",
            "member",
            "n_test",
            "n_scored",
            "actual_total",
            "predicted_total",
            "mape",
            "rmse",
        )
    )


def blend_weight_sweep(
    spark: SparkSession, data_dir: str, *, model: str | None = None, step_pct: int = 10
) -> DataFrame:
    """Compare weighted blends of the scoring model and the rolling mean on the active series."""
    forest = load_scoring_model(spark, data_dir, model).forest
    weights = F.explode(F.sequence(F.lit(100), F.lit(0), F.lit(-step_pct))).alias(
        "tree_weight_pct"
    )
    weight = F.col("tree_weight_pct") / 100
    blended = blend("prediction", floor_at_zero("rolling_mean_28"), weight, 1 - weight)
    series_mape = F.try_divide("percentage_error", "n_scored")
    scores = (
        with_prediction(load_histories(spark, data_dir).active().holdout(), forest)
        .select("*", weights)
        .groupBy(*SERIES_KEYS, "tree_weight_pct")
        .agg(*metrics.error_sums(blended))
        .groupBy("tree_weight_pct")
        .agg(
            F.count(series_mape).alias("n_series"),
            F.avg(series_mape).alias("mean_mape"),
            *metrics.pooled_metrics(),
        )
    )
    model_only_mape = F.first("mean_mape").over(
        Window.orderBy(F.desc("tree_weight_pct"))
    )
    rmse_rank = F.row_number().over(Window.orderBy("rmse", F.desc("tree_weight_pct")))
    return (
        spark.range(1)
        .select(weights)
        .join(scores, "tree_weight_pct", "left")
        .select(
            "tree_weight_pct",
            F.coalesce("n_series", F.lit(0)).alias("n_series"),
            "mean_mape",
            "rmse",
            F.try_divide("mean_mape", model_only_mape).alias("mape_ratio"),
            ((rmse_rank == 1) & F.col("rmse").isNotNull()).alias("is_best"),
        )
    )


def horizon_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    horizon: int = defaults.HORIZON,
) -> DataFrame:
    """Compare recursive multi-step and one-step-ahead forecast errors on the same days, by horizon.

    Standard backtests measure only one-step-ahead error, as their features include actual sales from the test period.
    """
    forest = load_scoring_model(spark, data_dir, model).forest
    histories = load_histories(spark, data_dir)
    first_day = histories.n_days - horizon
    recursive = forecast_recursively(
        histories, forest, horizon, first_day
    ).withColumnRenamed("prediction", "recursive")
    actual = to_feature_matrix(
        drop_warm_up(histories.features_at(day_range(first_day, horizon)))
    )
    return (
        with_prediction(actual, forest)
        .join(recursive.hint("merge"), DAY_KEYS)
        .groupBy("horizon")
        .agg(
            metrics.n_test(),
            metrics.n_scored(),
            metrics.rmse("recursive").alias("rmse_recursive"),
            metrics.mape("recursive").alias("mape_recursive"),
            metrics.rmse("prediction").alias("rmse_one_day"),
            metrics.mape("prediction").alias("mape_one_day"),
        )
    )


def scaled_error_by_hierarchy(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    horizon: int = defaults.HORIZON,
) -> DataFrame:
    """Compute RMSSE for the recursive ``horizon_backtest`` forecasts, aggregated to each location and product level.

    ``rmsse`` is a group's RMSE divided by ``scale``, the RMSE of a one-step naive forecast from its first sale to the
    forecast start. ``level_wrmsse`` weights each level's groups by their ``revenue`` in the ``horizon`` days before
    the forecast start. Unlike MAPE, this metric includes zero-sales days and does not reward under-forecasting.
    """
    forest = load_scoring_model(spark, data_dir, model).forest
    histories = load_histories(spark, data_dir)
    first_day = histories.n_days - horizon
    id_cols = list(LEVELS.values())
    actual = to_feature_matrix(
        drop_warm_up(histories.features_at(day_range(first_day, horizon)))
    )
    forecast = forecast_recursively(histories, forest, horizon, first_day)
    scored = checkpoint_dataframe(
        actual.join(forecast.hint("merge"), DAY_KEYS).select(
            *id_cols, "date", "sales", "prediction"
        )
    )
    scored_histories = histories.only(scored.select(SERIES_KEYS).distinct())
    n_train_days = max(first_day, 0)
    units = scored_histories.series.select(
        *id_cols, F.slice("history", 1, n_train_days).alias("units")
    )
    revenue = F.when(
        F.col("sell_price") > 0, floor_at_zero("sales") * F.col("sell_price")
    )
    revenue_days = scored_histories.days_at(
        day_range(max(n_train_days - horizon, 0), min(horizon, n_train_days))
    )
    series_revenue = revenue_days.groupBy(id_cols).agg(F.sum(revenue).alias("revenue"))

    level_keys = ["place_level", "product_level"]
    group_keys = CROSSED_KEYS
    weights = (
        explode_crossed_levels(series_revenue)
        .groupBy(group_keys)
        .agg(F.count("*").alias("n_series"), metrics.total("revenue").alias("revenue"))
    )
    group_scores = checkpoint_dataframe(
        explode_crossed_levels(scored)
        .groupBy(*group_keys, "date")
        .agg(*(F.sum(name).alias(name) for name in ("sales", "prediction")))
        .groupBy(group_keys)
        .agg(
            F.count("sales").cast("int").alias("n_days"),
            metrics.rmse("prediction").alias("rmse"),
        )
        .join(weights.hint("merge"), group_keys)
        .join(naive_scales(units, histories.n_tasks).hint("merge"), group_keys)
        .withColumn("rmsse", F.try_divide("rmse", "scale"))
    )
    wrmsse = F.try_divide(
        F.sum(F.col("rmsse") * F.col("revenue")), F.sum("revenue")
    ).alias("level_wrmsse")
    level_scores = group_scores.dropna(subset="rmsse").groupBy(level_keys).agg(wrmsse)
    return group_scores.join(F.broadcast(level_scores), level_keys, "left").select(
        *group_keys,
        "n_series",
        "n_days",
        "rmse",
        "scale",
        "rmsse",
        "revenue",
        "level_wrmsse",
    )
