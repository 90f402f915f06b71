"""Scoring and forecasting jobs for the tree model, the seasonal models and their ensemble."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.datasets import load_histories, load_active_features
from panelcast.functions.holidays import holiday_name, observed_holiday
from panelcast.functions.numbers import floor_at_zero, clip_and_round_prediction
from panelcast.models import seasonal
from panelcast.models.ensemble import blend_forecasts, join_seasonal_forecast
from panelcast.models.recursive import forecast_recursively
from panelcast.models.scoring import with_prediction
from panelcast.models.seasonal import CustomHolidays, SeasonalSettings
from panelcast.operators.selection import top_series_by_sales, filter_by_series
from panelcast.operators.splits import with_future_days
from panelcast.runtime import scratch_path
from panelcast.schemas import DAY_KEYS, HOLIDAY_DATES, SERIES_KEYS
from panelcast.sources.csv_files import write_csv
from panelcast.sources.registry import load_scoring_model
from panelcast.sources.tables import read_input, read_table, write_table

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 10


def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the scoring model's one-day-ahead prediction for every row of the feature matrix."""
    forest = load_scoring_model(spark, data_dir, model).forest
    predictions_df = with_prediction(load_histories(spark, data_dir).matrix(), forest)
    return write_table(predictions_df.select(*DAY_KEYS, "sales", "prediction"), output)


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    horizon: int = defaults.HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Write a ``horizon``-day forecast for every series, feeding each prediction into later days' features."""
    forest = load_scoring_model(spark, data_dir, model).forest
    return write_table(
        forecast_recursively(load_histories(spark, data_dir), forest, horizon), output
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the federal holidays used by the seasonal models, over the calendar's range extended to full years."""
    start_date = F.trunc(F.min("date"), "year")
    end_date = F.make_date(F.year(F.max("date")), F.lit(12), F.lit(31))
    return (
        read_input(spark, data_dir, "retail_calendar")
        .agg(F.sequence(start_date, end_date).alias("dates"))
        .select(F.explode("dates").alias("date"))
        .withColumns(
            {
                "holiday": holiday_name("date"),
                "observed": observed_holiday("date").isNotNull(),
            }
        )
        .dropna(subset="holiday")
    )


def future_frame(
    spark: SparkSession, data_dir: str, *, horizon: int = defaults.HORIZON
) -> DataFrame:
    """Build the forecast input: historical and future dates for every active series, with holiday names."""
    features_df = load_histories(spark, data_dir, with_prices=False).active().features()
    return with_future_days(features_df, horizon).withColumn(
        "holiday", holiday_name("ds")
    )


def forecast_top_series(
    spark: SparkSession,
    data_dir: str,
    *,
    active: str | None = None,
    output: str | None = None,
    horizon: int = defaults.HORIZON,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Write fitted values and a forecast with intervals to CSV for the top-selling series in ``active``."""
    sales_df = load_active_features(spark, data_dir, active, [*DAY_KEYS, "sales"])
    forecast_df = seasonal.history_and_forecast(
        filter_by_series(sales_df, F.broadcast(top_series_by_sales(sales_df, 1))),
        horizon,
        settings,
    )
    output_df = write_csv(
        forecast_df.sortWithinPartitions("ds"),
        output or scratch_path(spark, "forecast"),
    )
    for row in reversed(output_df.orderBy(F.desc("ds")).take(_MAX_LOGGED_ROWS)):
        log.info(
            "%(store_id)s %(item_id)s %(ds)s: %(yhat).2f (%(yhat_lower).2f to %(yhat_upper).2f)",
            row.asDict(),
        )
    return output_df


def own_holiday_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    holidays: str | None = None,
    horizon: int = defaults.HORIZON,
    output: str | None = None,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Write fitted values and forecasts for every active series, with and without custom holiday effects.

    ``holidays`` is a table of ``date`` and ``name`` that defaults to federal holidays plus calendar events. One
    effect is fitted per holiday name and series. ``yhat_plain`` is the same model's forecast without these effects.
    """
    if holidays:
        holidays_df = read_table(spark, holidays, HOLIDAY_DATES)
    else:
        events_df = read_input(spark, data_dir, "retail_calendar").select(
            "date", F.col("event_name_1").alias("name")
        )
        holidays_df = events_df.union(
            holiday_calendar(spark, data_dir).select("date", "holiday")
        )
    features_df = load_histories(spark, data_dir, with_prices=False).active().features()
    forecast_df = seasonal.forecast_with_holidays(
        features_df, CustomHolidays.from_table(holidays_df), horizon, settings
    ).selectExpr(
        *SERIES_KEYS,
        "ds",
        "horizon",
        "y",
        "n_holidays",
        "trend * (1 + weekly + yearly) AS yhat_plain",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )
    return write_table(forecast_df, output)


def seasonal_model_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Fit a seasonal model per series and save its coefficients for ``seasonal_forecast_all``.

    Return a summary of the saved models, one row per series.
    """
    features_df = load_histories(spark, data_dir, with_prices=False).features()
    models_df = write_table(seasonal.fit_seasonal_models(features_df, settings), output)
    return seasonal.with_forecast(models_df, "last_date").select(
        *SERIES_KEYS,
        "model.method",
        "model.n_rows",
        F.date_from_unix_date("model.first_day").alias("first_date"),
        "last_date",
        F.col("trend").alias("last_trend"),
        (F.array_max("model.weekly") - F.array_min("model.weekly")).alias(
            "weekly_range"
        ),
    )


def seasonal_forecast_all(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    horizon: int = defaults.HORIZON,
    output: str | None = None,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Write a ``horizon``-day seasonal forecast with prediction intervals for every series.

    ``models`` is a table written by ``seasonal_model_table``; if omitted, the models are fitted in this job.
    A series that is too short or cannot be fitted falls back to its mean.
    """
    if models:
        models_df = read_table(spark, models, seasonal.MODEL_TABLE_SCHEMA)
    else:
        models_df = seasonal.fit_seasonal_models(
            load_histories(spark, data_dir, with_prices=False).features(), settings
        )
    return write_table(seasonal.forecast_horizon(models_df, horizon), output)


def seasonal_components(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Decompose each active series' fitted values into trend, weekly, yearly and holiday components."""
    features_df = load_histories(spark, data_dir, with_prices=False).active().features()
    return seasonal.fitted_history(features_df, settings).select(
        *DAY_KEYS,
        "sales",
        "trend",
        "weekly",
        "yearly",
        "holidays",
        floor_at_zero("yhat").alias("fitted"),
    )


def ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    horizon: int = defaults.HORIZON,
    tree_weight: float = defaults.TREE_WEIGHT,
    seasonal_weight: float = defaults.SEASONAL_WEIGHT,
    output: str | None = None,
) -> DataFrame:
    """Write a weighted blend of the tree and seasonal ``horizon``-day forecasts for each active series."""
    forest = load_scoring_model(spark, data_dir, model).forest
    histories = load_histories(spark, data_dir).active()
    tree_forecast_df = forecast_recursively(
        histories, forest, horizon
    ).withColumnRenamed("prediction", "tree_pred")
    seasonal_forecast_df = seasonal.forecast_horizon(
        seasonal.fit_seasonal_models(histories.features()), horizon
    )
    blended_df = blend_forecasts(
        join_seasonal_forecast(tree_forecast_df, seasonal_forecast_df),
        tree_weight,
        seasonal_weight,
    )
    predicted_sales = clip_and_round_prediction("ensemble_pred").alias(
        "predicted_sales"
    )
    return write_table(
        blended_df.select(
            *DAY_KEYS, "horizon", "tree_pred", "seasonal_pred", predicted_sales
        ),
        output,
    )
