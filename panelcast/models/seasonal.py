"""Per-series seasonal model: a piecewise-linear trend with multiplicative weekly, yearly and holiday effects.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Fitting reduces each series, whose length
is bounded by the calendar, to one row of coefficients. Forecasts are column expressions over that row, so
they need no Python UDF or refit. Only when scoring full histories does the fitting UDF also evaluate the
trend and yearly components, which are slow to compute row by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from panelcast import defaults
from panelcast.functions.holidays import HOLIDAYS, holiday_name
from panelcast.operators.splits import horizon_sequence
from panelcast.runtime import create_local_dataframe, ship_package
from panelcast.schemas import DATE, DOUBLE, INT, SERIES_KEYS, STRING, build_schema

DAYS_PER_YEAR = 365.25
_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday
_MAX_ITERATIONS = 30
MAX_HOLIDAY_DATES = 100_000

# Days are Unix epoch days, levels are in units and slopes in units per day. Effects are relative to the trend.
MODEL_SCHEMA = build_schema(
    method=STRING,  # "seasonal", or "mean" for a series that is short, constant or could not be fitted
    n_rows=INT,
    first_day=INT,
    last_day=INT,
    level=DOUBLE,
    slope=DOUBLE,
    changepoints=ArrayType(build_schema(day=INT, slope_change=DOUBLE)),
    weekly=ArrayType(DOUBLE),  # Monday first
    yearly=ArrayType(build_schema(cycles=INT, amplitude=DOUBLE, phase=DOUBLE)),
    holidays=ArrayType(DOUBLE),  # in the order of HOLIDAYS or CustomHolidays.names
    noise_floor=DOUBLE,  # noise scales with sqrt(max(forecast, noise_floor))
    noise_below=DOUBLE,
    noise_above=DOUBLE,
    trend_drift=DOUBLE,  # trend_drift * (days ahead)^3 is the squared margin for future trend changes
)
MODEL_TABLE_SCHEMA = build_schema(
    store_id=STRING, item_id=STRING, last_date=DATE, model=MODEL_SCHEMA
)
_MODEL_COMPONENTS_SCHEMA = build_schema(
    model=MODEL_SCHEMA, trend=ArrayType(DOUBLE), yearly=ArrayType(DOUBLE)
)


@dataclass(frozen=True)
class SeasonalSettings:
    """Model hyperparameters. Prior scales are expected coefficient magnitudes, with sales scaled to at most 1."""

    changepoint_prior_scale: float = 0.05
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    yearly_order: int = 10
    yearly_prior_scale: float = 0.2
    weekly_prior_scale: float = 1.0
    holiday_prior_scale: float = 0.5
    interval_width: float = 0.8
    min_rows: int = 56


@dataclass(frozen=True)
class CustomHolidays:
    """A calendar that replaces the federal holidays. ``by_day`` maps epoch days to indices into ``names``."""

    names: list[str]
    by_day: dict[int, list[int]]

    @classmethod
    def from_table(cls, df: DataFrame) -> CustomHolidays:
        """Build the calendar from ``date`` and ``name`` columns, dropping duplicates and rows with nulls."""
        rows = (
            df.select(F.unix_date("date"), "name")
            .dropna()
            .distinct()
            .take(MAX_HOLIDAY_DATES + 1)
        )
        if len(rows) > MAX_HOLIDAY_DATES:
            raise ValueError(
                f"The holiday table has more than {MAX_HOLIDAY_DATES} different rows."
            )
        index_by_name = {
            name: index for index, name in enumerate(sorted({name for _, name in rows}))
        }
        by_day = defaultdict(list)
        for day, name in sorted(rows):
            by_day[day].append(index_by_name[name])
        return cls(list(index_by_name), dict(by_day))

    def indicators(self, days: np.ndarray) -> np.ndarray:
        holiday_flags = np.zeros((len(days), len(self.names)))
        for row in np.flatnonzero(np.isin(days, list(self.by_day))):
            holiday_flags[row, self.by_day[days[row]]] = 1
        return holiday_flags


def _solve_map_estimate(
    y: np.ndarray,
    trend: np.ndarray,
    effects: np.ndarray,
    effect_scales: np.ndarray,
    changepoint_scale: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP estimate of ``a`` and ``b`` in ``y = (trend @ a) * (1 + effects @ b) + noise``.

    Uses damped Gauss-Newton steps. The sparse Laplace prior on the slope changes is applied as an
    iteratively reweighted ridge penalty.
    """
    n_trend = trend.shape[1]
    changepoint_slice = slice(2, n_trend)
    precision = (
        np.concatenate(
            [[5.0, 5.0], np.full(n_trend - 2, changepoint_scale), effect_scales]
        )
        ** -2
    )
    weights = np.zeros(len(precision))
    weights[0] = y.mean()

    def evaluate(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        level = trend @ coefs[:n_trend]
        multiplier = 1 + effects @ coefs[n_trend:]
        return level, multiplier, y - level * multiplier

    def loss(coefs: np.ndarray, residuals: np.ndarray, penalty: np.ndarray) -> float:
        return np.square(residuals).sum() + penalty @ np.square(coefs)

    terms = np.ascontiguousarray(np.hstack([trend, effects]).T)
    jacobian_t, (level, multiplier, residuals) = np.empty_like(terms), evaluate(weights)
    for _ in range(_MAX_ITERATIONS):
        penalty = max(np.square(residuals).mean(), 1e-8) * precision
        np.multiply(terms[:n_trend], multiplier, out=jacobian_t[:n_trend])
        np.multiply(terms[n_trend:], level, out=jacobian_t[n_trend:])
        step = np.linalg.solve(
            jacobian_t @ jacobian_t.T + np.diag(penalty),
            jacobian_t @ residuals - penalty * weights,
        )
        prev_loss = loss(weights, residuals, penalty)
        level, multiplier, residuals = evaluate(weights + step)
        while (new_loss := loss(weights + step, residuals, penalty)) > prev_loss:
            step /= 2
            level, multiplier, residuals = evaluate(weights + step)
        weights += step
        precision[changepoint_slice] = 1 / (
            changepoint_scale * np.maximum(np.abs(weights[changepoint_slice]), 1e-6)
        )
        if prev_loss - new_loss < 1e-5 * prev_loss:
            break
    return weights[:n_trend], weights[n_trend:]


def _fourier_terms(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = np.outer(days, np.arange(1, order + 1) * (2 * np.pi / period))
    return np.hstack([np.sin(angles), np.cos(angles)])


def _fit_coefficients(
    days: np.ndarray,
    sales: np.ndarray,
    holidays: np.ndarray,
    settings: SeasonalSettings,
) -> tuple[dict, np.ndarray]:
    """Fit the trend and effect coefficients, and return them with the fitted values."""
    scale = np.abs(sales).max()
    span = float(days[-1] - days[0])
    order = settings.yearly_order
    knot_positions = np.linspace(
        0, settings.changepoint_range * (len(days) - 1), settings.n_changepoints + 1
    )
    knots = days[np.unique(knot_positions.round().astype(int))]
    trend = np.column_stack(
        [np.ones(len(days)), np.maximum(days[:, None] - knots, 0) / span]
    )
    weekly_basis = _fourier_terms(np.arange(7), 7, 3)
    effects = np.hstack(
        [
            weekly_basis[(days + _EPOCH_WEEKDAY) % 7],
            _fourier_terms(days, DAYS_PER_YEAR, order),
            holidays,
        ]
    )
    # Higher yearly harmonics get tighter priors to avoid overfitting on only a year or two of history.
    effect_scales = np.concatenate(
        [
            np.full(weekly_basis.shape[1], settings.weekly_prior_scale),
            np.tile(settings.yearly_prior_scale / np.arange(1, order + 1), 2),
            np.full(holidays.shape[1], settings.holiday_prior_scale),
        ]
    )
    a, b = _solve_map_estimate(
        sales / scale, trend, effects, effect_scales, settings.changepoint_prior_scale
    )

    weekly_coefs, sin_coefs, cos_coefs, holiday_coefs = np.split(
        b, np.cumsum([weekly_basis.shape[1], order, order])
    )
    slope, *slope_changes = a[1:] * scale / span
    # Assume future slope changes match the historical rate and magnitude, so trend variance grows cubically.
    drift = np.square(slope_changes).sum() / span / 3
    params = {
        "method": "seasonal",
        "level": a[0] * scale,
        "slope": slope,
        "changepoints": list(zip(knots[1:].tolist(), slope_changes)),
        "weekly": weekly_basis @ weekly_coefs,
        "yearly": list(
            zip(
                range(1, order + 1),
                np.hypot(sin_coefs, cos_coefs),
                np.arctan2(cos_coefs, sin_coefs),
            )
        ),
        "holidays": holiday_coefs,
        "trend_drift": NormalDist().inv_cdf(0.5 + settings.interval_width / 2) ** 2
        * drift,
    }
    return params, scale * (trend @ a) * (1 + effects @ b)


def fit_series(
    days: np.ndarray,
    sales: np.ndarray,
    holidays: np.ndarray,
    settings: SeasonalSettings,
) -> dict:
    """Fit a ``MODEL_SCHEMA`` record from sorted days, their sales and one indicator column per holiday."""
    fitted = sales.mean()
    params = {
        "method": "mean",
        "level": fitted,
        "slope": 0.0,
        "changepoints": [],
        "weekly": np.zeros(7),
        "yearly": [],
        "holidays": np.zeros(holidays.shape[1]),
        "trend_drift": 0.0,
    }
    if len(days) >= settings.min_rows and np.ptp(sales) > 0:
        with suppress(np.linalg.LinAlgError, FloatingPointError), np.errstate(
            over="raise", invalid="raise"
        ):
            params, fitted = _fit_coefficients(days, sales, holidays, settings)
    noise_floor = np.abs(sales).mean() / 4 or 1.0
    noise = (sales - fitted) / np.sqrt(np.maximum(fitted, noise_floor))
    low, high = np.quantile(
        noise, [0.5 - settings.interval_width / 2, 0.5 + settings.interval_width / 2]
    )
    return params | {
        "n_rows": len(days),
        "first_day": days[0],
        "last_day": days[-1],
        "noise_floor": noise_floor,
        "noise_below": max(-low, 0.0),
        "noise_above": max(high, 0.0),
    }


def observation() -> Column:
    """Build the model input struct from a row's ``date`` and ``sales``, or null if ``sales`` is null."""
    fields = F.struct(
        F.unix_date("date").alias("day"), "sales", holiday_name("date").alias("holiday")
    )
    return F.when(F.col("sales").isNotNull(), fields)


def _fit_series_batch(
    series: pa.Array,
    settings: SeasonalSettings,
    custom_holidays: CustomHolidays | None = None,
) -> Iterator[dict]:
    names = pa.array(HOLIDAYS)
    for observations in series:
        days, sales, holidays = observations.values.sort(by="day").flatten()
        if custom_holidays:
            holiday_flags = custom_holidays.indicators(days.to_numpy())
        else:
            holiday_flags = pc.index_in(holidays, names).fill_null(-1).to_numpy()[
                :, None
            ] == np.arange(len(names))
        yield fit_series(
            days.to_numpy(), sales.to_numpy().astype(float), holiday_flags, settings
        )


def _evaluate_components(model: dict, days: np.ndarray) -> dict:
    """Return the model with its ``trend`` and ``yearly`` components on ``days``, matching ``with_forecast``."""
    trend = model["level"] + model["slope"] * (days - model["first_day"])
    yearly = np.zeros(len(days))
    for day, slope_change in model["changepoints"]:
        trend += slope_change * np.maximum(days - day, 0)
    for cycles, amplitude, phase in model["yearly"]:
        yearly += amplitude * np.sin(2 * np.pi / DAYS_PER_YEAR * cycles * days + phase)
    return {"model": model, "trend": trend, "yearly": yearly}


def fitted_model(
    observations: Column,
    settings: SeasonalSettings = SeasonalSettings(),
    custom_holidays: CustomHolidays | None = None,
) -> Column:
    """Fit a ``MODEL_SCHEMA`` struct from a non-empty array of ``observation`` values, in any order."""

    @F.arrow_udf(MODEL_SCHEMA)
    def fit_seasonal(series: pa.Array) -> pa.Array:
        return pa.array(
            list(_fit_series_batch(series, settings, custom_holidays)),
            to_arrow_type(MODEL_SCHEMA),
        )

    return fit_seasonal(observations)


def _collect_series_observations(df: DataFrame) -> DataFrame:
    ship_package(df.sparkSession)
    return (
        df.withColumn("observation", observation())
        .groupBy(SERIES_KEYS)
        .agg(
            F.collect_list("date").alias("dates"),
            F.collect_list(F.when(F.col("sales").isNull(), F.col("date"))).alias(
                "unknown_dates"
            ),
            F.max("date").alias("last_date"),
            F.collect_list("observation").alias("observations"),
        )
        .where(F.size("observations") > 0)
    )


def _append_horizon_days(dates_col: str, horizon: int) -> Column:
    """Append the ``horizon`` days after ``last_date`` to the ``dates_col`` array and convert to epoch days."""
    future_dates = F.transform(
        horizon_sequence(horizon), lambda offset: F.date_add("last_date", offset)
    )
    return F.transform(
        F.concat(dates_col, future_dates), lambda date: F.unix_date(date)
    )


def _fit_and_predict(
    df: DataFrame,
    days: Column,
    date_col: str,
    settings: SeasonalSettings,
    custom_holidays: CustomHolidays | None = None,
) -> DataFrame:
    """Fit each series and return one row per ``position`` in ``days``, with the ``with_forecast`` columns."""

    @F.arrow_udf(_MODEL_COMPONENTS_SCHEMA)
    def fit_with_components(series: pa.Array, prediction_days: pa.Array) -> pa.Array:
        models = _fit_series_batch(series, settings, custom_holidays)
        results = [
            _evaluate_components(model, day_list.values.to_numpy())
            for model, day_list in zip(models, prediction_days)
        ]
        return pa.array(results, to_arrow_type(_MODEL_COMPONENTS_SCHEMA))

    series_df = (
        _collect_series_observations(df)
        .withColumn("days", days)
        .withColumn("fit", fit_with_components("observations", "days"))
    )
    exploded_df = series_df.select(
        "*", F.posexplode_outer("days").alias("position", "day")
    ).withColumns(
        {
            date_col: F.date_from_unix_date("day"),
            "model": F.col("fit.model"),
            **{name: F.get(f"fit.{name}", "position") for name in ("trend", "yearly")},
        }
    )
    return _with_components(exploded_df, date_col, F.col("trend"), F.col("yearly"))


def fit_seasonal_models(
    df: DataFrame, settings: SeasonalSettings = SeasonalSettings()
) -> DataFrame:
    """Return one row per series with any non-null sales, holding its ``last_date`` in ``df`` and fitted ``model``."""
    model = fitted_model(F.col("observations"), settings)
    return (
        _collect_series_observations(df)
        .withColumn("model", model)
        .select(MODEL_TABLE_SCHEMA.names)
    )


def fitted_history(
    df: DataFrame, settings: SeasonalSettings = SeasonalSettings()
) -> DataFrame:
    """Fit each series and return the in-sample ``with_forecast`` columns for days with non-null sales."""
    observed_cols = (
        F.get("observations", "position")[name].alias(name)
        for name in ("day", "sales", "holiday")
    )
    forecast_cols = [
        "trend",
        "weekly",
        "yearly",
        "holidays",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    ]
    fitted_df = _fit_and_predict(df, F.col("observations.day"), "date", settings)
    return fitted_df.select(
        *SERIES_KEYS, "model", *observed_cols, "date", *forecast_cols
    )


def with_forecast(
    df: DataFrame, date_col: str = "ds", holiday_effect: Column | None = None
) -> DataFrame:
    """Evaluate each row's ``model`` on the date in ``date_col``.

    Adds ``trend``, ``weekly``, ``yearly`` and ``holidays``, the forecast ``yhat``, which is not
    floored, and the prediction interval from ``yhat_lower`` to ``yhat_upper``. ``holiday_effect`` defaults to
    the effect of the date's federal holiday.
    """
    day_sql = f"unix_date({date_col})"
    trend = F.expr(
        f"""aggregate(
        model.changepoints, model.level + model.slope * ({day_sql} - model.first_day),
        (total, point) -> total + point.slope_change * greatest({day_sql} - point.day, 0))"""
    )
    yearly = F.expr(
        f"""aggregate(
        model.yearly, 0D,
        (total, wave) -> total
            + wave.amplitude * sin(2 * pi() / {DAYS_PER_YEAR}D * wave.cycles * {day_sql} + wave.phase))"""
    )
    return _with_components(df, date_col, trend, yearly, holiday_effect)


def _with_components(
    df: DataFrame,
    date_col: str,
    trend: Column,
    yearly: Column,
    holiday_effect: Column | None = None,
) -> DataFrame:
    day_sql = f"unix_date({date_col})"
    if holiday_effect is None:
        holiday_effect = F.get(
            "model.holidays",
            F.array_position(F.lit(HOLIDAYS), holiday_name(date_col)).cast("int") - 1,
        )
    components = {
        "trend": trend,
        "weekly": F.col("model.weekly")[F.weekday(date_col)],
        "yearly": yearly,
        "holidays": F.coalesce(holiday_effect, F.lit(0.0)),
    }

    def interval_margin(noise_field: str) -> Column:
        return F.expr(f"""sqrt(
            pow(model.{noise_field}, 2) * greatest(yhat, model.noise_floor)
            + model.trend_drift * pow(greatest({day_sql} - model.last_day, 0), 3))""")

    return (
        df.withColumns(components)
        .withColumn("yhat", F.expr("trend * (1 + weekly + yearly + holidays)"))
        .withColumns(
            {
                "yhat_lower": F.col("yhat") - interval_margin("noise_below"),
                "yhat_upper": F.col("yhat") + interval_margin("noise_above"),
            }
        )
    )


def forecast_horizon(
    models_df: DataFrame, horizon: int = defaults.HORIZON
) -> DataFrame:
    """Forecast the ``horizon`` days after each series' last date from the output of ``fit_seasonal_models``."""
    future_df = models_df.withColumn("horizon", F.explode(horizon_sequence(horizon)))
    forecast_df = with_forecast(
        future_df.withColumn("ds", F.date_add("last_date", "horizon"))
    )
    return forecast_df.select(
        *SERIES_KEYS, "ds", "horizon", "yhat", "yhat_lower", "yhat_upper"
    )


def history_and_forecast(
    df: DataFrame,
    horizon: int = defaults.HORIZON,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Fit each series and return predictions for all of its historical dates and the next ``horizon`` days."""
    forecast_df = _fit_and_predict(
        df, _append_horizon_days("dates", horizon), "ds", settings
    )
    is_future = (F.col("ds") > F.col("last_date")).alias("is_future")
    return forecast_df.select(
        *SERIES_KEYS, "ds", is_future, "yhat", "yhat_lower", "yhat_upper"
    )


def forecast_with_holidays(
    df: DataFrame,
    custom_holidays: CustomHolidays,
    horizon: int = defaults.HORIZON,
    settings: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Return the ``with_future_days`` rows with ``n_holidays`` and ``with_forecast`` columns, using custom holidays."""
    holiday_rows = [
        dict(day=day, holiday_numbers=indices)
        for day, indices in custom_holidays.by_day.items()
    ]
    holidays_df = create_local_dataframe(
        df.sparkSession,
        holiday_rows,
        build_schema(day=INT, holiday_numbers=ArrayType(INT)),
    )
    # Explode days from the fitted series to avoid a sort-merge join with the models. Days with known sales come first.
    prediction_days = F.concat(
        "observations.day", _append_horizon_days("unknown_dates", horizon)
    )
    daily_df = (
        _fit_and_predict(
            df.dropna(subset=SERIES_KEYS),
            prediction_days,
            "ds",
            settings,
            custom_holidays,
        )
        .withColumns(
            {
                "horizon": F.greatest(F.datediff("ds", "last_date"), F.lit(0)),
                "y": F.get("observations", "position")["sales"],
            }
        )
        .select(*SERIES_KEYS, "ds", "horizon", "y", "model", "trend", "yearly")
        .join(F.broadcast(holidays_df), F.unix_date("ds") == F.col("day"), "left")
        .withColumn("n_holidays", F.coalesce(F.array_size("holiday_numbers"), F.lit(0)))
    )
    holiday_effect = F.aggregate(
        "holiday_numbers",
        F.lit(0.0),
        lambda acc, index: acc + F.get("model.holidays", index),
    )
    return _with_components(
        daily_df, "ds", F.col("trend"), F.col("yearly"), holiday_effect
    )
