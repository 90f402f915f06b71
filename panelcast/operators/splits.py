"""Split time series into training and test periods, and extend them with future dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelcast import defaults
from panelcast.functions import metrics
from panelcast.runtime import checkpoint_dataframe
from panelcast.schemas import SERIES_KEYS


def with_date_ordinal(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based date ``ordinal`` and each group's ``n_dates``. Rows must be unique per group and date.

    Group size is bounded by the calendar length, so the window is small even without ``by``.
    """
    window = Window.partitionBy(*by).orderBy("date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return days.withColumns(
        {
            "ordinal": F.row_number().over(window) - 1,
            "n_dates": F.count("*").over(full_window),
        }
    )


def _assign_days_to_folds(
    days: DataFrame, n_splits: int, horizon: int, by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each day for every fold that includes it and add ``is_test``. Groups with too few dates are dropped."""
    if n_splits < 1 or horizon < 1:
        raise ValueError("A backtest needs at least one fold and one test day.")
    cutoff = F.floor(F.col("n_dates") / (n_splits + 1)) * F.col("fold")
    return (
        with_date_ordinal(days, by)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
        .where(
            (F.col("n_dates") > n_splits + 1) & (F.col("ordinal") <= cutoff + horizon)
        )
        .withColumn("is_test", F.col("ordinal") > cutoff)
    )


def _fold_end_dates() -> list[Column]:
    return [
        F.max(F.when(~F.col("is_test"), F.col("date"))).alias("train_end"),
        F.max("date").alias("test_end"),
    ]


def expanding_folds(
    matrix: DataFrame,
    n_splits: int = defaults.N_SPLITS,
    horizon: int = defaults.HORIZON,
    by: Sequence[str] = (),
    baselines: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the bounds and sizes of each group's walk-forward folds in a single pass.

    The distinct dates are divided into ``n_splits + 1`` equal blocks. Fold i trains through the first
    date after block i and tests on the next ``horizon`` dates. ``baselines`` maps additional output
    column names to the forecast columns whose test RMSE they report.
    """
    baselines = baselines or {}
    daily_stats = matrix.groupBy(*by, "date").agg(
        F.count("*").alias("n_rows"),
        metrics.n_scored(),
        *(
            F.sum(metrics.squared_error(forecast)).alias(name)
            for name, forecast in baselines.items()
        ),
    )

    def sum_over_test(name: str) -> Column:
        return F.sum(F.when(F.col("is_test"), F.col(name)))

    return (
        _assign_days_to_folds(daily_stats, n_splits, horizon, by)
        .groupBy(*by, "fold")
        .agg(
            *_fold_end_dates(),
            (F.sum("n_rows") - sum_over_test("n_rows")).alias("n_train"),
            sum_over_test("n_rows").alias("n_test"),
            sum_over_test("n_scored").alias("n_scored"),
            *(
                F.sqrt(sum_over_test(name) / sum_over_test("n_rows")).alias(name)
                for name in baselines
            ),
        )
    )


def collect_folds(folds: DataFrame) -> list[Row]:
    """Collect the folds shared by all series, sorted by fold number. Raise ``ValueError`` if there are none."""
    rows = sorted(folds.collect(), key=lambda row: row.fold)
    if not rows:
        raise ValueError("There are too few dates to cut walk-forward folds.")
    return rows


def fold_bounds(
    df: DataFrame, n_splits: int = defaults.N_SPLITS, horizon: int = defaults.HORIZON
) -> list[Row]:
    """Return ``fold``, ``train_end`` and ``test_end`` for each fold over the distinct dates in ``df``."""
    fold_days = _assign_days_to_folds(df.select("date").distinct(), n_splits, horizon)
    return collect_folds(fold_days.groupBy("fold").agg(*_fold_end_dates()))


def explode_folds(df: DataFrame, folds: Sequence[Row]) -> DataFrame:
    """Repeat every row once per fold, adding the fold's number and bounds."""
    bounds = [
        F.struct(
            *(
                F.lit(fold[name]).alias(name)
                for name in ("fold", "train_end", "test_end")
            )
        )
        for fold in folds
    ]
    return df.select("*", F.inline(F.array(*bounds)))


def fold_role() -> Column:
    """Label a row from ``explode_folds`` as ``train`` or ``test``, or null if it falls after ``test_end``."""
    date = F.col("date")
    return F.when(date <= F.col("train_end"), "train").when(
        date <= F.col("test_end"), "test"
    )


def score_folds(
    matrix: DataFrame,
    forecast: Column,
    n_splits: int = defaults.N_SPLITS,
    horizon: int = defaults.HORIZON,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute test metrics for a baseline ``forecast`` per ``by`` group, using folds shared by all series.

    Errors are pre-aggregated by day, so the input is scanned once even though the folds depend on all of it.
    """
    daily_errors = checkpoint_dataframe(
        matrix.groupBy(*by, "date").agg(*metrics.error_sums(forecast))
    )
    test_days = explode_folds(
        daily_errors, fold_bounds(daily_errors, n_splits, horizon)
    ).where(fold_role() == "test")
    return test_days.groupBy(*by, "fold", "train_end", "test_end").agg(
        *metrics.pooled_metrics()
    )


def with_holdout(matrix: DataFrame, horizon: int = defaults.HORIZON) -> DataFrame:
    """Add ``split_date`` and ``role``, assigning each series' last ``horizon`` calendar days to the test set."""
    split_date = F.date_sub(
        F.max("date").over(Window.partitionBy(SERIES_KEYS)), horizon
    )
    role = F.when(F.col("date") > F.col("split_date"), "test").otherwise("train")
    return matrix.withColumn("split_date", split_date).withColumn("role", role)


def horizon_sequence(horizon: int) -> Column:
    """Return an array of the integers 1 to ``horizon``, which is empty if ``horizon`` is 0."""
    return F.slice(F.sequence(F.lit(0), F.lit(horizon)), 2, horizon)


def with_future_days(df: DataFrame, horizon: int = defaults.HORIZON) -> DataFrame:
    """Return each series' dates as ``ds`` and sales as ``y``, extended with ``horizon`` future days.

    The ``horizon`` column is 0 for historical rows and the number of days ahead for future rows.
    """
    is_last = (
        F.lead("date").over(Window.partitionBy(SERIES_KEYS).orderBy("date")).isNull()
    )
    return (
        df.select(
            *SERIES_KEYS,
            "date",
            "sales",
            F.when(is_last, horizon).otherwise(0).alias("reach"),
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(0), F.col("reach"))))
        .select(
            *SERIES_KEYS,
            F.date_add("date", "horizon").alias("ds"),
            "horizon",
            F.when(F.col("horizon") == 0, F.col("sales")).alias("y"),
        )
    )
