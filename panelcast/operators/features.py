"""Feature engineering and training data preparation for long-format panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_features, snap_flag
from panelcast.functions.history import WARM_UP_DAYS, history_features
from panelcast.functions.numbers import floor_at_zero
from panelcast.runtime import estimate_num_partitions
from panelcast.schemas import DAY_KEYS, FEATURES, SERIES_KEYS

_GROUPING_COLUMNS = ["state_id", "cat_id", "dept_id", "active"]


def add_features(
    panel_df: DataFrame,
    snap_column: str | None = None,
    n_rows: int = 0,
    range_partition: bool = False,
) -> DataFrame:
    """Add all features to a panel with one row per series and day, using one shuffle and one sort.

    Rows with null lags are kept; use ``drop_warm_up`` to remove them. Prices are forward-filled
    within each series. If ``snap_column`` is set, its SNAP benefit days apply to every state.
    Passing the panel's ``n_rows`` bounds the number of rows each task sorts. ``range_partition``
    orders the partitions by series key, at the cost of an extra scan of the panel.
    """
    window_spec = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY date"
    lag_exprs = {
        **{
            f"back_{offset}": f"lag(sales, {offset}) OVER ({window_spec})"
            for offset in range(1, WARM_UP_DAYS + 1)
        },
        "previous_price": f"last(sell_price, true) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    }
    price = F.coalesce("sell_price", "previous_price")
    repartition = (
        panel_df.repartitionByRange if range_partition else panel_df.repartition
    )
    return (
        repartition(
            estimate_num_partitions(panel_df.sparkSession, panel_df, n_rows=n_rows),
            *SERIES_KEYS,
        )
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in lag_exprs.items()))
        .withColumns(
            {
                **history_features(lambda offset: f"back_{offset}"),
                **calendar_features(),
                "snap_flag": snap_flag(snap_column),
                "sell_price": price,
                "price_change": price - F.col("previous_price"),
            }
        )
        .drop(*lag_exprs)
    )


def has_full_history() -> Column:
    """Check that a row's lag and rolling features are non-null. The longest window covers all the others."""
    return F.col(f"rolling_mean_{WARM_UP_DAYS}").isNotNull()


def drop_warm_up(features_df: DataFrame) -> DataFrame:
    return features_df.where(has_full_history())


def zero_fill_exprs(names: list[str] = FEATURES) -> list[str]:
    """Return SQL expressions that prepare features for the models: cast to double and fill nulls with 0."""
    return [f"coalesce(double({name}), 0D) AS {name}" for name in names]


def to_feature_matrix(features_df: DataFrame) -> DataFrame:
    """Drop rows with null sales, floor negative sales (returns) at 0 and fill null features with 0.

    Keeps the key columns and any report grouping columns present in the input.
    """
    grouping_cols = [name for name in _GROUPING_COLUMNS if name in features_df.columns]
    return (
        features_df.where(F.col("sales").isNotNull())
        .withColumn("sales", floor_at_zero("sales"))
        .selectExpr(*DAY_KEYS, *grouping_cols, "sales", *zero_fill_exprs())
    )


def with_feature_vector(matrix_df: DataFrame) -> DataFrame:
    """Assemble the feature columns into one ``features`` array, in the order the models expect."""
    return matrix_df.select(
        *DAY_KEYS, "active", "sales", F.array(*FEATURES).alias("features")
    )
