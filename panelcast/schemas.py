"""Column names and declared schemas for all tables that the jobs read or write."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

SERIES_KEYS = ["store_id", "item_id"]
DAY_KEYS = [*SERIES_KEYS, "date"]
PRICE_KEYS = [*SERIES_KEYS, "wm_yr_wk"]
ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]

# The calendar column that flags each state's SNAP (food benefit) days.
SNAP_COLUMNS = {"CA": "snap_ca", "TX": "snap_tx", "NV": "snap_nv"}

# Model features, in feature vector order.
HISTORY_FEATURES = [
    "lag_7",
    "lag_14",
    "lag_28",
    "rolling_mean_7",
    "rolling_mean_28",
    "rolling_std_7",
    "rolling_std_28",
]
CALENDAR_FEATURES = [
    "day_of_week",
    "day_of_month",
    "week_of_year",
    "month",
    "year",
    "is_weekend",
    "has_event",
    "snap_flag",
]
PRICE_FEATURES = ["sell_price", "price_change"]
FEATURES = [*HISTORY_FEATURES, *CALENDAR_FEATURES, *PRICE_FEATURES]

_DAY_COLUMN = re.compile(r"d_([0-9]+)")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types, in the form accepted by ``build_schema``."""
    return {field.name: field.dataType for field in schema}


def day_number(name: str) -> int | None:
    """Parse N from a ``d_N`` name, or return None if the name does not match."""
    match = _DAY_COLUMN.fullmatch(name)
    return int(match[1]) if match else None


def day_columns(columns: Iterable[str]) -> list[str]:
    """Return the ``d_N`` names in ``columns``, sorted by day number."""
    return sorted(
        (name for name in columns if day_number(name) is not None), key=day_number
    )


def wide_sales_schema(columns: Iterable[str]) -> StructType:
    """Build the wide sales schema: the ID columns followed by the day columns found in ``columns``."""
    return build_schema(
        **dict.fromkeys(ID_COLUMNS, STRING), **dict.fromkeys(day_columns(columns), LONG)
    )


CALENDAR = build_schema(
    d=STRING,
    date=DATE,
    wm_yr_wk=LONG,
    event_name_1=STRING,
    event_type_1=STRING,
    **dict.fromkeys(SNAP_COLUMNS.values(), INT),
)
PRICES = build_schema(store_id=STRING, item_id=STRING, wm_yr_wk=LONG, sell_price=DOUBLE)
HOLIDAY_DATES = build_schema(date=DATE, name=STRING)
PRICE_LINES = build_schema(
    file_id=LONG, line_no=INT, delivered_at=TIMESTAMP, line_text=STRING
)
SALES_REPORTS = build_schema(
    report_id=LONG,
    store_id=STRING,
    item_id=STRING,
    date=DATE,
    units=LONG,
    reported_at=TIMESTAMP,
)
REQUESTS = build_schema(
    request_id=LONG, store_id=STRING, received_at=TIMESTAMP, body=STRING
)
BATCHES = build_schema(
    batch_id=LONG, store_id=STRING, received_at=TIMESTAMP, body=STRING
)
RUN_LOG = build_schema(
    entry_id=LONG,
    run_id=LONG,
    experiment=STRING,
    run_name=STRING,
    kind=STRING,
    entry_name=STRING,
    param_value=STRING,
    metric_value=DOUBLE,
    logged_at=TIMESTAMP,
)
MODEL_VERSIONS = build_schema(
    model_id=LONG,
    model_name=STRING,
    model_version=INT,
    run_id=LONG,
    base_score=DOUBLE,
    registered_at=TIMESTAMP,
)
TREE_NODE = build_schema(
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    leaf_value=DOUBLE,
    cover=LONG,
    gain=DOUBLE,
)
MODEL_NODES = build_schema(model_id=LONG, **column_types(TREE_NODE))
STORE_MODELS = build_schema(
    store_id=STRING, base_score=DOUBLE, **column_types(TREE_NODE)
)

PANEL = build_schema(
    **{
        **dict.fromkeys(ID_COLUMNS, STRING),
        "d": STRING,
        "sales": LONG,
        **column_types(CALENDAR),
    },
    sell_price=DOUBLE,
)
FEATURE_TABLE = build_schema(
    **column_types(PANEL),
    **dict.fromkeys(HISTORY_FEATURES, DOUBLE),
    **dict.fromkeys(CALENDAR_FEATURES, INT),
    price_change=DOUBLE,
)


def with_single_snap_column(schema: StructType, snap_column: str) -> StructType:
    """Drop all SNAP columns except ``snap_column`` from ``schema``, to match single-store files."""
    if snap_column not in SNAP_COLUMNS.values():
        raise ValueError(f"The calendar lacks the benefit column {snap_column}.")
    other_snap_columns = set(SNAP_COLUMNS.values()) - {snap_column}
    return StructType(
        [field for field in schema if field.name not in other_snap_columns]
    )


# Input tables with a fixed schema. ``sales_wide`` is excluded because it gains a column every day.
INPUT_SCHEMAS = {
    "retail_calendar": CALENDAR,
    "sell_prices": PRICES,
    "price_lines": PRICE_LINES,
    "sales_reports": SALES_REPORTS,
    "forecast_requests": REQUESTS,
    "forecast_batches": BATCHES,
    "run_log": RUN_LOG,
    "model_versions": MODEL_VERSIONS,
    "model_nodes": MODEL_NODES,
}
