"""Calendar features derived from dates, events and SNAP food benefit flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.schemas import SNAP_COLUMNS

DATE_FORMAT = "yyyy-MM-dd"
SATURDAY = 5


def parse_date(text: Column) -> Column:
    """Parse an ISO date. Malformed non-null values fail the job, regardless of the session's ANSI setting."""
    date = F.try_to_date(text, DATE_FORMAT)
    parse_error = F.raise_error(F.concat(F.lit("Unreadable date: "), text))
    return F.when(text.isNotNull() & date.isNull(), parse_error).otherwise(date)


def year_month_key(date: Column | str = "date") -> Column:
    """Return a sortable yyyyMM integer key, e.g. 202109 for September 2021."""
    return F.year(date) * 100 + F.month(date)


def calendar_features() -> dict[str, Column]:
    """Return the date-level features shared by all series. Weeks are ISO weeks, and Monday is day 0."""
    return {
        "day_of_week": F.weekday("date"),
        "day_of_month": F.dayofmonth("date"),
        "week_of_year": F.weekofyear("date"),
        "month": F.month("date"),
        "year": F.year("date"),
        "is_weekend": (F.weekday("date") >= SATURDAY).cast("int"),
        "has_event": F.col("event_name_1").isNotNull().cast("int"),
    }


def snap_flag(column: str | None = None) -> Column:
    """Return the SNAP flag from ``column``, or for the row's state by default. Missing values become 0."""
    when_clauses = " ".join(
        f"WHEN '{state}' THEN {name}" for state, name in SNAP_COLUMNS.items()
    )
    return F.coalesce(column or F.expr(f"CASE state_id {when_clauses} END"), F.lit(0))
