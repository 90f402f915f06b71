"""Convert the wide sales table to daily rows without shuffling the daily rows.

Each input series is one row with a column per day. Its sales and weekly prices are packed into
arrays before the only shuffle and exploded into daily rows afterwards. Lags are then array lookups
that need no sort, and the daily rows stay partitioned by series for downstream aggregations.
Array sizes are bounded by the calendar length, regardless of store size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import defaults, schemas
from panelcast.functions.calendar import calendar_features, snap_flag
from panelcast.functions.history import WARM_UP_DAYS, history_features
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.features import to_feature_matrix
from panelcast.operators.selection import is_active, filter_by_series
from panelcast.runtime import create_local_dataframe, estimate_num_partitions
from panelcast.schemas import ID_COLUMNS, SERIES_KEYS

MAX_CALENDAR_DAYS = 100_000

# Day numbers preceded by a full warm-up period of non-null sales: after each null day, skip the
# warm-up period and keep every day up to and including the next null day.
_FEATURE_DAYS_SQL = f"""
    flatten(transform(
        array(filter(sequence(-1, size(history) - 1), day -> get(history, day) IS NULL)),
        gaps -> flatten(transform(gaps, (gap, i) -> CASE
            WHEN gap + {WARM_UP_DAYS} < coalesce(get(gaps, i + 1), size(history) - 1)
            THEN sequence(gap + {WARM_UP_DAYS + 1}, coalesce(get(gaps, i + 1), size(history) - 1))
            ELSE array() END))))
"""


def days_back(offset: int) -> str:
    """Return a SQL expression for sales lagged by ``offset`` days, for rows from ``Histories.days_at``."""
    return f"get(history, day_no - {offset})"


@dataclass(frozen=True, eq=False)
class Histories:
    """Sales and price histories for all series, with their shared calendar.

    ``series`` has one row per series: the ID columns, ``history`` (sales indexed by ``day_no``), and
    ``week_prices`` and ``carried_prices`` (indexed by ``week_no``). ``calendar`` has one row per day,
    starting at the first day column. Both indexes are zero-based. Before filtering, the series explode
    into ``n_rows`` daily rows, distributed across ``n_tasks`` partitions of bounded size.
    """

    series: DataFrame
    calendar: DataFrame
    first_date: dt.date
    n_days: int
    n_calendar_days: int
    last_week_no: int
    n_rows: int
    n_tasks: int

    @classmethod
    def from_tables(
        cls,
        sales: DataFrame,
        calendar: DataFrame,
        prices: DataFrame | None = None,
        by_series: bool = True,
        with_sales: bool = True,
    ) -> Histories:
        """Combine the three raw tables. Prices are null without ``prices``; sales are null if ``with_sales`` is False.

        Set ``by_series=False`` to skip repartitioning the sales in jobs that neither join nor group by series.
        """
        day_columns = {
            schemas.day_number(name): name
            for name in schemas.day_columns(sales.columns)
        }
        if not day_columns:
            raise ValueError("The sales table has no day columns.")
        day_numbers = range(min(day_columns), max(day_columns) + 1)
        days, weeks = _index_calendar_days(calendar, day_columns)
        day_schema = schemas.build_schema(
            **schemas.column_types(calendar.schema),
            **dict.fromkeys(["day_no", "week_no", "previous_week_no"], schemas.INT),
        )

        # Exploding a single-element array stops the optimizer from inlining this wide expression into filters.
        day_columns_sql = ", ".join(
            day_columns.get(number, "NULL") for number in day_numbers
        )
        history_sql = f"explode(array(CAST(array({day_columns_sql}) AS array<bigint>))) AS history"
        spark = sales.sparkSession
        n_rows = sales.count() * len(day_numbers)
        n_tasks = estimate_num_partitions(
            spark, *([sales] if prices is None else [sales, prices]), n_rows=n_rows
        )
        series = sales.selectExpr(
            *ID_COLUMNS,
            history_sql if with_sales else "CAST(NULL AS array<bigint>) AS history",
        )
        if by_series:
            series = (
                _repartition_series(series, n_tasks)
                if with_sales
                else series.repartition(n_tasks, *SERIES_KEYS)
            )
        return cls(
            series=_with_prices(series, prices, weeks, n_tasks),
            calendar=create_local_dataframe(spark, days, day_schema).withColumns(
                calendar_features()
            ),
            first_date=days[0]["date"],
            n_days=len(day_numbers),
            n_calendar_days=days[-1]["day_no"] + 1,
            last_week_no=days[len(day_columns) - 1]["week_no"],
            n_rows=n_rows,
            n_tasks=n_tasks,
        )

    @classmethod
    def from_last_days(
        cls, days: DataFrame, last_date: dt.date, calendar: DataFrame, prices: DataFrame
    ) -> Histories:
        """Build histories for forecasting after ``last_date`` from a long panel's warm-up sales and latest price."""
        is_recent = F.col("date").between(
            last_date - dt.timedelta(WARM_UP_DAYS - 1), last_date
        )
        day_columns = [
            row.d for row in calendar.where(is_recent).select("d").take(WARM_UP_DAYS)
        ]
        wide_sales = (
            days.where(is_recent)
            .groupBy(ID_COLUMNS)
            .agg(
                *(
                    F.max(F.when(F.col("d") == name, F.col("sales"))).alias(name)
                    for name in day_columns
                ),
                F.max_by("carried_price", "date").alias("last_price"),
            )
        )
        histories = cls.from_tables(wide_sales, calendar, prices)
        null_prices = F.array_repeat(
            F.lit(None).cast("double"), histories.n_calendar_days
        )
        filled = F.transform(
            F.coalesce("carried_prices", null_prices),
            lambda price: F.coalesce(price, "last_price"),
        )
        series = histories.series.join(
            wide_sales.select(*SERIES_KEYS, "last_price").hint("merge"), SERIES_KEYS
        )
        return histories.with_series(
            series.withColumn("carried_prices", filled).drop("last_price")
        )

    @property
    def last_date(self) -> dt.date:
        return self.first_date + dt.timedelta(self.n_days - 1)

    def date_of(self, day_no: Column) -> Column:
        return F.date_add(F.lit(self.first_date), day_no)

    def with_series(self, series: DataFrame) -> Histories:
        """Return a copy with the same calendar and a new ``series`` DataFrame derived from the current one."""
        return replace(self, series=series)

    def where(self, condition: Column | str) -> Histories:
        """Filter the series by ``condition``."""
        return self.with_series(self.series.where(condition))

    def only(self, series: DataFrame) -> Histories:
        """Filter to the series whose keys appear in ``series``."""
        return self.with_series(filter_by_series(self.series, series))

    def with_activity(
        self, threshold: float = defaults.ZERO_RATIO_THRESHOLD
    ) -> Histories:
        """Add an ``active`` flag to each series, computed over its feature days without exploding them."""

        def is_active_over(days: Column) -> Column:
            zero_days = F.filter(days, lambda day: F.get("history", day) == 0)
            return is_active(F.size(zero_days), F.size(days), threshold)

        active = F.explode(
            F.transform(F.array(F.expr(_FEATURE_DAYS_SQL)), is_active_over)
        )
        return self.with_series(self.series.withColumn("active", active))

    def active(self, threshold: float = defaults.ZERO_RATIO_THRESHOLD) -> Histories:
        """Filter to the active series."""
        return self.with_activity(threshold).where("active")

    def known_before(self, day_no: int) -> Histories:
        """Filter to the series with a full warm-up period of non-null sales immediately before ``day_no``."""
        warm_up_sql = f"sequence({day_no - WARM_UP_DAYS}, {day_no - 1})"
        return self.where(
            f"forall({warm_up_sql}, day -> get(history, day) IS NOT NULL)"
        )

    def days_at(self, day_numbers: Column) -> DataFrame:
        """Explode each series into panel rows for an array of day numbers. Future days have null sales.

        The array columns are retained for ``days_back``; exclude them from the final projection.
        """
        # Exploding a plain column preserves whole-stage codegen, which avoids copying the arrays into every daily row.
        # explode_outer stops Spark from recomputing the array for an inferred filter; the join drops the null rows.
        days = self.series.withColumn("day_no", day_numbers).withColumn(
            "day_no", F.explode_outer("day_no")
        )
        return days.join(F.broadcast(self.calendar), "day_no").withColumns(
            {
                "sales": F.get("history", "day_no"),
                "sell_price": F.get("week_prices", "week_no"),
                "carried_price": F.get("carried_prices", "week_no"),
                "previous_price": F.get("carried_prices", "previous_week_no"),
            }
        )

    def features_at(self, day_numbers: Column) -> DataFrame:
        """Return the ``days_at`` rows with all features added and ``sell_price`` forward-filled."""
        return self.days_at(day_numbers).withColumns(
            {
                **history_features(days_back),
                "snap_flag": snap_flag(),
                "sell_price": F.col("carried_price"),
                "price_change": F.col("carried_price") - F.col("previous_price"),
            }
        )

    def days(self) -> DataFrame:
        """Return one panel row per series and day column."""
        return self.days_at(day_range(0, self.n_days))

    def feature_days(self) -> DataFrame:
        """Return one feature row per series and day whose lag and rolling features are all non-null."""
        return self.features_at(F.expr(_FEATURE_DAYS_SQL))

    def panel(self) -> DataFrame:
        """Return the long-format panel."""
        return self.days().select(schemas.PANEL.names)

    def features(self) -> DataFrame:
        """Return the feature table, equivalent to applying ``add_features`` to the panel."""
        return self.feature_days().select(schemas.FEATURE_TABLE.names)

    def matrix(self) -> DataFrame:
        """Return the feature matrix used for training; see ``to_feature_matrix``."""
        return to_feature_matrix(self.feature_days())

    def holdout(self, horizon: int = defaults.HORIZON) -> DataFrame:
        """Return the feature matrix for each series' last ``horizon`` days, without exploding earlier days."""
        labelled = f"filter({_FEATURE_DAYS_SQL}, day -> get(history, day) IS NOT NULL)"
        latest = f"filter(days, day -> day > try_element_at(days, -1) - {horizon})"
        return to_feature_matrix(
            self.features_at(
                F.expr(f"flatten(transform(array({labelled}), days -> {latest}))")
            )
        )

    def next_day(self) -> DataFrame:
        """Return features for the day after ``last_date``, for series with no missing lags."""
        return self.known_before(self.n_days).features_at(day_range(self.n_days, 1))


def day_range(start: int, length: int) -> Column:
    """Return an array of ``length`` consecutive day numbers beginning at ``start``."""
    return F.slice(F.sequence(F.lit(start), F.lit(start + length)), 1, length)


def _index_calendar_days(
    calendar: DataFrame, day_columns: dict[int, str]
) -> tuple[list[dict], list[int]]:
    """Return indexed calendar rows for ``day_columns`` and later days, along with their ordered week IDs."""
    rows = calendar.limit(MAX_CALENDAR_DAYS + 1).collect()
    if len(rows) > MAX_CALENDAR_DAYS:
        raise ValueError(
            f"The calendar has more than {MAX_CALENDAR_DAYS} rows; expected one per day."
        )
    if any(None in (row.d, row.date, row.wm_yr_wk) for row in rows):
        raise ValueError("Every calendar row needs a day name, a date and a week.")
    rows_by_day = {schemas.day_number(row.d): row for row in rows}
    if missing := sorted(day_columns.keys() - rows_by_day.keys()):
        raise ValueError(f"The calendar has no row for {day_columns[missing[0]]}.")

    first_day = min(day_columns)
    last_day = max(day_columns)
    days, weeks = [], []
    for number in sorted(
        n for n in rows_by_day if n is not None and (n in day_columns or n > last_day)
    ):
        row, previous_week_no = rows_by_day[number], len(weeks) - 1
        if weeks[-1:] != [row.wm_yr_wk]:
            weeks.append(row.wm_yr_wk)
        days.append(
            dict(
                row.asDict(),
                day_no=number - first_day,
                week_no=len(weeks) - 1,
                previous_week_no=previous_week_no,
            )
        )
    return days, weeks


def _repartition_series(series: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by series key, downcasting each history to smallint for the shuffle if all its values fit.

    A task buffers all its shuffle output, which at eight bytes per day is over ten times the size of its input file.
    """
    exceeds_smallint = "array_min(history) < -32768 OR array_max(history) > 32767"
    downcast_series = series.selectExpr(
        *ID_COLUMNS,
        f"if({exceeds_smallint}, history, NULL) AS wide",
        f"if({exceeds_smallint}, NULL, CAST(history AS array<smallint>)) AS narrow",
    )
    history_sql = (
        "explode(array(coalesce(wide, CAST(narrow AS array<bigint>)))) AS history"
    )
    return downcast_series.repartition(n_partitions, *SERIES_KEYS).selectExpr(
        *ID_COLUMNS, history_sql
    )


def _with_prices(
    series: DataFrame, prices: DataFrame | None, weeks: list[int], n_partitions: int
) -> DataFrame:
    """Add weekly price arrays: observed (``week_prices``) and forward-filled (``carried_prices``)."""
    if prices is None:
        null_prices = F.lit(None).cast("array<double>")
        return series.withColumns(
            {"week_prices": null_prices, "carried_prices": null_prices}
        )
    weeks_sql = ", ".join(f"{week}L" for week in weeks)
    weekly_prices = (
        prices.where(
            F.expr(f"wm_yr_wk IN ({weeks_sql})")
            & finite_or_null("sell_price").isNotNull()
        )
        .groupBy(SERIES_KEYS)
        # collect_set deduplicates before the shuffle, and its size is bounded by the number of calendar weeks.
        .agg(
            F.expr(
                "map_from_entries(collect_set((bigint(wm_yr_wk), double(sell_price)))) AS by_week"
            )
        )
        # Co-partition prices with the series. Spark skips this if the aggregation's partitioning already matches.
        .repartition(n_partitions, *SERIES_KEYS)
        .selectExpr(
            *SERIES_KEYS,
            f"transform(array({weeks_sql}), week -> by_week[week]) AS week_prices",
        )
        .selectExpr(
            "*",
            """transform(week_prices, (price, week_no) -> coalesce(
                price, try_element_at(array_compact(slice(week_prices, 1, week_no)), -1)
            )) AS carried_prices""",
        )
    )
    return series.join(weekly_prices.hint("merge"), SERIES_KEYS, "left")
