"""Rule-based expressions for US federal holidays that work for any year without a lookup table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

# Fixed-date holidays: (month, day, first year in effect).
FIXED_HOLIDAYS = {
    "new_year": (1, 1, 1),
    "juneteenth": (6, 19, 2021),
    "independence": (7, 4, 1),
    "veterans": (11, 11, 1),
    "christmas": (12, 25, 1),
}
# Floating holidays: (month, weekday, earliest possible day of the month).
FLOATING_HOLIDAYS = {
    "civil_rights": (1, MONDAY, 15),
    "presidents": (2, MONDAY, 15),
    "memorial": (5, MONDAY, 25),
    "labor": (9, MONDAY, 1),
    "columbus": (10, MONDAY, 8),
    "thanksgiving": (11, THURSDAY, 22),
}
HOLIDAYS = [*FIXED_HOLIDAYS, *FLOATING_HOLIDAYS]


def _first_match(rules: dict[str, str]) -> Column:
    return F.expr(
        f"CASE {' '.join(f'WHEN {rule} THEN {name!r}' for name, rule in rules.items())} END"
    )


def _fixed_holiday(date: str) -> Column:
    return _first_match(
        {
            name: f"month({date}) = {month} AND day({date}) = {day} AND year({date}) >= {first_year}"
            for name, (month, day, first_year) in FIXED_HOLIDAYS.items()
        }
    )


def _floating_holiday(date: str) -> Column:
    return _first_match(
        {
            name: f"weekday({date}) = {weekday} AND month({date}) = {month} "
            f"AND day({date}) >= {earliest_day} AND day({date}) < {earliest_day + 7}"
            for name, (month, weekday, earliest_day) in FLOATING_HOLIDAYS.items()
        }
    )


def observed_holiday(date_col: str) -> Column:
    """Return the name of the weekend holiday observed on the Friday or Monday in ``date_col``, or null."""
    weekday = F.weekday(date_col)
    return F.when(weekday == FRIDAY, _fixed_holiday(f"date_add({date_col}, 1)")).when(
        weekday == MONDAY, _fixed_holiday(f"date_sub({date_col}, 1)")
    )


def holiday_name(date_col: str) -> Column:
    """Return the name of the holiday that falls or is observed on the date in ``date_col``, or null."""
    return F.coalesce(
        _fixed_holiday(date_col),
        _floating_holiday(date_col),
        observed_holiday(date_col),
    )
