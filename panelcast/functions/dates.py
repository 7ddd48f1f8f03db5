"""Calendar features derived from a date column."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofyear,
    last_day,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

# Weekdays run from Monday (0) to Sunday (6). Weeks are ISO weeks, but the year is the calendar year.
CALENDAR_FEATURES: dict[str, Callable[[Column], Column]] = {
    "dayofmonth": dayofmonth,
    "dayofyear": dayofyear,
    "dayofweek": weekday,
    "month": month,
    "year": year,
    "weekofyear": weekofyear,
    "is_month_start": lambda date: (dayofmonth(date) == 1).cast("int"),
    "is_month_end": lambda date: (date == last_day(date)).cast("int"),
}


def calendar_columns(
    date_col: str, features: Iterable[str] = tuple(CALENDAR_FEATURES)
) -> dict[str, Column]:
    """Return the requested calendar features as a mapping for `DataFrame.withColumns`."""
    return {feature: CALENDAR_FEATURES[feature](col(date_col)) for feature in features}


def week_start(date_col: str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def quarter_index(date_col: str) -> Column:
    """Return the number of quarters since year 0, so consecutive quarters differ by one."""
    return year(date_col) * 4 + quarter(date_col) - 1
