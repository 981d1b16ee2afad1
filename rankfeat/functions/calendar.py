"""Calendar column builders: search time parts, check-in dates and holiday flags.

All builders return ``dict[str, Column]`` so a family is added with one ``withColumns``
(one projection, no per-column plan growth).  Times are zone-less, so every part is
taken from the wall-clock value as stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years for which holidays are known; dates outside them are never holidays.
HOLIDAY_YEARS: tuple[int, ...] = (2012, 2013, 2014, 2015)

# Weekend under the log's numbering (ISO weekday, Monday = 1): Friday and Saturday.
WEEKEND_DAYS: tuple[int, ...] = (5, 6)


def _nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    """The n-th given weekday (Monday = 0) of a month; n = -1 is the last one."""
    if n > 0:
        first = dt.date(year, month, 1)
        return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return last - dt.timedelta(days=(last.weekday() - weekday) % 7)


def us_federal_holidays(years: Iterable[int] = HOLIDAY_YEARS) -> list[dt.date]:
    """The ten United States federal holidays of the given years, actual and observed.

    Fixed-date holidays falling on a Saturday are also observed the Friday before, on a
    Sunday the Monday after.
    """
    mon, thu = 0, 3
    days: set[dt.date] = set()
    for y in years:
        fixed = [dt.date(y, 1, 1), dt.date(y, 7, 4), dt.date(y, 11, 11), dt.date(y, 12, 25)]
        floating = [
            _nth_weekday(y, 1, mon, 3),   # Martin Luther King Jr. Day
            _nth_weekday(y, 2, mon, 3),   # Washington's Birthday
            _nth_weekday(y, 5, mon, -1),  # Memorial Day
            _nth_weekday(y, 9, mon, 1),   # Labor Day
            _nth_weekday(y, 10, mon, 2),  # Columbus Day
            _nth_weekday(y, 11, thu, 4),  # Thanksgiving
        ]
        for d in fixed:
            days.add(d)
            if d.weekday() == 5:
                days.add(d - dt.timedelta(days=1))
            elif d.weekday() == 6:
                days.add(d + dt.timedelta(days=1))
        days.update(floating)
    return sorted(days)


def iso_weekday(date_col: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(date_col) + 1


def is_holiday(date_col: Column, holidays: Iterable[dt.date] | None = None) -> Column:
    """1 when the date is a holiday, else 0 (also 0 for a null date)."""
    days = list(holidays) if holidays is not None else us_federal_holidays()
    return F.coalesce(date_col.isin([F.lit(d) for d in days]), F.lit(False)).cast("tinyint")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("tinyint")


def search_time_columns(time_col: str, weekend_days: Iterable[int] = WEEKEND_DAYS) -> dict[str, Column]:
    """Nine calendar features of the search time."""
    t = F.col(time_col)
    d = F.to_date(t)
    dow = iso_weekday(d)
    hour = F.hour(t)
    return {
        "search_hour": hour.cast("int"),
        "search_day_of_week": dow.cast("int"),
        "search_week": F.weekofyear(d).cast("int"),
        "search_month": F.month(d).cast("int"),
        "search_year": F.year(d).cast("int"),
        "search_date": d,
        "is_weekend_search": _flag(dow.isin(list(weekend_days))),
        "search_timestamp_is_holiday": is_holiday(d),
        "search_time_of_day": F.when(hour <= 5, "night")
        .when(hour <= 11, "morning")
        .when(hour <= 17, "afternoon")
        .otherwise("evening"),
    }


def checkin_columns(
    time_col: str, booking_window_col: str, weekend_days: Iterable[int] = WEEKEND_DAYS
) -> dict[str, Column]:
    """Expected check-in date (search date plus booking window) and its calendar parts."""
    ci = F.date_add(F.to_date(F.col(time_col)), F.col(booking_window_col).cast("int"))
    dow = iso_weekday(ci)
    return {
        "expected_checkin_date": ci,
        "checkin_day_of_week": dow.cast("int"),
        "checkin_day_of_month": F.dayofmonth(ci).cast("int"),
        "checkin_month": F.month(ci).cast("int"),
        "checkin_is_weekend": _flag(dow.isin(list(weekend_days))),
        "expected_checkin_date_is_holiday": is_holiday(ci),
    }


def holiday_flag_column(time_col: str) -> dict[str, Column]:
    """``<col>_is_holiday`` for the date of a time column."""
    return {f"{time_col}_is_holiday": is_holiday(F.to_date(F.col(time_col)))}


def stay_date_columns(search_time_col: str, checkin_col: str, checkout_col: str) -> dict[str, Column]:
    """Days from search to check-in and from check-in to check-out."""
    ci = F.to_date(F.col(checkin_col))
    return {
        "booking_window": F.datediff(ci, F.to_date(F.col(search_time_col))),
        "booking_stay_length": F.datediff(F.to_date(F.col(checkout_col)), ci),
    }
