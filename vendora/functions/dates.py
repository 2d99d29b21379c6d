"""Date and time-of-day expressions.

Everything here stays inside Spark's generated code: no UDF, and no parser that
raises under ANSI mode. Invalid input gives NULL instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's DateType covers years 1 to 9999.
_MIN_YEAR = 1
_MAX_YEAR = 9999

# A time of day written exactly as HH:mm:ss, hours 00-23. \z anchors at the very
# end, so a trailing line break does not match.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def _days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month == 2, F.when(_is_leap(year), F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def _checked_date(year: Column, month: Column, day: Column) -> Column:
    """make_date guarded so that it is only evaluated on a real calendar date."""
    valid = (
        year.isNotNull()
        & month.isNotNull()
        & day.isNotNull()
        & year.between(_MIN_YEAR, _MAX_YEAR)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
    )
    return F.when(valid, F.make_date(year.cast("int"), month.cast("int"), day.cast("int")))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Strict sale date: NULL unless all three parts are present and form a real date.

    Leap years count and the year is taken as given (2204 stays 2204, 24 is the
    year 24). Month 13, day 0 or 32 and 30 February all give NULL.
    """
    return _checked_date(_col(year), _col(month), _col(day))


def date_from_parts_lenient(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Sale date read the permissive way: NULL parts are skipped.

    The non-NULL parts, in order, are read as ``year[-month[-day]]`` with a
    missing month or day taken as 1, so (2024, 3, NULL) gives 2024-03-01 and
    (2024, NULL, 7) gives 2024-07-01. The first part must have exactly four
    digits.
    """
    y, m, d = _col(year), _col(month), _col(day)
    first = F.coalesce(y, m, d)
    second = F.when(y.isNotNull(), F.coalesce(m, d)).otherwise(F.when(m.isNotNull(), d))
    third = F.when(y.isNotNull() & m.isNotNull(), d)
    four_digits = first.between(1000, 9999)
    return F.when(
        four_digits,
        _checked_date(first, F.coalesce(second, F.lit(1)), F.coalesce(third, F.lit(1))),
    )


def valid_time_text(text: Column | str) -> Column:
    """True when the text is exactly HH:mm:ss with hour 00-23, minute and second 00-59."""
    return F.coalesce(_col(text).rlike(TIME_PATTERN), F.lit(False))


def time_of_day(text: Column | str) -> Column:
    """Timestamp on 1970-01-01 at the written time of day, in the session time zone.

    '7:05:09', '13:45', ' 13:45:10', '24:00:00', '' and NULL give NULL.
    """
    t = _col(text)
    return F.when(
        valid_time_text(t),
        F.make_timestamp(
            F.lit(1970),
            F.lit(1),
            F.lit(1),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("int"),
        ),
    )


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date (NULL stays NULL)."""
    return F.trunc(_col(d), "month")


def date_param(value: dt.date | str | None) -> Column:
    """A date parameter as a literal column; None means the current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return date_lit(value)


def date_lit(value: dt.date) -> Column:
    """A date literal built from ISO text, which also holds for years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def parts_match(dates: list[dt.date], year: str = "Ano", month: str = "Mes", day: str = "Dia") -> Column:
    """Rows whose raw parts spell one of ``dates``: exactly the rows whose strict date is in ``dates``.

    Unlike a predicate on the derived date, this one compares bare columns, so
    it is pushed into the Parquet scan and skips row groups by their statistics.
    """
    days: dict[tuple[int, int], set[int]] = {}
    for d in dates:
        days.setdefault((d.year, d.month), set()).add(d.day)
    cond = F.lit(False)
    for (y, m), chosen in sorted(days.items()):
        cond = cond | ((F.col(year) == y) & (F.col(month) == m) & F.col(day).isin(sorted(chosen)))
    return cond
