"""Date arithmetic on DATE and TIMESTAMP_NTZ columns."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: date) -> Column:
    """Return the start of the day as a TIMESTAMP_NTZ literal."""
    return F.lit(day).cast("timestamp_ntz")


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a string label."""
    return F.trunc(F.to_date(date_col), "month")


def month_label(date_col: Column | str) -> Column:
    """Format the month as yyyy-MM."""
    return F.date_format(F.to_date(date_col), "yyyy-MM")


def month_name(date_col: Column | str) -> Column:
    """Return the month's full English name."""
    return F.date_format(F.to_date(date_col), "MMMM")


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, quarter, month and day of the month."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
    }


def date_names(date_col: Column | str) -> dict[str, Column]:
    """Return the full English names of the month and the weekday."""
    return {
        "month_name": month_name(date_col),
        "day_of_week": F.date_format(date_col, "EEEE"),
    }


def week_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the weekday number (Monday is 1), the ISO week and the weekend flag."""
    return {
        "day_of_week_number": F.weekday(date_col) + 1,
        "week_of_year": F.weekofyear(date_col),
        "is_weekend": F.weekday(date_col) >= 5,
    }


def add_days(timestamp_col: Column, days: int) -> Column:
    """Add days to a timestamp, preserving the time of day that ``date_add`` would drop."""
    return timestamp_col + F.make_dt_interval(F.lit(days))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; negative if reversed."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def period_index(date_col: Column | str, days: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``days`` days containing a date."""
    return F.floor(F.unix_date(F.to_date(date_col)) / days)
