"""Calendar column expressions for the date dimension and time-based reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def date_key(d: Column) -> Column:
    """The date as the number yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def iso_year(d: Column) -> Column:
    """Year of the ISO week holding the date: the calendar year of that week's Thursday."""
    # dayofweek is 1 (Sunday) .. 7 (Saturday); the ISO weekday is 1 (Monday) .. 7 (Sunday).
    iso_weekday = (F.dayofweek(d) + 5) % 7 + 1
    return F.year(F.date_add(d, (4 - iso_weekday).cast("int"))).cast("bigint")


def calendar_attributes(d: Column) -> dict[str, Column]:
    """Year, quarter, month, names, weekday (Sunday 0 .. Saturday 6) and ISO week."""
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "month_name": F.date_format(d, "MMM"),
        "day_of_month": F.dayofmonth(d).cast("bigint"),
        "day_of_week": (F.dayofweek(d) - 1).cast("bigint"),
        "day_name": F.date_format(d, "EEE"),
        "week_of_year": F.weekofyear(d).cast("bigint"),
    }


def currency_text(amount: Column) -> Column:
    """'$' and the whole amount with a comma every three digits; the sign follows '$'."""
    return F.concat(F.lit("$"), F.format_number(amount.cast("decimal(38,0)"), 0))
