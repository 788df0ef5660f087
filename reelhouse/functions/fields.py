"""Typing of raw feed fields.

A field is typed only when its whole text has the expected shape; a shape check comes
first because Spark's casts are lenient (they trim, accept exponents and partial dates).
Every parse uses a ``try_`` form so ANSI mode never aborts a job on dirty data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import null_tokens

# Whole-text shapes accepted by the typed load; \z also excludes a final line break.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DECIMAL_SHAPE = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_iso_date(c: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL (2024-02-30 is NULL)."""
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_plain_decimal(c: Column, precision: int) -> Column:
    """Optional minus, digits, optional fraction; rounded half away from zero to a whole
    number of at most ``precision`` digits, else NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL_SHAPE), c.try_cast(f"decimal({precision},0)"))


def typed_feed_columns(df: DataFrame) -> DataFrame:
    """Clean the six feed fields of missing-value tokens (in place) and add the typed
    ``_typed_date``, ``_typed_revenue`` and ``_typed_theaters`` (NULL when the text does
    not type)."""
    cleaned = {name: null_tokens(F.col(name)) for name in ("id", "date", "title", "revenue", "theaters", "distributor")}
    df = df.withColumns(cleaned)
    return df.withColumns({
        "_typed_date": parse_iso_date(F.col("date")),
        "_typed_revenue": parse_plain_decimal(F.col("revenue"), 18),
        "_typed_theaters": parse_plain_decimal(F.col("theaters"), 10),
    })


def failed(raw: str, typed: str) -> Column:
    """True when a non-NULL raw field did not type."""
    return F.col(raw).isNotNull() & F.col(typed).isNull()


def rejection_reason() -> Column:
    """Failing fields among date, revenue and theaters, in that order, joined by ','.

    NULL when the record types cleanly. Needs the columns of ``typed_feed_columns``.
    """
    parts = [
        F.when(failed("date", "_typed_date"), F.lit("date")),
        F.when(failed("revenue", "_typed_revenue"), F.lit("revenue")),
        F.when(failed("theaters", "_typed_theaters"), F.lit("theaters")),
    ]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)
