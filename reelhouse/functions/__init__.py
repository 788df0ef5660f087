"""Column expressions: typing, JSON answers, text keys and calendar parts."""

from .answers import (
    classify,
    parse_answer,
    parse_currency,
    parse_grouped_number,
    parse_number,
    parse_release_date,
    parse_whole,
    rating_score_100,
    ratings_array,
)
from .dates import calendar_attributes, currency_text, date_key, iso_year, utc_date
from .fields import parse_iso_date, parse_plain_decimal, rejection_reason, typed_feed_columns
from .text import NULL_TOKENS, null_tokens, title_key, trim_spaces

__all__ = [
    "NULL_TOKENS", "calendar_attributes", "classify", "currency_text", "date_key", "iso_year",
    "null_tokens", "parse_answer", "parse_currency", "parse_grouped_number", "parse_iso_date",
    "parse_number", "parse_plain_decimal", "parse_release_date", "parse_whole",
    "rating_score_100", "ratings_array", "rejection_reason", "title_key", "trim_spaces",
    "typed_feed_columns", "utc_date",
]
