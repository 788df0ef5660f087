"""Column expressions over metadata-service answers (raw JSON text).

An answer is parsed once with ``from_json`` against the declared key list; every key is
read as text, key names are case-sensitive, a missing key is NULL and a duplicate key
keeps its last value. A body that is not a JSON object parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import ANSWER, RATING

HIT, SKIPPED, QUOTA, STOPPED, ERROR = "hit", "skipped", "quota", "stopped", "error"
STOP_OUTCOMES = [QUOTA, STOPPED, ERROR]

# HTTP statuses that end a worker's lookups at once (unauthorised, forbidden, throttled).
STOP_STATUSES = [401, 403, 429]
# Phrases in an answer's Error text that mean the service quota is used up.
QUOTA_PHRASES = ["limit", "too many requests"]


def parse_answer(body: Column) -> Column:
    """Struct of the answer's top-level keys as text; NULL for a non-object body."""
    return F.when(F.json_object_keys(body).isNotNull(), F.from_json(body, ANSWER))


def is_json_object(body: Column) -> Column:
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def classify(status: Column, body: Column, answer: Column) -> Column:
    """Outcome of one logged answer, first match wins.

    stopped: HTTP 401, 403 or 429; error: no answer or a body that is not a JSON object;
    hit: Response exactly 'True'; quota: the Error text (or 'Unknown error') mentions a
    limit or too many requests, in any case; skipped: anything else, such as a miss.
    """
    error_text = F.lower(F.coalesce(answer["Error"], F.lit("Unknown error")))
    quota = F.lit(False)
    for phrase in QUOTA_PHRASES:
        quota = quota | error_text.contains(phrase)
    return (
        F.when(status.isin(STOP_STATUSES), F.lit(STOPPED))
        .when(status.isNull() | ~is_json_object(body), F.lit(ERROR))
        .when(F.coalesce(answer["Response"] == "True", F.lit(False)), F.lit(HIT))
        .when(quota, F.lit(QUOTA))
        .otherwise(F.lit(SKIPPED))
    )


def is_stop(outcome: Column) -> Column:
    return outcome.isin(STOP_OUTCOMES)


def ratings_array(ratings_text: Column) -> Column:
    """The Ratings value as an array of (Source, Value); NULL unless it is a JSON array.

    Each element is parsed alone, so one that is no object gives NULLs and spares the others.
    """
    elements = F.from_json(ratings_text, "array<string>")
    is_array = F.json_array_length(ratings_text).isNotNull()
    return F.when(is_array, F.transform(elements, lambda e: F.when(
        F.json_object_keys(e).isNotNull(), F.from_json(e, RATING)
    ).otherwise(F.lit(None).cast(RATING))))


def parse_release_date(c: Column) -> Column:
    """Dates like '05 Mar 2010' or '5 Mar 2010'; anything else (N/A, 31 Feb) is NULL."""
    return F.when(
        c.rlike(r"\A[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z"), F.try_to_date(c, "d MMM yyyy")
    )


def parse_number(c: Column, precision: int = 38, scale: int = 0) -> Column:
    """Numeric text rounded half up to the given scale; 'N/A', junk and overflow are NULL."""
    return F.nullif(c, F.lit("N/A")).try_cast(f"decimal({precision},{scale})")


def parse_whole(c: Column) -> Column:
    """Whole number as bigint, parsed through decimal so '12.5' gives 13."""
    return parse_number(c).try_cast("bigint")


def parse_grouped_number(c: Column) -> Column:
    """Vote counts such as '1,234,567'."""
    return parse_whole(F.replace(c, F.lit(","), F.lit("")))


def parse_currency(c: Column) -> Column:
    """Dollar amounts such as '$1,234'; other currencies are NULL."""
    return parse_whole(F.replace(F.replace(c, F.lit("$"), F.lit("")), F.lit(","), F.lit("")))


def rating_score_100(value: Column) -> Column:
    """A rating on a 0-100 scale, first matching rule on the raw text.

    '.../10' is read with two decimals and multiplied by ten; '.../100' is read as is;
    anything else is read with every '%' removed. Unreadable values and scores above
    999.99 are NULL: '7.5/10' 75.00, '74/100' 74.00, '91%' 91.00, '85' 85.00, '4/5' NULL.
    """
    def two_places(c: Column) -> Column:
        return c.try_cast("decimal(5,2)")

    out_of_10 = two_places(two_places(F.regexp_replace(value, "/10$", "")) * 10)
    return (
        F.when(value.endswith("/10"), out_of_10)
        .when(value.endswith("/100"), two_places(F.regexp_replace(value, "/100$", "")))
        .otherwise(two_places(F.replace(value, F.lit("%"), F.lit(""))))
    )
