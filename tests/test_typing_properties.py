"""Feed typing rules against a plain-Python statement of them, on generated dirty text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.fields import parse_iso_date, parse_plain_decimal

DECIMAL_TEXT = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def expected_decimal(text, digits):
    if text is None or not DECIMAL_TEXT.fullmatch(text):
        return None
    value = Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return value if len(str(abs(value))) <= digits else None


def expected_date(text):
    if text is None or not DATE_TEXT.fullmatch(text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


numbers = st.one_of(
    st.none(),
    st.from_regex(r"-?[0-9]{1,22}(\.[0-9]{1,4})?", fullmatch=True),
    st.text(alphabet="0123456789-.,$ eNA/", max_size=12),
)
dates = st.one_of(
    st.none(),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.text(alphabet="0123456789-/. ", max_size=11),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_plain_decimals(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_plain_decimal(F.col("v"), 18)).collect()]
    assert got == [expected_decimal(v, 18) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_iso_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("v"))).collect()]
    assert got == [expected_date(v) for v in values]
