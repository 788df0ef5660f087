"""Scalar column expressions on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.functions import answers as A
from reelhouse.functions.dates import calendar_attributes, currency_text, iso_year
from reelhouse.functions.fields import parse_iso_date, parse_plain_decimal
from reelhouse.functions.text import null_tokens, title_key


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_key(spark):
    assert one_col(spark, [" a  b ", "  ", "straße", "x\t"], title_key) == ["A  B", "", "STRASSE", "X\t"]


def test_null_tokens(spark):
    assert one_col(spark, ["", "NULL", "null", "Null", " ", None], null_tokens) == [
        None, None, None, "Null", " ", None,
    ]


def test_iso_date(spark):
    got = one_col(spark, ["2024-02-29", "2024-02-30", "2024/03/05", "20240305", "2024-2-5", "2020"], parse_iso_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_plain_decimal(spark):
    got = one_col(
        spark,
        ["1234.5", "-2.5", "1,234", "$12", "12.0", "1e2", " 5", "123456789012345678901"],
        lambda c: parse_plain_decimal(c, 18),
    )
    assert got == [Decimal(1235), Decimal(-3), None, None, Decimal(12), None, None, None]


def test_release_date(spark):
    got = one_col(spark, ["05 Mar 2010", "5 Mar 2010", "N/A", "31 Feb 2010", "2010-03-05"], A.parse_release_date)
    assert got == [dt.date(2010, 3, 5), dt.date(2010, 3, 5), None, None, None]


def test_numbers(spark):
    assert one_col(spark, ["7.5", "7.25", "100", "N/A"], lambda c: A.parse_number(c, 3, 1)) == [
        Decimal("7.5"), Decimal("7.3"), None, None,
    ]
    assert one_col(spark, ["1,234,567", "N/A"], A.parse_grouped_number) == [1234567, None]
    assert one_col(spark, ["$1,000", "€1,000", "N/A"], A.parse_currency) == [1000, None, None]
    assert one_col(spark, ["12.5", "junk"], A.parse_whole) == [13, None]


def test_rating_score(spark):
    values = ["7.5/10", "74/100", "91%", "85", "4/5", "N/A", "150/10", "7,5/10", None]
    expected = [Decimal("75.00"), Decimal("74.00"), Decimal("91.00"), Decimal("85.00"), None, None, None, None, None]
    assert one_col(spark, values, A.rating_score_100) == expected


def test_calendar(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 12, 31),), (dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),), (dt.date(2024, 2, 29),)],
        "d date",
    )
    attrs = calendar_attributes(F.col("d"))
    rows = df.select(
        attrs["date_key"], attrs["month_name"], attrs["day_of_week"], attrs["day_name"],
        attrs["week_of_year"], iso_year(F.col("d")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (20231231, "Dec", 0, "Sun", 52, 2023),
        (20241230, "Dec", 1, "Mon", 1, 2025),
        (20210101, "Jan", 5, "Fri", 53, 2020),
        (20240229, "Feb", 4, "Thu", 9, 2024),
    ]


def test_currency_text(spark):
    got = one_col(spark, [1234567, 0, -1234], currency_text, "bigint")
    assert got == ["$1,234,567", "$0", "$-1,234"]


def test_classify(spark):
    # Answers made up for the test, one per rule.
    rows = [
        (429, "Too many"), (401, '{"Response": "True"}'), (None, None), (500, "<html>"), (200, ""),
        (200, '"text"'), (200, '{"Response": "True", "imdbID": "tt1"}'), (200, '{"Response": "true"}'),
        (200, '{"Response": "False", "Error": "Request limit reached!"}'),
        (200, '{"Response": "False", "Error": "TOO MANY REQUESTS"}'), (200, '{"Response": "False"}'),
        (200, '{"Response": "False", "Error": "Movie not found!"}'),
    ]
    df = spark.createDataFrame(rows, "status int, body string")
    out = df.select(A.classify(F.col("status"), F.col("body"), A.parse_answer(F.col("body")))).collect()
    assert [r[0] for r in out] == [
        "stopped", "stopped", "error", "error", "error", "error", "hit", "skipped", "quota", "quota",
        "skipped", "skipped",
    ]


def test_a_final_line_break_is_not_typed(spark):
    from reelhouse.functions.fields import parse_iso_date, parse_plain_decimal

    df = spark.createDataFrame([("1234\n", "2024-03-01\n"), ("1234", "2024-03-01")], "n string, d string")
    rows = df.select(parse_plain_decimal(F.col("n"), 18).alias("n"), parse_iso_date(F.col("d")).alias("d")).collect()
    assert rows[0].n is None and rows[0].d is None
    assert rows[1].n == 1234 and rows[1].d is not None


def test_ratings_that_are_no_clean_array(spark):
    from reelhouse.functions.answers import ratings_array

    # Made-up answers: a single object, plain text, and an array with elements that are no objects.
    texts = ['{"Source": "A", "Value": "1/10"}', "none", '[{"Source": "A", "Value": "1/10"}, 5, "x"]', "[]", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.a for r in df.select("i", ratings_array(F.col("t")).alias("a")).collect()}
    assert got[0] is None and got[1] is None and got[4] is None and got[3] == []
    assert [(e and e.Source) for e in got[2]] == ["A", None, None]
