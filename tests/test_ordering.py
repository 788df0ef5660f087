"""Distributed rank and row numbers against plain windows on made-up values."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.ordering import number_rows, rank_by


def test_rank_matches_window(spark):
    values = [5, 5, 3, 0, 0, -2, -1000, 10**20, 10**20 + 1, 7, None, 1, 1, 2, 3]
    df = spark.createDataFrame([(i, None if v is None else Decimal(v)) for i, v in enumerate(values)],
                               "id int, total decimal(28,0)")
    got = {r.id: r.rank for r in rank_by(df, "total", "rank").collect()}
    expected = {
        r.id: r.rank
        for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.col("total").desc_nulls_last()))).collect()
    }
    assert got == expected


def test_number_rows_matches_window(spark):
    rows = [(f"tt{i % 7}", f"title {i % 5}") for i in range(40)] + [(None, "x"), ("tt1", None)]
    df = spark.createDataFrame(rows, "imdb_id string, title string")
    order = [F.col("imdb_id").asc_nulls_last(), F.col("title").asc_nulls_last()]
    got = Counter(tuple(r) for r in number_rows(df, order, "key", start=100, parts=4).collect())
    numbered = df.withColumn("key", (F.lit(100) + F.row_number().over(Window.orderBy(*order))).cast("bigint"))
    assert got == Counter(tuple(r) for r in numbered.collect())
