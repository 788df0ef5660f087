"""Small stored summaries per revenue date that answer questions about any span of days.

A summary holds the exact number of records, a sketch of the title keys and a sketch of the
revenue values. Sketches merge, so a span is answered from its days' summaries alone, with the
same error however many days it joins. New revenue adds summaries of its own dates and leaves
the others alone; a date's summaries are merged when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 0.4 % error in rank for revenue and 1.6 % in the number of titles.
QUANTILE_SIZE = 800
TITLE_BITS = 12

SUMMARIES = "revenue_date date, records long, titles binary, revenues binary"


def summaries(revenue: DataFrame) -> DataFrame:
    """One summary per date of silver revenue rows; append them to a table with the ones before."""
    return revenue.groupBy("revenue_date").agg(
        F.count("*").alias("records"),
        F.theta_sketch_agg("title_jk", TITLE_BITS).alias("titles"),
        F.kll_sketch_agg_bigint(F.col("revenue").cast("bigint"), QUANTILE_SIZE).alias("revenues"),
    )


def month_spans(stored: DataFrame) -> DataFrame:
    """(first_date, last_date): from the first day of each month with revenue to the last day of
    the same and of every later month with revenue."""
    months = stored.select(F.trunc("revenue_date", "month").alias("month")).distinct()
    later = months.select(F.last_day("month").alias("last_date"))
    # Both sides are bounded by the calendar.
    return months.withColumnRenamed("month", "first_date").join(F.broadcast(later), F.col("last_date") >= F.col("first_date"))


def estimates(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """(first_date, last_date, records, approx_titles, approx_p50, approx_p90) of every span with
    revenue; both ends belong to it. records is exact."""
    inside = F.col("revenue_date").between(F.col("first_date"), F.col("last_date"))
    merged = stored.join(F.broadcast(spans), inside).groupBy("first_date", "last_date").agg(
        F.sum("records").alias("records"),
        F.theta_union_agg("titles", TITLE_BITS).alias("titles"),
        F.kll_merge_agg_bigint("revenues", QUANTILE_SIZE).alias("revenues"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("revenues", F.lit(p)).cast("decimal(18,0)").alias(name)
        for p, name in ((0.5, "approx_p50"), (0.9, "approx_p90"))
    ]
    return merged.select(
        "first_date", "last_date", "records", F.theta_sketch_estimate("titles").cast("double").alias("approx_titles"), *quantiles
    )
