"""Opt-in corrected totals, the deduplicating alternative to the insert-only ranking.

The insert-only design keeps the first value of every record id and multiplies facts
when a title is spelled several ways or answered twice. This report instead keeps the
latest version of each record id and maps each title key to one movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import title_key


def corrected_movie_revenue(accepted: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id: revenue, records and distinct days after correction.

    ``accepted`` holds accepted bronze rows with their file_id and modified_at. Per
    non-NULL id the row of the latest version wins (then the larger file_id, then the
    larger revenue); NULL-id rows each count once. A title key maps to the smallest movie
    id among silver movies with that key; unmapped rows are left out.
    """
    rows = accepted.filter(
        F.col("date").isNotNull() & F.col("title").isNotNull() & F.col("revenue").isNotNull()
    ).select("id", "date", "title", "revenue", "file_id", "modified_at")
    # Most ids come once: their rows are sorted after the shuffle, not before it as well.
    latest = rows.filter(F.col("id").isNotNull()).repartition("id").groupBy("id").agg(
        F.max_by(F.struct("date", "title", "revenue"), F.struct("modified_at", "file_id", "revenue")).alias("r")
    ).select("id", "r.date", "r.title", "r.revenue")
    kept = latest.unionByName(rows.filter(F.col("id").isNull()).select("id", "date", "title", "revenue"))
    key_movie = movies.filter(F.col("imdb_id").isNotNull()).groupBy("title_jk").agg(
        F.min("imdb_id").alias("imdb_id")
    )
    mapped = kept.withColumn("title_jk", title_key(F.col("title"))).join(key_movie, "title_jk")
    return mapped.groupBy("imdb_id").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.count("*").alias("records"),
        F.count_distinct("date").alias("days"),
    )


def feed_to_gold_reconciliation(accepted: DataFrame, revenue: DataFrame, movies: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Per title, what silver and gold make of its revenue and why they differ.

    corrected_revenue counts each record id once, in its latest version, over all titles;
    facts_per_row is how many facts each silver row gives. The cause is the first that holds: no
    movie, facts multiplied, records repeated or corrected, or none.
    """
    usable = accepted.filter("date is not null and title is not null and revenue is not null").select(
        "id", title_key(F.col("title")).alias("title_jk"), "revenue", "modified_at", "file_id"
    )
    newest = F.struct(
        (-F.unix_micros("modified_at")).alias("age"), (-F.col("file_id")).alias("file"), (-F.col("revenue")).alias("less"), "title_jk"
    )
    latest = usable.filter("id is not null").repartition("id").groupBy("id").agg(F.min(newest).alias("v"))
    counted = latest.select("v.title_jk", (-F.col("v.less")).alias("revenue")).unionByName(
        usable.filter("id is null").select("title_jk", "revenue")
    )
    corrected = counted.groupBy("title_jk").agg(F.sum("revenue").alias("corrected"))
    rows = dim_movie.groupBy("imdb_id").agg(F.count("*").alias("movies"))
    each = movies.join(rows, "imdb_id").groupBy("title_jk").agg(F.sum("movies").alias("each"))
    silver = revenue.groupBy("title_jk").agg(F.count("*").alias("silver_records"), F.sum("revenue").cast(schemas.TOTAL).alias("silver_revenue"))
    gold_revenue = (F.col("silver_revenue").cast("decimal(28,0)") * F.col("facts_per_row").cast("decimal(9,0)")).cast("decimal(38,0)")
    joined = silver.join(corrected, "title_jk", "left").join(each, "title_jk", "left").select(
        "title_jk", "silver_records", "silver_revenue",
        F.coalesce("corrected", F.lit(0)).cast(schemas.TOTAL).alias("corrected_revenue"),
        F.coalesce("each", F.lit(0)).cast("bigint").alias("facts_per_row"),
    ).withColumn("gold_revenue", gold_revenue)
    cause = (
        F.when(F.col("facts_per_row") == 0, "no movie")
        .when(F.col("facts_per_row") > 1, "multiplied")
        .when(F.col("gold_revenue") != F.col("corrected_revenue"), "repeated or corrected")
        .otherwise("none")
    )
    return joined.withColumn("cause", cause)
