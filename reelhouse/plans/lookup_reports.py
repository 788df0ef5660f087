"""Reports on the metadata lookups: run timing, late answers and shared movie ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import answers as A
from ..functions.text import title_key
from ..sources.feed import distinct_requests
from . import bronze


def lookup_run_timing(log: DataFrame) -> DataFrame:
    """Per run: workers, requests, first and last request time, the span in seconds and
    the busiest worker's request count. Reduced per worker first, then per run."""
    per_worker = distinct_requests(log).groupBy("run_id", "worker").agg(
        F.count("*").alias("n"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    per_run = per_worker.groupBy("run_id").agg(
        F.count("*").alias("workers"),
        F.sum("n").cast("bigint").alias("requests"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("n").alias("max_worker_requests"),
    )
    span = (F.unix_micros(F.col("last_at")) - F.unix_micros(F.col("first_at"))) / 1e6
    return per_run.select(
        "run_id", "workers", "requests", "first_at", "last_at",
        span.cast("double").alias("span_seconds"), "max_worker_requests",
    )


def late_resolved_titles(log: DataFrame) -> DataFrame:
    """Title keys the service missed at first: their first run, the first run with a hit
    (NULL if none yet), misses and attempts, over answers kept by the stop rule."""
    kept = bronze.stop_at_quota(log).filter(F.col("outcome").isin(A.HIT, A.SKIPPED))
    per_key = kept.withColumn("title_key", title_key(F.col("title"))).groupBy("title_key").agg(
        F.min("run_id").alias("first_run"),
        F.min(F.when(F.col("outcome") == A.HIT, F.col("run_id"))).alias("hit_run"),
        F.count_if(F.col("outcome") == A.SKIPPED).alias("misses"),
        F.count("*").alias("attempts"),
    )
    return per_key.filter(F.col("misses") > 0)


def movie_id_aliases(movies: DataFrame) -> DataFrame:
    """Movie ids that several title keys resolved to (re-releases and alternative titles),
    whose revenue gold counts under several dimension rows."""
    per_id = movies.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(
        F.count_distinct("title_jk").alias("title_keys"),
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set("title_jk")).alias("keys_list"),
    )
    return per_id.filter(F.col("title_keys") >= 2)
