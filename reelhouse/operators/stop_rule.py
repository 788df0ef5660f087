"""The per-worker stop rule of the metadata lookup.

A worker asks in ``seq`` order and gives up at its first quota, stop or error answer; the
answers before it stay valid, later ones are discarded. The cut is computed as a small
aggregate (one row per run and worker) joined back, so a worker with millions of requests
never has to fit in one task, unlike a window partitioned by worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.answers import is_stop


def stop_points(outcomes: DataFrame, group: list[str] = ("run_id", "worker")) -> DataFrame:
    """Smallest stopping seq per run and worker; NULL when the worker never stopped."""
    return outcomes.groupBy(*group).agg(
        F.min(F.when(is_stop(F.col("outcome")), F.col("seq"))).alias("stop_seq")
    )


def mark_kept(outcomes: DataFrame, group: list[str] = ("run_id", "worker")) -> DataFrame:
    """Adds ``stop_seq`` and ``kept`` (seq at or before the worker's first stop).

    The stop table has one row per run and worker, a size bounded by the schedule and
    the worker pool rather than by the log, so it is broadcast.
    """
    stops = stop_points(outcomes, list(group))
    return outcomes.join(F.broadcast(stops), list(group), "left").withColumn(
        "kept", F.col("stop_seq").isNull() | (F.col("seq") <= F.col("stop_seq"))
    )
