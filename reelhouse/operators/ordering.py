"""Global ranks and row numbers without funnelling all rows through one task.

A window with an ORDER BY and no PARTITION BY sorts every row in a single task.
``number_rows`` range-partitions the rows on the order instead (equal order values
always land in one partition), checkpoints them so partition numbers stay fixed if a
task is recomputed, and numbers rows inside each partition; each partition's offset is
the number of rows in the partitions before it, a table with one row per partition.
``rank_by`` ranks numbers lazily through order-preserving magnitude buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _partitioned(df: DataFrame, order: list[Column], parts: int | None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint()


def _offsets(parted: DataFrame, weight: Column) -> DataFrame:
    """(__part, __offset): rows (or weights) in all earlier partitions."""
    per_part = parted.groupBy("__part").agg(F.sum(weight).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window and the broadcast below are bounded.
    return per_part.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))


def number_rows(df: DataFrame, order: list[Column], column: str, start: int = 0, parts: int | None = None) -> DataFrame:
    """``df`` with ``column`` = start + 1, 2, ... in ``order`` (ties numbered arbitrarily)."""
    parted = _partitioned(df, order, parts)
    inside = Window.partitionBy("__part").orderBy(*order)
    numbered = parted.withColumn("__inside", F.row_number().over(inside))
    out = numbered.join(F.broadcast(_offsets(parted, F.lit(1))), "__part")
    value = (F.lit(start) + F.col("__offset") + F.col("__inside")).cast("bigint")
    return out.withColumn(column, value).drop("__part", "__inside", "__offset")


# Buckets per doubling of magnitude for ``rank_by``: values in one bucket differ by
# less than 1.1%, and a 28-digit total spans under 12,000 buckets in all.
BUCKETS_PER_OCTAVE = 64


def magnitude_bucket(value: Column) -> Column:
    """An order-preserving bucket of a number: sign times the scaled log2 of its size.

    Non-decreasing in the value, so every value in a lower bucket is smaller than every
    value in a higher one; deterministic, so it needs no checkpoint.
    """
    size = F.log2(F.abs(value.cast("double")) + 1)
    return (F.signum(value.cast("double")) * F.floor(size * BUCKETS_PER_OCTAVE)).cast("long")


def rank_by(df: DataFrame, value: str, column: str, descending: bool = True) -> DataFrame:
    """``df`` with ``column`` = 1 + number of rows whose numeric ``value`` ranks strictly
    before (SQL ``rank``: ties share a rank and leave a gap); NULL values rank last.

    Distinct values are grouped into order-preserving magnitude buckets. A value's rank
    is the row count of all earlier buckets (one row per bucket, so that window is
    bounded) plus the rows before it inside its own bucket (a window partitioned by
    bucket). No step sorts all rows in one task, and the plan stays lazy.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("__count")).withColumn(
        "__bucket", F.coalesce(magnitude_bucket(F.col(value)), F.lit(None))
    )
    bucket_key = F.col("__bucket").desc_nulls_last() if descending else F.col("__bucket").asc_nulls_last()
    value_key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    per_bucket = counts.groupBy("__bucket").agg(F.sum("__count").alias("__n"))
    before_bucket = Window.orderBy(bucket_key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "__bucket", F.coalesce(F.sum("__n").over(before_bucket), F.lit(0)).alias("__offset")
    )
    inside = Window.partitionBy("__bucket").orderBy(value_key).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        counts.withColumn("__earlier", F.coalesce(F.sum("__count").over(inside), F.lit(0)))
        .join(offsets, counts["__bucket"].eqNullSafe(offsets["__bucket"]))
        .select(value, (F.lit(1) + F.col("__offset") + F.col("__earlier")).cast("bigint").alias(column))
    )
    return df.join(ranks, df[value].eqNullSafe(ranks[value])).drop(ranks[value])
