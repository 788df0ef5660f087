"""Training shards that all carry the corpus's mixture of sources.

Rows are shuffled within each source by a seeded hash and get a fractional rank: their
place divided by the source's size. Sorted by that rank, every stretch of the corpus holds
the sources in proportion; it is cut into equal shards. Both orders come from range
partitions, which split a source that holds most rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows

SHARDS = 24
SEED = 17


def interleaved_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """(id, source, size, text_crc32, shard, slot) for every row of ``docs``.

    Shards are numbered from 0 and their row counts differ by one at most; slots count from 0
    within a shard. A null source is a source of its own, a null text counts as empty, and
    repeated rows each get a slot. The same rows and seed give the same shards.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "id", "text_crc32", "size"))
    order = [F.col(c) for c in ("source", "draw", "id", "text_crc32", "size")]
    drawn = number_rows(rows, order, "place", start=-1)
    sources = drawn.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    ranked = (
        drawn.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", (F.col("place") - F.col("first") + 0.5) / F.col("rows"))
        .drop("place", "first", "rows", "of")
    )
    placed = number_rows(ranked, [F.col("rank"), *order], "place", start=-1)
    # The first `longer` shards take one row more than the others.
    total = drawn.count()
    short, longer = divmod(total, shards)
    border = longer * (short + 1)
    early, place = F.col("place") < border, F.col("place")
    late = place - border
    each = max(short, 1)
    return placed.select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "text_crc32",
        F.when(early, F.floor(place / (short + 1))).otherwise(longer + F.floor(late / each)).cast("int").alias("shard"),
        F.when(early, place % (short + 1)).otherwise(late % each).cast("long").alias("slot"),
    )


def shard_plan(docs: DataFrame) -> DataFrame:
    """Every document's shard and slot, with the law that the shards keep: equal row counts."""
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
