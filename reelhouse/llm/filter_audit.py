"""What each of five document filters removes, alone and in every order.

Words are counted on a sparse document-term matrix. Texts are packed into shards of bounded
size, each in compressed sparse rows over the shard's own words. All words of the corpus get
one number each, and a shard's columns are renamed to those numbers through a join, so the
dictionary is never in one place. Row sums are the documents' word counts, stored cells their
distinct words.

The filters, by what makes a document fail:
  A  fewer than 200 words
  B  fewer than half of its words are distinct
  C  more than 3 % of its characters are capitals A-Z
  D  a character of # $ % & * |
  E  the same text as a document with a smaller id
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bytescan import text_blocks, word_dictionary, word_spans
from .storage import saved

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 3
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#$%&*|")] = True
SHARD_BYTES = 8 << 20
# A word's place in the corpus: 20 bits for the task, then these for its shard and the column.
SHARD_BITS, COLUMN_BITS = 12, 31


def packed(numbers: np.ndarray) -> pa.Array:
    """Whole numbers as one binary value of little-endian 32-bit integers."""
    return pa.array([numbers.astype("<i4").tobytes()], pa.binary())


def unpacked(value: bytes) -> np.ndarray:
    return np.frombuffer(value, dtype="<i4").astype(np.int64)


def _count_marked(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))


def character_flags(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, 1 if it fails C plus 2 if it fails D."""
    capitals = _count_marked((data >= ord("A")) & (data <= ord("Z")), offsets)
    characters = np.diff(offsets) - _count_marked(data & 0xC0 == 0x80, offsets)
    return (100 * capitals > MAX_CAPITAL_PERCENT * characters) + 2 * (_count_marked(SYMBOLS[data], offsets) > 0)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts: its documents, their cells (column, count) and its words."""
    shard = TaskContext.get().partitionId() << SHARD_BITS
    last = shard + (1 << SHARD_BITS)
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"], SHARD_BYTES):
            if shard == last:
                raise ValueError("a partition of the documents is too large; repartition them")
            starts, ends, ranges = word_spans(data, offsets)
            words, codes = word_dictionary(data, starts, ends)
            owner, width = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges)), max(len(words), 1)
            cells, counts = np.unique(owner * width + codes, return_counts=True)
            document = batch["document"].slice(row, len(ranges) - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([shard]),
                pa.ListArray.from_arrays(pa.array([0, len(document)], pa.int32()), document),
                packed(character_flags(data, offsets)),
                packed(np.searchsorted(cells, np.arange(1, len(ranges)) * width)),
                packed(cells % width),
                packed(counts),
                pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())),
            ], names=["shard", "documents", "flags", "row_ends", "columns", "counts", "words"])
            shard += 1
        # Workers live on between tasks, so what Arrow holds in reserve would add up.
        pa.default_memory_pool().release_unused()


def document_term_shards(docs: DataFrame, document: Column, text: Column) -> DataFrame:
    """(shard, documents, flags, row_ends, columns, counts, word_ids): compressed sparse rows.

    Document i of a shard owns the cells from row_ends[i - 1] (0 for the first) up to
    row_ends[i]; a cell's word is word_ids[columns[cell]], the same number for the same word in
    all shards. flags (``character_flags``), row_ends, columns and counts are packed
    (``unpacked``). ``document`` is what to keep of each row.
    """
    rows = docs.select(document.alias("document"), text.alias("text"))
    kept = rows.schema["document"].dataType.simpleString()
    numbers = ", ".join(f"{name} binary" for name in ("flags", "row_ends", "columns", "counts"))
    local = saved(rows.mapInArrow(_shards, f"shard long, documents array<{kept}>, {numbers}, words array<string>"), "term-shards", "zstd")
    # A word's number is the first of its places, which are numbered through all shards.
    place = F.shiftleft("shard", COLUMN_BITS).bitwiseOR(F.col("column"))
    used = local.select("shard", F.posexplode("words").alias("column", "word")).select("word", place.alias("place"))
    numbered = used.withColumn("word_id", F.min("place").over(Window.partitionBy("word")))
    by_shard = numbered.groupBy(F.shiftright("place", COLUMN_BITS).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("place", "word_id"))).alias("w")
    )
    return local.drop("words").join(by_shard.select("shard", F.col("w.word_id").alias("word_ids")), "shard", "left")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's row sum and its number of stored cells."""
    for batch in batches:
        for i in range(len(batch)):
            documents = batch["documents"].slice(i, 1).flatten()
            bounds = np.concatenate([[0], unpacked(batch["row_ends"][i].as_py())])
            sums = np.concatenate([[0], np.cumsum(unpacked(batch["counts"][i].as_py()))])[bounds]
            yield pa.RecordBatch.from_arrays(
                [documents, pa.array(unpacked(batch["flags"][i].as_py())), pa.array(np.diff(sums)), pa.array(np.diff(bounds))],
                names=["document", "flags", "words", "distinct_words"],
            )


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) for every row: part is its language, fails has bit i set if the row
    fails the i-th filter.

    A null text is empty and a null language is the empty string. A row without id never fails
    E and makes no other fail; of rows that repeat an id none has the smaller one.
    """
    text = F.coalesce("text", F.lit(""))
    document = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("text_key"),
    )
    # Row sums and numbers of cells don't need the cells' columns, so those aren't moved.
    shards = document_term_shards(docs, document, text).drop("columns")
    kept = shards.schema["documents"].dataType.elementType.simpleString()
    rows = saved(shards.mapInArrow(_totals, f"document {kept}, flags long, words long, distinct_words long").select(
        "document.*",
        (F.col("words") < MIN_WORDS).alias("A"),
        (100 * F.col("distinct_words") < MIN_DISTINCT_PERCENT * F.col("words")).alias("B"),
        (F.col("flags").bitwiseAND(1) > 0).alias("C"),
        (F.col("flags").bitwiseAND(2) > 0).alias("D"),
    ), "document-flags")
    # The first document of each text; joined by id, so a text with many copies is no hot key.
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).filter("doc_id is not null").withColumn("first", F.lit(True))
    marked = rows.join(first, ["doc_id", "text_key"], "left").withColumn("E", F.col("doc_id").isNotNull() & F.col("first").isNull())
    bits = [F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(FILTERS)]
    return marked.select("doc_id", "part", sum(bits[1:], bits[0]).alias("fails"))


def _steps() -> Column:
    """Every step of every order: (filter_order, step, bit, name, earlier) with the bits before it."""
    rows = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            values = {"filter_order": "".join(order), "step": step, "bit": bit, "earlier": earlier}
            rows.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
            earlier |= bit
    return F.array(*rows)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language, order of the filters and step: what the step's filter does there.

    Columns: kept after the step; removed by it; redundant, failing its filter but removed
    before; unique_fails, failing its filter only; good_lost and toxic_lost, removed by it though
    labelled good, or as toxic; shapley, its removals summed over all orders. Steps that remove
    nothing are rows too. An empty documents table gives an empty result; if a label repeats, a
    document is good or toxic when any of its labels says so.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    counts = failed_filters(docs).join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    each = counts.select("*", F.explode(_steps()).alias("s")).select("*", "s.*")
    fails = F.col("fails").bitwiseAND(F.col("bit")) != 0
    before = F.col("fails").bitwiseAND(F.col("earlier")) != 0

    def total(which: Column, what: str = "documents") -> Column:
        return F.sum(F.when(which, F.col(what)).otherwise(0)).cast("long")

    steps = each.groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~before).alias("kept"),
        total(fails & ~before).alias("removed"),
        total(fails & before).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"),
        total(fails & ~before, "good").alias("good_lost"),
        total(fails & ~before, "toxic").alias("toxic_lost"),
    )
    # One row per order, so this window is bounded.
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit"))
    return steps.withColumn("shapley", shapley).drop("bit")
