"""Phrases whose words stand together more often than they would apart, per language.

A phrase of two to four words scores 2,000,000 * a / (l + r): a is its count, l and r those of
its two parts at the cut that scores lowest. Only the best phrases are wanted, so longer ones
are grown from shorter ones by branch and bound. A phrase that begins or ends with p can't be
more frequent than p, and its first or last word alone has a known count; this bounds its
score. Every language starts with a high floor, taken from its best pairs, and only phrases
whose bound reaches the floor are grown. If enough phrases at or above the floor survive,
nothing below it can matter and the language is settled; otherwise the floor is lowered.

Growing means one pass over the texts that counts phrases one word longer. The tasks know
which phrases to grow from a bit table of bounded size; a wrong bit only counts a phrase in
vain. Counts are summed per block of texts before they are shuffled. Words are told apart by
64-bit keys, phrases by the keys of all their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .bytescan import LOWER, text_blocks, word_dictionary, word_spans
from .storage import saved

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
# A phrase goes if a longer one around it has at least this share of its count.
ABSORBED_PERCENT = 80
SCALE = 2_000_000

PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
BREAKS = PIECE_ENDS.copy()
BREAKS[list(b" \t")] = True

# Bits per phrase in a table, and its largest size: 32 MB.
BITS_EACH, MOST_BITS = 16, 1 << 28
PAGE_BITS = 32768
TURN = 13


def _words(i: int, j: int) -> list[str]:
    return [f"w{k}" for k in range(i, j)]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(language, distinct words, their keys, each word's place among them, each word's piece)."""
    for lang in batch["lang"].unique().to_pylist():
        texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
        for _, data, offsets in text_blocks(texts):
            data = LOWER[data]
            starts, ends, ranges = word_spans(data, offsets, BREAKS)
            if len(starts):
                words, codes = word_dictionary(data, starts, ends, BREAKS)
                keys = np.fromiter((xxh3_64_intdigest(f"{lang}\0{w}") for w in words.to_pylist()), np.uint64, len(words))
                # Both terms never fall, so equal sums mean the same text and the same piece.
                piece = np.searchsorted(np.flatnonzero(PIECE_ENDS[data]), starts) + np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
                yield lang, words, keys.view(np.int64), codes, piece
    # Workers live on between tasks, so what Arrow holds in reserve would add up.
    pa.default_memory_pool().release_unused()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words, keys, codes, _ in _blocks(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), words.cast(pa.string()), pa.array(keys), pa.array(np.bincount(codes, minlength=len(words)))],
                names=["lang", "word", "w1", "n"],
            )


def _slots(keys: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bit of every run of ``size`` words."""
    mixed = np.zeros(max(len(keys) - size + 1, 0), dtype=np.uint64)
    for j in range(size):
        word = keys[j : j + len(mixed)]
        turn = np.uint64(TURN * j)
        mixed ^= word << turn | word >> np.uint64(64 - TURN * j) if j else word
    return (mixed & np.uint64(bits - 1)).astype(np.int64)


def _bit_table(phrases: DataFrame, size: int) -> Broadcast:
    """A shared table with the bits of all ``phrases`` set, of at most MOST_BITS bits."""
    bits = PAGE_BITS
    wanted = min(BITS_EACH * phrases.count(), MOST_BITS)
    while bits < wanted:
        bits *= 2
    slot = F.lit(0).cast("long")
    for j, word in enumerate(_words(1, size + 1)):
        turned = F.shiftleft(word, TURN * j).bitwiseOR(F.shiftrightunsigned(word, 64 - TURN * j)) if j else F.col(word)
        slot = slot.bitwiseXOR(turned)
    place = slot.bitwiseAND(F.lit(bits - 1)) + 1
    pages = phrases.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(bits // 8, dtype=np.uint8)
    for page, content in pages.collect():
        table[(page - 1) * PAGE_BITS // 8 :][: len(content)] = np.frombuffer(content, dtype=np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table)


def _has(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _count_grown(size: int, frequent: Broadcast, growing: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases of ``size`` words whose parts of one word less are both frequent and of
    which at least one is to be grown."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, keys, codes, piece in _blocks(batch):
                if len(codes) < size:
                    continue
                slots = _slots(keys.view(np.uint64)[codes], size - 1, 8 * len(frequent.value))
                known = _has(frequent.value, slots)
                # Both sizes are powers of two, and the phrases to grow are some of the frequent ones.
                grown = _has(growing.value, slots & (8 * len(growing.value) - 1))
                at = np.flatnonzero(
                    (piece[: 1 - size] == piece[size - 1 :]) & known[:-1] & known[1:] & (grown[:-1] | grown[1:])
                )
                phrase = codes[at]
                for j in range(1, size):
                    if j > 1:  # Keeps the numbers small.
                        phrase = np.unique(phrase, return_inverse=True)[1]
                    phrase = phrase * len(words) + codes[at + j]
                _, first, n = np.unique(phrase, return_index=True, return_counts=True)
                columns = [pa.array(keys[codes[at[first] + j]]) for j in range(size)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], names=[*_words(1, size + 1), "n"])

    return count


def _score(a: Column, others: Column) -> Column:
    """SCALE * a / others rounded down, exact for all counts."""
    return F.call_function("div", a.cast("decimal(20,0)") * SCALE, others.cast("decimal(21,0)"))


def _scored(phrases: DataFrame, size: int, counts: dict[int, DataFrame]) -> DataFrame:
    """``phrases`` with the count of the rarer of their end words and their lowest cut (score, k, l, r)."""
    cuts = []
    for k in range(1, size):
        for name, first, last in ((f"l{k}", 1, k), (f"r{k}", k + 1, size)):
            part = counts[last - first + 1]
            own = _words(1, last - first + 2)
            renamed = part.select(*[F.col(c).alias(w) for c, w in zip(own, _words(first, last + 1))], F.col("a").alias(name))
            phrases = phrases.join(renamed, _words(first, last + 1))
        left, right = F.col(f"l{k}"), F.col(f"r{k}")
        cuts.append(F.struct(_score(F.col("a"), left + right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    lowest = F.sort_array(F.array(*cuts))[0]
    return phrases.select(*_words(1, size + 1), "a", F.least("l1", f"r{size - 1}").alias("end"), lowest.alias("cut")).select("*", "cut.*").drop("cut", "k")


def _floors(pairs: DataFrame, place: int) -> DataFrame:
    """(lang, floor): the score at that place among a language's pairs, or 0 if it has fewer."""
    # Scores are whole numbers up to half of SCALE, so the window is bounded.
    running = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    placed = pairs.groupBy("lang", "score").count().withColumn("place", running)
    return placed.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("place") >= place, F.col("score"))), F.lit(0)).alias("floor"))


def _surviving(scored: DataFrame, size: int, longer: DataFrame | None) -> DataFrame:
    """Phrases at or above their language's floor that no longer phrase absorbs.

    A phrase two words longer is no more frequent than one of those between, so those one
    word longer decide.
    """
    own = _words(1, size + 1)
    found = scored.filter("score >= floor")
    if longer is not None:
        tails = longer.select(*[F.col(c).alias(w) for c, w in zip(_words(2, size + 2), own)], F.col("a").alias("around"))
        around = longer.select(*own, F.col("a").alias("around")).unionByName(tails).groupBy(*own).agg(F.max("around").alias("around"))
        absorbed = around.filter(F.col("around").isNotNull())
        found = found.join(absorbed, own, "left").filter(
            F.col("around").isNull() | (100 * F.col("around") < ABSORBED_PERCENT * F.col("a"))
        )
    return found.select("lang", F.array(*own).alias("words"), "a", "l", "r", "score")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases, best first.

    Texts are cut at . , ; : ! ? and line ends, then at spaces and tabs; A-Z is lower-cased.
    Phrases occur at least ``min_count`` times and never run over a cut; one that a longer phrase
    nearly always surrounds is left out. n is the number of words of the language. Ties go to
    the higher count, then to the phrase that sorts first. A null text is empty, a null
    language is ``und``, repeated rows count each time, other columns are ignored. An empty
    table or a language without such phrases gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = saved(
        texts.mapInArrow(_count_words, "lang string, word string, w1 long, n long").groupBy("lang", "word", "w1").agg(F.sum("n").alias("a")), "words"
    )
    language = words.select("w1", "lang")
    counts = {1: saved(words.filter(F.col("a") >= min_count).select("w1", "a"), "frequent-words")}

    def grow(size: int, growing: DataFrame) -> DataFrame:
        tables = _bit_table(counts[size - 1], size - 1), _bit_table(growing, size - 1)
        own = _words(1, size + 1)
        found = texts.mapInArrow(_count_grown(size, *tables), ", ".join(f"{w} long" for w in own) + ", n long")
        counted = saved(found.groupBy(*own).agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count), f"phrases-{size}")
        for table in tables:
            table.destroy()
        return counted

    counts[2] = grow(2, counts[1])
    pairs = saved(_scored(counts[2], 2, counts).join(language, "w1"), "pairs")
    place = 2 * top
    while True:
        floors = saved(_floors(pairs, place), "floors")
        scored = {2: pairs.join(floors, "lang")}
        for size in range(3, LONGEST + 1):
            bound = _score(F.col("a"), F.col("end") + F.col("a"))
            counts[size] = grow(size, scored[size - 1].filter(bound >= F.col("floor")))
            scored[size] = _scored(counts[size], size, counts).join(language, "w1").join(floors, "lang")
        parts = [_surviving(scored[size], size, counts.get(size + 1)) for size in scored]
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        found = saved(found, "surviving-phrases")
        enough = found.groupBy("lang").count().filter(F.col("count") >= top)
        if floors.filter("floor > 0").join(enough, "lang", "left_anti").isEmpty():
            break
        place *= 4
    return _ranked(found, words, top)


def _ranked(found: DataFrame, words: DataFrame, top: int) -> DataFrame:
    phrase = F.struct("lang", "words", "a", "l", "r", "score")
    spelt = (
        found.select(phrase.alias("phrase"), F.posexplode("words").alias("place", "w1"))
        .join(words.select("w1", "word"), "w1")
        .groupBy("phrase")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text"))
        .select("phrase.*", F.col("text").alias("phrase"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each of many parts, so no task sorts all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = spelt.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
