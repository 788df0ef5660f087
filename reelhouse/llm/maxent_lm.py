"""A hashed maximum-entropy language model that scores whole texts.

Words are lower-cased runs of non-space bytes, followed by one end token per text. A word's
probability has two factors: that of its class, and that of the word within its class.

- Classes are word endings: the most frequent pairs of last bytes have a class each, the
  others share some. So words never seen have a class too.
- The class comes from a softmax over hashed features of the words before: the last word,
  the last two classes, and pairs of classes further back with words skipped.
- Within its class a word has its add-one smoothed share of all training tokens.

Word counts cover all training texts. The softmax is trained on all of them too: every task
takes gradient steps over its texts, and the tasks' weights are averaged, in two rounds over
two halves of the texts. For scoring, a table of bounded size carries the counts of the most
frequent words to the texts; all other words are looked up with an exact join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .bytescan import LOWER, span_hashes, text_blocks, word_spans
from .language import fold
from .storage import saved

CLASSES = 64
#: Endings with a class of their own; the others share the classes between these and the end's.
OWN_ENDINGS = 47
END_CLASS = CLASSES - 1
END_ENDING = 1 << 16
END_WORD = np.uint64(0x5851F42D4C957F2D)
WORD_BUCKETS = 1 << 12
FEATURES = 4
STEP = 0.3
STEP_TOKENS = 4096
#: Slots of the table of frequent words; each slot holds the most frequent word that falls on it.
SLOTS = 1 << 20
FREQUENT_WORDS = 1 << 18
#: Tokens counted in a task before the counts are passed on.
COUNTED_TOKENS = 1 << 21
SLICES = 64


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, endings, each text's range), with an end token after every text."""
    starts, ends, ranges = word_spans(data, offsets)
    texts = len(offsets) - 1
    place = np.arange(len(starts)) + np.repeat(np.arange(texts), np.diff(ranges))
    words = np.full(len(starts) + texts, END_WORD)
    endings = np.full(len(starts) + texts, END_ENDING)
    words[place] = span_hashes(data, starts, ends)
    last = LOWER[data[ends - 1]].astype(np.int64)
    before = np.where(ends - starts > 1, LOWER[data[np.maximum(ends - 2, 0)]], 0)
    endings[place] = last | before.astype(np.int64) << 8
    return words, endings, ranges + np.arange(texts + 1)


def _contexts(words: np.ndarray, classes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """The rows of the weights that each token's features use."""
    firsts = ranges[:-1]

    def earlier(values: np.ndarray, by: int, fill) -> np.ndarray:
        out = np.full(len(values), fill, dtype=values.dtype)
        out[by:] = values[:-by]
        for k in range(by):
            out[np.minimum(firsts + k, ranges[1:] - 1)] = fill
        return out

    c1, c2, c3, c4 = (earlier(classes, k, END_CLASS) for k in range(1, 5))
    word = (earlier(words, 1, END_WORD) >> np.uint64(52)).astype(np.int64)
    pair = CLASSES * CLASSES
    return np.stack([word, WORD_BUCKETS + c1 * CLASSES + c2, WORD_BUCKETS + pair + c2 * CLASSES + c3, WORD_BUCKETS + 2 * pair + c3 * CLASSES + c4])


ROWS = WORD_BUCKETS + 3 * CLASSES * CLASSES


def _class_shares(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = weights[rows[0]]
    for own in rows[1:]:
        scores += weights[own]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def gradient_steps(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """Adaptive steps on the log-likelihood, STEP_TOKENS tokens at a time, in place."""
    for start in range(0, len(classes), STEP_TOKENS):
        own, truth = rows[:, start : start + STEP_TOKENS], classes[start : start + STEP_TOKENS]
        error = _class_shares(weights, own)
        error[np.arange(len(truth)), truth] -= 1
        for feature in own.astype(np.int16):
            # Row numbers fit 16 bits, for which the stable sort is a radix sort.
            order = np.argsort(feature, kind="stable")
            ordered = feature[order]
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            gradient = np.add.reduceat(error[order], first, axis=0)
            at = ordered[first]
            squares[at] += (gradient**2).mean(axis=1)
            weights[at] -= STEP / np.sqrt(squares[at] + 1)[:, None] * gradient


@dataclass(frozen=True)
class Statistics:
    """Counts of all training tokens. ``class_of`` maps endings to classes; ``class_total`` is
    what a word's smoothed count is divided by within its class."""

    tokens: int
    words: int
    class_of: np.ndarray
    class_total: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; words are 64-bit hashes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            words, endings = (np.concatenate(x) for x in zip(*held))
            held.clear()
            words, first, n = np.unique(words, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                held.append(tokens_of(data, offsets)[:2])
                if sum(len(w) for w, _ in held) >= COUNTED_TOKENS:
                    yield merged()
        if held:
            yield merged()

    return texts.mapInArrow(counted, "word long, ending int, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def summarise(counts: DataFrame) -> Statistics:
    # There are at most 2**16 + 1 endings.
    rows = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas().sort_values(["n", "ending"], ascending=False)
    class_of = OWN_ENDINGS + np.arange(END_ENDING + 1) % 251 % (END_CLASS - OWN_ENDINGS)
    real = rows["ending"][rows["ending"] != END_ENDING].to_numpy()
    class_of[real[:OWN_ENDINGS]] = np.arange(len(real[:OWN_ENDINGS]))
    class_of[END_ENDING] = END_CLASS
    # One unseen word more in every class.
    total = np.bincount(class_of[rows["ending"]], weights=rows["n"] + rows["words"], minlength=CLASSES) + 1
    total[END_CLASS] = max(total[END_CLASS] - 1, 1)
    return Statistics(int(rows["n"].sum()), int(rows["words"].sum()), class_of, total)


def _averaged(table: pa.Table) -> pa.Table:
    n = table["n"].to_numpy().astype(np.float64)
    stacked = np.stack([np.frombuffer(b, dtype=np.float32) for b in table["weights"].to_pylist()])
    mean = (stacked * (n / max(n.sum(), 1))[:, None]).sum(axis=0).astype(np.float32)
    return pa.table({"slice": table["slice"][:1].cast(pa.int32()), "team": pa.array([0], pa.int32()), "n": [int(n.sum())], "weights": [mean.tobytes()]})


def train_classes(texts: DataFrame, statistics: Statistics) -> np.ndarray:
    """The softmax weights after one round over each half of the texts."""
    context = texts.sparkSession.sparkContext
    schema = "slice int, team int, n long, weights binary"
    weights = np.zeros((ROWS, CLASSES), dtype=np.float32)
    for half in range(2):
        start = context.broadcast(weights)

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, n = start.value.copy(), np.zeros(ROWS, dtype=np.float32), 0
            for batch in batches:
                for _, data, offsets in text_blocks(batch["text"]):
                    words, endings, ranges = tokens_of(data, offsets)
                    classes = statistics.class_of[endings]
                    gradient_steps(own, squares, _contexts(words, classes, ranges), classes)
                    n += len(words)
            if n:
                slices = np.array_split(own, SLICES)
                team = TaskContext.get().partitionId() // 32 + 1
                columns = [range(SLICES), [team] * SLICES, [n] * SLICES, [s.tobytes() for s in slices]]
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["slice", "team", "n", "weights"])

        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(2)) == half)
        means = part.mapInArrow(trained, schema).groupBy("slice", "team").applyInArrow(_averaged, schema)
        final = means.groupBy("slice").applyInArrow(_averaged, schema).toArrow().to_pandas().sort_values("slice")
        if len(final):
            weights = np.concatenate([np.frombuffer(b, dtype=np.float32) for b in final["weights"]]).reshape(ROWS, CLASSES)
    return weights


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(word, count) by slot for the most frequent words; a free slot has count 0."""
    top = counts.orderBy(F.desc("n"), "word").select("word", "n").limit(FREQUENT_WORDS).toArrow().to_pandas()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    slot_word, slot_n = np.zeros(SLOTS, dtype=np.uint64), np.zeros(SLOTS, dtype=np.int64)
    slot = (words >> np.uint64(64 - 20)).astype(np.int64)
    # Written from the rarest to the most frequent, so the latter stays.
    slot_word[slot[::-1]], slot_n[slot[::-1]] = words[::-1], n[::-1]
    return slot_word, slot_n


def score_texts(docs: DataFrame, counts: DataFrame, statistics: Statistics, weights: np.ndarray) -> DataFrame:
    """``docs`` (id, text and others) without the text, with n_tokens, n_known, base_score and score."""
    table = docs.sparkSession.sparkContext.broadcast((*_frequent(counts), weights))
    others = [c for c in docs.columns if c != "text"]
    added = "text_key long, n_tokens long, n_known long, log_count double, log_class double, words array<long>, times array<int>"
    schema = StructType([*docs.select(*others).schema, *StructType.fromDDL(added)])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_word, slot_n, own = table.value
        class_cost = np.log10(statistics.class_total)
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                words, endings, ranges = tokens_of(data, offsets)
                classes = statistics.class_of[endings]
                slot = (words >> np.uint64(64 - 20)).astype(np.int64)
                n = np.where(slot_word[slot] == words, slot_n[slot], 0)
                share = np.empty(len(words))
                rows = _contexts(words, classes, ranges)
                for a in range(0, len(words), STEP_TOKENS):
                    chosen = _class_shares(own, rows[:, a : a + STEP_TOKENS])
                    share[a : a + STEP_TOKENS] = chosen[np.arange(len(chosen)), classes[a : a + STEP_TOKENS]]
                firsts = ranges[:-1]
                by_class = np.add.reduceat(np.log10(np.maximum(share, 1e-30)) - class_cost[classes], firsts)
                rare, times, bounds = [], [], [0]
                for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
                    left, many = np.unique(words[a:b][n[a:b] == 0], return_counts=True)
                    rare.append(left)
                    times.append(many)
                    bounds.append(bounds[-1] + len(left))
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (np.concatenate(rare).view(np.int64), np.concatenate(times).astype(np.int32))]
                texts = batch.slice(row, len(firsts))
                numbers = [np.diff(ranges), np.add.reduceat((n > 0).astype(np.int64), firsts), np.add.reduceat(np.log10(n + 1.0), firsts), by_class]
                yield pa.RecordBatch.from_arrays(
                    [*(texts[c] for c in others), texts["text_key"], *map(pa.array, numbers), *lists],
                    names=[*others, "text_key", "n_tokens", "n_known", "log_count", "log_class", "words", "times"],
                )

    keyed = docs.select(*others, F.xxhash64("text").alias("text_key"), F.col("text"))
    table_rows = saved(keyed.mapInArrow(scored, schema), "text-scores")
    # Equal texts have equal words, so one of them is looked up for all.
    rare = (
        table_rows.select("text_key", F.explode(F.arrays_zip("words", "times")).alias("w"))
        .groupBy("text_key", F.col("w.words").alias("word"))
        .agg(F.max("w.times").alias("times"))
        .join(counts.select("word", "n"), "word")
        .groupBy("text_key")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log"))
    )
    log_count = F.col("log_count") + F.coalesce("more_log", F.lit(0.0))
    base = F.lit(math.log10(statistics.tokens + statistics.words + 1))
    return table_rows.join(rare, "text_key", "left").select(
        *others,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (log_count - F.col("n_tokens") * base).alias("base_score"),
        (log_count + F.col("log_class")).alias("score"),
    )


def score_documents(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    base_score is the log10 probability under add-one smoothed word counts, score that under the
    model; both count the end token. Held-out rows teach nothing. A null text is empty and has
    the end token alone; repeated rows keep their rows. Scores are summed over whole texts.
    """
    held_out = fold(7) == 2 if held_out is None else held_out
    rows = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    training = rows.filter("not held_out").select("text")
    counts = saved(count_words(training), "word-counts")
    statistics = summarise(counts)
    scored = score_texts(rows, counts, statistics, train_classes(training, statistics))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(statistics.tokens).cast("long").alias("train_tokens"), "base_score", "score")
