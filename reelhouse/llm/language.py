"""Language of whole texts: sparse multinomial logistic regression on character n-grams.

A text becomes TF-IDF weights of its hashed letter 1- to 3-grams. Document frequencies come
from all training texts. The classifier is fitted with follow-the-regularised-leader and
elastic-net penalties on a bounded, stratified sample, and a temperature fitted on the
sample's unused fifth turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bytescan import text_blocks

BUCKETS = 1 << 16
#: Different labelled texts that the classifier is fitted on at most, shared out evenly among the languages.
SAMPLE_TEXTS = 4000
PASSES = 3
#: Follow-the-regularised-leader: step size, its offset, and the two penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.05, 0.01
UNKNOWN = "und"


@cache
def _folded() -> np.ndarray:
    """Code point to lower-case letter, or to a space for everything that is no letter."""
    points = np.full(0x110000, 32, dtype=np.uint32)
    for point in range(0x32400):
        if chr(point).isalpha():
            lower = chr(point).lower()
            points[point] = ord(lower) if len(lower) == 1 else point
    return points


def _grams(text: bytes) -> np.ndarray:
    """Buckets of all letter 1-, 2- and 3-grams; a run of non-letters counts as one space."""
    points = _folded()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)]
    blank = points == 32
    if blank.all():
        return np.zeros(0, dtype=np.int64)
    edge = blank.copy()
    edge[1:] &= blank[:-1]
    edge[0] = blank[0]
    x = np.concatenate([[32], points[~edge], [32]]).astype(np.uint64)
    two = x[:-1] * np.uint64(0x1F123BB5) + x[1:]
    three = two[:-1] * np.uint64(0x1F123BB5) + x[2:]
    mixed = np.concatenate([x, two, three]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: bytes) -> tuple[str, float]:
        """(language, probability); ``und`` and 0 for a text without letters."""
        grams = _grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at, values = tfidf(grams, self.idf)
        share = _softmax(values @ self.weights[at] / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def tfidf(grams: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(grams, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.sqrt((values**2).sum()), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, buckets: int = BUCKETS, alpha: float = ALPHA, l1: float = L1
) -> np.ndarray:
    """Weights by bucket and class; penalised steps keep most of them at exactly zero."""
    z = np.zeros((buckets, n_classes))
    n = np.zeros((buckets, n_classes))

    def current(at):
        own = z[at]
        small = np.abs(own) <= l1
        return np.where(small, 0.0, -(own - np.sign(own) * l1) / ((BETA + np.sqrt(n[at])) / alpha + L2))

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = current(at)
            error = _softmax(values @ w)
            error[classes[i]] -= 1
            gradient = values[:, None] * error
            squared = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return current(np.arange(buckets))


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores that makes the given classes most likely."""
    if not len(classes):
        return 1.0
    steps = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def fit_language_model(docs: DataFrame, trainable: Column, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from the rows where ``trainable`` holds and the language isn't null."""
    rows = docs.filter(trainable).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(
        "lang is not null and text is not null"
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    present = np.zeros(BUCKETS, dtype=bool)
                    present[_grams(data[a:b].tobytes())] = True
                    seen += present
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["bucket", "texts"])

    # At most one row per language and one per bucket come to the driver. The copies of a text
    # share its draw, so they can't push other texts out of the sample.
    rows = rows.withColumn("draw", F.xxhash64("text", F.lit(3)))
    copies = rows.groupBy("lang", "draw").agg(F.count("*").alias("copies"))
    sizes = {r["lang"]: r for r in copies.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("rows")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    counted = rows.select("text").mapInArrow(frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow().to_pandas()
    texts = np.zeros(BUCKETS)
    texts[counted["bucket"]] = counted["texts"]
    idf = np.log((1 + sum(r["rows"] for r in sizes.values())) / (1 + texts)) + 1

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                pairs = [tfidf(_grams(data[a:b].tobytes()), idf) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["lang"].slice(row, len(pairs)),
                        batch["draw"].slice(row, len(pairs)),
                        pa.array([at.astype(np.int32) for at, _ in pairs], pa.list_(pa.int32())),
                        pa.array([v.astype(np.float32) for _, v in pairs], pa.list_(pa.float32())),
                    ],
                    names=["lang", "draw", "at", "values"],
                )

    # Twice a language's quota is drawn by hash, and the lowest draws of these fill it.
    quota = max(1, SAMPLE_TEXTS // len(languages))
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, (2 * quota + 20) / sizes[lang]["texts"]))]), F.col("lang")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "draw"))
    sample = (
        rows.filter(F.pmod("draw", F.lit(1 << 40)) < share * (1 << 40))
        .dropDuplicates(["lang", "draw"])
        .mapInArrow(weighted, "lang string, draw long, at array<int>, values array<float>")
        .withColumn("order", F.pmod("draw", F.lit(1 << 40)))
        .withColumn("place", place)
        .filter(F.col("place") <= quota)
        .drop("place", "order")
        .toArrow().to_pandas()
        .sort_values(["draw", "lang"], kind="stable")
    )
    pairs = [(np.asarray(a), np.asarray(v, dtype=np.float64)) for a, v in zip(sample["at"], sample["values"])]
    classes = np.searchsorted(languages, sample["lang"].to_numpy(dtype=object)) if len(sample) else np.zeros(0, dtype=int)
    held = np.arange(len(pairs)) % 5 == 4
    weights = fit_ftrl([p for p, h in zip(pairs, held) if not h], classes[~held], len(languages))
    scores = np.array([v @ weights[at] for (at, v), h in zip(pairs, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, classes[held]))


def _predictions(model: LanguageModel, column: pa.Array) -> tuple[list[str], list[float]]:
    found = [
        model.predict(data[a:b].tobytes())
        for _, data, offsets in text_blocks(column)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]
    return [lang for lang, _ in found], [score for _, score in found]


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, and with lang_pred and score for every row.

    Null texts and texts without a letter get ``und`` with score 0, as does every text when
    the model has no language.
    """
    others = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _predictions(model, batch[text_col])
            columns = [*(batch[c] for c in others), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*others, text_col).mapInArrow(predicted, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose language the model tells with probability ``least`` or more.

    A model without languages, as learned from documents without labels, can tell nothing about
    any text; then all rows stay. Otherwise null texts and texts without a letter go.
    """
    if not model.languages:
        return docs

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _predictions(model, batch[text_col])
            yield batch.filter(pa.array([lang != UNKNOWN and s >= least for lang, s in zip(languages, scores)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """The row's fold from 0 to parts - 1: the checksum of its id's text; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def document_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score); learns from the three quarters that aren't held out."""
    held_out = fold(4) == 2
    model = fit_language_model(docs, ~held_out)
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
