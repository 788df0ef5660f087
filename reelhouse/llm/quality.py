"""Document quality: a classifier's evidence combined with what its site is worth.

Evidence. Words, and the shapes of tokens with their share of the text, vote for or against
a document with sparse log-odds learned from a bounded sample of labelled rows. Two such
votes, for low quality and for toxicity, are calibrated on a part of the sample that the
fit hasn't seen.

Site. Documents are grouped by host and by path within the host. A group's rate of good
documents is its posterior mean under a beta prior centred on the level above it, so a site
with few documents stays close to its host, and a small host close to the global rate. The
prior's strength comes from how much groups differ (empirical Bayes). The group sums are
plain grouped aggregations, combined before the shuffle.

The final probability adds the evidence and the site's log-odds relative to the global rate.

Toxicity also decides on its own: a text goes if its calibrated probability of being toxic is
above a threshold chosen on labels that the fit hasn't seen, however good its site is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytescan import SPACE, mix64, span_hashes, text_blocks, word_spans
from .language import fit_ftrl
from .storage import saved

BUCKETS = 1 << 18
#: Labelled rows that the classifier is fitted on.
SAMPLE_ROWS = 12_000
#: Step size and sparsity penalty of the votes' fit, for low quality and for toxicity. A toxic text
#: is told by few words, so all others must stay silent, or a long text drowns them out.
FITS = ((0.05, 0.5), (0.2, 5.0))
#: A document that isn't toxic goes only if it is rather surely bad: kept from this probability of being good.
KEEP_FROM = 0.2
#: How much of the site's log-odds a single document may inherit.
SITE_WEIGHT = 1.0


def _byte_kinds() -> np.ndarray:
    """Letters, capitals, digits and non-ASCII bytes share a kind each; other bytes keep theirs."""
    kinds = np.arange(256, dtype=np.int64)
    kinds[ord("a") : ord("z") + 1] = 256
    kinds[ord("A") : ord("Z") + 1] = 257
    kinds[ord("0") : ord("9") + 1] = 258
    kinds[0x80:] = 256
    return kinds


_KINDS = _byte_kinds()
_CHANGES = mix64(np.arange(259 * 259))


def features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text the distinct buckets of its words, and of its token shapes with their rounded share."""
    starts, ends, ranges = word_spans(data, offsets)
    if not len(starts):
        return [np.zeros(0, dtype=np.int64) for _ in range(len(offsets) - 1)]
    words = (span_hashes(data, starts, ends) >> np.uint64(47)).astype(np.int64)
    kinds = _KINDS[data]
    changes = np.zeros(len(data), dtype=np.uint64)
    changed = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    changes[changed] = _CHANGES[kinds[changed - 1] * 259 + kinds[changed]]
    changes[starts] = _CHANGES[kinds[starts]]
    shapes = np.add.reduceat(np.where(~SPACE[data], changes, np.uint64(0)), starts)
    out = []
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        forms, counts = np.unique(shapes[a:b], return_counts=True)
        share = np.round(2 * np.log2(counts / max(b - a, 1))).astype(np.int64).astype(np.uint64)
        shaped = (mix64(forms + share * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)
        out.append(np.unique(np.concatenate([words[a:b], shaped + (BUCKETS >> 1)])))
    return out




@dataclass(frozen=True)
class QualityModel:
    """``votes`` has a row per bucket and a column each for low quality and toxicity."""

    votes: np.ndarray
    scale: np.ndarray
    offset: np.ndarray
    #: Texts whose probability of being toxic is above this one go.
    toxic_above: float = 0.5

    def judge(self, buckets: np.ndarray) -> tuple[float, bool]:
        """The probability that a text with these features is neither low nor toxic, and whether it counts as toxic."""
        bad = self.scale * self.votes[buckets].sum(axis=0) + self.offset
        fine = 1 / (1 + np.exp(np.clip(bad, -30, 30)))
        return float(np.prod(fine)), bool(1 - fine[1] > self.toxic_above)


def _calibrate(votes: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn summed votes into log-odds: a ridge-damped Newton fit."""
    spread = max(float(votes.std()), 1e-6)
    x = np.column_stack([votes / spread, np.ones(len(votes))])
    w = np.array([1.0, np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (truth - p) - 0.1 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.0) / spread, float(w[1])


def best_threshold(probabilities: np.ndarray, truth: np.ndarray) -> float:
    """Where the share of true rows above exceeds the share of false rows above by most."""
    if truth.all() or not truth.any():
        return 0.5
    values, place = np.unique(probabilities, return_inverse=True)
    hits, misses = np.bincount(place, truth) / truth.sum(), np.bincount(place, 1 - truth) / (1 - truth).sum()
    gain = (hits - misses)[::-1].cumsum()[::-1]
    # The highest of equally good places loses the fewest false rows.
    at = len(values) - 1 - int(np.round(gain, 12)[::-1].argmax())
    return float((values[at] + values[max(at - 1, 0)]) / 2) if at else 0.5


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from at most SAMPLE_ROWS rows of ``labels`` (doc_id, quality, toxic), drawn by hash.

    Rows with a null label or id teach nothing. Without labelled rows every text is good.
    """
    known = labels.select("doc_id", "quality", "toxic").dropna().dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                found = [f.astype(np.int32) for f in features(data, offsets)]
                own = batch.slice(row, len(found))
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["quality"], own["toxic"], pa.array(found, pa.list_(pa.int32()))],
                    names=["doc_id", "quality", "toxic", "features"],
                )

    # The sample has at most SAMPLE_ROWS narrow rows, so it is sent to the texts, not they to it.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", F.col("quality").cast("int"), F.col("toxic").cast("int"), "text")
        .mapInArrow(described, "doc_id long, quality int, toxic int, features array<int>")
        .toArrow().to_pandas()
        .sort_values("doc_id", kind="stable")
    )
    if not len(rows):
        return QualityModel(np.zeros((BUCKETS, 2)), np.ones(2), np.full(2, -30.0))
    truth = np.column_stack([rows["quality"] == 0, rows["toxic"] == 1]).astype(float)
    learn = np.arange(len(rows)) % 4 != 3
    votes, scale, offset = np.zeros((BUCKETS, 2)), np.ones(2), np.zeros(2)
    found = rows["features"].tolist()
    present = [(f, np.ones(len(f))) for f, use in zip(found, learn) if use]
    for k in range(2):
        sides = fit_ftrl(present, truth[learn, k].astype(int), 2, BUCKETS, *FITS[k])
        votes[:, k] = sides[:, 1] - sides[:, 0]
        held = np.array([votes[f, k].sum() for f, use in zip(found, learn) if not use])
        if len(held):
            scale[k], offset[k] = _calibrate(held, truth[~learn, k])
    # ``held`` are the toxicity votes of the last turn.
    toxic = 1 / (1 + np.exp(-np.clip(scale[1] * held + offset[1], -30, 30)))
    return QualityModel(votes, scale, offset, best_threshold(toxic, truth[~learn, 1]))


def _with_evidence(docs: DataFrame, model: QualityModel, columns: list[str], text_col: str) -> DataFrame:
    """``columns`` of docs, the classifier's probability as ``__good`` and its verdict on toxicity as ``__toxic``."""
    schema = docs.select(*columns, F.lit(0.0).alias("__good"), F.lit(False).alias("__toxic")).schema

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.judge(f) for _, data, offsets in text_blocks(batch[text_col]) for f in features(data, offsets)]
            good, toxic = pa.array([g for g, _ in found], pa.float64()), pa.array([t for _, t in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), good, toxic], names=schema.names)

    return docs.select(*dict.fromkeys([*columns, text_col])).mapInArrow(judged, schema)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


def site_rates(evidence: DataFrame, host_col: str, path_col: str) -> DataFrame:
    """(host, path, site_rate, global_rate): each site's shrunken rate of good documents."""
    paths = saved(
        evidence.groupBy(F.col(host_col).alias("host"), F.col(path_col).alias("path")).agg(
            F.count("*").alias("n"), F.sum("__good").alias("good")
        ),
        "site-sums",
    )
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))

    def strength(rates: DataFrame, n: str, good: str) -> tuple[float, float]:
        """The overall rate, and the prior's weight in documents by the method of moments."""
        r = rates.agg(F.sum(n), F.sum(good), F.count("*"), F.sum(F.pow(F.col(good) / F.col(n), 2) * F.col(n)), F.sum(F.col(n) * F.col(n))).first()
        if not r[0]:
            return 0.5, 1.0
        mean = min(max(r[1] / r[0], 1e-6), 1 - 1e-6)
        within = mean * (1 - mean)
        between = (r[3] - r[0] * mean**2 - (r[2] - 1) * within) / max(r[0] - r[4] / r[0], 1e-9)
        return mean, float(min(max(within / max(between, 1e-9) - 1, 1.0), 1e6))

    rate, host_weight = strength(hosts, "host_n", "host_good")
    _, path_weight = strength(paths, "n", "good")
    hosts = hosts.withColumn("host_rate", (F.col("host_good") + host_weight * rate) / (F.col("host_n") + host_weight))
    return (
        paths.join(hosts.select(F.col("host").alias("of"), "host_rate"), F.col("host").eqNullSafe(F.col("of")))
        .select("host", "path", ((F.col("good") + path_weight * F.col("host_rate")) / (F.col("n") + path_weight)).alias("site_rate"), F.lit(rate).alias("global_rate"))
    )


def _scored(docs: DataFrame, labels: DataFrame, columns: list[str], host_col: str, path_col: str, text_col: str) -> DataFrame:
    model = fit_quality_model(docs.withColumnRenamed(text_col, "text"), labels)
    narrow = [host_col, path_col]
    rates = site_rates(_with_evidence(docs, model, narrow, text_col), host_col, path_col).select(
        F.col("host").alias("__host"), F.col("path").alias("__path"), "site_rate", "global_rate"
    ).withColumnsRenamed({"site_rate": "__site", "global_rate": "__global"})
    judged = _with_evidence(docs, model, columns, text_col)
    score = _log_odds(F.col("__good")) + SITE_WEIGHT * (_log_odds(F.col("__site")) - _log_odds(F.col("__global")))
    return (
        judged.join(rates, F.col(host_col).eqNullSafe(F.col("__host")) & F.col(path_col).eqNullSafe(F.col("__path")))
        .withColumn("__quality", 1 / (1 + F.exp(-score)))
        .withColumn("__kept", (F.col("__quality") >= KEEP_FROM) & ~F.col("__toxic"))
    )


def document_quality(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """(doc_id, evidence, site_rate, quality, kept) for every row of ``docs``.

    evidence is the classifier's probability that the text is good, quality that probability
    after its site is taken into account. kept needs a sufficient quality and a text that isn't
    judged toxic on its own. A null host or path is a group of its own; a null or
    empty text has no evidence against it beyond the global rates. Repeated rows keep their rows.
    """
    rows = _scored(docs, labels, ["doc_id", host_col, path_col], host_col, path_col, "text")
    return rows.select(
        "doc_id", F.col("__good").alias("evidence"), F.col("__site").alias("site_rate"), F.col("__quality").alias("quality"),
        F.col("__kept").alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """The rows of ``docs``, unchanged, that ``document_quality`` keeps."""
    rows = _scored(docs, labels, docs.columns, host_col, path_col, "text")
    return rows.filter("__kept").select(*docs.columns)
