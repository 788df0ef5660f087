"""Exact inner-product search: a ball tree per shard, searched by branch and bound.

Every shard of the vectors is built into a tree of balls (centre and radius). The largest
inner product of a query with anything in a ball is at most q·centre + |q| * radius, so balls
are visited in the order of that bound and left out once it falls below the query's current
k-th score. One shard is searched first, and its k-th scores go with the queries to the
others, which then skip most of what can't matter. Queries are dealt into blocks; each pair of a block and a
shard is one unit of work of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

LEAF = 128
SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 12
#: Queries that go down the tree together.
PARTY = 64
#: Below every score, and safe to negate.
LEAST = -(1 << 62)


def grid_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v) with v = floor(scale * component); rows without a whole, finite vector are left out."""

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["v"]
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            broken = np.bincount(owner[~np.isfinite(values)], minlength=len(sizes)) > 0
            good = ~broken & (sizes > 0)
            whole = np.floor(scale * values[good[owner]]).astype(np.int64)
            ranges = np.concatenate([[0], np.cumsum(sizes[good])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].filter(pa.array(good)), pa.ListArray.from_arrays(pa.array(ranges), pa.array(whole))], names=["id", "v"]
            )

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.filter("id is not null and v is not null").mapInArrow(rounded, "id long, v array<long>")


class BallTree:
    """Balls over the rows of ``points``; leaves hold at most LEAF rows unless rows are equal."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.balls: list[tuple[np.ndarray, float]] = []
        self.children: list[tuple[int, int] | np.ndarray] = []
        self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> int:
        own = self.points[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        number = len(self.balls)
        # A little more than the radius, so rounding never hides a point.
        self.balls.append((centre, float(away.max()) * (1 + 1e-9) + 1e-6))
        self.children.append(rows)
        if len(rows) > LEAF and away.max() > 0:
            pole = own[away.argmax()]
            other = own[((own - pole) ** 2).sum(axis=1).argmax()]
            half = np.argpartition(own @ (other - pole), len(rows) // 2)
            cut = len(rows) // 2
            self.children[number] = (self._build(rows[half[:cut]]), self._build(rows[half[cut:]]))
        return number


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
    """(scores, ids) of each query's k best rows with a score of at least its floor; free places hold LEAST."""
    scores = np.full((len(queries), k), LEAST, dtype=np.int64)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    kth = floors.copy()
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    for start in range(0, len(queries), PARTY):
        party = np.arange(start, min(start + PARTY, len(queries)))
        q, norm = queries[party], lengths[party]

        def bound(ball: int) -> np.ndarray:
            centre, radius = tree.balls[ball]
            return q @ centre + norm * radius + 1e-3

        first = bound(0)
        heap = [(-first.max(), 0, first)]
        while heap:
            _, ball, upper = heapq.heappop(heap)
            live = np.flatnonzero(upper >= kth[party])
            if not len(live):
                continue
            rows = tree.children[ball]
            if isinstance(rows, tuple):
                for child in rows:
                    at_most = bound(child)
                    if (at_most >= kth[party]).any():
                        heapq.heappush(heap, (-at_most.max(), child, at_most))
                continue
            who = party[live]
            products = np.rint(q[live] @ tree.points[rows].T).astype(np.int64)
            products[query_ids[who][:, None] == ids[rows][None, :]] = LEAST
            hit = (products >= kth[who][:, None]).any(axis=1)
            if not hit.any():
                continue
            who = who[hit]
            every = np.concatenate([scores[who], products[hit]], axis=1)
            names = np.concatenate([found[who], np.broadcast_to(ids[rows], (len(who), len(rows)))], axis=1)
            best = np.lexsort((names, -every), axis=1)[:, :k]
            scores[who] = np.take_along_axis(every, best, axis=1)
            found[who] = np.take_along_axis(names, best, axis=1)
            kth[who] = np.maximum(floors[who], scores[who, -1])
    return scores, found


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table["v"].combine_chunks()
    values = lists.flatten().to_numpy().astype(np.float64)
    return values.reshape(table.num_rows, -1)


def _searcher(k: int):
    def unit(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        ids, query_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
        scores, found = search(BallTree(_matrix(rows)), ids, _matrix(queries), query_ids, queries["least"].to_numpy(), k)
        real = scores > LEAST
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})

    return unit


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows by integer inner product.

    Components become floor(scale * x); ties go to the smaller id, and a query never finds
    rows with its own id. Rows that are null, empty or hold null or non-finite components take
    no part, on either side; rows that repeat an id count once. All vectors need one length.
    Scores are exact while sums of products stay below 2**53.
    """
    rows = saved(grid_vectors(vectors, id_col, vector_col, scale).dropDuplicates(["id"]), "grid-vectors")
    asked = grid_vectors(queries, id_col, vector_col, scale).dropDuplicates(["id"])
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    schema = "query_id long, vec_id long, score long"

    def searched(some_queries: DataFrame, some_rows: DataFrame) -> DataFrame:
        keys = ["shard", "block"]
        return some_queries.groupBy(keys).cogroup(some_rows.groupBy(keys)).applyInArrow(_searcher(k), schema)

    start = asked.withColumn("shard", F.lit(0)).withColumn("least", F.lit(LEAST))
    first = saved(searched(start, dealt.filter("shard = 0")), "first-shard-scores")
    found = first
    if shards > 1:
        kth = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).filter(F.col("n") == k)
        later = (
            asked.join(kth, asked.id == kth.query_id, "left")
            .withColumn("least", F.coalesce("score", F.lit(LEAST)))
            .select("id", "v", "block", "least", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))).alias("shard"))
        )
        found = first.unionByName(searched(later, dealt.filter("shard > 0")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
