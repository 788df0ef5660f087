"""Near-duplicate vectors found on a flat, robustly pruned neighbour graph.

1. Equal vectors collapse to one node. Each node joins the shards of its nearest centres, so
   shards overlap; a large shard is dealt into blocks, and a pair of blocks is one unit of work.
2. Every unit links its nodes to their nearest ones and prunes the lists: a neighbour goes if a
   kept one is much closer to it than the node is. The units' lists are joined per node.
3. In every unit each node is searched for on the joined graph: a greedy walk from the unit's
   medoids, then an expansion over all nodes within the range, starting from where the walk
   ended and from the node itself. Each link found is computed in double precision.
4. A bounded sample of nodes is compared with all vectors. If too many links are missing, over
   all links or for the average node that has any, the search is repeated with more overlap.
   The average counts every node alike, so one huge group can't hide the lost links of others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from .storage import saved

COSINE = 0.9
SHARD_ROWS = 1024
#: Rows of a unit: two blocks of this many.
BLOCK_ROWS = 1024
MOST_CENTRES = 1024
OVERLAP = 2
DEGREE = 24
CANDIDATES = 64
#: How much closer a kept neighbour must be to a candidate than the node is, to replace it.
PRUNE = 1.2
MEDOIDS = 4
AUDITED = 64
#: Nodes drawn at random for the average node's recall; many of them may have no links.
DRAWN = 4096
LEAST_RECALL = 0.95


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): v has length 1, and is null where the vector is null, zero, empty or not finite."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for v in batch["v"]:
                x = np.array(v.values.to_numpy(zero_copy_only=False), dtype=np.float64) if v.is_valid else np.zeros(0)
                largest = np.abs(x).max(initial=0.0)
                # Scaled by the largest component first, so squares neither overflow nor vanish.
                out.append((x / largest) / np.linalg.norm(x / largest) if np.isfinite(x).all() and largest > 0 else None)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, pa.list_(pa.float64()))], names=["id", "v"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.mapInArrow(scaled, "id long, v array<double>")


def _assigned(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """``nodes`` with the sorted numbers of their ``overlap`` nearest centres."""
    overlap = min(overlap, len(centres))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nearest = np.argsort(-(_rows(batch["v"]) @ centres.T), axis=1, kind="stable")[:, :overlap]
            shards = pa.array(list(np.sort(nearest, axis=1).astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["copies"], batch["v"], shards], names=["node", "copies", "v", "shards"])

    return nodes.select("node", "copies", "v").mapInArrow(near, "node long, copies long, v array<double>, shards array<int>")


def _units(placed: DataFrame) -> DataFrame:
    """One row per node and unit; a shard of k blocks makes k * (k + 1) / 2 units."""
    dealt = placed.withColumn("shard", F.explode("shards"))
    sizes = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("lo"), F.greatest("block", other).alias("hi")),
    )
    # At most MOST_CENTRES rows of sizes, so they go to the nodes.
    return (
        dealt.join(F.broadcast(sizes), "shard")
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(5)), F.col("blocks")).cast("int"))
        .withColumn("unit", F.explode(pairs))
        .drop("blocks")
    )


def pruned_lists(v: np.ndarray) -> list[np.ndarray]:
    """Each row's neighbours: nearest first, without those that a kept neighbour stands in for."""
    n = len(v)
    lists = []
    count = min(CANDIDATES, n - 1)
    for start in range(0, n, 256):
        closeness = v[start : start + 256] @ v.T
        closeness[np.arange(len(closeness)), np.arange(start, start + len(closeness))] = -np.inf
        near = np.argpartition(-closeness, count - 1, axis=1)[:, :count] if count else np.zeros((len(closeness), 0), int)
        for own, at in zip(closeness, near):
            at = at[np.argsort(-own[at], kind="stable")]
            away = np.sqrt(np.maximum(2 - 2 * own[at], 0))
            between = np.sqrt(np.maximum(2 - 2 * (v[at] @ v[at].T), 0))
            open_, kept = np.ones(len(at), dtype=bool), []
            while len(kept) < DEGREE and open_.any():
                best = int(open_.argmax())
                kept.append(best)
                open_ &= PRUNE * between[best] > away
                open_[best] = False
            lists.append(at[kept])
    return lists


def _build(table: pa.Table) -> pa.Table:
    nodes = table["node"].to_numpy()
    lists = pruned_lists(_rows(table["v"].combine_chunks()))
    return pa.table({"node": nodes, "near": pa.array([nodes[at] for at in lists], pa.list_(pa.int64()))})


def links_on_graph(v: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, other row) of the links that the search finds; ``lists`` is padded with -1."""
    n = len(v)

    def closeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.concatenate([np.einsum("ij,ij->i", v[a[i : i + 65536]], v[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)])

    rows = np.arange(n)
    medoids = [part[(v[part] @ v[part].mean(axis=0)).argmax()] for part in np.array_split(rows, min(MEDOIDS, n))]
    at = np.array(medoids)[np.argmax(v @ v[medoids].T, axis=1)]
    best = closeness(rows, at)
    walking = rows
    while len(walking):
        steps = lists[at[walking]]
        options = np.where(steps >= 0, closeness(np.repeat(walking, steps.shape[1]), steps.ravel()).reshape(steps.shape), -2)
        choice = options.argmax(axis=1)
        better = options[np.arange(len(walking)), choice] > best[walking] + 1e-12
        walking, steps, choice, options = walking[better], steps[better], choice[better], options[better]
        at[walking] = steps[np.arange(len(walking)), choice]
        best[walking] = options[np.arange(len(walking)), choice]
    seen = np.zeros((n, n), dtype=bool)
    seen[rows, rows] = True
    arrived = (best >= COSINE) & (at != rows)
    seen[rows[arrived], at[arrived]] = True
    query, place = np.concatenate([rows, rows[arrived]]), np.concatenate([rows, at[arrived]])
    found = [(rows[arrived], at[arrived])]
    while len(query):
        fresh = []
        for start in range(0, len(query), 1 << 16):
            steps = lists[place[start : start + (1 << 16)]]
            who = np.repeat(query[start : start + (1 << 16)], steps.shape[1])[steps.ravel() >= 0]
            steps = steps.ravel()[steps.ravel() >= 0]
            new = ~seen[who, steps]
            pairs = np.unique(who[new] * n + steps[new])
            who, steps = pairs // n, pairs % n
            seen[who, steps] = True
            close = closeness(who, steps) >= COSINE
            fresh.append((who[close], steps[close]))
        found += fresh
        query, place = (np.concatenate(x) for x in zip(*fresh))
    a, b = (np.concatenate(x) for x in zip(*found))
    # A link found from either end is a link of both.
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    return pairs // n, pairs % n


def _search(table: pa.Table) -> pa.Table:
    """Per node the copies and the nodes it links with, counted in one unit per pair, and a spanning forest."""
    nodes, copies, blocks = (table[c].to_numpy() for c in ("node", "copies", "block"))
    shard = table["shard"][0].as_py()
    lo, hi = table["unit"][0].as_py().values()
    order = np.argsort(nodes)
    lists = []
    for near in table["near"].to_pylist():
        place = np.searchsorted(nodes, near, sorter=order)
        place = order[np.minimum(place, len(nodes) - 1)]
        lists.append(place[nodes[place] == near])
    padded = np.full((len(nodes), max(1, max(map(len, lists)))), -1)
    for i, own in enumerate(lists):
        padded[i, : len(own)] = own
    a, b = links_on_graph(_rows(table["v"].combine_chunks()), padded)
    shards = _rows(table["shards"].combine_chunks())
    # Two nodes may share several shards and, within a block, several units: the first counts.
    common = np.where((shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2), shards[a], np.iinfo(np.int32).max).min(axis=1)
    first = (common == shard) & ((blocks[a] != blocks[b]) | (blocks[a] == lo) & (lo == hi))
    links = np.bincount(a[first], weights=copies[b[first]], minlength=len(nodes)).astype(np.int64)
    others = np.bincount(a[first], minlength=len(nodes))
    roots = np.arange(len(nodes))
    while True:
        lower = roots.copy()
        np.minimum.at(lower, a, roots[b])
        lower = lower[lower]
        if (lower == roots).all():
            break
        roots = lower
    return pa.table({"node": nodes, "links": links, "others": others, "root": nodes[roots]})


def _searched(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    units = saved(_units(_assigned(nodes, centres, overlap)), "vector-units")
    keys = ["shard", "unit"]
    built = units.select("node", "v", *keys).groupBy(keys).applyInArrow(_build, "node long, near array<long>")
    joined = built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return saved(units.join(joined, "node").groupBy(keys).applyInArrow(_search, "node long, links long, others long, root long"), "vector-links")


def _recall(nodes: DataFrame, counted: DataFrame) -> float:
    """The share of true links that was counted, found by comparing a sample with all nodes.

    The lower one of two figures: over all links of a few nodes, half of them the most linked
    ones, and the mean over randomly drawn nodes that have links, with copies counted once.
    """
    known = nodes.join(counted, "node").select("node", "copies", "v", "links", "others")
    most = known.orderBy(F.desc("links"), F.xxhash64("node")).limit(AUDITED // 2).toArrow().to_pandas()
    drawn = known.orderBy(F.xxhash64("node"), "node").limit(DRAWN).toArrow().to_pandas()
    sample = pd.concat([most, drawn], ignore_index=True)
    asked = np.array(sample["v"].tolist())

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, others = np.zeros((2, len(asked)), dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                close = asked @ _rows(part["v"]).T >= COSINE
                links += close @ part["copies"].to_numpy()
                others += close.sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked))), pa.array(links), pa.array(others)], names=["i", "links", "others"])

    true = (
        nodes.select("v", "copies").mapInArrow(compared, "i long, links long, others long")
        .groupBy("i").agg(F.sum("links").alias("links"), F.sum("others").alias("others")).toArrow().to_pandas().sort_values("i")
    )
    # Every node is close to itself.
    links, others = true["links"].to_numpy() - sample["copies"].to_numpy(), true["others"].to_numpy() - 1
    few = slice(0, len(most) + AUDITED // 2)
    pooled = sample["links"][few].sum() / links[few].sum() if links[few].sum() else 1.0
    linked = (others > 0) & (np.arange(len(sample)) >= len(most))
    mean = (sample["others"][linked] / others[linked]).mean() if linked.any() else 1.0
    return float(min(pooled, mean))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors are linked at a cosine of 0.9 or more. component_id is the smallest id reachable
    over links, the row's own included; kept marks the rows that carry it. Vectors that are null,
    zero, empty or hold null or non-finite components link with nothing, as do rows without an id.
    All other vectors need one length. Repeated rows are vectors of their own.
    """
    rows = saved(unit_vectors(vectors, id_col, vector_col).withColumn("node", F.when(F.col("id").isNotNull() & F.col("v").isNotNull(), F.xxhash64("v"))), "unit-vectors")
    nodes = saved(
        rows.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("label"), F.first("v").alias("v")), "vector-nodes"
    )
    total = nodes.count()
    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    wanted = min(MOST_CENTRES, math.ceil(total / SHARD_ROWS))
    centres = np.array([r["v"] for r in nodes.orderBy(F.xxhash64("node", F.lit(11)), "node").select("v").limit(wanted).collect()])
    overlap = OVERLAP
    while True:
        found = _searched(nodes, centres, overlap)
        counted = found.groupBy("node").agg(F.sum("links").alias("links"), F.sum("others").alias("others"))
        if overlap >= len(centres) or _recall(nodes, counted) >= LEAST_RECALL:
            break
        overlap *= 2
    roots = component_roots(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    joined = nodes.select("node", "copies", "label").join(counted, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = joined.groupBy("root").agg(F.min("label").alias("component_id"))
    known = joined.join(least, "root").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )
