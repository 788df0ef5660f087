"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

1. Every text becomes a set of distinct word 5-grams and a signature (superminhash.py).
   Equal sets collapse to one node, so thousands of copies cost one row from then on.
2. Signatures are cut into bands. Sets that share a band are candidates; each band's
   members are linked to its smallest one and the links are closed into candidate groups.
3. Inside a candidate group every pair is compared on full sets. A large group is dealt
   into blocks, and each pair of blocks is one unit of work, so no task holds more than
   two blocks. A unit returns a spanning forest of its links, never the pairs.
4. The forests are joined into components (union-find as star contraction).

With similarity 0.75 a pair misses all bands with a probability of about 0.0002, and of up to
0.0015 for texts with only a few shingles; links inside a group are complete, because all its
pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from .bytescan import mix64, text_blocks
from .storage import saved
from .superminhash import band_keys, shingle_sets, signatures

SIMILARITY_PERCENT = 75
#: Sets compared in one unit of work: two blocks of this many.
BLOCK_SETS = 256
#: Shingles per slice of the comparison matrix.
SLICE = 1 << 14


def _digests(shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """A 63-bit fingerprint per set: the sum of its members' hashes, salted by its size."""
    totals = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix64(shingles), out=totals[1:])
    sums = totals[ranges[1:]] - totals[ranges[:-1]]
    return (mix64(sums + np.diff(ranges).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _lists(values: np.ndarray, ranges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            shingles, ranges = shingle_sets(data, offsets)
            n = len(ranges) - 1
            keys = band_keys(signatures(shingles, ranges))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(row, n),
                    batch["text_key"].slice(row, n),
                    pa.array(np.diff(ranges)),
                    pa.array(_digests(shingles, ranges)),
                    _lists(keys.reshape(-1), np.arange(n + 1) * keys.shape[1]),
                ],
                names=["id", "text_key", "n_shingles", "digest", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            shingles, ranges = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_digests(shingles, ranges)), _lists(shingles, ranges)], names=["digest", "shingles"]
            )


def links_within(shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """A boolean matrix of the pairs of sets with 100 * intersection >= 75 * union."""
    n, sizes = len(ranges) - 1, np.diff(ranges)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    ordered, owner = shingles[order], owner[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    column = np.cumsum(fresh) - 1
    common = (np.bincount(column) > 1)[column]
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    shared = np.zeros((n, n), dtype=np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        a, b = np.searchsorted(column, [start, start + SLICE])
        present = np.zeros((n, SLICE), dtype=np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        shared += present @ present.T
    union = sizes[:, None] + sizes[None, :] - shared
    return (100 * shared >= SIMILARITY_PERCENT * union) & ~np.eye(n, dtype=bool)


def spanning_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix the smallest row that it can reach."""
    roots = np.arange(len(linked))
    while True:
        nearest = np.where(linked, roots[None, :], len(roots)).min(axis=1, initial=len(roots))
        better = np.minimum(roots, nearest)
        better = better[better]
        if (better == roots).all():
            return roots
        roots = better


def _link_unit(table: pa.Table) -> pa.Table:
    """The links among one unit's sets, as (node, smallest reachable node)."""
    table = table.combine_chunks()
    nodes = table["digest"].to_numpy()
    lists = table["shingles"].chunk(0) if len(nodes) else pa.array([], pa.list_(pa.int64()))
    ranges = lists.offsets.to_numpy().astype(np.int64)
    shingles = lists.values.to_numpy()[ranges[0] : ranges[-1]]
    roots = spanning_roots(links_within(shingles, ranges - ranges[0]))
    joined = roots != np.arange(len(nodes))
    return pa.table({"src": nodes[joined], "dst": nodes[roots[joined]]})


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    component_id is the smallest id reachable over links of at least 0.75 Jaccard similarity,
    the row's own id included; kept marks the rows that carry it. Rows with a null or blank
    text have no shingles and link with nothing; of rows that repeat an id, each follows its own
    text. A null id is never a component's id while the group has another. Other
    columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    source = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")
    )
    sketches = saved(
        source.mapInArrow(_sketch, "id long, text_key long, n_shingles long, digest long, bands array<long>"), "sketches"
    )
    nodes = saved(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("label"), F.min(F.struct("id", "text_key", "bands")).alias("first"))
        .select("digest", "label", "first.*"),
        "distinct-sets",
    )
    banded = nodes.select("digest", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("digest").alias("dst"), F.max("digest").alias("last")).filter("dst < last")
    groups = component_roots(
        banded.join(shared.select("band", "dst"), "band").select(F.col("digest").alias("src"), "dst")
    )
    links = component_roots(_verified(source, nodes, groups))
    least = (
        nodes.join(links, nodes.digest == links.node, "left")
        .select("digest", "label", F.coalesce("root", "digest").alias("root"))
    )
    smallest = least.groupBy("root").agg(F.min("label").alias("component_id"))
    members = least.join(smallest, "root").select("digest", "component_id")
    out = sketches.select("id", "n_shingles", "digest").join(members, "digest", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    )
    return out.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _verified(source: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (src, dst) between sets of one candidate group, confirmed on full sets."""
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = (
        groups.join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .join(nodes.select(F.col("digest").alias("node"), "id", "text_key"), "node")
    )
    wanted = placed.select(F.col("id").alias("rep_id"), F.col("text_key").alias("rep_key"))
    texts = source.join(
        wanted, source.id.eqNullSafe(wanted.rep_id) & (source.text_key == wanted.rep_key), "left_semi"
    ).select("text")
    sets = texts.mapInArrow(_sets, "digest long, shingles array<long>").dropDuplicates(["digest"])
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("lo"), F.greatest("block", other).alias("hi")),
    )
    units = (
        sets.join(placed.select(F.col("node").alias("digest"), "root", "block", "blocks"), "digest")
        .select("digest", "shingles", "root", F.explode(pairs).alias("unit"))
    )
    return units.groupBy("root", "unit").applyInArrow(_link_unit, "src long, dst long")
