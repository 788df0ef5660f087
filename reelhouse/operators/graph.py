"""Connected components by alternating large-star and small-star steps.

A large-star step links each node's larger neighbours to the smallest node it knows, a
small-star step its smaller ones. Both keep components whole and shorten paths, so even a
long chain ends as a star around its smallest node after a number of rounds that grows
with the logarithm of its length. Every step is a grouped minimum and an edge join; the few
nodes with the most edges are joined by broadcast, so neither a large component nor a node
that all others point to has to fit in one task. Each round's edges are checkpointed, so a
lost executor repeats one round only. Rounds go on until no edge changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


#: At most so many nodes are joined by broadcast, each with over BUSY_EDGES edges.
BUSY_NODES = 10_000
BUSY_EDGES = 1_000
#: A task gets at least so many edges, unless that leaves cores idle.
TASK_EDGES = 250_000


def _few_tasks(edges: DataFrame, rows: int) -> DataFrame:
    """``edges``, about ``rows`` of them, in no more tasks than they need.

    Every task leaves files of its own in each shuffle and checkpoint. With few edges in many
    tasks these files take far more room and time than the edges.
    """
    return edges.coalesce(max(edges.sparkSession.sparkContext.defaultParallelism, rows // TASK_EDGES))


def _with_least(edges: DataFrame, rows: int) -> DataFrame:
    """``edges``, at most ``rows`` of them, with the smallest dst of each src as ``least``.

    A node is busy when it has over BUSY_EDGES edges and over 1 / BUSY_NODES of all. Its edges
    stay where they are, and all other nodes' edges are shuffled to their minimum.
    """
    least = edges.groupBy("src").agg(F.min("dst").alias("least"), F.count("*").alias("edges"))
    busy = least.filter(F.col("edges") > max(BUSY_EDGES, rows // BUSY_NODES))
    return edges.join(F.broadcast(busy.select("src", "least")), "src").unionByName(
        edges.join(F.broadcast(busy.select("src")), "src", "left_anti").join(least.select("src", "least"), "src")
    )


def _large_star(edges: DataFrame, rows: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (
        _few_tasks(_with_least(_few_tasks(both, 2 * rows), 2 * rows), 2 * rows)
        .filter("dst > src")
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, rows: int) -> DataFrame:
    """``edges`` lead from the larger node to the smaller one."""
    return (
        _few_tasks(_with_least(_few_tasks(edges, rows), rows), rows)
        .select(F.explode(F.array(
            F.struct(F.col("src").alias("src"), F.col("least").alias("dst")),
            F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")),
        )).alias("e"))
        .select("e.src", "e.dst")
        .filter("src <> dst")
        .distinct()
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge: root is the smallest node it can reach.

    ``edges`` has comparable columns (src, dst) and is treated as undirected; loops and
    edges with a NULL end connect nothing.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.filter("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        before = state
        # The count and the combined hash change whenever the set of edges does.
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(
                current.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
            )
        current = _few_tasks(_small_star(_large_star(current, state[0]), state[0]), state[0]).checkpoint()


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest initial label in the node's component.

    ``edges`` has columns (src, dst) and is treated as undirected; ``labels`` has one row
    per node with its initial label (NULL labels never win over a real one).
    """
    rooted = labels.select("node", "label").join(component_roots(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    least = rooted.groupBy("root").agg(F.min("label").alias("label"))
    return rooted.select("node", "root").join(least, "root").select("node", "label")
