"""The nearest neighbours of every curve by the sum of absolute differences.

Curves are short arrays of numbers. Space is cut into boxes that hold about equally many
curves, so only curves of neighbouring boxes are compared and the work grows about with the
number of curves. First every curve looks for neighbours in its own box. The farthest of these
tells how far it must look, and it visits the other boxes within that reach, less the allowed
error. A distance found is therefore never more than the error above the true one.

The cuts come from a bounded sample, and there are at most MOST_BOXES; within a box the same
kind of tree is built over its curves, so a large box stays cheap to search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

BOX_CURVES = 1024
MOST_BOXES = 4096
SAMPLES_PER_BOX = 16
LEAF = 32
FOUND = "curve_id long, other_id long, distance double"


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each point is from a box at least."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=-1)


class _Node:
    """Part of a tree over points: its bounds and either two parts or the points' places."""

    def __init__(self, points: np.ndarray, at: np.ndarray, leaf: int):
        own = points[at]
        self.low, self.high, self.at, self.parts = own.min(axis=0), own.max(axis=0), at, []
        if len(at) > leaf:
            order = at[np.argsort(own[:, np.argmax(self.high - self.low)], kind="stable")]
            self.parts = [_Node(points, half, leaf) for half in np.array_split(order, 2)]

    def leaves(self) -> Iterator[_Node]:
        if not self.parts:
            yield self
        for part in self.parts:
            yield from part.leaves()


class _Search:
    """The ``k`` nearest of ``points`` for each of ``asking``, none farther than ``reach``."""

    def __init__(self, points: np.ndarray, asking: np.ndarray, reach: np.ndarray, k: int, error: float):
        self.points, self.asking, self.k, self.error = points, asking, k, error
        self.distance = np.repeat(reach[:, None], k, axis=1)
        self.place = np.full((len(asking), k), -1)

    def compare(self, who: np.ndarray, at: np.ndarray, same: bool = False) -> None:
        found = np.abs(self.asking[who][:, None] - self.points[at]).sum(axis=2)
        if same:
            np.fill_diagonal(found, np.inf)
        distance = np.hstack([self.distance[who], found])
        place = np.hstack([self.place[who], np.broadcast_to(at, found.shape)])
        best = np.argsort(distance, axis=1, kind="stable")[:, : self.k]
        self.distance[who] = np.take_along_axis(distance, best, axis=1)
        self.place[who] = np.take_along_axis(place, best, axis=1)

    def visit(self, node: _Node, who: np.ndarray, home: np.ndarray | None = None) -> None:
        """Compare with the points under ``node``, but for those in the own leaf (``home``)."""
        who = who[box_distance(self.asking[who], node.low, node.high) < self.distance[who, -1] - self.error]
        if home is not None and not node.parts:
            who = who[home[who] != node.at[0]]
        if len(who) and node.parts:
            for part in node.parts:
                self.visit(part, who, home)
        elif len(who):
            self.compare(who, node.at)

    def rows(self, asking_ids: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        who, column = np.nonzero(self.place >= 0)
        place = self.place[who, column]
        return pd.DataFrame({"curve_id": asking_ids[who], "other_id": ids[place], "distance": self.distance[who, column]})


def _curves(table: pd.DataFrame) -> np.ndarray:
    return np.stack(table["curve"].to_numpy())


def _within_box(k: int, error: float):
    def search(box: pd.DataFrame) -> pd.DataFrame:
        points, ids = _curves(box), box["curve_id"].to_numpy()
        root = _Node(points, np.arange(len(points)), LEAF)
        found = _Search(points, points, np.full(len(points), np.inf), k, error)
        home = np.empty(len(points), dtype=np.int64)
        for leaf in root.leaves():
            home[leaf.at] = leaf.at[0]
            found.compare(leaf.at, leaf.at, same=True)
        found.place[np.isinf(found.distance)] = -1
        found.visit(root, np.arange(len(points)), home)
        return found.rows(ids, ids)

    return search


def _other_box(k: int, error: float):
    def search(asking: pd.DataFrame, box: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(box):
            return pd.DataFrame({"curve_id": [], "other_id": [], "distance": []})
        points = _curves(box)
        found = _Search(points, _curves(asking), asking["reach"].to_numpy(), k, error)
        found.visit(_Node(points, np.arange(len(points)), LEAF), np.arange(len(asking)))
        return found.rows(asking["curve_id"].to_numpy(), box["curve_id"].to_numpy())

    return search


def _cuts(sample: np.ndarray, boxes: int) -> list[tuple[int, float]]:
    """A full tree of cuts (dimension, value) by halves; the parts of cut i are 2i+1 and 2i+2."""
    cuts, parts = [], [sample]
    for i in range(boxes - 1):
        part = parts[i]
        axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
        value = float(np.median(part[:, axis])) if len(part) else 0.0
        cuts.append((axis, value))
        parts += [part[part[:, axis] <= value], part[part[:, axis] > value]]
    return cuts


def _place(cuts: list[tuple[int, float]]):
    """Adds the box that the cuts lead each curve to."""
    axes, values = np.array([a for a, _ in cuts]), np.array([v for _, v in cuts])

    def place(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            if len(table):
                curves, at = _curves(table), np.zeros(len(table), dtype=np.int64)
                while at[0] < len(cuts):  # All curves pass equally many cuts.
                    at = 2 * at + 1 + (curves[np.arange(len(at)), axes[at]] > values[at])
                yield table.assign(box=at)

    return place


def in_boxes(curves: DataFrame) -> DataFrame:
    """``curves`` (curve_id, curve) with the ``box`` each lies in."""
    total = curves.count()
    boxes = 1
    while boxes < MOST_BOXES and boxes * BOX_CURVES < total:
        boxes *= 2
    drawn = min(1.0, boxes * SAMPLES_PER_BOX / max(total, 1))
    if boxes == 1:
        return curves.withColumn("box", F.lit(0).cast("long"))
    part = F.pmod(F.xxhash64("curve"), F.lit(1 << 20)) < int(drawn * (1 << 20))
    sample = np.array([r[0] for r in curves.filter(part).select("curve").collect()])
    return curves.mapInPandas(_place(_cuts(sample, boxes)), "curve_id long, curve array<double>, box long")


def visits(placed: DataFrame, near: DataFrame, width: int, k: int, error: float) -> DataFrame:
    """(curve_id, curve, reach, box): the other boxes each curve must look into."""
    sides = [f(F.get("curve", F.lit(i))).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(width)]
    bounds = placed.groupBy("box").agg(*sides)
    # At most MOST_BOXES rows.
    boxes = sorted(tuple(r) for r in bounds.collect())
    numbers = np.array([b[0] for b in boxes])
    low, high = (np.array([b[1 + s * width : 1 + (s + 1) * width] for b in boxes]) for s in (0, 1))

    def look(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for start in range(0, len(table), 256):
                part = table.iloc[start : start + 256]
                far = box_distance(_curves(part)[:, None], low, high)
                who, box = np.nonzero((far < part["reach"].to_numpy()[:, None] - error) & (numbers != part["box"].to_numpy()[:, None]))
                yield part.iloc[who].assign(box=numbers[box])

    reach = near.groupBy("curve_id").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    asking = placed.join(reach, "curve_id", "left").select(
        "curve_id", "curve", F.coalesce("reach", F.lit(float("inf"))).alias("reach"), "box"
    )
    return asking.mapInPandas(look, asking.schema)


def nearest_curves(curves: DataFrame, width: int, k: int, error: float) -> DataFrame:
    """(curve_id, other_id, distance): at least the ``k`` nearest others of every curve, or all
    if there are fewer; the i-th distance is at most ``error`` above the true one.

    ``curves`` holds (curve_id long, curve array<double>) with ``width`` numbers each and no
    curve twice. It is read several times, so pass a saved table.
    """
    checkpoint_root(curves.sparkSession)
    placed = in_boxes(curves).checkpoint()
    near = placed.groupBy("box").applyInPandas(_within_box(k, error), FOUND).checkpoint()
    asking = visits(placed, near, width, k, error)
    far = asking.groupBy("box").cogroup(placed.groupBy("box")).applyInPandas(_other_box(k, error), FOUND)
    return near.unionByName(far)
