"""The search for similar curves against comparing all pairs. Curves are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators import nearest_curves
from reelhouse.plans import comparable


def decaying(n: int, seed: int) -> np.ndarray:
    """Curves like those of real runs: a start, a pace of decline and some noise."""
    draw = np.random.default_rng(seed)
    pace, late = draw.uniform(0.2, 1.2, (n, 1)), draw.integers(0, 3, (n, 1))
    weeks = np.exp(-pace * np.abs(np.arange(8) - late)) * draw.uniform(0.8, 1.2, (n, 8))
    return weeks / weeks.sum(axis=1, keepdims=True)


def assert_close_to_exact(rows, curves: dict[str, np.ndarray]):
    ids, table = list(curves), np.array(list(curves.values()))
    found = {}
    for r in rows:
        assert r.comparable_id != r.imdb_id
        assert abs(np.abs(curves[r.imdb_id] - curves[r.comparable_id]).sum() - r.distance) < 1e-9
        found.setdefault(r.imdb_id, {})[r.place] = (r.distance, r.comparable_id)
    for i, name in enumerate(ids):
        exact = np.sort(np.delete(np.abs(table - table[i]).sum(axis=1), i))[:5]
        got = [found.get(name, {})[p + 1] for p in range(len(exact))]
        assert len({other for _, other in got}) == len(exact) == len(found.get(name, {}))
        distances = np.array([d for d, _ in got])
        assert (np.diff(distances) >= 0).all() and (distances <= exact + comparable.ALLOWED_ERROR + 1e-9).all()


@pytest.mark.parametrize(("n", "copies"), [(1500, 300), (4, 0), (1, 0), (2, 5)])
def test_every_place_is_near_the_exact_one(spark, monkeypatch, n, copies):
    monkeypatch.setattr(nearest_curves, "BOX_CURVES", 64)
    table = decaying(n, 5)
    table = np.vstack([table, np.repeat(table[:1], copies, axis=0)])
    curves = {f"tt{i:05d}": c for i, c in enumerate(table)}
    df = spark.createDataFrame([(k, c.tolist()) for k, c in curves.items()], "imdb_id string, curve array<double>")
    assert_close_to_exact(comparable.comparable_movies(df).collect(), curves)


def test_compared_boxes_grow_with_the_curves(spark, monkeypatch):
    """Four times the curves: the visits to other boxes grow far less than sixteenfold."""
    monkeypatch.setattr(nearest_curves, "BOX_CURVES", 64)
    seen = []
    for n in (1500, 6000):
        rows = [(i, c.tolist()) for i, c in enumerate(decaying(n, 6))]
        placed = nearest_curves.in_boxes(spark.createDataFrame(rows, "curve_id long, curve array<double>"))
        placed = placed.checkpoint()
        near = placed.groupBy("box").applyInPandas(nearest_curves._within_box(5, 0.02), nearest_curves.FOUND)
        seen.append(nearest_curves.visits(placed, near, 8, 5, 0.02).count())
    assert seen[1] < 10 * seen[0]


def test_movies_of_the_feed(spark, small):
    s = jobs.star(spark, small)
    days = (
        s.fact_daily_revenue.join(s.dim_movie, "movie_key").join(s.dim_date, "date_key")
        .select("imdb_id", F.col("full_date").alias("day"), "revenue").toPandas()
    )
    curves = {}
    for imdb_id, own in days.groupby("imdb_id"):
        week = own["day"].map(lambda d, first=own["day"].min(): (d - first).days // 7)
        sums = np.array([float(own["revenue"][week == k].sum()) for k in range(8)])
        if (days["day"].max() - own["day"].min()).days >= 55 and sums.min() >= 0 and sums.sum() > 0:
            curves[imdb_id] = sums / sums.sum()
    rows = jobs.comparable_movies(spark, small).collect()
    assert len(curves) > 5
    assert_close_to_exact(rows, curves)
