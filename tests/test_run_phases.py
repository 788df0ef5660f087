"""Phases of a run against trying every division, and with planted breaks. Series are made up."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from reelhouse import jobs
from reelhouse.plans import run_phases


def divisions(n: int, start: int = 0):
    if start == n:
        yield []
    for end in range(start + 7, n + 1):
        for rest in divisions(n, end):
            yield [end, *rest]


def price_of(ends, x, y):
    each = 4 * math.log(len(x)) * np.mean(np.diff(y) ** 2) / 2
    total, start = 0.0, 0
    for end in ends:
        line = np.polyfit(x[start:end], y[start:end], 1)
        total += float(((y[start:end] - np.polyval(line, x[start:end])) ** 2).sum()) + each
        start = end
    return total


@pytest.mark.parametrize("seed", range(12))
def test_cheapest_of_all_divisions(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(14, 32))
    x = np.cumsum(draw.integers(1, 3, n)).astype(float)
    y = 12 + draw.normal(0, 0.2, n) + np.where(np.arange(n) > n // 2, 2.0, 0.0) * (seed % 2)
    every = [(price_of(ends, x, y), ends) for ends in divisions(n)]
    least = min(cost for cost, _ in every)
    best = min((len(ends), [-e for e in ends], ends) for cost, ends in every if cost <= least + 1e-9)[2]
    assert run_phases.divide(x, y) == best


def test_even_run_is_one_phase():
    x = np.arange(40.0)
    assert run_phases.divide(x, np.full(40, 3.0)) == [40]


def test_planted_breaks_are_found(spark):
    start, slopes = date(2024, 5, 1), [-0.01] * 30 + [-0.2] * 20 + [0.1] * 25
    logs = 14 + np.cumsum(slopes) + np.random.default_rng(1).normal(0, 0.01, 75)
    rows = [("tt1", start + timedelta(days=i), float(np.exp(v))) for i, v in enumerate(logs)]
    rows += [("tt2", start + timedelta(days=i), 5.0) for i in range(13)] + [("tt2", start + timedelta(days=20), -5.0)]
    got = run_phases.movie_run_phases(spark.createDataFrame(rows, "imdb_id string, full_date date, day_revenue double")).collect()
    assert [r.imdb_id for r in got] == ["tt1"] * 3
    for r, (end, slope) in zip(sorted(got, key=lambda r: r.phase), [(29, -0.01), (49, -0.2), (74, 0.1)]):
        assert abs((r.last_date - start).days - end) <= 1 and abs(r.change_per_day - slope) < 0.01
    assert sum(r.points for r in got) == 75


def test_runs_of_the_feed(spark, small):
    rows = jobs.movie_run_phases(spark, small).collect()
    assert rows and min(r.points for r in rows) >= 7
