"""Phases of a movie's run in which its daily revenue fell or grew at a steady pace."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_POINTS, MIN_PHASE = 14, 7
# What a phase costs, in units of ln(points) times the day-to-day variance.
PHASE_PRICE = 4
SAME_COST = 1e-9
PHASES = "imdb_id string, phase int, first_date date, last_date date, points long, change_per_day double"


def line_costs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared deviations of the points i to j - 1 from their own line, for all i and j; infinite
    for fewer than MIN_PHASE points."""
    x, y = x - x.mean(), y - y.mean()

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values)])
        return total[None, :] - total[:, None]

    at = np.arange(len(x) + 1)
    n = at[None, :] - at[:, None]
    long_enough = n >= MIN_PHASE
    n = np.where(long_enough, n, 1)
    sx, sy = sums(x), sums(y)
    sxx = np.where(long_enough, sums(x * x) - sx * sx / n, 1.0)
    sxy, syy = sums(x * y) - sx * sy / n, sums(y * y) - sy * sy / n
    return np.where(long_enough, np.maximum(syy - sxy * sxy / sxx, 0), np.inf)


def divide(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Where the phases of the cheapest division end; of equally cheap ones that with fewest
    phases, then with the longer first differing phase."""
    n = len(x)
    price = PHASE_PRICE * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    cost = line_costs(x, y) + price
    # rest[m][i]: the least that the points from i on cost in m phases.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    least = np.inf
    # Beyond this number, the phases' price alone is more than the best division.
    while len(rest) <= n // MIN_PHASE and len(rest) * price <= least + SAME_COST:
        rest.append((cost + rest[-1]).min(axis=1))
        least = min(least, rest[-1][0])
    phases = next(m for m, costs in enumerate(rest) if costs[0] <= least + SAME_COST)
    ends, at, spent = [], 0, 0.0
    for left in range(phases - 1, -1, -1):
        total = spent + cost[at] + rest[left]
        end = int(np.flatnonzero(total <= max(least + SAME_COST, total.min()))[-1])
        spent, at = spent + cost[at, end], end
        ends.append(end)
    return ends


def _phases(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("x", ignore_index=True)
    x, y = days["x"].to_numpy(dtype=float), np.log(days["revenue"].to_numpy(dtype=float))
    rows, start = [], 0
    for phase, end in enumerate(divide(x, y), 1):
        slope = np.polyfit(x[start:end] - x[start], y[start:end], 1)[0]
        rows.append((days["imdb_id"][0], phase, days["full_date"][start], days["full_date"][end - 1], end - start, slope))
        start = end
    return pd.DataFrame(rows, columns=["imdb_id", "phase", "first_date", "last_date", "points", "change_per_day"])


def movie_run_phases(days: DataFrame) -> DataFrame:
    """(imdb_id, phase, first_date, last_date, points, change_per_day) from each movie's revenue
    per day (``analytics.movie_days``).

    Days without positive revenue are left out, and so are movies with fewer than MIN_POINTS
    days. change_per_day is the slope of the logarithm of revenue: -0.05 means about 5 % less each
    day. A movie's days are bounded by the calendar, so they fit in one task.
    """
    paid = days.filter("day_revenue > 0")
    first = paid.groupBy("imdb_id").agg(F.min("full_date").alias("first"), F.count("*").alias("n")).filter(F.col("n") >= MIN_POINTS)
    points = paid.join(first, "imdb_id").select(
        "imdb_id", "full_date", F.datediff("full_date", "first").alias("x"), F.col("day_revenue").cast("double").alias("revenue")
    )
    return points.groupBy("imdb_id").applyInPandas(_phases, PHASES)
