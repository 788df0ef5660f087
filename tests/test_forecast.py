"""Forecast accuracy on held-out days: fit up to a cutoff, compare with what followed."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import analytics, forecast


def test_forecast_beats_flat_guess_on_held_out_week(spark, data_root):
    folder = f"{data_root}/sf0.01"
    s = jobs.star(spark, folder)
    days = analytics.movie_days(s.fact_daily_revenue, s.dim_movie, s.dim_date)
    last = days.agg(F.max("full_date")).first()[0]
    cutoff = last - dt.timedelta(days=30)
    fc = {(r.imdb_id, r.forecast_date): r.forecast_revenue
          for r in forecast.revenue_forecast(days, as_of=cutoff).collect()}
    assert fc, "some movies were running at the cutoff"
    assert all(v > 0 and math.isfinite(v) for v in fc.values())
    actual = {(r.imdb_id, r.full_date): float(r.day_revenue) for r in days.collect()}
    # A flat guess: the movie's mean daily revenue over the week before the cutoff.
    week = {}
    for (m, d), v in actual.items():
        if cutoff - dt.timedelta(days=6) <= d <= cutoff:
            week.setdefault(m, []).append(v)
    flat = {m: sum(v) / 7 for m, v in week.items()}
    model_err, flat_err = [], []
    for (m, d), v in fc.items():
        # Log errors need positive values; the feed also carries zero and negative days.
        if actual.get((m, d), 0) > 0 and flat.get(m, 0) > 0:
            model_err.append(abs(math.log(v) - math.log(actual[(m, d)])))
            flat_err.append(abs(math.log(flat[m]) - math.log(actual[(m, d)])))
    assert len(model_err) >= 10
    assert sum(model_err) / len(model_err) <= sum(flat_err) / len(flat_err) * 1.1
