"""Seven-day revenue forecast for movies still running.

Model: each movie's daily revenue decays exponentially (a least-squares line through log
revenue against days since its first positive day), and every day of the week lifts or
lowers revenue by a factor shared by all movies (the mean log residual of that weekday).
Both are plain aggregates: per-movie sums, then one row per weekday, so the fit is
distributed over movies and the weekday table has seven rows whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 7
#: Days of revenue from which on a movie has a decay rate of its own.
MIN_POINTS = 3


def revenue_forecast(days: DataFrame, as_of=None, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(imdb_id, forecast_date, horizon, forecast_revenue) for each movie with revenue in
    the seven days up to ``as_of`` (default: the last date in ``days``), fitted on its
    days up to ``as_of``. ``days`` holds (imdb_id, full_date, day_revenue)."""
    history = days.filter(F.col("day_revenue") > 0)
    if as_of is not None:
        history = history.filter(F.col("full_date") <= F.lit(as_of))
    # The forecast origin: one date, read as a scalar.
    origin = as_of if as_of is not None else history.agg(F.max("full_date")).first()[0]
    first = F.min("full_date").over(Window.partitionBy("imdb_id"))
    pts = history.select(
        "imdb_id", "full_date",
        F.datediff("full_date", first).cast("double").alias("x"),
        F.ln(F.col("day_revenue").cast("double")).alias("y"),
        (F.dayofweek("full_date") - 1).alias("weekday"),
        first.alias("first_date"),
    )
    fit = pts.groupBy("imdb_id", "first_date").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("sxy"), F.var_pop("x").alias("sxx"),
        F.max("full_date").alias("last_date"),
    )
    own = (F.col("n") >= MIN_POINTS) & (F.col("sxx") > 0)
    # Movies with little history decay at the rate that the others share.
    shared = fit.filter(own).agg(F.sum("sxy") / F.sum("sxx")).first()[0]
    slope = F.when(own, F.col("sxy") / F.col("sxx")).otherwise(F.lit(float(shared or 0.0)))
    fit = fit.select(
        "imdb_id", "first_date", "last_date", slope.alias("b"),
        (F.col("my") - slope * F.col("mx")).alias("a"),
    )
    resid = pts.join(fit, "imdb_id").select(
        "weekday", (F.col("y") - F.col("a") - F.col("b") * F.col("x")).alias("r")
    )
    # One row per weekday: bounded at seven rows, so broadcasting it is safe.
    weekday = F.broadcast(resid.groupBy("weekday").agg(F.avg("r").alias("effect")))
    running = fit.filter(F.datediff(F.lit(origin), F.col("last_date")) < 7)
    steps = running.select(
        "imdb_id", "a", "b", "first_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    ).withColumn("forecast_date", F.date_add(F.lit(origin), F.col("horizon")))
    out = steps.join(weekday, (F.dayofweek("forecast_date") - 1) == F.col("weekday"), "left")
    x = F.datediff("forecast_date", "first_date").cast("double")
    log_rev = F.col("a") + F.col("b") * x + F.coalesce(F.col("effect"), F.lit(0.0))
    return out.select(
        "imdb_id", "forecast_date", F.col("horizon").cast("int").alias("horizon"),
        F.exp(log_rev).alias("forecast_revenue"),
    )
