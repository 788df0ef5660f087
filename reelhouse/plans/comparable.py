"""Movies whose revenue ran alike over their first eight weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.nearest_curves import nearest_curves
from ..session import checkpoint_root

WEEKS = 8
PLACES = 5
ALLOWED_ERROR = 0.02


def opening_curves(days: DataFrame) -> DataFrame:
    """(imdb_id, curve): each movie's revenue in its first eight weeks as shares of their total,
    from its revenue per day (``analytics.movie_days``).

    Movies take part when all eight weeks lie within the days given, no week is negative and
    the total is above 0.
    """
    days = days.select("imdb_id", F.col("full_date").alias("day"), F.col("day_revenue").alias("revenue"))
    first = days.groupBy("imdb_id").agg(F.min("day").alias("first"))
    latest = days.agg(F.max("day").alias("latest"))
    week = F.floor(F.datediff("day", "first") / 7)
    sums = [F.coalesce(F.sum(F.when(week == k, F.col("revenue"))), F.lit(0)).alias(f"w{k}") for k in range(WEEKS)]
    weeks = [F.col(f"w{k}") for k in range(WEEKS)]
    totals = days.join(first, "imdb_id").groupBy("imdb_id", "first").agg(*sums).withColumn("total", sum(weeks[1:], weeks[0]))
    whole = totals.join(F.broadcast(latest), F.datediff("latest", "first") >= 7 * WEEKS - 1)
    running = whole.filter((F.least(*weeks) >= 0) & (F.col("total") > 0))
    return running.select("imdb_id", F.array(*[w.cast("double") / F.col("total").cast("double") for w in weeks]).alias("curve"))


def comparable_movies(curves: DataFrame) -> DataFrame:
    """(imdb_id, place, comparable_id, distance): for each movie the five others with the most
    similar curve; distance is the sum of absolute differences, from 0 to 2.

    A distance is at most ALLOWED_ERROR above that of an exact search. Movies with the same curve
    are searched for once; of each curve, as many movies are at hand as can be needed.
    """
    checkpoint_root(curves.sparkSession)
    alike = Window.partitionBy("curve").orderBy("imdb_id")
    first = curves.withColumn("n", F.row_number().over(alike)).filter(F.col("n") <= PLACES + 1)
    shapes = first.groupBy("curve").agg(F.sort_array(F.collect_list("imdb_id")).alias("ids"))
    shapes = shapes.withColumn("curve_id", F.monotonically_increasing_id()).checkpoint()
    found = nearest_curves(shapes.select("curve_id", "curve"), WEEKS, PLACES, ALLOWED_ERROR)
    others = found.join(shapes.select(F.col("curve_id").alias("other_id"), "ids"), "other_id").select("curve_id", "distance", "ids")
    same = shapes.select("curve_id", F.lit(0.0).alias("distance"), "ids")
    options = others.unionByName(same).select("curve_id", F.explode("ids").alias("comparable_id"), "distance")
    # A movie may find itself among these, so one more is kept.
    best = Window.partitionBy("curve_id").orderBy("distance", "comparable_id")
    listed = (
        options.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= PLACES + 1)
        .groupBy("curve_id").agg(F.sort_array(F.collect_list(F.struct("distance", "comparable_id"))).alias("listed"))
        .join(shapes.select("curve_id", "curve"), "curve_id").select("curve", "listed")
    )
    rows = curves.join(listed, "curve").select(
        "imdb_id", F.slice(F.filter("listed", lambda o: o["comparable_id"] != F.col("imdb_id")), 1, PLACES).alias("kept")
    )
    return rows.select("imdb_id", F.posexplode("kept").alias("at", "o")).select(
        "imdb_id", (F.col("at") + 1).alias("place"), F.col("o.comparable_id").alias("comparable_id"), F.col("o.distance").alias("distance")
    )
