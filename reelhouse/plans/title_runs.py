"""A title's life in theaters: who distributed it when, and which film each run belongs to.

The feed is summed per title and day or week before any window, so a title's window is bounded
by the calendar and a hot title is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas

GAP_DAYS = 28


def distributor_history(revenue: DataFrame) -> DataFrame:
    """(title_jk, valid_from, valid_to, distributor, records, revenue): the periods in which each
    title had one distributor, with all of the title's revenue dated in them.

    A week's distributor is the one that most of the title's rows name, whatever their case; on
    ties the first in binary order. Weeks that name none belong to the period around them. A
    period lasts until the next begins; the last one has no end. A title that never names a
    distributor has one period without.
    """
    named = revenue.groupBy(
        "title_jk", F.date_trunc("week", "revenue_date").cast("date").alias("week"), F.upper("distributor").alias("name")
    ).agg(F.count("*").alias("records"), F.sum("revenue").alias("revenue"))
    most = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("records")).alias("fewer"), "name")))
    weeks = named.groupBy("title_jk", "week").agg(
        F.sum("records").alias("records"), F.sum("revenue").alias("revenue"), most["name"].alias("name")
    )
    in_order = Window.partitionBy("title_jk").orderBy("week")
    before = F.last("name", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changed = weeks.withColumn("changed", F.coalesce((F.col("name") != before).cast("int"), F.lit(0)))
    periods = changed.withColumn("period", F.sum("changed").over(in_order)).groupBy("title_jk", "period").agg(
        F.min("week").alias("valid_from"), F.max("name").alias("distributor"),
        F.sum("records").cast("bigint").alias("records"), F.sum("revenue").cast(schemas.TOTAL).alias("revenue"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("title_jk").orderBy("period"))
    return periods.select(
        "title_jk", "valid_from", F.date_sub(following, 1).alias("valid_to"), "distributor", "records", "revenue"
    )


def films_sharing_a_title(revenue: DataFrame, movies: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """(title_jk, run_no, first_date, last_date, records, revenue, imdb_id): each title's separate
    runs in theaters and the film each belongs to.

    A new run begins when more than ``gap_days`` pass without revenue. Its film is the one
    released last before the run began; an unknown release date counts as the earliest. If all
    films of that title came later, it is the first of them; ties go to the smallest imdb_id, and
    a title without films has none.
    """
    days = revenue.groupBy("title_jk", "revenue_date").agg(F.count("*").alias("records"), F.sum("revenue").alias("revenue"))
    in_order = Window.partitionBy("title_jk").orderBy("revenue_date")
    begins = F.coalesce(F.datediff("revenue_date", F.lag("revenue_date").over(in_order)) > gap_days, F.lit(True))
    runs = days.withColumn("begins", begins.cast("int")).withColumn("run_no", F.sum("begins").over(in_order).cast("int")).groupBy(
        "title_jk", "run_no"
    ).agg(
        F.min("revenue_date").alias("first_date"), F.max("revenue_date").alias("last_date"),
        F.sum("records").cast("bigint").alias("records"), F.sum("revenue").cast(schemas.TOTAL).alias("revenue"),
    )
    films = movies.filter("imdb_id is not null").select(F.col("title_jk").alias("film_title"), "imdb_id", "released_date").distinct()
    released = F.unix_date("released_date")
    later = F.coalesce(F.col("released_date") > F.col("first_date"), F.lit(False))
    # Films out before the run come first, the latest of them in front.
    order = F.struct(later.alias("later"), F.when(later, released).otherwise(F.coalesce(-released, F.lit(2**31 - 1))).alias("days"), "imdb_id")
    film = runs.join(films, F.col("title_jk") == F.col("film_title")).groupBy("title_jk", "run_no").agg(F.min(order)["imdb_id"].alias("imdb_id"))
    return runs.join(film, ["title_jk", "run_no"], "left")
