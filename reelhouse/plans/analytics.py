"""Time-series and breakdown reports over the gold star schema.

A movie here is the imdb_id of a fact's dimension row; its title is the smallest title
among its dimension rows. Per-movie series are first reduced to one row per movie and
day (``movie_days``), so every window below runs over days, never over raw facts, and a
movie's window partition is bounded by the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import iso_year
from ..functions.text import trim_spaces
from ..operators.ordering import magnitude_bucket, rank_by


def facts_with_movies(fact: DataFrame, dim_movie: DataFrame, cols: list[str]) -> DataFrame:
    return fact.join(dim_movie.select("movie_key", *cols), "movie_key", "inner")


def movie_days(fact: DataFrame, dim_movie: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per movie (imdb_id) and calendar day with facts."""
    f = facts_with_movies(fact, dim_movie, ["imdb_id"]).join(
        F.broadcast(dim_date.select("date_key", "full_date")), "date_key", "inner"
    )
    return f.groupBy("imdb_id", "full_date").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("day_revenue")
    )


def movie_titles(dim_movie: DataFrame) -> DataFrame:
    return dim_movie.groupBy("imdb_id").agg(F.min("title").alias("title"))


def daily_revenue_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, facts, movies and theaters per calendar day with facts."""
    per_day = fact.groupBy("date_key").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.count("*").alias("facts"),
        F.count_distinct("movie_key").alias("movies"),
        F.sum("theaters").cast("decimal(20,0)").alias("theaters"),
    )
    return per_day.join(dim_date.select("date_key", "full_date"), "date_key", "left").select(
        "date_key", "full_date", "total_revenue", "facts", "movies", "theaters"
    )


def weekly_revenue_by_distributor(fact: DataFrame, dim_date: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Revenue per ISO week (year of the week's Thursday) and distributor."""
    f = facts_with_movies(fact, dim_movie, ["distributor"]).join(
        F.broadcast(dim_date.select("date_key", "full_date", "week_of_year")), "date_key"
    )
    return f.groupBy(
        iso_year(F.col("full_date")).alias("iso_year"),
        F.col("week_of_year").alias("iso_week"),
        "distributor",
    ).agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.count("*").alias("facts"),
        F.count_distinct("date_key").alias("days"),
    )


def movie_genres(dim_movie: DataFrame) -> DataFrame:
    """(movie_key, genre): the genre text split at commas, parts trimmed of spaces, empty
    parts dropped, repeats once; a NULL genre gives one NULL genre."""
    parts = F.array_distinct(
        F.filter(F.transform(F.split(F.col("genre"), ","), trim_spaces), lambda g: g != "")
    )
    genres = F.when(F.col("genre").isNull(), F.array(F.lit(None).cast("string"))).otherwise(parts)
    return dim_movie.select("movie_key", F.explode(genres).alias("genre"))


def monthly_revenue_by_genre(fact: DataFrame, dim_date: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Revenue per calendar month and genre; a fact counts fully toward each genre of its
    movie. Facts are reduced per movie and month before the genre fan-out."""
    per_movie_month = (
        fact.join(F.broadcast(dim_date.select("date_key", "year", "month")), "date_key")
        .groupBy("movie_key", "year", "month")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("facts"))
    )
    with_genre = per_movie_month.join(movie_genres(dim_movie), "movie_key")
    return with_genre.groupBy("year", "month", "genre").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.count_distinct("movie_key").alias("movies"),
        F.sum("facts").cast("bigint").alias("facts"),
    )


def running_total_per_movie(days: DataFrame) -> DataFrame:
    """Cumulative revenue of each movie day by day, with the day's position."""
    w = Window.partitionBy("imdb_id").orderBy("full_date")
    return days.select(
        "imdb_id",
        "full_date",
        "day_revenue",
        F.sum("day_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(38,0)").alias("running_total"),
        F.row_number().over(w).cast("bigint").alias("day_number"),
    )


def opening_days_revenue(days: DataFrame, titles: DataFrame, opening_days: int = 3) -> DataFrame:
    """Revenue of each movie's first three calendar days in the data and its share of the
    movie's total."""
    first = F.min("full_date").over(Window.partitionBy("imdb_id"))
    d = days.withColumn("first_date", first)
    opening = F.when(F.datediff("full_date", "first_date") < opening_days, F.col("day_revenue"))
    per_movie = d.groupBy("imdb_id", "first_date").agg(
        F.coalesce(F.sum(opening), F.lit(0)).cast(schemas.TOTAL).alias("opening_revenue"),
        F.sum("day_revenue").cast(schemas.TOTAL).alias("total_revenue"),
    )
    share = F.when(
        F.col("total_revenue") != 0,
        F.col("opening_revenue").cast("double") / F.col("total_revenue").cast("double"),
    )
    return per_movie.join(titles, "imdb_id", "left").select(
        "imdb_id", "title", "first_date", "opening_revenue", "total_revenue",
        share.alias("opening_share"),
    )


def day_over_day_change(days: DataFrame) -> DataFrame:
    """Each movie day against the movie's previous day with facts."""
    w = Window.partitionBy("imdb_id").orderBy("full_date")
    d = days.withColumns({
        "prev_date": F.lag("full_date").over(w),
        "prev_revenue": F.lag("day_revenue").over(w),
    })
    return d.select(
        "imdb_id", "full_date", "day_revenue", "prev_date", "prev_revenue",
        (F.col("day_revenue") - F.col("prev_revenue")).cast("decimal(29,0)").alias("change"),
        F.datediff("full_date", "prev_date").cast("int").alias("gap_days"),
    )


def moving_average_7day(days: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average (missing days count as zero) per movie day."""
    day_no = F.unix_date(F.col("full_date"))
    w = Window.partitionBy("imdb_id").orderBy(day_no).rangeBetween(-6, 0)
    return days.select(
        "imdb_id",
        "full_date",
        "day_revenue",
        (F.sum("day_revenue").over(w).cast("double") / 7).alias("avg_7d"),
        F.count("*").over(w).cast("bigint").alias("days_7d"),
    )


def revenue_per_theater(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Revenue per theater per movie over facts reporting a positive theater count."""
    f = facts_with_movies(fact.filter(F.col("theaters") > 0), dim_movie, ["imdb_id"])
    per_movie = f.groupBy("imdb_id").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("revenue"),
        F.sum("theaters").cast("decimal(20,0)").alias("theater_days"),
    )
    return per_movie.join(movie_titles(dim_movie), "imdb_id", "left").select(
        "imdb_id", "title", "revenue", "theater_days",
        (F.col("revenue").cast("double") / F.col("theater_days").cast("double")).alias("per_theater"),
    )


def distributor_market_share(fact: DataFrame, dim_date: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Each distributor's share of a calendar month's revenue."""
    f = facts_with_movies(fact, dim_movie, ["distributor"]).join(
        F.broadcast(dim_date.select("date_key", "year", "month")), "date_key"
    )
    per = f.groupBy("year", "month", "distributor").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per.select(
        "year", "month", "distributor", "revenue",
        F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double")).alias("share"),
    )


def top_movie_per_day(days: DataFrame, titles: DataFrame) -> DataFrame:
    """The movies with the day's largest revenue, ties all kept, with the tie count."""
    best = days.groupBy("full_date").agg(F.max("day_revenue").alias("best"))
    top = days.join(best, "full_date").filter(F.col("day_revenue") == F.col("best"))
    tied = F.count("*").over(Window.partitionBy("full_date"))
    return top.join(titles, "imdb_id", "left").select(
        "full_date", "imdb_id", "title", "day_revenue", tied.cast("bigint").alias("tied")
    )


def top_n_per_distributor(ranking: DataFrame, n: int = 3) -> DataFrame:
    """The highest-ranked ranking rows of each distributor, all ties at the cut kept."""
    w = Window.partitionBy("distributor").orderBy(F.col("total_revenue").desc())
    placed = ranking.filter(F.col("distributor").isNotNull()).withColumn(
        "place", F.rank().over(w).cast("bigint")
    )
    return placed.filter(F.col("place") <= n).select(
        "distributor", "place", "revenue_rank", "title", "release_year", "total_revenue"
    )


def rating_band_revenue(ranking: DataFrame) -> DataFrame:
    """Ranking revenue by whole-point rating band (NULL ratings form their own band)."""
    per = ranking.groupBy(F.floor("imdb_rating").cast("bigint").alias("band")).agg(
        F.count("*").alias("movies"),
        F.sum("total_revenue").cast("decimal(38,0)").alias("total_revenue"),
        F.min("revenue_rank").alias("best_rank"),
    )
    return per.select(
        "band", "movies", "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("movies")).alias("avg_revenue"),
        "best_rank",
    )


def release_to_first_revenue(fact: DataFrame, dim_date: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Days from each movie's stated release date to its first revenue in the data."""
    first = movie_days(fact, dim_movie, dim_date).groupBy("imdb_id").agg(
        F.min("full_date").alias("first_date")
    )
    movie = dim_movie.groupBy("imdb_id").agg(
        F.min("title").alias("title"), F.min("released_date").alias("released_date")
    )
    return first.join(movie.filter(F.col("released_date").isNotNull()), "imdb_id").select(
        "imdb_id", "title", "released_date", "first_date",
        F.datediff("first_date", "released_date").cast("int").alias("days"),
    )


RATING_SOURCES = {"users_score": "Users", "critics_score": "Critics", "press_score": "Press"}


def ratings_pivot(ratings: DataFrame, sources: dict[str, str] | None = None) -> DataFrame:
    """One row per movie with the best 0-100 score of each named rating source."""
    sources = sources or RATING_SOURCES
    cols = [
        F.max(F.when(F.col("rating_source") == name, F.col("rating_score_100"))).alias(alias)
        for alias, name in sources.items()
    ]
    return ratings.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(
        *cols,
        F.count_distinct("rating_source").alias("sources"),
        F.count_if(F.col("rating_score_100").isNull()).alias("unscored"),
    )


def rating_source_summary(ratings: DataFrame) -> DataFrame:
    """Per rating source: ratings, scored ratings, movies and the score range and mean."""
    return ratings.groupBy("rating_source").agg(
        F.count("*").alias("ratings"),
        F.count("rating_score_100").alias("scored"),
        F.count_distinct("imdb_id").alias("movies"),
        F.avg(F.col("rating_score_100").cast("double")).alias("avg_score"),
        F.min("rating_score_100").alias("min_score"),
        F.max("rating_score_100").alias("max_score"),
    )


def box_office_vs_feed(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """The service's box office figure against the revenue the feed carried into gold."""
    feed = facts_with_movies(fact, dim_movie, ["imdb_id"]).groupBy("imdb_id").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("feed_revenue")
    )
    office = dim_movie.groupBy("imdb_id").agg(F.max("box_office").alias("box_office"))
    return feed.join(office.filter(F.col("box_office").isNotNull()), "imdb_id").select(
        "imdb_id", "box_office", "feed_revenue",
        F.when(
            F.col("box_office") != 0,
            F.col("feed_revenue").cast("double") / F.col("box_office").cast("double"),
        ).alias("ratio"),
    )


def weekday_profile(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per day of the week (Sunday 0 .. Saturday 6)."""
    f = fact.join(F.broadcast(dim_date.select("date_key", "day_of_week", "day_name")), "date_key")
    per = f.groupBy("day_of_week", "day_name").agg(
        F.count_distinct("date_key").alias("days"),
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
    )
    return per.select(
        "day_of_week", "day_name", "days", "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("days")).alias("avg_per_day"),
    )


def distributor_year_rollup(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Revenue by distributor and release year, with distributor subtotals (level 1) and a
    grand total (level 2); the level tells a subtotal from a NULL group."""
    f = facts_with_movies(fact, dim_movie, ["distributor", "release_year", "imdb_id"])
    rolled = f.rollup("distributor", "release_year").agg(
        F.grouping_id().alias("gid"),
        F.sum("revenue").cast("decimal(38,0)").alias("total_revenue"),
        F.count_distinct("imdb_id").alias("movies"),
        F.count("*").alias("facts"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        level.alias("level"), "distributor", "release_year", "total_revenue", "movies", "facts"
    )


def revenue_quantiles(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of fact revenue per
    distributor; without any revenue they are NULL.

    Facts are counted per distinct revenue, and those counts per magnitude bucket, which are
    few. The bucket counts tell which buckets hold the wanted positions, and only these are
    sorted, each on its own; no task needs all revenues of a distributor.
    """
    counts = (
        facts_with_movies(fact, dim_movie, ["distributor"])
        .groupBy("distributor", "revenue").agg(F.count("*").alias("n"))
        .withColumn("bucket", magnitude_bucket(F.col("revenue")))
    )
    per = counts.groupBy("distributor").agg(
        F.sum("n").alias("facts"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("n"))).alias("valued"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
    )
    whole = Window.partitionBy("distributor")
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = {"p50": 0.5 * (F.col("valued") - 1), "p90": 0.9 * (F.col("valued") - 1)}
    wanted = F.array(*[end(place).cast("bigint") for place in places.values() for end in (F.floor, F.ceil)])
    buckets = (
        counts.filter("revenue is not null").groupBy("distributor", "bucket").agg(F.sum("n").alias("in_bucket"))
        .withColumns({"first": F.coalesce(F.sum("in_bucket").over(before), F.lit(0)), "valued": F.sum("in_bucket").over(whole)})
        .filter(F.exists(wanted, lambda k: (k >= F.col("first")) & (k < F.col("first") + F.col("in_bucket"))))
        .select(F.col("distributor").alias("of"), F.col("bucket").alias("in"), "first", "valued")
    )
    inside = Window.partitionBy("distributor", "bucket").orderBy("revenue")
    located = counts.join(
        buckets, F.col("distributor").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))
    ).withColumn("last", F.col("first") + F.sum("n").over(inside))

    def value_at(place: F.Column) -> F.Column:
        holds = (place >= F.col("last") - F.col("n")) & (place < F.col("last"))
        return F.max(F.when(holds, F.col("revenue").cast("double")))

    found = located.groupBy(F.col("distributor").alias("of")).agg(*[
        value_at(end(place)).alias(f"{name}_{side}")
        for name, place in places.items()
        for side, end in (("low", F.floor), ("high", F.ceil))
    ])
    return per.join(found, F.col("distributor").eqNullSafe(F.col("of")), "left").select(
        "distributor", "facts",
        *[
            (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (place - F.floor(place))).alias(name)
            for name, place in places.items()
        ],
        "min_revenue", "max_revenue",
    )


def revenue_date_gaps(days: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive days with revenue, per movie."""
    w = Window.partitionBy("imdb_id").orderBy("full_date")
    d = days.select("imdb_id", "full_date", F.lead("full_date").over(w).alias("next_date"))
    gaps = d.filter(F.datediff("next_date", "full_date") > 1)
    return gaps.select(
        "imdb_id",
        F.date_add("full_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "full_date") - 1).cast("int").alias("gap_days"),
    )


def movie_run_summary(days: DataFrame) -> DataFrame:
    """Per movie: first and last day, days with revenue, span, total and the peak day
    (earliest on ties)."""
    per = days.groupBy("imdb_id").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count("*").alias("days_with_revenue"),
        F.sum("day_revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.min_by(
            F.struct("full_date", "day_revenue"),
            F.struct((-F.col("day_revenue")).alias("neg"), F.col("full_date")),
        ).alias("peak"),
    )
    return per.select(
        "imdb_id", "first_date", "last_date", "days_with_revenue",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_days"),
        "total_revenue",
        F.col("peak.full_date").alias("peak_date"),
        F.col("peak.day_revenue").alias("peak_revenue"),
    )


def daily_revenue_anomalies(days: DataFrame, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Movie days more than three population standard deviations from the movie's own
    daily mean, for movies with at least seven days."""
    w = Window.partitionBy("imdb_id")
    x = F.col("day_revenue").cast("double")
    d = days.select(
        "imdb_id", "full_date", "day_revenue",
        F.count("*").over(w).alias("n"),
        F.avg(x).over(w).alias("mean"),
        F.stddev_pop(x).over(w).alias("std"),
    )
    z = (F.col("day_revenue").cast("double") - F.col("mean")) / F.col("std")
    return d.filter(
        (F.col("n") >= min_days) & (F.col("std") > 0)
        & (F.abs(F.col("day_revenue").cast("double") - F.col("mean")) > threshold * F.col("std"))
    ).select("imdb_id", "full_date", "day_revenue", "mean", "std", z.alias("z"))


def decay_rate_per_movie(days: DataFrame, min_points: int = 5) -> DataFrame:
    """Least-squares fit of log daily revenue against days since the first positive day:
    decay per day, half-life and the fit's R squared, for movies with five points."""
    positive = days.filter(F.col("day_revenue") > 0)
    first = F.min("full_date").over(Window.partitionBy("imdb_id"))
    pts = positive.select(
        "imdb_id",
        F.datediff("full_date", first).cast("double").alias("x"),
        F.ln(F.col("day_revenue").cast("double")).alias("y"),
    )
    fit = pts.groupBy("imdb_id").agg(
        F.count("*").alias("points"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
    ).filter((F.col("points") >= min_points) & (F.col("sxx") > 0))
    b = F.col("sxy") / F.col("sxx")
    return fit.select(
        "imdb_id",
        "points",
        (-b).alias("decay_per_day"),
        F.when(b < 0, F.lit(math.log(2)) / (-b)).alias("half_life_days"),
        F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def distributor_leaderboard(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Distributors ranked by the revenue gold carries for them: movies, facts, total,
    share of all revenue and rank (ties share a rank). NULL distributors form one row.
    No step sorts all distributors in one task."""
    f = facts_with_movies(fact, dim_movie, ["distributor", "imdb_id"])
    per = f.groupBy("distributor").agg(
        F.count_distinct("imdb_id").alias("movies"),
        F.count("*").alias("facts"),
        F.sum("revenue").cast("decimal(38,0)").alias("total_revenue"),
    )
    everything = float(f.agg(F.sum("revenue")).first()[0] or 0)
    share = F.col("total_revenue").cast("double") / F.lit(everything) if everything else F.lit(None).cast("double")
    return rank_by(per, "total_revenue", "place").select(
        "place", "distributor", "movies", "facts", "total_revenue", share.alias("share")
    )


def weekly_chart(days: DataFrame, titles: DataFrame) -> DataFrame:
    """Per week (from Monday) and movie with facts in it: its revenue and place by revenue, its
    place in the week just before (null if it had no facts then), its weeks on the chart and its
    revenue so far. Ties share a place and leave a gap."""
    week = F.date_trunc("week", "full_date").cast("date")
    weeks = days.groupBy(week.alias("week_start"), "imdb_id").agg(F.sum("day_revenue").cast(schemas.TOTAL).alias("revenue"))
    placed = weeks.withColumn("place", F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("revenue"))).cast("bigint"))
    own = Window.partitionBy("imdb_id").orderBy("week_start")
    just_before = F.lag("week_start").over(own) == F.date_sub("week_start", 7)
    return placed.join(titles, "imdb_id").select(
        "week_start", "imdb_id", "title", "revenue", "place",
        F.when(just_before, F.lag("place").over(own)).alias("last_place"),
        F.row_number().over(own).cast("bigint").alias("weeks"),
        F.sum("revenue").over(own).cast(schemas.TOTAL).alias("total_to_date"),
    )
