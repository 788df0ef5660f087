"""Gold layer: the movie and date dimensions, the daily revenue fact and the ranking.

Builds rescan their whole silver inputs and append only unseen keys, so revenue whose
movie arrives late is back-filled by the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import calendar_attributes
from ..operators.merge import assign_surrogate_keys, insert_missing
from ..operators.ordering import rank_by

MOVIE_COPY_COLUMNS = [
    "imdb_id", "title", "release_year", "rated", "released_date", "runtime", "genre",
    "director", "actors", "language", "country", "metascore", "imdb_rating", "imdb_votes",
    "box_office",
]
MOVIE_KEY_ORDER = ["imdb_id", "title", "distributor", *MOVIE_COPY_COLUMNS[2:]]


def _stamp(at) -> F.Column:
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def distributor_per_title(revenue: DataFrame) -> DataFrame:
    """Smallest non-NULL distributor (binary order) per title key, with the number of
    distinct names and of rows. Aggregated map-side, so a hot title is pre-reduced in
    every task before the shuffle."""
    return revenue.groupBy("title_jk").agg(
        F.min("distributor").alias("distributor"),
        F.count_distinct("distributor").alias("names"),
        F.count("*").alias("records"),
    )


def dim_movie(
    movies: DataFrame,
    revenue: DataFrame,
    tgt: DataFrame | None = None,
    loaded_at=None,
    max_key: int | None = None,
) -> DataFrame:
    """New movie dimension rows: every silver movie with an imdb_id not yet present, its
    title key's distributor and a new surrogate key above all existing ones.

    A movie's distributor is frozen at first load because known imdb_ids are never
    re-inserted. ``max_key`` is the largest key in the target; when not given it is read
    from ``tgt`` with one scalar aggregate.
    """
    dist = distributor_per_title(revenue).select("title_jk", "distributor")
    rows = (
        movies.filter(F.col("imdb_id").isNotNull())
        .join(dist, "title_jk", "left")
        .select(*MOVIE_COPY_COLUMNS[:2], "distributor", *MOVIE_COPY_COLUMNS[2:])
    )
    new_rows = insert_missing(rows, tgt, ["imdb_id"])
    if max_key is None:
        max_key = (tgt.agg(F.max("movie_key")).first()[0] or 0) if tgt is not None else 0
    keyed = assign_surrogate_keys(
        new_rows, max_key, "movie_key", [F.col(c).asc_nulls_last() for c in MOVIE_KEY_ORDER]
    )
    stamp = _stamp(loaded_at)
    return keyed.select(
        "movie_key",
        *[c for c in schemas.DIM_MOVIE.fieldNames() if c not in ("movie_key", "gold_loaded_at", "gold_updated_at")],
        stamp.alias("gold_loaded_at"),
        stamp.alias("gold_updated_at"),
    )


def dim_movie_in_passes(movies: DataFrame, revenue: DataFrame) -> DataFrame:
    """The movie dimension that a sequence of ``dim_movie`` builds leaves, with ``pass``, the
    build that added the row.

    ``movies`` and ``revenue`` hold in ``pass`` the first build that sees the row. A movie has
    the distributor its title had in its own build, and keys follow the order of the builds.
    """
    named = revenue.groupBy("title_jk", F.col("pass").alias("seen")).agg(F.min("distributor").alias("name"))
    # At most one row per title and build on either side.
    frozen = movies.select("title_jk", "pass").distinct().join(named, "title_jk").filter("seen <= pass").groupBy(
        "title_jk", "pass"
    ).agg(F.min("name").alias("distributor"))
    rows = movies.filter(F.col("imdb_id").isNotNull()).join(frozen, ["title_jk", "pass"], "left").select(
        *MOVIE_COPY_COLUMNS, "distributor", "pass"
    )
    order = [F.col("pass"), *[F.col(c).asc_nulls_last() for c in MOVIE_KEY_ORDER]]
    stamp = _stamp(None)
    return assign_surrogate_keys(rows, 0, "movie_key", order).withColumns({"gold_loaded_at": stamp, "gold_updated_at": stamp})


def enriched_dates(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct revenue dates that have enriched revenue with a movie id.

    Equivalent to the dates of the enriched view, but computed as a semi join on the
    distinct (title key, date) pairs, so no fan-out is ever built just to be collapsed.
    """
    keyed = movies.filter(F.col("imdb_id").isNotNull()).select("title_jk").distinct()
    pairs = revenue.select("title_jk", "revenue_date").distinct()
    return pairs.join(keyed, "title_jk", "left_semi").select("revenue_date").distinct()


def dim_date(dates: DataFrame, tgt: DataFrame | None = None) -> DataFrame:
    """Sparse date dimension rows for dates not yet present (gaps stay)."""
    rows = dates.select(*calendar_attributes(F.col("revenue_date")).values())
    named = rows.toDF(*schemas.DIM_DATE.fieldNames())
    return insert_missing(named, tgt, ["date_key"])


def dim_date_in_passes(movies: DataFrame, revenue: DataFrame) -> DataFrame:
    """The date dimension that a sequence of builds leaves: a date enters with its first revenue
    whose movie is known. ``pass`` is as in ``dim_movie_in_passes``."""
    keyed = movies.filter(F.col("imdb_id").isNotNull()).groupBy("title_jk").agg(F.min("pass").alias("movie_pass"))
    pairs = revenue.groupBy("title_jk", "revenue_date").agg(F.min("pass").alias("revenue_pass"))
    entered = F.min(F.greatest("movie_pass", "revenue_pass")).alias("pass")
    dates = pairs.join(keyed, "title_jk").groupBy("revenue_date").agg(entered)
    return dates.select(
        *[c.alias(name) for name, c in calendar_attributes(F.col("revenue_date")).items()], "pass"
    )


def fact_daily_revenue(
    enriched: DataFrame,
    dates: DataFrame,
    movies: DataFrame,
    tgt: DataFrame | None = None,
    loaded_at=None,
    keep: list[str] = (),
) -> DataFrame:
    """Fact rows keyed to the date and movie dimensions as they stand after this run, with
    the columns ``keep`` of ``enriched``.

    Every match counts: an enriched row whose imdb_id has k dimension rows gives k facts.
    The date dimension holds one row per calendar day with revenue, a size bounded by the
    calendar, so it is broadcast.
    """
    e = enriched.filter(F.col("imdb_id").isNotNull()).select(
        "id", "revenue_date", "imdb_id", "revenue", "theaters", *keep
    )
    d = F.broadcast(dates.select(F.col("full_date").alias("revenue_date"), "date_key"))
    m = movies.select("imdb_id", "movie_key")
    rows = e.join(d, "revenue_date", "inner").join(m, "imdb_id", "inner").select(
        F.col("id").alias("revenue_id"),
        "date_key",
        "movie_key",
        "revenue",
        "theaters",
        _stamp(loaded_at).alias("gold_loaded_at"),
        *keep,
    )
    return insert_missing(rows, tgt, ["revenue_id"])


def movie_stats(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Per group of six movie attributes: totals, averages per fact row, best day, days
    in data and mean theaters. Different movies with equal attributes merge."""
    m = movies.select("movie_key", *schemas.RANKING_GROUP)
    joined = fact.select("movie_key", "date_key", "revenue", "theaters").join(
        m, "movie_key", "inner"
    )
    return joined.groupBy(*schemas.RANKING_GROUP).agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        (F.sum("revenue").cast("double") / F.count("*")).alias("avg_daily_revenue"),
        F.max("revenue").alias("best_daily_revenue"),
        F.count_distinct("date_key").alias("days_in_data"),
        (F.sum("theaters").cast("double") / F.count("theaters")).alias("avg_theaters"),
    )


def rank_order() -> list[F.Column]:
    """Ranking order: rank, then the six attributes ascending with NULLs last."""
    return [F.col("revenue_rank").asc()] + [F.col(c).asc_nulls_last() for c in schemas.RANKING_GROUP]


def ranked(stats: DataFrame) -> DataFrame:
    """The ranking of ``movie_stats``: rank = 1 + number of groups with a larger total (ties
    share a rank and leave a gap), ordered by rank then the six attributes, NULLs last.

    ``stats`` is read three times, so pass a saved table where the facts are many.
    """
    rows = rank_by(stats, "total_revenue", "revenue_rank")
    return rows.select(*schemas.RANKING.fieldNames()).orderBy(*rank_order())


def movie_ranking(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """The ranking as a lazy plan over the tables, which a view needs."""
    return ranked(movie_stats(fact, movies))


def star_integrity_check(fact: DataFrame, dates: DataFrame, movies: DataFrame) -> DataFrame:
    """(check_name, value): facts without a date or movie row, keys held by several movie
    rows, and what the ranking's totals miss of the facts' revenue. All are 0 in a sound
    star, except for repeated_imdb_ids: a title spelled several ways has as many movie rows.
    """

    def orphans(name: str, key: str, dimension: DataFrame) -> DataFrame:
        return fact.join(dimension.select(key), key, "left_anti").agg(F.count("*").alias("value")).withColumn("check_name", F.lit(name))

    def repeated(name: str, key: str) -> DataFrame:
        rows = movies.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
        return rows.agg(F.count("*").alias("value")).withColumn("check_name", F.lit(name))

    totals = fact.select(F.col("revenue").cast(schemas.TOTAL).alias("part")).unionByName(
        movie_stats(fact, movies).select((-F.col("total_revenue")).alias("part"))
    )
    difference = totals.agg(F.coalesce(F.sum("part"), F.lit(0)).alias("value")).withColumn(
        "check_name", F.lit("fact_minus_ranking_total")
    )
    checks = [
        orphans("fact_orphan_dates", "date_key", dates),
        orphans("fact_orphan_movies", "movie_key", movies),
        repeated("repeated_movie_keys", "movie_key"),
        repeated("repeated_imdb_ids", "imdb_id"),
        difference,
    ]
    rows = [c.select("check_name", F.col("value").cast("decimal(38,0)").alias("value")) for c in checks]
    return reduce(DataFrame.unionByName, rows)
