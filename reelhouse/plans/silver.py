"""Silver layer: cleaned revenue, flattened movies, scored ratings and the enriched view.

Each build takes its whole bronze source and returns only the rows to append: an
insert-only merge against the current target (``None`` for an empty one). Sources are
never deduplicated by key, so two new rows sharing a key both enter. ``keep`` names further
source columns to carry along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import answers as A
from ..functions.text import title_key, trim_spaces
from ..operators.merge import insert_missing


def _stamp(at) -> F.Column:
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def silver_revenue(bronze: DataFrame, tgt: DataFrame | None = None, loaded_at=None, keep: list[str] = ()) -> DataFrame:
    """Revenue rows with a date, title and revenue (zero and negative amounts pass), text
    trimmed of surrounding spaces, the title join key added, ids not yet present inserted.

    NULL ids never match, so such rows are appended on every run; corrections under a
    known id are ignored (first write wins).
    """
    clean = bronze.filter(
        F.col("date").isNotNull() & F.col("title").isNotNull() & F.col("revenue").isNotNull()
    ).select(
        "id",
        F.col("date").alias("revenue_date"),
        trim_spaces(F.col("title")).alias("title"),
        title_key(F.col("title")).alias("title_jk"),
        "revenue",
        "theaters",
        trim_spaces(F.col("distributor")).alias("distributor"),
        _stamp(loaded_at).alias("silver_loaded_at"),
        *keep,
    )
    return insert_missing(clean, tgt, ["id"])


def movie_answers(stored: DataFrame) -> DataFrame:
    """Stored hits whose payload says Response 'True' with an imdbID, parsed once."""
    parsed = stored.withColumn("answer", A.parse_answer(F.col("response")))
    return parsed.filter(
        F.coalesce(
            (F.col("answer.Response") == "True") & F.col("answer.imdbID").isNotNull(),
            F.lit(False),
        )
    )


def silver_movies(stored: DataFrame, tgt: DataFrame | None = None, loaded_at=None, keep: list[str] = ()) -> DataFrame:
    """One typed row per movie answer; movie ids not yet present are inserted.

    Text keys keep 'N/A'; only the release date and the four numbers are parsed. The
    title is the requested one, trimmed of surrounding spaces.
    """
    a = F.col("answer")
    rows = movie_answers(stored).select(
        trim_spaces(F.col("title")).alias("title"),
        title_key(F.col("title")).alias("title_jk"),
        a["Year"].alias("release_year"),
        a["Rated"].alias("rated"),
        A.parse_release_date(a["Released"]).alias("released_date"),
        a["Runtime"].alias("runtime"),
        a["Genre"].alias("genre"),
        a["Director"].alias("director"),
        a["Writer"].alias("writer"),
        a["Actors"].alias("actors"),
        a["Plot"].alias("plot"),
        a["Language"].alias("language"),
        a["Country"].alias("country"),
        a["Awards"].alias("awards"),
        a["Poster"].alias("poster_url"),
        A.parse_whole(a["Metascore"]).alias("metascore"),
        A.parse_number(a["imdbRating"], 3, 1).alias("imdb_rating"),
        A.parse_grouped_number(a["imdbVotes"]).alias("imdb_votes"),
        a["imdbID"].alias("imdb_id"),
        a["Type"].alias("type"),
        a["DVD"].alias("dvd"),
        a["BoxOffice"].alias("box_office_raw"),
        A.parse_currency(a["BoxOffice"]).alias("box_office"),
        a["Production"].alias("production"),
        a["Website"].alias("website"),
        a["Response"].alias("api_response"),
        _stamp(loaded_at).alias("silver_loaded_at"),
        *keep,
    )
    return insert_missing(rows, tgt, ["imdb_id"])


def silver_ratings(stored: DataFrame, tgt: DataFrame | None = None, loaded_at=None, keep: list[str] = ()) -> DataFrame:
    """One row per element of each movie answer's Ratings array, scored on 0-100.

    The title is the payload's Title, not the requested one. A missing, empty or
    non-array Ratings gives no rows; unscored values stay. Later runs insert only unseen
    (imdb_id, rating_source) pairs.
    """
    answers = movie_answers(stored).select(
        F.col("answer.imdbID").alias("imdb_id"),
        F.col("answer.Title").alias("title"),
        A.ratings_array(F.col("answer.Ratings")).alias("ratings"),
        *keep,
    )
    rows = answers.select("imdb_id", "title", F.explode("ratings").alias("r"), *keep).select(
        "imdb_id",
        "title",
        F.col("r.Source").alias("rating_source"),
        F.col("r.Value").alias("rating_value_raw"),
        A.rating_score_100(F.col("r.Value")).alias("rating_score_100"),
        _stamp(loaded_at).alias("silver_loaded_at"),
        *keep,
    )
    return insert_missing(rows, tgt, ["imdb_id", "rating_source"])


def enriched_revenue(revenue: DataFrame, movies: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Silver revenue joined to silver movies on the exact title key.

    A revenue row matching k movie rows appears k times; revenue without a movie is
    absent. The movie side holds one row per answered title, so Spark broadcasts it
    while it is small and falls back to a shuffle join (with adaptive skew splitting of
    hot titles) when it is not.
    """
    r = revenue.select(*schemas.ENRICHED_REVENUE_COLUMNS, *[c for c in keep if c in revenue.columns])
    m = movies.select("title_jk", *schemas.ENRICHED_MOVIE_COLUMNS, *[c for c in keep if c in movies.columns])
    return r.join(m, "title_jk", "inner").select(
        *schemas.ENRICHED_REVENUE_COLUMNS, *schemas.ENRICHED_MOVIE_COLUMNS, *keep
    )
