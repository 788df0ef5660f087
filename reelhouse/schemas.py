"""Declared schemas of every layer table.

Tables are fixed: nothing is inferred or evolved. Every field is nullable because the
layers declare no constraints; keys are match conditions, not guarantees.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(ddl: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in ddl])


REVENUE = DecimalType(18, 0)
THEATERS = DecimalType(10, 0)
RATING = DecimalType(3, 1)
SCORE_100 = DecimalType(5, 2)
TOTAL = DecimalType(28, 0)

# Raw inputs ---------------------------------------------------------------

LANDED_FILES = _struct([
    ("file_id", LongType()),
    ("path", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampType()),
])

REVENUE_RECORDS = _struct([
    ("file_id", LongType()),
    ("id", StringType()),
    ("date", StringType()),
    ("title", StringType()),
    ("revenue", StringType()),
    ("theaters", StringType()),
    ("distributor", StringType()),
])

# CSV fields bind by position; the header line is skipped, never trusted.
CSV_FIELDS = ["id", "date", "title", "revenue", "theaters", "distributor"]
CSV_RAW = _struct([(name, StringType()) for name in CSV_FIELDS])

LOOKUP_LOG = _struct([
    ("request_id", LongType()),
    ("run_id", LongType()),
    ("worker", IntegerType()),
    ("seq", IntegerType()),
    ("title", StringType()),
    ("requested_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
])

REFRESH_RUNS = _struct([
    ("run_id", LongType()),
    ("started_at", TimestampType()),
    ("stopped_after", StringType()),
])

# Bronze -------------------------------------------------------------------

BRONZE_REVENUE = _struct([
    ("id", StringType()),
    ("date", DateType()),
    ("title", StringType()),
    ("revenue", REVENUE),
    ("theaters", THEATERS),
    ("distributor", StringType()),
    ("source_file", StringType()),
])

BRONZE_METADATA = _struct([
    ("request_id", LongType()),
    ("run_id", LongType()),
    ("title", StringType()),
    ("imdb_id", StringType()),
    ("response", StringType()),
])

LEDGER = _struct([
    ("path", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampType()),
])

# Records that the typed load rejects: their text, and the fields that failed.
QUARANTINE = _struct([(name, StringType()) for name in ("source_file", *CSV_FIELDS, "reason")])

# Silver -------------------------------------------------------------------

SILVER_REVENUE = _struct([
    ("id", StringType()),
    ("revenue_date", DateType()),
    ("title", StringType()),
    ("title_jk", StringType()),
    ("revenue", REVENUE),
    ("theaters", THEATERS),
    ("distributor", StringType()),
    ("silver_loaded_at", TimestampType()),
])

SILVER_MOVIES = _struct([
    ("title", StringType()),
    ("title_jk", StringType()),
    ("release_year", StringType()),
    ("rated", StringType()),
    ("released_date", DateType()),
    ("runtime", StringType()),
    ("genre", StringType()),
    ("director", StringType()),
    ("writer", StringType()),
    ("actors", StringType()),
    ("plot", StringType()),
    ("language", StringType()),
    ("country", StringType()),
    ("awards", StringType()),
    ("poster_url", StringType()),
    ("metascore", LongType()),
    ("imdb_rating", RATING),
    ("imdb_votes", LongType()),
    ("imdb_id", StringType()),
    ("type", StringType()),
    ("dvd", StringType()),
    ("box_office_raw", StringType()),
    ("box_office", LongType()),
    ("production", StringType()),
    ("website", StringType()),
    ("api_response", StringType()),
    ("silver_loaded_at", TimestampType()),
])

SILVER_RATINGS = _struct([
    ("imdb_id", StringType()),
    ("title", StringType()),
    ("rating_source", StringType()),
    ("rating_value_raw", StringType()),
    ("rating_score_100", SCORE_100),
    ("silver_loaded_at", TimestampType()),
])

# Columns of the enriched view: seven from revenue, then twenty-one from movies.
ENRICHED_REVENUE_COLUMNS = [
    "id", "revenue_date", "title", "title_jk", "revenue", "theaters", "distributor",
]
ENRICHED_MOVIE_COLUMNS = [
    "imdb_id", "release_year", "rated", "released_date", "runtime", "genre", "director",
    "writer", "actors", "plot", "language", "country", "awards", "poster_url", "metascore",
    "imdb_rating", "imdb_votes", "type", "box_office_raw", "box_office", "api_response",
]

# Gold ---------------------------------------------------------------------

DIM_MOVIE = _struct([
    ("movie_key", LongType()),
    ("imdb_id", StringType()),
    ("title", StringType()),
    ("distributor", StringType()),
    ("release_year", StringType()),
    ("rated", StringType()),
    ("released_date", DateType()),
    ("runtime", StringType()),
    ("genre", StringType()),
    ("director", StringType()),
    ("actors", StringType()),
    ("language", StringType()),
    ("country", StringType()),
    ("metascore", LongType()),
    ("imdb_rating", RATING),
    ("imdb_votes", LongType()),
    ("box_office", LongType()),
    ("gold_loaded_at", TimestampType()),
    ("gold_updated_at", TimestampType()),
])

DIM_DATE = _struct([
    ("date_key", LongType()),
    ("full_date", DateType()),
    ("year", LongType()),
    ("quarter", LongType()),
    ("month", LongType()),
    ("month_name", StringType()),
    ("day_of_month", LongType()),
    ("day_of_week", LongType()),
    ("day_name", StringType()),
    ("week_of_year", LongType()),
])

FACT_REVENUE = _struct([
    ("revenue_id", StringType()),
    ("date_key", LongType()),
    ("movie_key", LongType()),
    ("revenue", REVENUE),
    ("theaters", THEATERS),
    ("gold_loaded_at", TimestampType()),
])

RANKING = _struct([
    ("revenue_rank", LongType()),
    ("title", StringType()),
    ("release_year", StringType()),
    ("distributor", StringType()),
    ("genre", StringType()),
    ("director", StringType()),
    ("imdb_rating", RATING),
    ("total_revenue", TOTAL),
    ("avg_daily_revenue", DoubleType()),
    ("best_daily_revenue", REVENUE),
    ("days_in_data", LongType()),
    ("avg_theaters", DoubleType()),
])

RANKING_GROUP = ["title", "release_year", "distributor", "genre", "director", "imdb_rating"]

# Metadata answers ---------------------------------------------------------

# Top-level keys of a movie answer, read as text. Ratings stays raw JSON text here and is
# parsed on its own, so a Ratings value of the wrong shape cannot void the other keys.
ANSWER_KEYS = [
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer", "Actors",
    "Plot", "Language", "Country", "Awards", "Poster", "Ratings", "Metascore", "imdbRating",
    "imdbVotes", "imdbID", "Type", "DVD", "BoxOffice", "Production", "Website", "Response",
    "Error",
]
ANSWER = _struct([(key, StringType()) for key in ANSWER_KEYS])
RATING = _struct([("Source", StringType()), ("Value", StringType())])

# Layer table names as the refresh reports them.
TABLES = {
    "bronze_revenue": BRONZE_REVENUE,
    "bronze_metadata": BRONZE_METADATA,
    "silver_revenue": SILVER_REVENUE,
    "silver_movies": SILVER_MOVIES,
    "silver_ratings": SILVER_RATINGS,
    "dim_movie": DIM_MOVIE,
    "dim_date": DIM_DATE,
    "fact_daily_revenue": FACT_REVENUE,
}
