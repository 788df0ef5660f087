"""Matching feed titles that found no movie to known movies.

Known movies are the silver movie rows; a raw feed title "did match" when its title key
equals a movie's key. Candidates pair a title with movies whose normal form (accents, case
and white space folded, see ``titles.fuzzy_norm``) is within two edits, found with the same
pigeonhole join as the fuzzy clusters. A logistic regression tells which candidates are the
same movie. It learns from the titles that did match: misspelt copies of them are right
pairs; other movies within two edits, and their neighbours in the alphabet, are wrong ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import title_key
from ..operators.ordering import number_rows
from ..session import checkpoint_root
from .titles import MAX_EDITS, fuzzy_norm, index_keys, probe_keys, sharing_a_key, with_keys

FEATURES = ["norm_distance", "length_gap", "digits_differ", "starts_differ"]


def _candidates(titles: DataFrame, movies: DataFrame) -> DataFrame:
    """(title, key, norm, imdb_id, movie_key, movie_norm) pairs within two edits."""
    index = with_keys(movies.select("imdb_id", "movie_key", "movie_norm"), index_keys(F.col("movie_norm")))
    probe = with_keys(titles.select("title", "key", "norm"), probe_keys(F.col("norm"), shortest=1))
    return sharing_a_key(index, probe).filter(F.levenshtein("norm", "movie_norm", MAX_EDITS) >= 0).distinct()


def _features(pairs: DataFrame) -> DataFrame:
    a, b = F.col("norm"), F.col("movie_norm")
    longest = F.greatest(F.length(a), F.length(b), F.lit(1))
    digits = [F.regexp_replace(x, "[^0-9]", "") for x in (a, b)]
    rows = pairs.withColumns({
        "norm_distance": F.levenshtein(a, b).cast("double") / longest,
        "length_gap": F.abs(F.length(a) - F.length(b)).cast("double") / longest,
        "digits_differ": (digits[0] != digits[1]).cast("double"),
        "starts_differ": (F.left(a, F.lit(1)) != F.left(b, F.lit(1))).cast("double"),
    })
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _misspelt(movies: DataFrame) -> DataFrame:
    """Right pairs: each movie's normal form with itself and with a letter lost, doubled,
    replaced, and swapped with the next, at places drawn from a hash of the title."""
    norm = F.col("movie_norm")

    def at(seed: int) -> F.Column:
        return (F.pmod(F.xxhash64(norm, F.lit(seed)), F.length(norm)) + 1).cast("int")

    def typo(seed: int, middle, skipped: int) -> F.Column:
        p = at(seed)
        return F.concat(F.substr(norm, F.lit(1), p - 1), middle(p), F.substr(norm, p + skipped))

    def letter(p: F.Column) -> F.Column:
        return F.substr(norm, p, F.lit(1))

    forms = F.array(
        norm,
        typo(1, lambda p: F.lit(""), 1),
        typo(2, lambda p: F.concat(letter(p), letter(p)), 1),
        typo(3, lambda p: F.char(F.lit(97) + F.pmod(F.xxhash64(norm), F.lit(26))), 1),
        typo(4, lambda p: F.concat(letter(p + 1), letter(p)), 2),
    )
    return movies.filter(F.length(norm) > 1).select("movie_norm", F.explode(forms).alias("norm"), F.lit(1.0).alias("label"))


def _neighbours(movies: DataFrame) -> DataFrame:
    """Wrong pairs: different movies that follow each other in the alphabet."""
    names = movies.groupBy("movie_norm").agg(F.min("imdb_id").alias("imdb_id"))
    placed = number_rows(names, [F.col("movie_norm")], "place")
    later = placed.select(F.col("movie_norm").alias("norm"), F.col("imdb_id").alias("later_id"), F.col("place").alias("later"))
    steps = placed.withColumn("later", F.explode(F.array(F.col("place") + 1, F.col("place") + 2)))
    return steps.join(later, "later").filter("imdb_id <> later_id").select("movie_norm", "norm", F.lit(0.0).alias("label"))


def title_match_model(bronze_revenue: DataFrame, movies: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Best movie for each raw title whose key matches no movie: (title, title_key,
    imdb_id, movie_title_key, probability). Titles without a candidate of at least
    ``threshold`` are left out; with fewer than two known movies there is nothing to learn
    from, and no title is matched."""
    checkpoint_root(bronze_revenue.sparkSession)
    known = (
        movies.filter(F.col("imdb_id").isNotNull() & F.col("title").isNotNull())
        .select("imdb_id", F.col("title_jk").alias("movie_key"), fuzzy_norm(F.col("title")).alias("movie_norm"))
        .distinct().checkpoint()
    )
    titles = (
        bronze_revenue.filter(F.col("title").isNotNull()).select("title").distinct()
        .withColumns({"key": title_key(F.col("title")), "norm": fuzzy_norm(F.col("title"))})
    )
    pairs = _candidates(titles, known).checkpoint()
    # A matched title's candidate is wrong when it names a movie that its own key doesn't.
    own = known.select(F.col("movie_key").alias("key"), "imdb_id").distinct()
    matched = own.select("key").distinct()
    mistaken = pairs.join(matched, "key", "left_semi").join(own, ["key", "imdb_id"], "left_anti").select(
        "movie_norm", "norm", F.lit(0.0).alias("label")
    )
    examples = _misspelt(known).unionByName(_neighbours(known)).unionByName(mistaken).distinct().checkpoint()
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    scored = _features(pairs.join(matched, "key", "left_anti"))
    if len(sizes) < 2:
        scored = scored.filter("false").withColumn("score", F.lit(0.0))
    else:
        # Both classes weigh the same, whatever their sizes.
        weight = F.when(F.col("label") == 1.0, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
        regression = LogisticRegression(weightCol="weight", regParam=0.001)
        model = regression.fit(_features(examples).withColumn("weight", weight))
        scored = model.transform(scored).withColumn("score", vector_to_array("probability")[1])
    best = Window.partitionBy("title").orderBy(F.col("score").desc(), "imdb_id", "movie_key")
    return scored.filter(F.col("score") >= threshold).withColumn("rank", F.row_number().over(best)).filter(
        "rank = 1"
    ).select(
        "title", F.col("key").alias("title_key"), "imdb_id", F.col("movie_key").alias("movie_title_key"),
        F.col("score").alias("probability"),
    )
