"""Title matching on made-up titles whose right movie is known."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.functions.text import title_key
from reelhouse.plans import matching


def test_matches_spelling_variants_and_leaves_strangers(spark):
    # Made-up movies and feed titles for the test.
    movies = spark.createDataFrame(
        [("tt1", "The Long Night"), ("tt2", "Another Title Here"), ("tt3", "Completely Different"),
         ("tt5", "The Long Knight"), ("tt6", "Northern Lights Return")],
        "imdb_id string, title string",
    ).withColumn("title_jk", title_key(F.col("title")))
    feed = spark.createDataFrame(
        [(t,) for t in [
            "The Long Night", " the long night", "Another Title Here", "Completely Different",
            "The Long Knight", "Northern Lights Return",
            "The Long Night\t", "Thé Löng Night", "Another  Title Here", "ANOTHER TITLE HERÉ",
            "Totally Unrelated Film", None,
        ]],
        "title string",
    )
    got = {r.title: r.imdb_id for r in matching.title_match_model(feed, movies).collect()}
    assert got.get("The Long Night\t") == "tt1"
    assert got.get("Thé Löng Night") == "tt1"
    assert got.get("Another  Title Here") == "tt2"
    assert got.get("ANOTHER TITLE HERÉ") == "tt2"
    assert "Totally Unrelated Film" not in got
    # Titles that matched a movie by key are not re-matched.
    assert "The Long Night" not in got and " the long night" not in got


def test_finds_misspelt_titles_and_keeps_sequels_apart(spark):
    # Made-up movies; the misspelt ones are typed wrongly on purpose.
    firsts = ["Silver", "Broken", "Hidden", "Golden", "Frozen", "Distant", "Burning", "Quiet"]
    seconds = ["Harbour", "Mountain", "Letters", "Kingdom", "Promise"]
    names = [f"{a} {b}" for a in firsts for b in seconds] + [f"Night Train {n}" for n in (2, 3, 4)]
    movies = spark.createDataFrame([(f"tt{i}", n) for i, n in enumerate(names)], "imdb_id string, title string")
    movies = movies.withColumn("title_jk", title_key(F.col("title")))
    wrong = {n[:4] + "x" + n[5:]: f"tt{i}" for i, n in enumerate(names[:40])}
    strangers = ["Night Train 7", "Summer Rain", "Up", "The Long Way Home"]
    feed = spark.createDataFrame([(t,) for t in [*names, *wrong, *strangers]], "title string")
    rows = matching.title_match_model(feed, movies).collect()
    got = {r.title: r.imdb_id for r in rows}
    assert sum(got.get(t) == i for t, i in wrong.items()) >= 38
    assert not set(got) & set(strangers)
    assert len({round(r.probability, 6) for r in rows}) > 1


def test_without_movies_nothing_matches(spark):
    movies = spark.createDataFrame([], "imdb_id string, title string, title_jk string")
    feed = spark.createDataFrame([("Some Title",)], "title string")
    assert matching.title_match_model(feed, movies).count() == 0
