"""Insert-only consequences, end to end through the landing refresh.

All titles, ids and answers are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from reelhouse.plans import dashboard, gold
from reelhouse.refresh import refresh_landing, table_counts
from reelhouse.warehouse import Warehouse

AT = dt.datetime(2024, 3, 1, 6, 0, 0)
HEADER = "id,date,title,revenue,theaters,distributor\n"


def movie(imdb_id, title):
    return {"Response": "True", "imdbID": imdb_id, "Title": title, "Year": "2024", "Ratings": []}


def fetch_from(answers):
    def fetch(rec):
        body = answers.get(rec["title"], {"Response": "False", "Error": "Movie not found!"})
        return 200, json.dumps(body)

    return fetch


def landing_with(*files):
    root = tempfile.mkdtemp(prefix="landing-")
    for i, text in enumerate(files):
        with open(os.path.join(root, f"takings_{i}.csv"), "w", encoding="utf-8") as f:
            f.write(HEADER + text)
    return root


def add_file(root, name, text):
    with open(os.path.join(root, name), "w", encoding="utf-8") as f:
        f.write(HEADER + text)


def ranking(wh):
    r = gold.movie_ranking(wh.read("fact_daily_revenue"), wh.read("dim_movie"))
    return sorted((x.title, x.total_revenue) for x in r.collect())


def new_wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_two_spellings_fan_out(spark):
    wh = new_wh(spark)
    root = landing_with("s1,2024-01-01,Alpha,100,1,Acme\ns2,2024-01-02,ALPHA,200,1,Acme\n")
    refresh_landing(wh, root, fetch_from({"Alpha": movie("tt1", "Alpha"), "ALPHA": movie("tt1", "Alpha")}), AT, workers=1)
    counts = dict(table_counts(wh))
    assert (counts["silver_movies"], counts["dim_movie"], counts["fact_daily_revenue"]) == (2, 2, 8)
    enriched = spark.table("enriched_revenue").count()
    assert enriched == 4
    assert ranking(wh) == [("ALPHA", Decimal(600)), ("Alpha", Decimal(600))]


def test_alias_in_one_run_counts_twice(spark):
    wh = new_wh(spark)
    root = landing_with("d1,2024-01-01,Delta,100,1,Acme\nd2,2024-01-01,Delta 3D,200,1,Acme\n")
    answers = {"Delta": movie("tt5", "Delta"), "Delta 3D": movie("tt5", "Delta")}
    refresh_landing(wh, root, fetch_from(answers), AT, workers=1)
    assert dict(table_counts(wh))["fact_daily_revenue"] == 4
    assert ranking(wh) == [("Delta", Decimal(300)), ("Delta 3D", Decimal(300))]


def test_alias_in_a_later_run_never_reaches_gold(spark):
    wh = new_wh(spark)
    root = landing_with("d1,2024-01-01,Delta,100,1,Acme\n")
    answers = {"Delta": movie("tt5", "Delta"), "Delta 3D": movie("tt5", "Delta")}
    refresh_landing(wh, root, fetch_from(answers), AT, workers=1)
    add_file(root, "later.csv", "d2,2024-01-02,Delta 3D,200,1,Acme\n")
    refresh_landing(wh, root, fetch_from(answers), AT, workers=1)
    assert wh.count("bronze_metadata") == 2
    assert ranking(wh) == [("Delta", Decimal(100))]


def test_null_id_repeats_every_run(spark):
    wh = new_wh(spark)
    root = landing_with(",2024-01-01,Omega,10,1,Acme\n")
    fetch = fetch_from({"Omega": movie("tt7", "Omega")})
    for _ in range(3):
        refresh_landing(wh, root, fetch, AT, workers=1)
    counts = dict(table_counts(wh))
    assert (counts["silver_revenue"], counts["fact_daily_revenue"]) == (3, 6)


def test_repeated_id_in_one_batch_is_kept_twice(spark):
    wh = new_wh(spark)
    root = landing_with("x1,2024-01-01,Omega,10,1,Acme\nx1,2024-01-02,Omega,20,1,Acme\n")
    refresh_landing(wh, root, fetch_from({"Omega": movie("tt7", "Omega")}), AT, workers=1)
    counts = dict(table_counts(wh))
    assert (counts["silver_revenue"], counts["fact_daily_revenue"]) == (2, 2)


def test_empty_landing_area(spark):
    wh = new_wh(spark)
    refresh_landing(wh, tempfile.mkdtemp(prefix="landing-"), fetch_from({}), AT, workers=1)
    assert all(n == 0 for _, n in table_counts(wh))
    kpis = dashboard.ranking_kpis(spark.table("movie_ranking")).first()
    assert (kpis.movies, kpis.total_revenue_text, kpis.avg_imdb_rating) == (0, "$0", None)
