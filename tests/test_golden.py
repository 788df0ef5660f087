"""End-to-end: a small CSV landing area and a stubbed metadata service through every layer.

All titles, ids and answers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from reelhouse.operators import lookup
from reelhouse.plans import dashboard, gold
from reelhouse.refresh import refresh_landing, table_counts
from reelhouse.warehouse import Warehouse

GOLDEN_CSV = """id,date,title,revenue,theaters,distributor
r1,2023-12-31,Alpha,100,10,Zeta
r2,2024-01-01,Alpha,200,," Acme "
r3,2024-01-01,"Beta, Two",300,30,Zeta
r4,2024-01-02,Gamma,50,5,NULL
r5,2024-02-29,Unknown,999,9,Acme
r6,2024-01-02,Gamma,null,5,Acme
r7,not-a-date,Alpha,1,1,Acme
r8,2024-01-02,,70,7,Acme
"""

ANSWERS = {
    "Alpha": {
        "Response": "True", "imdbID": "tt1", "Title": "The Alpha", "Year": "2023",
        "Released": "29 Dec 2023", "Genre": "Drama, War", "Director": "A. Reel",
        "Metascore": "74", "imdbRating": "7.5", "imdbVotes": "1,234", "BoxOffice": "$1,000,000",
        "Ratings": [
            {"Source": "Users", "Value": "7.5/10"},
            {"Source": "Critics", "Value": "91%"},
            {"Source": "Press", "Value": "74/100"},
        ],
    },
    "Beta, Two": {
        "Response": "True", "imdbID": "tt2", "Title": "Beta, Two", "Year": "2024",
        "imdbRating": "8.0", "Ratings": [{"Source": "Users", "Value": "8.0/10"}],
    },
    "Gamma": {
        "Response": "True", "imdbID": "tt3", "Title": "Gamma", "Year": "2024",
        "Released": "N/A", "Director": "N/A", "imdbRating": "N/A", "BoxOffice": "N/A",
        "Ratings": [],
    },
    "Unknown": {"Response": "False", "Error": "Movie not found!"},
}

RUN_AT = dt.datetime(2024, 3, 1, 6, 0, 0)


def stub_fetch(answers):
    def fetch(rec):
        body = answers.get(rec["title"])
        return (200, json.dumps(body)) if body is not None else (404, "")

    return fetch


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(root, "takings_20240301.csv"), "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    return root


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))


def ranking_rows(wh):
    r = gold.movie_ranking(wh.read("fact_daily_revenue"), wh.read("dim_movie"))
    return [
        (x.revenue_rank, x.title, x.distributor, x.total_revenue, x.avg_daily_revenue,
         x.best_daily_revenue, x.days_in_data, x.avg_theaters)
        for x in r.collect()
    ]


def test_golden_refresh(spark, landing, warehouse):
    refresh_landing(warehouse, landing, stub_fetch(ANSWERS), RUN_AT, workers=1)
    counts = dict(table_counts(warehouse))
    assert counts == {
        "bronze_revenue": 7, "bronze_metadata": 3, "silver_revenue": 5, "silver_movies": 3,
        "silver_ratings": 4, "dim_movie": 3, "dim_date": 3, "fact_daily_revenue": 4,
    }
    assert warehouse.count("lookup_log") == 4
    assert ranking_rows(warehouse) == [
        (1, "Alpha", "Acme", Decimal(300), 150.0, Decimal(200), 2, 10.0),
        (1, "Beta, Two", "Zeta", Decimal(300), 300.0, Decimal(300), 1, 30.0),
        (3, "Gamma", None, Decimal(50), 50.0, Decimal(50), 1, 5.0),
    ]
    ranking = spark.table("movie_ranking")
    assert [r.distributor for r in dashboard.distributor_options(ranking).collect()] == ["Acme", "Zeta"]
    all_kpis = dashboard.ranking_kpis(ranking).first()
    assert (all_kpis.movies, all_kpis.total_revenue_text, all_kpis.avg_imdb_rating) == (3, "$650", 7.75)
    zeta = dashboard.ranking_kpis(ranking, "Zeta").first()
    assert (zeta.movies, zeta.total_revenue_text, zeta.avg_imdb_rating) == (1, "$300", 8.0)
    assert [r.title for r in dashboard.top_movies(ranking, n=2).collect()] == ["Alpha", "Beta, Two"]


def test_rerun_changes_nothing_but_asks_again_for_misses(spark, landing, warehouse):
    fetch = stub_fetch(ANSWERS)
    refresh_landing(warehouse, landing, fetch, RUN_AT, workers=1)
    before = dict(table_counts(warehouse))
    refresh_landing(warehouse, landing, fetch, RUN_AT, workers=1)
    assert dict(table_counts(warehouse)) == before
    # Only the miss is asked again.
    assert warehouse.count("lookup_log") == 5


def test_late_metadata_back_fills_revenue(spark, landing, warehouse):
    answers = dict(ANSWERS)
    refresh_landing(warehouse, landing, stub_fetch(answers), RUN_AT, workers=1)
    answers["Unknown"] = {"Response": "True", "imdbID": "tt9", "Title": "Unknown", "Ratings": []}
    refresh_landing(warehouse, landing, stub_fetch(answers), RUN_AT, workers=1)
    rows = ranking_rows(warehouse)
    assert rows[0][1:4] == ("Unknown", "Acme", Decimal(999))
    dates = {r.date_key for r in warehouse.read("dim_date").collect()}
    assert 20240229 in dates


def test_correction_under_known_id_is_ignored(spark, landing, warehouse):
    fetch = stub_fetch(ANSWERS)
    refresh_landing(warehouse, landing, fetch, RUN_AT, workers=1)
    with open(os.path.join(landing, "takings_20240302.csv"), "w", encoding="utf-8") as f:
        f.write("id,date,title,revenue,theaters,distributor\nr1,2023-12-31,Alpha,500,10,Zeta\n")
    refresh_landing(warehouse, landing, fetch, RUN_AT, workers=1)
    assert warehouse.count("bronze_revenue") == 8
    assert warehouse.count("silver_revenue") == 5
    assert ranking_rows(warehouse)[0][3] == Decimal(300)


def test_overwritten_file_loads_again(spark, landing, warehouse):
    fetch = stub_fetch(ANSWERS)
    refresh_landing(warehouse, landing, fetch, RUN_AT, workers=1)
    path = os.path.join(landing, "takings_20240301.csv")
    with open(path, "a", encoding="utf-8") as f:
        f.write("r9,2024-01-03,Alpha,40,4,Zeta\n")
    os.utime(path, (1_800_000_000, 1_800_000_000))
    refresh_landing(warehouse, landing, fetch, RUN_AT, workers=1)
    assert warehouse.count("bronze_revenue") == 15
    assert warehouse.count("silver_revenue") == 6
    assert warehouse.count("fact_daily_revenue") == 5


def test_quota_stops_the_worker(spark, landing, warehouse):
    # One worker in title order: Alpha hit, "Beta, Two" miss, Gamma quota, Unknown never asked.
    answers = dict(ANSWERS)
    answers["Beta, Two"] = {"Response": "False", "Error": "Movie not found!"}
    answers["Gamma"] = {"Response": "False", "Error": "Request LIMIT reached!"}
    answers["Unknown"] = {"Response": "True", "imdbID": "tt9", "Title": "Unknown"}
    refresh_landing(warehouse, landing, stub_fetch(answers), RUN_AT, workers=1)
    log = {r.title: r.status for r in warehouse.read("lookup_log").collect()}
    assert set(log) == {"Alpha", "Beta, Two", "Gamma"}
    assert warehouse.count("bronze_metadata") == 1
    assert warehouse.count("fact_daily_revenue") == 2


def test_outcome_rules_match_spark():
    assert lookup.outcome_of(429, "x") == "stopped"
    assert lookup.outcome_of(None, None) == "error"
    assert lookup.outcome_of(500, "<html>") == "error"
    assert lookup.outcome_of(200, '{"Response": "True"}') == "hit"
    assert lookup.outcome_of(200, '{"Response": "False", "Error": "Too Many Requests"}') == "quota"
    assert lookup.outcome_of(200, '{"Response": "False"}') == "skipped"
