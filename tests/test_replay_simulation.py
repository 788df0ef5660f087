"""The run-by-run replay against an independent simulation in DuckDB.

The simulation keeps the layer tables as DuckDB tables and applies each scheduled run
with insert-only statements (NOT EXISTS on the key, so NULL keys never match), honouring
where each run stopped; the Spark replay must report the same row counts after every run.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

from reelhouse import refresh
from reelhouse.plans import star_sql
from reelhouse.sources import feed
from reelhouse.warehouse import Warehouse

# A subset of the schedule with runs that stopped after load, lookup and silver.
RUNS = "run_id <= 4 OR run_id IN (10, 11, 35, 36, 43, 44, 60)"

def simulate(folder: str, runs: str, resume: bool = False) -> dict[tuple[int, str], int]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("landed_files", "revenue_records", "lookup_log", "refresh_runs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    con.execute(f"CREATE TABLE all_accepted AS {star_sql.STAR_CTES} SELECT * FROM accepted")
    con.execute(f"CREATE TABLE all_hits AS {star_sql.STAR_CTES} SELECT * FROM bronze_metadata")
    con.execute("CREATE TABLE ledger (path VARCHAR, size_bytes BIGINT, modified_at TIMESTAMPTZ)")
    con.execute("CREATE TABLE bronze_revenue AS SELECT * FROM all_accepted LIMIT 0")
    con.execute("CREATE TABLE bronze_metadata AS SELECT * FROM all_hits LIMIT 0")
    con.execute("CREATE TABLE silver_revenue (id VARCHAR, revenue_date DATE, title VARCHAR, title_jk VARCHAR, revenue DECIMAL(18,0))")
    con.execute("CREATE TABLE silver_movies (title_jk VARCHAR, imdb_id VARCHAR)")
    con.execute("CREATE TABLE silver_ratings (imdb_id VARCHAR, rating_source VARCHAR)")
    con.execute("CREATE TABLE dim_movie (imdb_id VARCHAR)")
    con.execute("CREATE TABLE dim_date (full_date DATE)")
    con.execute("CREATE TABLE fact (revenue_id VARCHAR)")
    schedule = con.execute(
        f"SELECT run_id, started_at, stopped_after FROM refresh_runs WHERE {runs} ORDER BY run_id"
    ).fetchall()

    def one_pass(run_id, started_at, stop):
        new = f"""SELECT * FROM landed_files f WHERE f.modified_at < TIMESTAMPTZ '{started_at.isoformat()}'
                  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.path = f.path
                                  AND l.size_bytes = f.size_bytes AND l.modified_at = f.modified_at)"""
        con.execute(f"CREATE TEMP TABLE new_versions AS {new}")
        con.execute("INSERT INTO bronze_revenue SELECT a.* FROM all_accepted a WHERE a.file_id IN (SELECT file_id FROM new_versions)")
        con.execute("INSERT INTO ledger SELECT path, size_bytes, modified_at FROM new_versions")
        con.execute("DROP TABLE new_versions")
        if stop == "load":
            return
        con.execute(f"""INSERT INTO bronze_metadata SELECT * FROM all_hits h WHERE h.run_id = {run_id}
                        AND NOT EXISTS (SELECT 1 FROM bronze_metadata b WHERE b.request_id = h.request_id)""")
        if stop == "lookup":
            return
        con.execute("""INSERT INTO silver_revenue
            SELECT id, date, trim(title, ' '), upper(trim(title, ' ')), revenue FROM bronze_revenue r
            WHERE date IS NOT NULL AND title IS NOT NULL AND revenue IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM silver_revenue s WHERE s.id = r.id)""")
        movies = """SELECT upper(trim(title, ' ')) AS title_jk, json_extract_string(response, '$.imdbID') AS imdb_id,
                           response FROM bronze_metadata
                    WHERE json_extract_string(response, '$.Response') = 'True'
                      AND json_extract_string(response, '$.imdbID') IS NOT NULL"""
        con.execute(f"""INSERT INTO silver_ratings
            SELECT m.imdb_id, json_extract_string(e.value, '$.Source') FROM ({movies}) m,
                   json_each(json_extract(m.response, '$.Ratings')) e
            WHERE json_type(m.response, '$.Ratings') = 'ARRAY'
              AND NOT EXISTS (SELECT 1 FROM silver_ratings s WHERE s.imdb_id = m.imdb_id
                              AND s.rating_source = json_extract_string(e.value, '$.Source'))""")
        con.execute(f"""INSERT INTO silver_movies SELECT title_jk, imdb_id FROM ({movies}) m
            WHERE NOT EXISTS (SELECT 1 FROM silver_movies s WHERE s.imdb_id = m.imdb_id)""")
        if stop == "silver":
            return
        con.execute("""INSERT INTO dim_movie SELECT imdb_id FROM silver_movies m
            WHERE NOT EXISTS (SELECT 1 FROM dim_movie d WHERE d.imdb_id = m.imdb_id)""")
        con.execute("""INSERT INTO dim_date SELECT DISTINCT r.revenue_date FROM silver_revenue r
            JOIN silver_movies m ON r.title_jk = m.title_jk
            WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.full_date = r.revenue_date)""")
        con.execute("""INSERT INTO fact SELECT r.id FROM silver_revenue r
            JOIN silver_movies m ON r.title_jk = m.title_jk
            JOIN dim_date dd ON dd.full_date = r.revenue_date
            JOIN dim_movie dm ON dm.imdb_id = m.imdb_id
            WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.revenue_id = r.id)""")

    out = {}
    tables = {
        "bronze_revenue": "bronze_revenue", "bronze_metadata": "bronze_metadata",
        "silver_revenue": "silver_revenue", "silver_movies": "silver_movies",
        "silver_ratings": "silver_ratings", "dim_movie": "dim_movie", "dim_date": "dim_date",
        "fact_daily_revenue": "fact",
    }
    for run_id, started_at, stopped_after in schedule:
        one_pass(run_id, started_at, stopped_after)
        if resume and stopped_after is not None:
            one_pass(run_id, started_at, None)
        for name, table in tables.items():
            out[(run_id, name)] = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    return out


def test_replay_matches_simulation(spark, data_root):
    folder = os.path.join(data_root, "odd")
    runs = feed.refresh_runs(spark, folder).filter(RUNS)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    inputs = (feed.landed_files(spark, folder), feed.revenue_records(spark, folder), feed.lookup_log(spark, folder))
    got = {(r.run_id, r.table_name): r.row_count for r in refresh.refresh_per_run(spark, wh, *inputs, runs).collect()}
    assert got == simulate(folder, RUNS)


def test_resumed_replay_matches_simulation(spark, data_root):
    folder = os.path.join(data_root, "odd")
    runs = feed.refresh_runs(spark, folder).filter(RUNS)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    inputs = (feed.landed_files(spark, folder), feed.revenue_records(spark, folder), feed.lookup_log(spark, folder))
    got = {(r.run_id, r.table_name): r.row_count
           for r in refresh.refresh_per_run(spark, wh, *inputs, runs, resume_stopped=True).collect()}
    assert got == simulate(folder, RUNS, resume=True)
