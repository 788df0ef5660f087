"""What the schedule says each refresh added, against refreshes that were really run."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reelhouse import refresh, schemas
from reelhouse.plans.refresh_history import revenue_added_per_refresh, version_runs
from reelhouse.sources import feed
from reelhouse.warehouse import Warehouse

from .test_refresh import inputs


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_same_as_running_the_schedule(spark, folder, request):
    path = request.getfixturevalue(folder)
    # Some of the weekly runs, with one stop after each stage; the stops are made up for the test.
    stops = F.create_map(*[F.lit(x) for pair in {16: "silver", 24: "load", 32: "lookup"}.items() for x in pair])
    runs = feed.refresh_runs(spark, path).filter("run_id % 8 = 0 and run_id <= 40").withColumn("stopped_after", stops[F.col("run_id").cast("int")])
    files, records, log = inputs(spark, path)
    log = log.withColumn("run_id", F.ceil(F.col("run_id") / 8) * 8)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    refresh.refresh_per_run(spark, wh, files, records, log, runs)

    movies = wh.read("dim_movie").select("movie_key", "imdb_id")
    silver_run, totals, expected = {}, defaultdict(int), []
    for (run,) in runs.orderBy("run_id").select("run_id").collect():
        batch = f"{run:06d}"
        if wh.stage_done(batch, "silver"):
            for (key,) in wh.read_batch("silver_revenue", batch).select("id").collect():
                silver_run.setdefault(key, run)
        if not wh.stage_done(batch, "gold"):
            continue
        added = defaultdict(lambda: [0, 0, 0, 0])
        for r in wh.read_batch("fact_daily_revenue", batch).join(movies, "movie_key").collect():
            sums = added[r.imdb_id]
            sums[0] += 1
            sums[1] += r.revenue
            sums[2] += r.revenue if r.revenue_id is None else 0
            sums[3] += r.revenue if r.revenue_id is not None and silver_run[r.revenue_id] < run else 0
        for imdb_id, sums in added.items():
            totals[imdb_id] += sums[1]
            expected.append((run, imdb_id, *sums, totals[imdb_id]))
    got = [tuple(r) for r in revenue_added_per_refresh(files, records, log, runs).collect()]
    assert len(expected) > 20
    assert sorted(got) == sorted(expected)


def test_schedule_is_searched_per_file_version(spark):
    """Each version's first silver and gold run, on a schedule made up for the test."""
    at = [datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 8, 15, 22)]
    schedule = [(1, at[0], None), (2, at[1], "load"), (3, at[2], "silver"), (4, at[3], None), (5, at[3] + timedelta(7), "silver")]
    landed = [(1, at[0] - timedelta(1)), (2, at[0]), (3, at[2]), (4, at[3]), (5, at[3] + timedelta(7))]
    files = spark.createDataFrame(landed, "file_id long, modified_at timestamp")
    found = version_runs(files, schedule).orderBy("file_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1), (2, 3, 4), (3, 4, 4), (4, 5, None)]


def test_revenue_waits_for_a_gold_stage(spark):
    """Revenue that only a run without gold has taken is in no facts yet. All rows are made up
    for the test."""
    at = [datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 8)]
    runs = spark.createDataFrame([(1, at[0], None), (2, at[1], "silver")], schemas.REFRESH_RUNS)
    files = spark.createDataFrame(
        [(k, f"f{k}.csv", at[k - 1] - timedelta(1), 1) for k in (1, 2)], "file_id long, path string, modified_at timestamp, size_bytes long"
    )
    records = spark.createDataFrame(
        [(k, f"r{k}", "2024-01-01", "A Film", "5", "1", "D") for k in (1, 2)], schemas.REVENUE_RECORDS
    )
    body = '{"Title": "A Film", "Response": "True", "imdbID": "tt1"}'
    log = spark.createDataFrame([(1, 1, 1, 1, "A Film", at[0], 200, body)], "request_id long, run_id long, worker int, seq int, title string, requested_at timestamp, status int, body string")
    got = revenue_added_per_refresh(files, records, log, runs).select("run_id", "imdb_id", "new_facts", "new_revenue").collect()
    assert [tuple(r) for r in got] == [(1, "tt1", 1, 5)]
