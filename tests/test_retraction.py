"""Overwritten file versions leave all tables, in one step, and nothing else changes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs, refresh, retraction
from reelhouse.plans import star_sql
from reelhouse.warehouse import Warehouse

from .compare import assert_same_rows
from .test_refresh import inputs

STAMPS = ["gold_loaded_at", "gold_updated_at", "silver_loaded_at"]


class FailingWarehouse(Warehouse):
    """Fails when it has written a given table or is about to replace the tables (made up for the test)."""

    fails_at = None

    def write(self, table, df, batch):
        n = super().write(table, df, batch)
        if table == self.fails_at:
            raise RuntimeError("made-up failure for the test")
        return n

    def _write_marker(self, batch, name, info):
        if name == self.fails_at:
            raise RuntimeError("made-up failure for the test")
        super()._write_marker(batch, name, info)


def contents(wh, table, without=()):
    df = wh.read_or_empty(table)
    return df.drop(*STAMPS, *without)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(jobs.retract_superseded_files(spark, path), path, star_sql.RETRACT_SUPERSEDED_FILES_SQL)


def test_laws_of_retraction(spark, small):
    root, at = tempfile.mkdtemp(prefix="wh-"), jobs.replay_time(spark, small)
    files, records, log = inputs(spark, small)
    wh = FailingWarehouse(spark, root)
    refresh.refresh_all(spark, wh, files, records, log, at)
    counts = refresh.table_counts(wh)
    keys = {(r.movie_key, r.imdb_id, r.title) for r in wh.read("dim_movie").collect()}

    for point in ["retracted", *retraction.REPLACED, "replacement"]:
        wh.fails_at = point
        with pytest.raises(RuntimeError):
            retraction.retract_superseded(wh, files, records, at)
        assert refresh.table_counts(Warehouse(spark, root)) == counts, point

    wh = Warehouse(spark, root)
    assert retraction.retract_superseded(wh, files, records, at)
    latest = files.join(jobs.latest_file_versions(spark, small).select("file_id"), "file_id", "left_semi")
    assert latest.count() < files.count()
    clean = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    refresh.refresh_all(spark, clean, latest, records, log, at)
    for table in ("bronze_revenue", "silver_revenue", "silver_movies", "dim_date"):
        assert same(contents(wh, table), contents(clean, table)), table
    assert same(contents(wh, "dim_movie", ["movie_key"]), contents(clean, "dim_movie", ["movie_key"]))
    assert same(contents(wh, "fact_daily_revenue", ["movie_key"]), contents(clean, "fact_daily_revenue", ["movie_key"]))
    assert {(r.movie_key, r.imdb_id, r.title) for r in wh.read("dim_movie").collect()} == keys
    total = spark.table("movie_ranking").agg(F.sum("total_revenue")).first()[0]
    assert total == wh.read("fact_daily_revenue").agg(F.sum("revenue")).first()[0]

    # Again: nothing to do, also for a warehouse opened anew; a refresh loads nothing again.
    after = refresh.table_counts(wh)
    assert not retraction.retract_superseded(Warehouse(spark, root), files, records, at)
    reopened = Warehouse(spark, root)
    assert refresh.table_counts(reopened) == after
    refresh.refresh(reopened, files, records, log, refresh.next_batch_id(reopened), at)
    assert reopened.count("bronze_revenue") == wh.count("bronze_revenue")
    assert reopened.count("dim_movie") == wh.count("dim_movie")
