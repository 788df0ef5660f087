"""Refresh laws on the small tables: one refresh equals the one-pass build, a second
refresh only re-appends NULL-key rows, and a write that fails half-way is replaced."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs, refresh
from reelhouse.plans import star_sql
from reelhouse.sources import feed
from reelhouse.warehouse import Warehouse

from .compare import assert_same_rows


def inputs(spark, folder):
    return feed.landed_files(spark, folder), feed.revenue_records(spark, folder), feed.lookup_log(spark, folder)


def one_pass_counts(spark, folder):
    s = jobs.star_plan(spark, folder)
    return {name: df.count() for name, df in s.tables().items()}


def test_refresh_equals_one_pass(spark, odd):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    at = jobs.replay_time(spark, odd)
    counts = {r.table_name: r.row_count for r in refresh.refresh_all(spark, wh, *inputs(spark, odd), at).collect()}
    assert counts == one_pass_counts(spark, odd)


def test_refresh_counts_match_sql(spark, small):
    assert_same_rows(jobs.refresh_all(spark, small), small, star_sql.REFRESH_ALL_SQL)


def test_second_refresh_only_repeats_null_keys(spark, odd):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    at = jobs.replay_time(spark, odd)
    refresh.refresh_all(spark, wh, *inputs(spark, odd), at)
    first = dict(refresh.table_counts(wh))
    null_silver = wh.read("silver_revenue").filter(F.col("id").isNull()).count()
    null_facts = wh.read("fact_daily_revenue").filter(F.col("revenue_id").isNull()).count()
    refresh.refresh_all(spark, wh, *inputs(spark, odd), at)
    second = dict(refresh.table_counts(wh))
    for table in ("bronze_revenue", "bronze_metadata", "silver_movies", "silver_ratings", "dim_movie", "dim_date"):
        assert second[table] == first[table], table
    assert second["silver_revenue"] == first["silver_revenue"] + null_silver
    # Each NULL-id revenue row now has two silver copies, each matching as before.
    assert second["fact_daily_revenue"] >= first["fact_daily_revenue"] + 2 * null_facts
    keys = wh.read("dim_movie").select("movie_key")
    assert keys.distinct().count() == keys.count()


def test_reports_build_only_the_layers_they_read(spark, small, monkeypatch):
    monkeypatch.setattr(jobs, "_BUILT", {})
    jobs.films_sharing_a_title(spark, small)
    (root,) = jobs._BUILT.values()
    wh = Warehouse(spark, root)
    assert wh.stage_done("000001", "silver") and not wh.stage_done("000001", "gold")
    assert jobs.star(spark, small, "silver").fact_daily_revenue is None
    # A report on gold goes on from there, without loading anything twice.
    counts = {name: df.count() for name, df in jobs.star(spark, small).tables().items()}
    assert list(jobs._BUILT.values()) == [root] and Warehouse(spark, root).batches() == ["000001"]
    assert counts == one_pass_counts(spark, small)


class FailingWarehouse(Warehouse):
    """Fails once, after writing part of the silver stage (made-up failure for the test)."""

    armed = True

    def write(self, table, df, batch):
        n = super().write(table, df, batch)
        if table == "silver_movies" and FailingWarehouse.armed:
            FailingWarehouse.armed = False
            raise RuntimeError("made-up failure for the test")
        return n


def test_failed_stage_is_replaced_on_resume(spark, small):
    root = tempfile.mkdtemp(prefix="wh-")
    at = jobs.replay_time(spark, small)
    wh = FailingWarehouse(spark, root)
    with pytest.raises(RuntimeError):
        refresh.refresh(wh, *inputs(spark, small), batch="000001", loaded_at=at)
    assert wh.stage_done("000001", "lookup") and not wh.stage_done("000001", "silver")
    assert wh.read("silver_revenue") is None
    resumed = Warehouse(spark, root)
    ran = refresh.refresh(resumed, *inputs(spark, small), batch="000001", loaded_at=at)
    assert ran == ["load", "lookup", "silver", "gold"]
    counts = dict(refresh.table_counts(resumed))
    expected = one_pass_counts(spark, small)
    # Load and lookup ran again as extra passes and added nothing; silver was redone in
    # place of the partial write.
    assert counts == expected
    ledger = resumed.read("ledger")
    assert ledger.count() == ledger.distinct().count()


def test_replay_laws(spark, small):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs = feed.refresh_runs(spark, small).filter("run_id <= 6")
    rows = refresh.refresh_per_run(spark, wh, *inputs(spark, small), runs).collect()
    by_table = {}
    for r in sorted(rows, key=lambda r: r.run_id):
        by_table.setdefault(r.table_name, []).append(r.row_count)
    for table, counts in by_table.items():
        assert counts == sorted(counts), table
    last_start = feed.refresh_runs(spark, small).filter("run_id = 6").first().started_at
    loaded = feed.landed_files(spark, small).filter(F.col("modified_at") < F.lit(last_start))
    expected = jobs.bronze.load_revenue_files(loaded, feed.revenue_records(spark, small)).count()
    assert by_table["bronze_revenue"][-1] == expected
