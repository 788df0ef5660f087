"""A schedule replayed at once leaves the same tables as its refreshes run one after another."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from reelhouse import refresh
from reelhouse.sources import feed
from reelhouse.warehouse import STAGE_TABLES, TABLE_STAGE, Warehouse

from .test_refresh import inputs

TABLES = [t for t in TABLE_STAGE if t not in ("retracted", "lookup_log")]


class CountingWarehouse(Warehouse):
    """Notes each write of a table."""

    def write(self, table, df, batch):
        self.__dict__.setdefault("written", []).append(table)
        return super().write(table, df, batch)

    def write_batches(self, table, df):
        self.__dict__.setdefault("written", []).append(table)
        return super().write_batches(table, df)


def contents(wh: Warehouse) -> dict[tuple[str, str], list[str]]:
    """The rows of every table and batch."""
    found = {}
    for stage, tables in STAGE_TABLES.items():
        for table in set(tables) & set(TABLES):
            for batch, n in wh.committed_batches(table).items():
                found[table, batch] = sorted(str(tuple(r)) for r in wh.read_batch(table, batch).collect()) if n else []
    return found


def check_schedule(spark, folder, resume: bool) -> None:
    # Three of the weekly runs; that the second one stopped after silver is made up for the test.
    runs = feed.refresh_runs(spark, folder).filter("run_id in (1, 20, 40)").withColumn(
        "stopped_after", F.when(F.col("run_id") == 20, "silver")
    )
    at_once, in_turn = (kind(spark, tempfile.mkdtemp(prefix="wh-")) for kind in (CountingWarehouse, Warehouse))
    refresh.refresh_per_run(spark, at_once, *inputs(spark, folder), runs, resume_stopped=resume)
    assert sorted(at_once.written) == sorted(TABLES)
    refresh._refresh_in_turn(in_turn, *inputs(spark, folder), refresh._schedule(runs), resume)
    assert contents(at_once) == contents(in_turn)


def test_replay_writes_every_table_once(spark, odd):
    check_schedule(spark, odd, resume=False)


def test_resumed_replay_writes_every_table_once(spark, odd):
    check_schedule(spark, odd, resume=True)


def test_replay_publishes_the_views_of_the_last_complete_run(spark, odd, monkeypatch):
    # That the last of these runs stopped after silver is made up for the test.
    runs = feed.refresh_runs(spark, odd).filter("run_id in (1, 20, 40)").withColumn(
        "stopped_after", F.when(F.col("run_id") == 40, "silver")
    )
    publish, published = refresh.publish_views, []
    monkeypatch.setattr(refresh, "publish_views", lambda wh: (published.append(wh.batches()), publish(wh)))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    refresh.refresh_per_run(spark, wh, *inputs(spark, odd), runs)
    assert published == [["000001", "000020"]]
    facts = wh.read("fact_daily_revenue").agg(F.sum("revenue")).first()[0]
    assert spark.table("movie_ranking").agg(F.sum("total_revenue")).first()[0] == facts
