"""Plan checks: no cartesian products, no Python outside the steps that need it, and
filters and column pruning reaching the parquet scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import approx, feed_reports
from reelhouse.sources import feed

NO_PAIRS = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "movie_ranking", "fact_daily_revenue", "store_lookup_hits", "lookup_summary", "pending_titles",
    "feed_quality_by_file", "conflicting_revenue_ids", "weekly_revenue_by_distributor",
    "monthly_revenue_by_genre", "moving_average_7day", "distributor_year_rollup",
    "revenue_quantiles", "corrected_movie_revenue", "heavy_hitter_titles", "revenue_forecast",
])
def test_relational_jobs_stay_in_the_jvm(spark, small, name):
    plan = physical(getattr(jobs, name)(spark, small))
    assert not [k for k in NO_PAIRS + PYTHON if k in plan], plan


def test_fuzzy_clusters_use_python_only_for_normalising(spark, small):
    plan = physical(jobs.fuzzy_title_clusters(spark, small))
    assert not [k for k in NO_PAIRS if k in plan]


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    df = feed.lookup_log(spark, small).filter(F.col("run_id") == 3).select("request_id", "body")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,3)]" in plan
    assert "ReadSchema: struct<request_id:bigint,run_id:bigint,body:string>" in plan


def test_ranking_reads_saved_statistics_only(spark, small):
    assert "fact_daily_revenue" not in physical(jobs.movie_ranking(spark, small))


def before_shuffle(df, exchange: str = "Exchange") -> str:
    """The steps that run before the plan's first shuffle of that kind."""
    plan = physical(df)
    return plan[plan.rindex(exchange):]


def test_equal_lines_meet_before_they_are_counted(spark, small, monkeypatch):
    monkeypatch.setattr(feed_reports, "RECORDS_PER_TASK", 100)
    counted = feed_reports.counted_lines(feed.revenue_records(spark, small))
    assert "Aggregate" not in before_shuffle(counted)
    assert f", {feed.revenue_records(spark, small).count() // 100})" in before_shuffle(counted)


def test_only_repeated_ids_are_compared(spark, small):
    plan = physical(jobs.conflicting_revenue_ids(spark, small))
    assert "Expand" in plan and "Expand" not in plan[plan.index("Window"):]


def test_versions_of_an_id_are_sorted_once(spark, small):
    plan = physical(jobs.corrected_movie_revenue(spark, small))
    assert "max_by" in plan and "max_by" not in plan[plan.index("Exchange hashpartitioning(id"):]


def test_sampling_counts_copies_of_few_rows(spark):
    """Made-up rows, every tenth of them twice; the sample is what each copy's own draw says."""
    once = spark.range(20_000).select(F.concat(F.lit("r"), F.col("id")).alias("id"), (F.col("id") * 7).alias("revenue"))
    rows = once.unionByName(once.filter("revenue % 70 = 0")).localCheckpoint()
    sample = approx.sample_feed_records(rows, 0.01, 5)
    hit = "pmod(xxhash64(5, id, revenue, {}L), 1073741824) < 10737418"
    expected = once.filter(hit.format(1)).unionByName(once.filter("revenue % 70 = 0").filter(hit.format(2)))
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, expected.collect()))
    assert "exists(" in before_shuffle(sample)
