"""Each query against its reference SQL run in DuckDB over the same input tables.

Runs over the small tables and the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations


import pytest

from reelhouse import jobs
from reelhouse.plans import reports_sql, star_sql

from .compare import assert_same_rows

CORE = [
    "load_revenue_files", "rejected_feed_records", "classify_responses", "stop_at_quota",
    "store_lookup_hits", "successful_payloads", "lookup_summary", "pending_titles",
    "silver_revenue", "silver_movies", "silver_ratings", "enriched_revenue", "dim_movie",
    "dim_date", "fact_daily_revenue", "movie_ranking", "distributor_per_title", "top_movies",
    "ranking_kpis", "distributor_options", "star_integrity_check",
]
REPORTS = [
    "latest_file_versions", "feed_quality_by_file", "conflicting_revenue_ids",
    "duplicate_feed_rows", "late_records", "distributor_name_variants", "title_spelling_fanout",
    "revenue_without_metadata", "lookup_run_timing", "late_resolved_titles", "movie_id_aliases",
    "daily_revenue_totals", "weekly_revenue_by_distributor", "monthly_revenue_by_genre",
    "running_total_per_movie", "opening_days_revenue", "day_over_day_change",
    "moving_average_7day", "revenue_per_theater", "distributor_market_share",
    "top_movie_per_day", "top_n_per_distributor", "rating_band_revenue",
    "release_to_first_revenue", "ratings_pivot", "rating_source_summary", "box_office_vs_feed",
    "weekday_profile", "distributor_year_rollup", "revenue_quantiles", "revenue_date_gaps",
    "movie_run_summary", "daily_revenue_anomalies", "decay_rate_per_movie", "corrected_movie_revenue",
    "distributor_leaderboard", "distributor_history", "films_sharing_a_title",
    "feed_to_gold_reconciliation", "weekly_chart", "answer_fields_over_time",
]


def reference_sql(name: str) -> str:
    return getattr(star_sql, f"{name.upper()}_SQL", None) or getattr(reports_sql, f"{name.upper()}_SQL")


@pytest.mark.parametrize("name", CORE + REPORTS)
def test_odd_tables(spark, odd, name):
    ordered = name in ("movie_ranking", "top_movies", "distributor_options")
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name), ordered=ordered)


@pytest.mark.parametrize("name", CORE)
def test_small_tables(spark, small, name):
    assert_same_rows(getattr(jobs, name)(spark, small), small, reference_sql(name))
