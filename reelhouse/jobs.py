"""Ready-to-run jobs: each takes a SparkSession and the folder holding the recorded inputs
(``landed_files``, ``revenue_records``, ``lookup_log``, ``refresh_runs`` as parquet) and
returns a lazy DataFrame.

Jobs that read gold tables compute them as one refresh over all inputs into empty
targets would (``build_star``); a deployment that keeps its tables in a warehouse passes
those tables to the same plan functions instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (
    analytics,
    answer_fields,
    approx,
    bronze,
    comparable,
    corrected,
    daily_summaries,
    dashboard,
    feed_reports,
    forecast,
    gold,
    lookup_reports,
    matching,
    refresh_history,
    run_phases,
    silver,
    title_runs,
    titles,
)
from . import refresh, retraction
from .plans.star import Star, build_star
from .session import scratch_folder
from .warehouse import STAGES, TABLE_STAGE, Warehouse
from .sources import feed


def replay_time(spark: SparkSession, folder: str):
    """Load time stamped on replayed rows: the moment the last file version landed, so a
    replay of the same inputs stamps the same time."""
    return feed.landed_files(spark, folder).agg(F.max("modified_at")).first()[0]


def input_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Path, size and modification time of every recorded input file under ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in feed.INPUTS:
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.parquet"))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            for st in fs.listStatus(path):
                out.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


# Warehouses already built in this application, by input folder and fingerprint.
_BUILT: dict[tuple, str] = {}


def star(spark: SparkSession, folder: str, last: str = "gold") -> Star:
    """The layer tables of one refresh over every recorded input into empty tables, up to the
    stage ``last``; tables of later stages are None.

    Each stage is run once per application and set of input files, into a warehouse
    folder under the checkpoint root; later calls read the written tables, so reports
    never re-derive bronze and silver inside their own plans.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), input_fingerprint(spark, folder))
    root = _BUILT.get(key)
    if root is None or not Warehouse(spark, root).batches():
        root = _BUILT[key] = scratch_folder(spark, "star")
    wh, batch = Warehouse(spark, root), "000001"
    if not wh.stage_done(batch, last):
        refresh.build_through(wh, *_inputs(spark, folder), batch, replay_time(spark, folder), last)
    built = STAGES[: STAGES.index(last) + 1]
    return Star(*(wh.read_or_empty(t) if TABLE_STAGE[t] in built else None for t in Star.__dataclass_fields__))


def star_plan(spark: SparkSession, folder: str) -> Star:
    """The same tables as one lazy plan over the inputs, without storage."""
    return build_star(
        feed.landed_files(spark, folder),
        feed.revenue_records(spark, folder),
        feed.lookup_log(spark, folder),
        loaded_at=replay_time(spark, folder),
    )


# Bronze ------------------------------------------------------------------------


def load_revenue_files(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze revenue table after one load into a new warehouse, which also holds the
    ledger of loaded versions and the quarantine of rejected records."""
    wh = Warehouse(spark, scratch_folder(spark, "load"))
    refresh.load_records(wh, feed.landed_files(spark, folder), feed.revenue_records(spark, folder))
    return wh.read_or_empty("bronze_revenue")


def rejected_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.rejected_feed_records(
        feed.landed_files(spark, folder), feed.revenue_records(spark, folder)
    )


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.classify_responses(feed.lookup_log(spark, folder))


def stop_at_quota(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.stop_at_quota(feed.lookup_log(spark, folder))


def store_lookup_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze metadata table after the logged answers were stored in a new warehouse."""
    wh = Warehouse(spark, scratch_folder(spark, "answers"))
    refresh.store_answers(wh, feed.lookup_log(spark, folder))
    return wh.read_or_empty("bronze_metadata")


def successful_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.successful_payloads(bronze.store_lookup_hits(feed.lookup_log(spark, folder)))


def lookup_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.lookup_summary(feed.lookup_log(spark, folder))


def pending_titles(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return bronze.pending_titles(s.bronze_revenue, s.bronze_metadata)


# Silver ------------------------------------------------------------------------


def silver_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder, "silver").silver_revenue


def silver_movies(spark: SparkSession, folder: str) -> DataFrame:
    answers = bronze.store_lookup_hits(feed.lookup_log(spark, folder))
    return silver.silver_movies(answers, loaded_at=replay_time(spark, folder))


def silver_ratings(spark: SparkSession, folder: str) -> DataFrame:
    answers = bronze.store_lookup_hits(feed.lookup_log(spark, folder))
    return silver.silver_ratings(answers, loaded_at=replay_time(spark, folder))


def enriched_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).enriched


# Gold --------------------------------------------------------------------------


def dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_movie


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_date


def fact_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact_daily_revenue


def movie_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).ranking


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return gold.star_integrity_check(s.fact_daily_revenue, s.dim_date, s.dim_movie)


def distributor_per_title(spark: SparkSession, folder: str) -> DataFrame:
    return gold.distributor_per_title(star(spark, folder, "silver").silver_revenue)


# Dashboard ---------------------------------------------------------------------


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_movies(star(spark, folder).ranking)


def ranking_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.ranking_kpis(star(spark, folder).ranking)


def distributor_options(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.distributor_options(star(spark, folder).ranking)


# Feed reports ------------------------------------------------------------------


def _files_records(spark: SparkSession, folder: str):
    return feed.landed_files(spark, folder), feed.revenue_records(spark, folder)


def latest_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.latest_file_versions(*_files_records(spark, folder))


def feed_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.feed_quality_by_file(*_files_records(spark, folder))


def conflicting_revenue_ids(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.conflicting_revenue_ids(*_files_records(spark, folder))


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.duplicate_feed_rows(feed.revenue_records(spark, folder))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.late_records(*_files_records(spark, folder))


def distributor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.distributor_name_variants(*_files_records(spark, folder))


def title_spelling_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.title_spelling_fanout(star(spark, folder).bronze_revenue)


def distributor_history(spark: SparkSession, folder: str) -> DataFrame:
    return title_runs.distributor_history(star(spark, folder, "silver").silver_revenue)


def films_sharing_a_title(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder, "silver")
    return title_runs.films_sharing_a_title(s.silver_revenue, s.silver_movies)


def feed_to_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    versions = bronze.accepted_with_versions(*_files_records(spark, folder))
    return corrected.feed_to_gold_reconciliation(versions, s.silver_revenue, s.silver_movies, s.dim_movie)


def revenue_without_metadata(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder, "silver")
    return feed_reports.revenue_without_metadata(s.silver_revenue, s.silver_movies)


# Lookup reports ----------------------------------------------------------------


def lookup_run_timing(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_reports.lookup_run_timing(feed.lookup_log(spark, folder))


def late_resolved_titles(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_reports.late_resolved_titles(feed.lookup_log(spark, folder))


def answer_fields_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return answer_fields.answer_fields_over_time(feed.lookup_log(spark, folder))


def movie_id_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_reports.movie_id_aliases(star(spark, folder).silver_movies)


# Gold analytics ----------------------------------------------------------------


def _gold(spark: SparkSession, folder: str):
    s = star(spark, folder)
    return s.fact_daily_revenue, s.dim_date, s.dim_movie


def _days(spark: SparkSession, folder: str):
    fact, dim_date, dim_movie = _gold(spark, folder)
    return analytics.movie_days(fact, dim_movie, dim_date), analytics.movie_titles(dim_movie)


def daily_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim_date, _ = _gold(spark, folder)
    return analytics.daily_revenue_totals(fact, dim_date)


def weekly_revenue_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_revenue_by_distributor(*_gold(spark, folder))


def monthly_revenue_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue_by_genre(*_gold(spark, folder))


def running_total_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_total_per_movie(_days(spark, folder)[0])


def opening_days_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.opening_days_revenue(*_days(spark, folder))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.day_over_day_change(_days(spark, folder)[0])


def moving_average_7day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.moving_average_7day(_days(spark, folder)[0])


def revenue_per_theater(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_movie = _gold(spark, folder)
    return analytics.revenue_per_theater(fact, dim_movie)


def distributor_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distributor_market_share(*_gold(spark, folder))


def top_movie_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_movie_per_day(*_days(spark, folder))


def top_n_per_distributor(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_n_per_distributor(star(spark, folder).ranking)


def rating_band_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_band_revenue(star(spark, folder).ranking)


def release_to_first_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.release_to_first_revenue(*_gold(spark, folder))


def ratings_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ratings_pivot(star(spark, folder).silver_ratings)


def rating_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_source_summary(star(spark, folder).silver_ratings)


def box_office_vs_feed(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_movie = _gold(spark, folder)
    return analytics.box_office_vs_feed(fact, dim_movie)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim_date, _ = _gold(spark, folder)
    return analytics.weekday_profile(fact, dim_date)


def distributor_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_movie = _gold(spark, folder)
    return analytics.distributor_year_rollup(fact, dim_movie)


def revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_movie = _gold(spark, folder)
    return analytics.revenue_quantiles(fact, dim_movie)


def revenue_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_date_gaps(_days(spark, folder)[0])


def movie_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.movie_run_summary(_days(spark, folder)[0])


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_anomalies(_days(spark, folder)[0])


def decay_rate_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decay_rate_per_movie(_days(spark, folder)[0])


# Persisted refreshes -----------------------------------------------------------


def _inputs(spark: SparkSession, folder: str):
    return (
        feed.landed_files(spark, folder),
        feed.revenue_records(spark, folder),
        feed.lookup_log(spark, folder),
    )


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh from empty tables in a new warehouse folder under the checkpoint root;
    row counts of every layer table afterwards."""
    wh = Warehouse(spark, scratch_folder(spark, "refresh-all"))
    return refresh.refresh_all(spark, wh, *_inputs(spark, folder), loaded_at=replay_time(spark, folder))


def refresh_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly schedule replayed run by run in a new warehouse folder."""
    wh = Warehouse(spark, scratch_folder(spark, "refresh-per-run"))
    return refresh.refresh_per_run(spark, wh, *_inputs(spark, folder), feed.refresh_runs(spark, folder))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The schedule replayed with every stopped run resumed at once; final row counts."""
    wh = Warehouse(spark, scratch_folder(spark, "resume-after-stop"))
    refresh.refresh_per_run(
        spark, wh, *_inputs(spark, folder), feed.refresh_runs(spark, folder), resume_stopped=True
    )
    return refresh.counts_frame(spark, refresh.table_counts(wh))


def retract_superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh in a new warehouse, then overwritten file versions taken out of it; how
    each movie's facts and revenue changed."""
    wh, at = Warehouse(spark, scratch_folder(spark, "retraction")), replay_time(spark, folder)
    files, records, log = _inputs(spark, folder)
    refresh.refresh(wh, files, records, log, batch="000001", loaded_at=at)
    before = retraction.facts_per_movie(wh)
    retraction.retract_superseded(wh, files, records, at)
    return retraction.retraction_report(before, retraction.facts_per_movie(wh))


# Titles, corrections and approximate summaries ---------------------------------


def title_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return titles.title_alias_groups(s.bronze_revenue, s.silver_movies)


def fuzzy_title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return titles.fuzzy_title_clusters(star(spark, folder).bronze_revenue)


def corrected_movie_revenue(spark: SparkSession, folder: str) -> DataFrame:
    files, records = _files_records(spark, folder)
    return corrected.corrected_movie_revenue(
        bronze.accepted_with_versions(files, records), silver_movies(spark, folder)
    )


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_titles(star(spark, folder).silver_revenue)


def approx_daily_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_movie = _gold(spark, folder)
    return approx.approx_revenue_quantiles(fact, dim_movie)


def heavy_hitter_titles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_titles(star(spark, folder).bronze_revenue)


def sample_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sample_feed_records(star(spark, folder).bronze_revenue)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_forecast(_days(spark, folder)[0])


def title_match_model(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return matching.title_match_model(s.bronze_revenue, s.silver_movies)


def distributor_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, dim_movie = _gold(spark, folder)
    return analytics.distributor_leaderboard(fact, dim_movie)


def comparable_movies(spark: SparkSession, folder: str) -> DataFrame:
    return comparable.comparable_movies(comparable.opening_curves(_days(spark, folder)[0]))


def revenue_added_per_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_history.revenue_added_per_refresh(*_inputs(spark, folder), feed.refresh_runs(spark, folder))


def weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_chart(*_days(spark, folder))


def estimates_for_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for every span of whole months, from daily summaries stored first."""
    path = scratch_folder(spark, "daily-summaries")
    daily_summaries.summaries(star(spark, folder).silver_revenue).write.parquet(path)
    stored = spark.read.schema(daily_summaries.SUMMARIES).parquet(path)
    return daily_summaries.estimates(stored, daily_summaries.month_spans(stored))


def movie_run_phases(spark: SparkSession, folder: str) -> DataFrame:
    return run_phases.movie_run_phases(_days(spark, folder)[0])
