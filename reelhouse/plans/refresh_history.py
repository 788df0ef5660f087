"""What every scheduled refresh added to the facts, without running the refreshes again.

Under the insert-only rules the run in which a row enters a table follows from the schedule: a
file version loads in the first run that starts after it landed, silver and gold take a new key in
the first run that gets that far, and a fact enters once both its revenue and its movie are
there. So one pass over the feed replaces a replay that would rescan all tables in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import title_key
from . import bronze, silver

REACHES = {"load": 0, "lookup": 1, "silver": 2}
LOOKUP, SILVER, GOLD = 1, 2, 3


def _runs(schedule: list[tuple], stage: int) -> list[int]:
    return [run for run, _, stopped in schedule if REACHES.get(stopped, GOLD) >= stage]


def _next(run: Column, runs: list[int]) -> Column:
    """The first of ``runs`` that isn't before ``run``; null if there is none."""
    return F.array_min(F.filter(F.array(*map(F.lit, runs)).cast("array<long>"), lambda r: r >= run))


def movie_entries(log: DataFrame, schedule: list[tuple]) -> DataFrame:
    """(title_jk, imdb_id, facts_each, movie_run): the titles of each movie, how many facts one
    revenue row of that title gives, and the run whose gold stage first has the movie."""
    answers = bronze.store_lookup_hits(log).filter(F.col("run_id").isin(_runs(schedule, LOOKUP)))
    rows = silver.movie_answers(answers).select(
        title_key(F.col("title")).alias("title_jk"), F.col("answer.imdbID").alias("imdb_id"),
        _next(F.col("run_id"), _runs(schedule, SILVER)).alias("run"),
    ).filter("run is not null")
    # A movie id is taken once, with all of its answers of that run.
    first = rows.groupBy("imdb_id").agg(F.min("run").alias("run"))
    taken = rows.join(first, ["imdb_id", "run"])
    counts = taken.groupBy("imdb_id").agg(F.count("*").alias("movies"))
    each = taken.groupBy("title_jk", "imdb_id", "run").agg(F.count("*").alias("answers")).join(counts, "imdb_id")
    return each.select(
        "title_jk", "imdb_id", (F.col("answers") * F.col("movies")).alias("facts_each"),
        _next(F.col("run"), _runs(schedule, GOLD)).alias("movie_run"),
    ).filter("movie_run is not null")


def version_runs(files: DataFrame, schedule: list[tuple]) -> DataFrame:
    """(file_id, silver_run, gold_run): the first runs whose silver and gold stages have the
    records of each file version; versions that no silver stage gets to are left out.

    The schedule is searched once per version, never per record.
    """

    def first_run(stage: int) -> Column:
        """A run that starts after the version landed loads it, and the next run that gets to
        ``stage`` takes it from there."""
        runs = _runs(schedule, stage)
        taken = [(min((r for r in runs if r >= run), default=None), at) for run, at, _ in schedule]
        starts = F.array(*[F.struct(F.lit(run).cast("long").alias("run"), F.lit(at).alias("at")) for run, at in taken])
        return F.array_min(F.transform(F.filter(starts, lambda s: s["at"] > F.col("modified_at")), lambda s: s["run"]))

    return files.select("file_id", first_run(SILVER).alias("silver_run"), first_run(GOLD).alias("gold_run")).filter(
        "silver_run is not null"
    )


def revenue_added_per_refresh(files: DataFrame, records: DataFrame, log: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, imdb_id, new_facts, new_revenue, no_id_revenue, waited_revenue, total_after): what
    each run added to each movie's facts.

    no_id_revenue is the part without record id, which every run adds again; waited_revenue
    the part that silver held since an earlier run. ``runs`` is the schedule: one row per weekly
    run, with the last stage of a run that stopped early.
    """
    schedule = [tuple(r) for r in runs.orderBy("run_id").select("run_id", "started_at", "stopped_after").collect()]
    silver_runs, gold_runs = _runs(schedule, SILVER), _runs(schedule, GOLD)
    usable = bronze.accepted_with_versions(files, records).filter("date is not null and title is not null and revenue is not null")
    rows = usable.select("file_id", "id", title_key(F.col("title")).alias("title_jk"), "revenue").join(
        version_runs(files, schedule), "file_id"
    )
    movies = movie_entries(log, schedule)
    amount = F.col("revenue").cast("decimal(38,0)")

    # Records with an id: silver takes the id once, and so do the facts.
    same_id = Window.partitionBy("id")
    taken = rows.filter("id is not null and gold_run is not null").withColumn("first", F.min("silver_run").over(same_id))
    pairs = taken.filter("silver_run = first").join(movies, "title_jk").withColumn("run_id", F.greatest("gold_run", "movie_run"))
    entered = pairs.withColumn("entered", F.min("run_id").over(same_id)).filter("run_id = entered")
    with_id = entered.groupBy("run_id", "imdb_id").agg(
        F.sum("facts_each").alias("facts"), F.sum(amount * F.col("facts_each")).alias("revenue"),
        F.sum(F.when(F.col("silver_run") < F.col("run_id"), amount * F.col("facts_each")).otherwise(0)).alias("waited"),
    )

    # Records without: every silver stage adds them again, and every gold stage all their copies.
    loose = rows.filter("id is null").groupBy("title_jk", "silver_run").agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
    each_run = F.explode(F.filter(F.array(*map(F.lit, gold_runs)).cast("array<long>"), lambda g: g >= F.greatest("silver_run", "movie_run")))
    passes = F.size(F.filter(F.array(*map(F.lit, silver_runs)), lambda s: (s >= F.col("silver_run")) & (s <= F.col("run_id"))))
    copies = passes * F.col("facts_each")
    without = loose.join(movies, "title_jk").withColumn("run_id", each_run).groupBy("run_id", "imdb_id").agg(
        F.sum(F.col("n") * copies).alias("facts"), F.sum(amount * copies).alias("no_id")
    )

    def total(*names: str) -> Column:
        parts = [F.coalesce(F.sum(n), F.lit(0)) for n in names]
        return sum(parts[1:], parts[0]).cast("decimal(38,0)")

    added = with_id.unionByName(without, allowMissingColumns=True).groupBy("run_id", "imdb_id").agg(
        F.sum("facts").cast("long").alias("new_facts"), total("revenue", "no_id").alias("new_revenue"),
        total("no_id").alias("no_id_revenue"), total("waited").alias("waited_revenue"),
    )
    # One row per run and movie, so a movie's window is no longer than the schedule.
    so_far = F.sum("new_revenue").over(Window.partitionBy("imdb_id").orderBy("run_id"))
    return added.withColumn("total_after", so_far.cast("decimal(38,0)"))
