"""The refresh: landed files and recorded answers through bronze, silver and gold.

A refresh runs four stages in order (load, lookup, silver, gold); each reads the tables
as the stages before it left them, appends only unseen keys and records itself as done
for its batch. Silver and gold rescan their whole inputs, so revenue whose movie arrives
late is back-filled by the next refresh.

Re-running a refresh is safe: the ledger skips loaded file versions, stored request ids
are skipped, and insert-only merges add nothing for known keys. Rows with NULL keys never
match, so they are appended again by every pass, as in the insert-only design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import replay, schemas
from .operators import lookup
from .operators.merge import insert_missing
from .plans import bronze, gold, silver
from .session import checkpoint_root
from .warehouse import STAGES, Warehouse

REPORTED_TABLES = list(schemas.TABLES)


def _load(wh: Warehouse, batch: str, files: DataFrame, records: DataFrame, cutoff, typed=None) -> None:
    """Load versions the ledger lacks; ``typed`` optionally holds every record already
    typed (typing is per record, so a replay types the feed once)."""
    ledger = wh.read("ledger")
    pending = bronze.versions_to_load(files, ledger, cutoff)
    if typed is None:
        loaded = bronze.typed_records(pending, records)
    else:
        loaded = typed.join(pending.select("file_id"), "file_id", "left_semi")
    wh.write_all([
        ("bronze_revenue", bronze.bronze_rows(loaded)),
        ("ledger", pending.select(*bronze.LEDGER_KEYS)),
        ("quarantine", bronze.quarantine_rows(loaded)),
    ], batch)


def _lookup(wh: Warehouse, batch: str, log: DataFrame, hits=None) -> None:
    """Store kept hits of ``log``; ``hits`` optionally holds them precomputed."""
    stored = wh.read("bronze_metadata")
    new = bronze.store_lookup_hits(log, stored) if hits is None else insert_missing(hits, stored, ["request_id"])
    wh.write("bronze_metadata", new, batch)


def _silver(wh: Warehouse, batch: str, loaded_at) -> None:
    b_rev, b_meta = wh.read_or_empty("bronze_revenue"), wh.read_or_empty("bronze_metadata")
    wh.write_all([
        ("silver_revenue", silver.silver_revenue(b_rev, wh.read("silver_revenue"), loaded_at)),
        ("silver_movies", silver.silver_movies(b_meta, wh.read("silver_movies"), loaded_at)),
        ("silver_ratings", silver.silver_ratings(b_meta, wh.read("silver_ratings"), loaded_at)),
    ], batch)


def _gold(wh: Warehouse, batch: str, loaded_at) -> None:
    s_rev, s_mov = wh.read_or_empty("silver_revenue"), wh.read_or_empty("silver_movies")
    dates = gold.enriched_dates(s_rev, s_mov)
    wh.write_all([
        ("dim_movie", gold.dim_movie(s_mov, s_rev, wh.read("dim_movie"), loaded_at, max_key=wh.max_movie_key())),
        ("dim_date", gold.dim_date(dates, wh.read("dim_date"))),
    ], batch)
    # The fact is keyed to the dimensions as this run left them, pending batch included.
    d_mov = wh.read_or_empty("dim_movie", pending=[batch])
    d_date = wh.read_or_empty("dim_date", pending=[batch])
    enriched = silver.enriched_revenue(s_rev, s_mov)
    fact = gold.fact_daily_revenue(enriched, d_date, d_mov, wh.read("fact_daily_revenue"), loaded_at)
    wh.write("fact_daily_revenue", fact, batch)


def _load_landing(wh: Warehouse, batch: str, root: str, multi_line: bool) -> None:
    rows, ledger_rows, rejected = bronze.load_landing_area(wh.spark, root, wh.read("ledger"), multi_line)
    wh.write_all([("bronze_revenue", rows), ("ledger", ledger_rows), ("quarantine", rejected)], batch)


def load_records(wh: Warehouse, files: DataFrame, records: DataFrame) -> None:
    """The load stage alone, from recorded file versions and their records."""
    batch = wh.next_batch_for(next_batch_id(wh), "load")
    _load(wh, batch, files, records, cutoff=None)
    wh.mark_stage(batch, "load")


def store_answers(wh: Warehouse, log: DataFrame) -> None:
    """The lookup stage alone, from logged answers."""
    batch = wh.next_batch_for(next_batch_id(wh), "lookup")
    _lookup(wh, batch, log)
    wh.mark_stage(batch, "lookup")


def load_landing(wh: Warehouse, root: str, multi_line: bool = False) -> None:
    """The load stage alone: new CSV files under ``root`` into bronze revenue, the ledger and
    the quarantine table."""
    batch = wh.next_batch_for(next_batch_id(wh), "load")
    _load_landing(wh, batch, root, multi_line)
    wh.mark_stage(batch, "load")


def _lookup_live(wh: Warehouse, batch: str, fetch, workers: int, run_id: int, details=None) -> None:
    """Ask about pending titles, write every answer once, then store hits from that copy."""
    pending = bronze.pending_titles(
        wh.read_or_empty("bronze_revenue"), wh.read_or_empty("bronze_metadata")
    ).select("title")
    if details is not None:
        pending = details(pending)
    asked = wh.read("lookup_log")
    first_id = 1 if asked is None else asked.agg(F.max("request_id")).first()[0] + 1
    answers = lookup.with_run(lookup.lookup_titles(pending, fetch, workers), run_id, first_id, workers)
    wh.write("lookup_log", answers, batch)
    answers = wh.read("lookup_log", pending=[batch])
    run_answers = answers.filter(F.col("run_id") == F.lit(run_id)) if answers is not None else None
    hits = bronze.store_lookup_hits(run_answers, wh.read("bronze_metadata")) if run_answers is not None else None
    wh.write("bronze_metadata", hits if hits is not None else wh.read_or_empty("bronze_metadata").limit(0), batch)


def refresh_landing(
    wh: Warehouse, root: str, fetch, loaded_at, workers: int = 4, run_id: int | None = None,
    stop_after: str | None = None, multi_line: bool = False, details=None,
) -> list[str]:
    """One refresh from the CSV landing area under ``root``, asking the metadata service
    about pending titles through ``fetch``; then silver and gold. With ``multi_line``,
    quoted fields may hold line breaks. ``details`` takes the DataFrame of pending titles and
    adds columns for ``fetch`` to read, such as a known movie id."""
    batch = next_batch_id(wh)
    run = run_id if run_id is not None else int(batch)
    ran = []
    for stage in STAGES:
        b = wh.next_batch_for(batch, stage)
        if stage == "load":
            _load_landing(wh, b, root, multi_line)
        elif stage == "lookup":
            _lookup_live(wh, b, fetch, workers, run, details)
        elif stage == "silver":
            _silver(wh, b, loaded_at)
        else:
            _gold(wh, b, loaded_at)
        wh.mark_stage(b, stage)
        ran.append(stage)
        if stage == stop_after:
            break
    publish_views(wh)
    return ran


def refresh(
    wh: Warehouse,
    files: DataFrame,
    records: DataFrame,
    log: DataFrame,
    batch: str,
    loaded_at,
    cutoff=None,
    stop_after: str | None = None,
    typed: DataFrame | None = None,
    hits: DataFrame | None = None,
) -> list[str]:
    """One refresh pass into the warehouse; returns the stages it ran.

    ``cutoff`` limits the load to versions landed before it; ``log`` holds the answers
    this refresh stores; ``stop_after`` ends the pass after that stage. A stage already
    recorded for ``batch`` (a resumed refresh) runs again as an extra pass under a
    follow-up batch id; a stage that failed half-way is redone in place.
    """
    ran = []
    for stage in STAGES:
        b = wh.next_batch_for(batch, stage)
        if stage == "load":
            _load(wh, b, files, records, cutoff, typed)
        elif stage == "lookup":
            _lookup(wh, b, log, hits)
        elif stage == "silver":
            _silver(wh, b, loaded_at)
        else:
            _gold(wh, b, loaded_at)
        wh.mark_stage(b, stage)
        ran.append(stage)
        if stage == stop_after:
            break
    return ran


def build_through(
    wh: Warehouse, files: DataFrame, records: DataFrame, log: DataFrame, batch: str, loaded_at, last: str = STAGES[-1]
) -> None:
    """Bring ``batch`` up to the stage ``last``: only stages not yet recorded for it run."""
    for stage in STAGES[: STAGES.index(last) + 1]:
        if wh.stage_done(batch, stage):
            continue
        if stage == "load":
            _load(wh, batch, files, records, None)
        elif stage == "lookup":
            _lookup(wh, batch, log)
        elif stage == "silver":
            _silver(wh, batch, loaded_at)
        else:
            _gold(wh, batch, loaded_at)
        wh.mark_stage(batch, stage)
        if stage == STAGES[-1]:
            publish_views(wh)


def publish_views(wh: Warehouse) -> None:
    """Register ``enriched_revenue`` and ``movie_ranking`` over the current tables."""
    s_rev, s_mov = wh.read_or_empty("silver_revenue"), wh.read_or_empty("silver_movies")
    silver.enriched_revenue(s_rev, s_mov).createOrReplaceTempView("enriched_revenue")
    gold.movie_ranking(
        wh.read_or_empty("fact_daily_revenue"), wh.read_or_empty("dim_movie")
    ).createOrReplaceTempView("movie_ranking")


def table_counts(wh: Warehouse) -> list[tuple[str, int]]:
    return [(t, wh.count(t)) for t in REPORTED_TABLES]


def counts_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def next_batch_id(wh: Warehouse) -> str:
    numbers = [int(b.split(".")[0]) for b in wh.batches() if b.split(".")[0].isdigit()]
    return f"{(max(numbers) + 1) if numbers else 1:06d}"


def refresh_all(
    spark: SparkSession, wh: Warehouse, files: DataFrame, records: DataFrame, log: DataFrame,
    loaded_at=None,
) -> DataFrame:
    """One refresh over all landed versions and all recorded answers, then the views.

    Returns the row count of every layer table afterwards.
    """
    at = loaded_at if loaded_at is not None else spark.range(1).select(F.current_timestamp()).first()[0]
    refresh(wh, files, records, log, next_batch_id(wh), at)
    publish_views(wh)
    return counts_frame(spark, table_counts(wh))


def _schedule(runs: DataFrame) -> list[tuple]:
    """The refresh schedule (one row per weekly run; it does not grow with the feed)."""
    return [tuple(r) for r in runs.orderBy("run_id").select("run_id", "started_at", "stopped_after").collect()]


STOP_POINTS = {"load": "load", "lookup": "lookup", "silver": "silver"}


def refresh_per_run(
    spark: SparkSession, wh: Warehouse, files: DataFrame, records: DataFrame, log: DataFrame,
    runs: DataFrame, resume_stopped: bool = False,
) -> DataFrame:
    """Replay the schedule run by run: each run loads the versions landed before it
    started, stores its own recorded answers and builds silver and gold unless it stopped
    earlier. With ``resume_stopped`` a stopped run is followed at once by a resumed
    refresh on the same inputs.

    Returns (run_id, table_name, row_count) after every run.
    """
    # A replay writes one small batch folder per run and table; past 32 folders Spark
    # would start a distributed listing job for every read, so the replay lists on the
    # driver (restored afterwards).
    listing_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    previous = spark.conf.get(listing_key, None)
    spark.conf.set(listing_key, "100000")
    try:
        return _replay(spark, wh, files, records, log, runs, resume_stopped)
    finally:
        if previous is None:
            spark.conf.unset(listing_key)
        else:
            spark.conf.set(listing_key, previous)


def _replay(spark, wh, files, records, log, runs, resume_stopped) -> DataFrame:
    run_all = _refresh_in_turn if wh.batches() else _replay_at_once
    out = run_all(wh, files, records, log, _schedule(runs), resume_stopped)
    return spark.createDataFrame(out, "run_id bigint, table_name string, row_count bigint")


def _replay_at_once(wh: Warehouse, files, records, log, schedule: list[tuple], resume_stopped: bool) -> list[tuple]:
    """The schedule into an empty warehouse: the tables of all runs are written first, then
    every run's stages are recorded in turn. Each complete run replaces the views of the one
    before, which nothing reads in between, so they are published once, by the last of them."""
    passes, out = replay.Passes(schedule, resume_stopped), []
    replay.write_tables(wh, passes, files, records, log)
    last_complete = max((i for i, (*_, complete) in enumerate(passes) if complete), default=None)
    for i, (run_id, batches, ends_run, _) in enumerate(passes):
        for stage, batch in batches.items():
            wh.mark_stage(batch, stage)
        if i == last_complete:
            publish_views(wh)
        if ends_run:
            out.extend((run_id, t, n) for t, n in table_counts(wh))
    return out


def _refresh_in_turn(wh: Warehouse, files, records, log, schedule: list[tuple], resume_stopped: bool) -> list[tuple]:
    """The schedule on top of what the warehouse holds already, one refresh after another."""
    # Typing a record and classifying an answer (with its run's stop rule) do not depend
    # on the run that meets them, so the replay does both once and checkpoints them; each
    # run then selects its versions and its answers.
    checkpoint_root(wh.spark)
    typed = bronze.typed_records(files, records).checkpoint()
    kept_hits = bronze.store_lookup_hits(log).checkpoint()
    out = []
    for run_id, started_at, stopped_after in schedule:
        batch = f"{run_id:06d}"
        run_log = log.filter(F.col("run_id") == F.lit(run_id))
        run_hits = kept_hits.filter(F.col("run_id") == F.lit(run_id))
        stop = STOP_POINTS.get(stopped_after) if stopped_after else None
        args = dict(cutoff=started_at, typed=typed, hits=run_hits)
        refresh(wh, files, records, run_log, batch, started_at, stop_after=stop, **args)
        if resume_stopped and stop is not None:
            refresh(wh, files, records, run_log, batch, started_at, **args)
        if stop is None or resume_stopped:
            publish_views(wh)
        out.extend((run_id, t, n) for t, n in table_counts(wh))
    return out
