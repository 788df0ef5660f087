"""Bronze layer: the typed revenue load and the stored metadata answers.

Revenue: each landed file version is loaded once; its records are typed field by field,
failing records are set aside (with the failing fields named) and the rest of the file
loads. Metadata: every logged answer is classified, each worker's answers are cut at its
first quota or error answer, and the surviving hits are stored as raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import answers as A
from ..functions.fields import rejection_reason, typed_feed_columns
from ..functions.text import title_key
from ..operators.merge import insert_missing
from ..operators.stop_rule import mark_kept
from ..sources.feed import distinct_requests, records_with_versions

LEDGER_KEYS = ["path", "size_bytes", "modified_at"]


def versions_to_load(files: DataFrame, ledger: DataFrame | None, cutoff=None) -> DataFrame:
    """File versions (landed before ``cutoff`` when given) whose (path, size, modification
    time) triple is not in the ledger. An overwritten path has a new triple, so it loads
    again in full."""
    if cutoff is not None:
        files = files.filter(F.col("modified_at") < F.lit(cutoff))
    return insert_missing(files, ledger, LEDGER_KEYS)


def typed_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Every record with its version's path and landing time, cleaned and typed.

    Columns: the raw fields (missing-value tokens already NULL), ``_typed_*`` fields,
    ``file_id``, ``source_file``, ``size_bytes``, ``modified_at`` and ``reason`` (NULL for
    an accepted record).
    """
    tagged = records_with_versions(files, records)
    return typed_feed_columns(tagged).withColumn("reason", rejection_reason())


def bronze_rows(typed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Accepted records in the bronze revenue schema, with the columns ``keep``."""
    return typed.filter(F.col("reason").isNull()).select(
        "id",
        F.col("_typed_date").alias("date"),
        "title",
        F.col("_typed_revenue").alias("revenue"),
        F.col("_typed_theaters").alias("theaters"),
        "distributor",
        "source_file",
        *keep,
    )


def quarantine_rows(typed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Rejected records with their file, their text, the failing fields and the columns ``keep``."""
    return typed.filter(F.col("reason").isNotNull()).select(*schemas.QUARANTINE.fieldNames(), *keep)


def load_revenue_files(
    files: DataFrame, records: DataFrame, ledger: DataFrame | None = None, cutoff=None
) -> DataFrame:
    """Typed bronze revenue rows of every file version not yet in the ledger.

    One row per accepted record; repeated records each give a row. Dates must be real
    calendar dates written yyyy-MM-dd; revenue and theaters plain decimals rounded half
    away from zero into 18 and 10 digits. A record is rejected when any non-NULL field
    fails; NULL fields are kept. Text fields keep their exact text.
    """
    pending = versions_to_load(files, ledger, cutoff)
    return bronze_rows(typed_records(pending, records))


def accepted_with_versions(files: DataFrame, records: DataFrame) -> DataFrame:
    """Accepted records with their typed fields plus file_id and modified_at."""
    return typed_records(files, records).filter(F.col("reason").isNull()).select(
        "file_id",
        "id",
        F.col("_typed_date").alias("date"),
        "title",
        F.col("_typed_revenue").alias("revenue"),
        F.col("_typed_theaters").alias("theaters"),
        "distributor",
        "source_file",
        "modified_at",
    )


def rejected_feed_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Quarantine: every record the typed load rejects, raw text and failing fields."""
    tagged = records_with_versions(files, records)
    typed = typed_feed_columns(
        tagged.withColumns({f"__orig_{c}": F.col(c) for c in schemas.CSV_FIELDS})
    ).withColumn("reason", rejection_reason())
    return typed.filter(F.col("reason").isNotNull()).select(
        "file_id",
        "source_file",
        *[F.col(f"__orig_{c}").alias(c) for c in schemas.CSV_FIELDS],
        "reason",
    )


# Metadata answers -----------------------------------------------------------


def classified_answers(log: DataFrame) -> DataFrame:
    """Distinct logged answers with their parsed body and outcome."""
    answers = distinct_requests(log).withColumn("answer", A.parse_answer(F.col("body")))
    return answers.withColumn(
        "outcome", A.classify(F.col("status"), F.col("body"), F.col("answer"))
    )


def classify_responses(log: DataFrame) -> DataFrame:
    """One row per distinct request with its outcome and, for quota and skipped answers,
    the answer's Error text."""
    c = classified_answers(log)
    return c.select(
        "request_id", "run_id", "worker", "seq", "title", "outcome",
        F.when(F.col("outcome").isin(A.QUOTA, A.SKIPPED), F.col("answer.Error")).alias(
            "error_text"
        ),
    )


def answers_with_stop_rule(log: DataFrame) -> DataFrame:
    """Classified answers with ``kept`` marking those before or at the worker's stop."""
    return mark_kept(classified_answers(log))


def stop_at_quota(log: DataFrame) -> DataFrame:
    """Each worker's answers up to and including its first quota, stop or error answer."""
    return answers_with_stop_rule(log).filter("kept").select(
        "request_id", "run_id", "worker", "seq", "title", "outcome"
    )


def store_lookup_hits(log: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Kept hits as bronze metadata rows, skipping request_ids already stored.

    The title is kept exactly as sent; imdb_id is the payload's imdbID as text.
    """
    hits = answers_with_stop_rule(log).filter(
        F.col("kept") & (F.col("outcome") == A.HIT)
    ).select(
        "request_id",
        "run_id",
        "title",
        F.col("answer.imdbID").alias("imdb_id"),
        F.col("body").alias("response"),
    )
    return insert_missing(hits, stored, ["request_id"])


def successful_payloads(stored: DataFrame) -> DataFrame:
    """Stored answers whose payload says Response 'True' and carries an imdbID.

    The payload decides, not the stored imdb_id column.
    """
    answer = A.parse_answer(F.col("response"))
    return stored.filter(
        F.coalesce((answer["Response"] == "True") & answer["imdbID"].isNotNull(), F.lit(False))
    )


def lookup_summary(log: DataFrame) -> DataFrame:
    """Per run: answers requested, hits stored, misses skipped, answers discarded after a
    worker's stop, why the run ended and how many workers stopped."""
    marked = answers_with_stop_rule(log)
    stopping = F.col("kept") & A.is_stop(F.col("outcome"))
    per_run = marked.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("kept") & (F.col("outcome") == A.HIT)).alias("inserted"),
        F.count_if(F.col("kept") & (F.col("outcome") == A.SKIPPED)).alias("skipped"),
        F.count_if(~F.col("kept")).alias("discarded"),
        F.min_by(
            F.when(stopping, F.col("outcome")),
            F.when(stopping, F.struct("requested_at", "worker")),
        ).alias("first_stop"),
        F.count_distinct(F.when(stopping, F.col("worker"))).alias("stopped_workers"),
    )
    return per_run.select(
        "run_id",
        "requests",
        "inserted",
        "skipped",
        "discarded",
        F.coalesce(F.col("first_stop"), F.lit("completed")).alias("end_reason"),
        "stopped_workers",
    )


def pending_titles(bronze_revenue: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct raw bronze titles whose key has no stored answer yet, with their counts.

    Spellings stay apart (titles compare exactly); titles silver later drops still count.
    The bronze side is reduced to one row per raw title before the anti join.
    """
    titles = (
        bronze_revenue.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count("*").alias("records"))
        .withColumn("title_key", title_key(F.col("title")))
    )
    answered = stored.select(title_key(F.col("title")).alias("__answered_key")).distinct()
    return titles.join(
        answered, titles["title_key"] == answered["__answered_key"], "left_anti"
    ).select("title", "title_key", "records")


def load_landing_area(
    spark, root: str, ledger: DataFrame | None = None, multi_line: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed bronze rows of every CSV version under ``root`` the ledger lacks, the ledger
    rows (path, size, modification time) of those versions, and their rejected records.

    The new versions are listed once and fixed before the scan, so the rows and the
    ledger rows describe the same files; rows read from a file rewritten after the
    listing are left for the next run, which sees it as a new version.
    """
    from ..sources import landing

    listed = landing.new_versions(landing.list_versions(spark, root), ledger)
    versions = [tuple(r) for r in listed.collect()]
    ledger_rows = spark.createDataFrame(versions, schemas.LEDGER)
    raw = landing.scan_csv(spark, [v[0] for v in versions], multi_line)
    expected = ledger_rows.select(
        F.col("size_bytes").alias("__size"),
        F.col("modified_at").alias("__mtime"),
        landing.normalized_path(F.col("path")).alias("__path"),
    )
    raw = raw.join(
        F.broadcast(expected),
        (landing.normalized_path(F.col("source_file")) == F.col("__path"))
        & (F.col("size_bytes") == F.col("__size"))
        & (F.col("modified_at") == F.col("__mtime")),
        "left_semi",
    )
    typed = typed_feed_columns(raw).withColumn("reason", rejection_reason())
    return bronze_rows(typed), ledger_rows, quarantine_rows(typed)
