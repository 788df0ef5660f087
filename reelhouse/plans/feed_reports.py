"""Reports on the landed feed: file versions, record quality, repeats and spellings.

All of them group the feed by a key and aggregate map-side first, so a hot key (one
blockbuster title holds a tenth of all records) is pre-reduced in every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import utc_date
from ..functions.text import title_key
from . import bronze

LATE_AFTER_DAYS = 7
# How many records a task counts in memory, about half a kilobyte each.
RECORDS_PER_TASK = 500_000


def new_files_to_load(files: DataFrame, ledger: DataFrame, cutoff) -> DataFrame:
    """File versions landed before ``cutoff`` whose (path, size, modification time) is not
    in the ledger; an overwritten path has a new triple and is listed again."""
    return bronze.versions_to_load(files, ledger, cutoff).select(*schemas.LANDED_FILES.fieldNames())


def latest_file_versions(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per landing path: its current version (latest modification, then larger size, then
    larger file_id), how many versions it had and the current version's record count."""
    order = F.struct("modified_at", "size_bytes", "file_id")
    per_path = files.groupBy("path").agg(
        F.max_by(F.struct("file_id", "modified_at", "size_bytes"), order).alias("v"),
        F.count("*").alias("versions"),
    )
    counts = records.groupBy("file_id").agg(F.count("*").alias("records"))
    latest = per_path.select(
        "path", "v.file_id", "v.modified_at", "v.size_bytes", "versions"
    )
    return latest.join(counts, "file_id", "left").select(
        "path", "file_id", "modified_at", "size_bytes", "versions",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def is_late(date_col: str = "date", landed_col: str = "modified_at") -> F.Column:
    """More than a week between the revenue date and the UTC landing date."""
    return F.datediff(utc_date(F.col(landed_col)), F.col(date_col)) > LATE_AFTER_DAYS


def counted_lines(records: DataFrame) -> DataFrame:
    """Each different record once (NULLs equal), with its number of ``copies``.

    Nearly all records differ, so counting them where they are read would only hold every
    record of a large file in memory; they are brought together first. The number of
    partitions grows with the records, so a task's share doesn't.
    """
    columns = records.columns
    usual = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, records.count() // RECORDS_PER_TASK)
    return records.repartition(parts, *columns).groupBy(*columns).agg(F.count("*").alias("copies"))


def feed_quality_by_file(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per file version (header-only files included with zeros): records, accepted and
    rejected records, missing ids, exactly repeated lines and late records."""
    # Equal lines are counted first and typed once; their count is their weight.
    typed = bronze.typed_records(files, counted_lines(records))

    def copies(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    accepted = F.col("reason").isNull()
    per_file = typed.groupBy("file_id").agg(
        F.sum("copies").alias("records"),
        copies(accepted).alias("accepted"),
        copies(~accepted).alias("rejected"),
        copies(F.col("id").isNull()).alias("null_ids"),
        copies(accepted & F.coalesce(is_late("_typed_date"), F.lit(False))).alias("late_records"),
        F.count("*").alias("distinct_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        files.select("file_id", "path")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "path",
            F.coalesce("records", zero).alias("records"),
            F.coalesce("accepted", zero).alias("accepted"),
            F.coalesce("rejected", zero).alias("rejected"),
            F.coalesce("null_ids", zero).alias("null_ids"),
            (F.coalesce("records", zero) - F.coalesce("distinct_rows", zero)).alias("repeated_rows"),
            F.coalesce("late_records", zero).alias("late_records"),
        )
    )


def conflicting_revenue_ids(files: DataFrame, records: DataFrame) -> DataFrame:
    """Record ids that arrive with at least two different value tuples (later corrections
    the insert-only load ignores), with their spread of revenue.

    Few ids come more than once, and only their records are compared.
    """
    rows = bronze.accepted_with_versions(files, records).filter(F.col("id").isNotNull()).select(
        "id", "date", "title", "revenue", "theaters", "distributor", "file_id"
    )
    times = F.count("*").over(Window.partitionBy("id"))
    rows = rows.withColumn("times", times).filter("times > 1")
    values = F.struct("date", "title", "revenue", "theaters", "distributor")
    per_id = rows.groupBy("id").agg(
        F.count_distinct(values).alias("versions"),
        F.count("*").alias("records"),
        F.count_distinct("file_id").alias("files"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
    )
    return per_id.filter(F.col("versions") >= 2)


def duplicate_feed_rows(records: DataFrame) -> DataFrame:
    """Records repeated exactly within a file version (raw text, NULLs equal), with their
    number of copies."""
    cols = schemas.REVENUE_RECORDS.fieldNames()
    return counted_lines(records.select(*cols)).filter(F.col("copies") >= 2)


def late_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Accepted records that landed more than a week after their revenue date."""
    rows = bronze.accepted_with_versions(files, records).filter(F.col("date").isNotNull())
    lateness = F.datediff(utc_date(F.col("modified_at")), F.col("date"))
    return rows.filter(lateness > LATE_AFTER_DAYS).select(
        "file_id",
        "id",
        F.col("date").alias("revenue_date"),
        "title",
        "revenue",
        "modified_at",
        lateness.cast("int").alias("lateness_days"),
    )


def _spelling_variants(rows: DataFrame, col: str, key_name: str, count_name: str, list_name: str) -> DataFrame:
    """Keys (space-trimmed upper case) with at least two distinct raw spellings.

    Rows are first reduced to one per raw spelling, so the per-key lists hold spellings,
    never records.
    """
    per_spelling = (
        rows.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias("n"))
        .withColumn(key_name, title_key(F.col(col)))
    )
    per_key = per_spelling.groupBy(key_name).agg(
        F.count("*").alias(count_name),
        F.sum("n").cast("bigint").alias("records"),
        F.array_sort(F.collect_list(col)).alias(list_name),
    )
    return per_key.filter(F.col(count_name) >= 2)


def distributor_name_variants(files: DataFrame, records: DataFrame) -> DataFrame:
    """Distributor names spelled several ways (case, padding) in accepted records."""
    rows = bronze.accepted_with_versions(files, records)
    return _spelling_variants(rows, "distributor", "name_key", "names", "names_list")


def title_spelling_fanout(bronze_revenue: DataFrame) -> DataFrame:
    """Title keys the feed spells in several raw ways, which multiply lookups and facts."""
    return _spelling_variants(bronze_revenue, "title", "title_key", "spellings", "spellings_list")


def revenue_without_metadata(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Silver revenue per title key that no silver movie matches yet (left out of gold)."""
    missing = revenue.join(movies.select("title_jk").distinct(), "title_jk", "left_anti")
    return missing.groupBy("title_jk").agg(
        F.count("*").alias("records"),
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.min("revenue_date").alias("first_date"),
        F.max("revenue_date").alias("last_date"),
        F.count_distinct("title").alias("spellings"),
    )

