"""One-pass approximate summaries and sampling of the feed.

Every estimate here is a mergeable sketch or a pre-aggregated count: each task
summarises its share of the rows and only the small summaries are shuffled, so a hot
key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import title_key


def approx_distinct_titles(revenue: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct title keys per distributor (relative standard
    error ``rsd``)."""
    return revenue.groupBy("distributor").agg(
        F.approx_count_distinct("title_jk", rsd).cast("double").alias("approx_titles")
    )


def approx_revenue_quantiles(fact: DataFrame, dim_movie: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fact revenue per movie id; the rank
    error is at most n / ``accuracy``."""
    f = fact.join(dim_movie.select("movie_key", "imdb_id"), "movie_key")
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return f.groupBy("imdb_id").agg(F.count("*").alias("facts"), q.alias("q")).select(
        "imdb_id", "facts", F.col("q")[0].alias("approx_p50"), F.col("q")[1].alias("approx_p90")
    )


def heavy_hitter_titles(bronze_revenue: DataFrame, share: float = 0.01) -> DataFrame:
    """Title keys carrying at least ``share`` of all records with a title.

    Counts are combined map-side in the single pass over the feed, so each task ships
    one count per key it saw; the share test then runs over one row per key.
    """
    per_key = (
        bronze_revenue.filter(F.col("title").isNotNull())
        .groupBy(title_key(F.col("title")).alias("title_key"))
        .agg(F.count("*").alias("est_records"))
    )
    total = bronze_revenue.filter(F.col("title").isNotNull()).count()
    return per_key.filter(F.col("est_records") >= F.lit(share) * F.lit(total))


def sample_feed_records(bronze_revenue: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed and input
    files give the same rows, on any number of cores.

    Each row draws by a hash of its values, and repeated rows by their number as well. Rows that
    would be drawn under no number that occurs are left out before copies are counted.
    """
    columns = bronze_revenue.columns

    def is_drawn(copy: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(F.lit(seed), *columns, copy), F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))

    # A row has at most as many copies as its hash, and hashes are far smaller than rows.
    repeats = bronze_revenue.groupBy(F.xxhash64(*columns).alias("row_hash")).agg(F.count("*").alias("copies"))
    most = repeats.agg(F.max("copies")).first()[0] or 0
    rows = bronze_revenue
    if 0 < most * fraction < 0.5:  # With more copies, hardly any row could be left out.
        rows = rows.filter(F.exists(F.array(*[F.lit(k).cast("long") for k in range(1, most + 1)]), is_drawn))
    counted = rows.groupBy(*columns).agg(F.count("*").alias("__copies"))
    drawn = F.filter(F.sequence(F.lit(1), F.col("__copies")), is_drawn)
    return counted.withColumn("__copy", F.explode(drawn)).select(*columns)
