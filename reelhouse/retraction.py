"""Takes file versions that were overwritten out of the stored tables.

An overwritten landing file loads again in full, so the records of its earlier version count
twice. Bronze rows know their path but not their version: all rows of such a path are taken
out and those of its current version put back. Silver revenue, the distributors of the movies,
the dates and the facts are then worked out anew. The new tables take the place of the old
ones in one step, so a failure before it leaves everything as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import schemas
from .functions.text import title_key
from .plans import bronze, gold, silver
from .plans.feed_reports import latest_file_versions
from .refresh import publish_views
from .warehouse import Warehouse

REPLACED = ["bronze_revenue", "silver_revenue", "dim_movie", "dim_date", "fact_daily_revenue"]


def superseded_versions(wh: Warehouse, loaded: DataFrame, latest: DataFrame) -> DataFrame:
    """Loaded versions that a later one overwrote and that haven't been taken out yet."""
    old = loaded.join(latest.select("file_id"), "file_id", "left_anti")
    return old.join(wh.read_or_empty("retracted").select("file_id"), "file_id", "left_anti").select(*schemas.LANDED_FILES.fieldNames())


def with_current_distributors(movies: DataFrame, revenue: DataFrame, at) -> DataFrame:
    """The movie dimension with the distributors that ``revenue`` gives; keys stay."""
    names = gold.distributor_per_title(revenue).select(F.col("title_jk").alias("__title"), F.col("distributor").alias("__new"))
    stamp = F.when(F.col("distributor").eqNullSafe(F.col("__new")), F.col("gold_updated_at")).otherwise(F.lit(at))
    joined = movies.join(names, title_key(F.col("title")) == F.col("__title"), "left")
    return joined.withColumns({"gold_updated_at": stamp, "distributor": F.col("__new")}).select(*movies.columns)


def retract_superseded(wh: Warehouse, files: DataFrame, records: DataFrame, loaded_at) -> bool:
    """Take the rows of superseded versions out of ``wh`` and publish the views again; returns
    whether there were any.

    ``files`` and ``records`` hold the landed versions and their records. Afterwards silver and
    gold are what one refresh into empty tables gives for the versions that are left, except
    that movies keep their keys. The ledger still knows the removed versions, so no refresh
    loads them again.
    """
    loaded = files.join(wh.read_or_empty("ledger"), bronze.LEDGER_KEYS, "left_semi")
    latest = latest_file_versions(loaded, records.limit(0))
    batch = wh.next_replacement()
    if not wh.write("retracted", superseded_versions(wh, loaded, latest), batch):
        return False
    paths = wh.read_batch("retracted", batch).select("path").distinct()
    current = loaded.join(latest.select("file_id"), "file_id", "left_semi").join(paths, "path", "left_semi")
    kept = wh.read_or_empty("bronze_revenue").join(paths, F.col("source_file") == F.col("path"), "left_anti")
    wh.write("bronze_revenue", kept.unionByName(bronze.bronze_rows(bronze.typed_records(current, records))), batch)

    wh.write("silver_revenue", silver.silver_revenue(wh.read_batch("bronze_revenue", batch), loaded_at=loaded_at), batch)
    revenue, movies = wh.read_batch("silver_revenue", batch), wh.read_or_empty("silver_movies")
    wh.write_all([
        ("dim_movie", with_current_distributors(wh.read_or_empty("dim_movie"), revenue, loaded_at)),
        ("dim_date", gold.dim_date(gold.enriched_dates(revenue, movies))),
    ], batch)
    fact = gold.fact_daily_revenue(
        silver.enriched_revenue(revenue, movies), wh.read_batch("dim_date", batch), wh.read_batch("dim_movie", batch), loaded_at=loaded_at
    )
    wh.write("fact_daily_revenue", fact, batch)
    wh.replace(batch, REPLACED, added=["retracted"])
    publish_views(wh)
    return True


def facts_per_movie(wh: Warehouse) -> DataFrame:
    """(imdb_id, facts, revenue) of every movie with facts, as the tables are now."""
    movies = wh.read_or_empty("dim_movie").select("movie_key", "imdb_id")
    facts = wh.read_or_empty("fact_daily_revenue").groupBy("movie_key").agg(F.count("*").alias("facts"), F.sum("revenue").alias("revenue"))
    return facts.join(movies, "movie_key").groupBy("imdb_id").agg(F.sum("facts").alias("facts"), F.sum("revenue").alias("revenue"))


def retraction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two results of ``facts_per_movie`` side by side, 0 where a movie has no facts."""
    sides = [
        side.select("imdb_id", *[F.col(c).alias(f"{c}_{name}") for c in ("facts", "revenue")])
        for name, side in (("before", before), ("after", after))
    ]
    zero = F.lit(0)
    return sides[0].join(sides[1], "imdb_id", "full").select(
        "imdb_id",
        *[F.coalesce(f"facts_{name}", zero).cast("bigint").alias(f"facts_{name}") for name in ("before", "after")],
        *[F.coalesce(f"revenue_{name}", zero).cast(schemas.TOTAL).alias(f"revenue_{name}") for name in ("before", "after")],
    )
