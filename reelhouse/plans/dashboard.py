"""The dashboard's figures, as lazy plans over the ranking.

Rank first, filter second, cut third: a distributor's list keeps global ranks, and the
top-N is a row limit that may split a tie. Only the requested rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import currency_text
from .gold import rank_order


def filter_by_distributor(ranking: DataFrame, distributor: str | None = None) -> DataFrame:
    """Rows of one distributor, matched exactly (case and spaces matter); None keeps all."""
    if distributor is None:
        return ranking
    return ranking.filter(F.col("distributor") == F.lit(distributor))


def top_movies(ranking: DataFrame, n: int = 10, distributor: str | None = None) -> DataFrame:
    """The first ``n`` ranking rows in rank order, optionally for one distributor.

    Planned as a take-ordered: each task keeps its best ``n`` rows, so only
    n x tasks rows move.
    """
    return filter_by_distributor(ranking, distributor).orderBy(*rank_order()).limit(n)


def ranking_kpis(ranking: DataFrame, distributor: str | None = None) -> DataFrame:
    """Movie count, total revenue (also as '$1,234' text) and mean rating over all rows
    of the (optionally filtered) ranking, not only the first n."""
    rows = filter_by_distributor(ranking, distributor)
    agg = rows.agg(
        F.count("*").alias("movies"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,0)").alias("total_revenue"),
        F.round(F.avg(F.col("imdb_rating").cast("double")), 2).alias("avg_imdb_rating"),
    )
    return agg.select(
        "movies",
        "total_revenue",
        currency_text(F.col("total_revenue")).alias("total_revenue_text"),
        "avg_imdb_rating",
    )


def distributor_options(ranking: DataFrame) -> DataFrame:
    """Distinct non-NULL distributors of the unfiltered ranking, in binary order."""
    return (
        ranking.select("distributor")
        .filter(F.col("distributor").isNotNull())
        .distinct()
        .orderBy("distributor")
    )
