"""The whole refresh as one lazy composition, from recorded inputs into empty targets.

``build_star`` wires bronze, silver and gold builds together without storage. It is what
one refresh over all inputs appends to empty tables, and it lets reports run straight
from the inputs. The persisted, incremental refresh (``reelhouse.refresh``) runs the same
builds one table at a time against stored targets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..session import checkpoint_root
from . import bronze, gold, silver


@dataclass
class Star:
    bronze_revenue: DataFrame
    bronze_metadata: DataFrame
    silver_revenue: DataFrame
    silver_movies: DataFrame
    silver_ratings: DataFrame
    dim_movie: DataFrame
    dim_date: DataFrame
    fact_daily_revenue: DataFrame

    @property
    def enriched(self) -> DataFrame:
        return silver.enriched_revenue(self.silver_revenue, self.silver_movies)

    @property
    def ranking(self) -> DataFrame:
        """The movie ranking; the facts are read once, for the saved statistics per group."""
        checkpoint_root(self.dim_movie.sparkSession)
        return gold.ranked(gold.movie_stats(self.fact_daily_revenue, self.dim_movie).checkpoint())

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


def build_star(
    files: DataFrame, records: DataFrame, log: DataFrame, loaded_at=None
) -> Star:
    """Every layer table as one pass over all inputs would append it to empty targets."""
    b_rev = bronze.load_revenue_files(files, records)
    b_meta = bronze.store_lookup_hits(log)
    s_rev = silver.silver_revenue(b_rev, loaded_at=loaded_at)
    s_mov = silver.silver_movies(b_meta, loaded_at=loaded_at)
    s_rat = silver.silver_ratings(b_meta, loaded_at=loaded_at)
    d_mov = gold.dim_movie(s_mov, s_rev, loaded_at=loaded_at)
    d_date = gold.dim_date(gold.enriched_dates(s_rev, s_mov))
    enriched = silver.enriched_revenue(s_rev, s_mov)
    fact = gold.fact_daily_revenue(enriched, d_date, d_mov, loaded_at=loaded_at)
    return Star(b_rev, b_meta, s_rev, s_mov, s_rat, d_mov, d_date, fact)
