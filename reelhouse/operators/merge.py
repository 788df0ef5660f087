"""Insert-only merges and surrogate keys.

Every layer write adds rows whose key is not yet in the target and never updates a row.
An anti join on the key columns states that directly; it reads only the key columns of
the target, so the target's width does not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_missing(src: DataFrame, tgt: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``src`` whose key is not in ``tgt``.

    Plain equality, not null-safe: a NULL key never matches, so rows with NULL keys are
    inserted again on every run. ``src`` is not deduplicated, so two new rows sharing a
    key are both inserted.
    """
    if tgt is None:
        return src
    tgt_keys = tgt.select(*[F.col(k).alias(f"__tgt_{k}") for k in keys])
    cond = reduce(
        lambda a, b: a & b, [src[k] == tgt_keys[f"__tgt_{k}"] for k in keys]
    )
    return src.join(tgt_keys, cond, "left_anti")


def insert_in_passes(src: DataFrame, keys: list[str], first: Column, offered: Column) -> DataFrame:
    """What a sequence of ``insert_missing`` merges into an empty target adds, in one step.

    ``first`` is the first pass whose source holds the row (NULL: none), ``offered`` the array
    of all such passes. A key enters in the first pass that offers it, with all its rows of that
    pass; a row with a NULL key enters in every pass that offers it. Adds the column ``pass``.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    entered = F.min("pass").over(Window.partitionBy(*keys))
    keyed = src.filter(known).withColumn("pass", first).filter("pass is not null")
    once = keyed.withColumn("__entered", entered).filter("pass = __entered").drop("__entered")
    repeated = src.filter(~known).withColumn("pass", F.explode(offered))
    return once.unionByName(repeated)


def assign_surrogate_keys(
    new_rows: DataFrame,
    start: int,
    key: str,
    order: list[Column | str],
) -> DataFrame:
    """Number ``new_rows`` after ``start`` (the largest key already in the target), step 1.

    Existing keys never change. The order makes the numbering reproducible; rows that tie
    on every order column are identical in content, so any assignment among them gives
    the same table. Numbering is range-partitioned (``ordering.number_rows``), so no
    single task sorts all new rows.
    """
    from .ordering import number_rows

    return number_rows(new_rows, order, key, start)
