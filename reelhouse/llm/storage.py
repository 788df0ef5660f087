"""Intermediate tables written to the shared folder, so a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_folder


def saved(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as parquet under the session's checkpoint folder and read back.

    ``compression`` names a codec other than the session's, for tables that take much room.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
