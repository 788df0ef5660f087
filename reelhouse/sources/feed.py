"""Readers for the recorded inputs: landed file versions, their records, the lookup log and
the refresh schedule.

Each input is one parquet dataset under a folder; readers apply the declared schema so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

INPUTS = {
    "landed_files": schemas.LANDED_FILES,
    "revenue_records": schemas.REVENUE_RECORDS,
    "lookup_log": schemas.LOOKUP_LOG,
    "refresh_runs": schemas.REFRESH_RUNS,
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One recorded input by name, with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "landed_files")


def revenue_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "revenue_records")


def lookup_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "lookup_log")


def refresh_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "refresh_runs")


def distinct_requests(log: DataFrame) -> DataFrame:
    """The lookup log with rows logged twice counted once (copies share a request_id)."""
    return log.dropDuplicates(["request_id"])


def records_with_versions(files: DataFrame, records: DataFrame) -> DataFrame:
    """Feed records tagged with the path and landing time of their file version.

    ``landed_files`` has one row per file version, so the join never multiplies records;
    Spark picks a broadcast or a shuffle join from the files table's measured size.
    """
    versions = files.select(
        "file_id", F.col("path").alias("source_file"), "size_bytes", "modified_at"
    )
    return records.join(versions, "file_id", "inner")
