"""The landing area: revenue CSV files as they arrive on any Spark-readable file system.

Files are identified by (path, size, modification time), so a file overwritten under the
same name is a new version and loads again. Listing reads file metadata only; the CSV
scan then reads just the versions the ledger lacks.

CSV layout: one header line (skipped, never trusted), optional double quotes, and six
fields bound by position (id, date, title, revenue, theaters, distributor). Short records
get NULL in the missing fields, extra fields are ignored. Multi-line quoted fields are
opt-in because they make a file unsplittable.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from .. import schemas
from ..operators.merge import insert_missing


def list_versions(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """(path, size_bytes, modified_at) of every file under ``root``; no content is read."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    return listing.select(
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def new_versions(versions: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Versions whose (path, size, modification time) triple is not in the ledger."""
    return insert_missing(versions, ledger, ["path", "size_bytes", "modified_at"])


def _literal(path: str) -> str:
    """``path`` with the characters escaped that a reader would take for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def scan_csv(spark: SparkSession, paths: list[str], multi_line: bool = False) -> DataFrame:
    """Raw records of the given CSV files, all fields as text, tagged with their file.

    Columns: the six feed fields, ``source_file`` (the decoded file path), ``size_bytes``
    and ``modified_at`` of the file version read.
    """
    if not paths:
        empty = StructType(
            schemas.CSV_RAW.fields
            + [StructField("source_file", StringType()), StructField("size_bytes", LongType()),
               StructField("modified_at", TimestampType())]
        )
        return spark.createDataFrame([], empty)
    raw = (
        spark.read.schema(schemas.CSV_RAW)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", "true")
        .csv([_literal(path) for path in paths])
    )
    return raw.select(
        *schemas.CSV_FIELDS,
        # The metadata path is percent-encoded, where a plus sign stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("source_file"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def normalized_path(c):
    """A file URI in one spelling: 'file:///x' and 'file:/x' both become 'file:/x'."""
    return F.regexp_replace(c, "^file:/+", "file:/")
