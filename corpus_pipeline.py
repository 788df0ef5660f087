"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns of the
documents table; the last returns packed pieces. ``run`` writes every stage's result as
parquet under the session's checkpoint folder and reads it back for the next, so a lost
executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.language import fit_language_model, keep_identified
from reelhouse.llm.near_text import near_duplicate_groups
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.quality import keep_good
from reelhouse.llm.secret_scan import redact_secrets
from reelhouse.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters and texts whose language the model can't tell."""
    return keep_identified(docs, fit_language_model(docs, F.lit(True)))


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that the quality classifier finds low or toxic."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near copies: the one with the smallest id.

    Ids may be null or repeated, so rows are told apart by a key that is written with them.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "document-rows")
    groups = near_duplicate_groups(rows, id_col="__row").select("__row", "component_id")
    # False sorts before true: a null id stays only if its group has no other.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets in the texts and brings n_chars up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into training sequences, token ids included."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
