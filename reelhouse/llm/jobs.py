"""Ready-to-run jobs over a folder of tables: documents, embeddings and labels as parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ball_tree, collocations, filter_audit, language, maxent_lm, near_text, packing, pieces, quality, secret_scan, sharding, vector_graph


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_text.near_duplicate_groups(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_plan(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return ball_tree.top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language.document_languages(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.document_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document goes; the ids themselves are left out."""
    return packing.pack_documents(_table(spark, folder, "documents"), with_ids=False)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return vector_graph.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return maxent_lm.score_documents(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return pieces.piece_round_trip(_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each other, in every order."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
