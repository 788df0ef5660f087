"""The corpus pipeline's stages on odd rows: ids and texts that are missing, blank or repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_secret_stage_changes_only_secrets(spark):
    """The credential is made up for the test."""
    rows = [(1, "before password=hunter2hunter2 after"), (2, None), (2, ""), (None, "nothing to hide")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    done = corpus_pipeline.redact(spark, docs, "")
    assert done.columns == docs.columns and done.filter("n_chars <> length(text)").count() == 0
    got = sorted(map(tuple, done.drop("n_chars").collect()), key=str)
    assert [r for r in got if r[0] != 1] == sorted(rows[1:], key=str)
    text = next(t for i, t in got if i == 1)
    assert "hunter2" not in text and text.startswith("before ") and text.endswith(" after")


def test_all_stages_run_over_odd_tables(spark, odd):
    pieces = corpus_pipeline.run(spark, odd).collect()
    assert pieces and all(0 < p.length <= 2048 for p in pieces)
    known = {r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    assert {p.doc_id for p in pieces} <= known
