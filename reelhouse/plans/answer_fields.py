"""Which fields and types the metadata service's answers hold, and in which refreshes.

A field that the service renames or retypes leaves silver columns empty without any error;
here it shows as a path that ends in one run and another that starts in the next.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bronze import classified_answers

INVALID = [("$", "invalid")]


class _Object(list):
    """An object's (key, value) pairs, repeated keys included."""


def _unknown_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


def body_fields(body: str | None) -> list[tuple[str, str]]:
    """The distinct (path, type) pairs of one answer, in order.

    The whole body is ``$``; each key adds ``.key`` and an array's elements add ``[]``. A body
    that is NULL, no valid JSON or nested beyond what Python's parser follows (thousands of
    levels) is ``$`` of type invalid.
    """
    if body is None:
        return INVALID
    try:
        # Numbers count only as numbers, so none is too long to be read.
        whole = json.loads(
            body, object_pairs_hook=_Object, parse_int=len, parse_float=len, parse_constant=_unknown_constant
        )
    except (ValueError, RecursionError):
        return INVALID
    found, waiting = set(), [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Object):
            kind = "object"
            waiting.extend((f"{path}.{key}", v) for key, v in value)
        elif isinstance(value, list):
            kind = "array"
            waiting.extend((f"{path}[]", v) for v in value)
        elif isinstance(value, str):
            kind = "string"
        elif value is None:
            kind = "null"
        else:
            kind = "boolean" if isinstance(value, bool) else "number"
        # Half a surrogate pair can stand in a key but not in a table.
        found.add((path.encode("utf-8", "replace").decode(), kind))
    return sorted(found)


def _with_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [[{"path": p, "type": t} for p, t in body_fields(b)] for b in batch["body"].to_pylist()]
        kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch["outcome"], batch["run_id"], pa.array(fields, kind)], names=["outcome", "run_id", "fields"]
        )


def answer_fields_over_time(log: DataFrame) -> DataFrame:
    """Per outcome, path and type: the answers that hold it, the first and last run of these,
    and how many answers with that outcome came in runs before and after."""
    answers = classified_answers(log).select("outcome", "run_id", "body")
    fields = (
        answers.mapInArrow(_with_fields, "outcome string, run_id bigint, fields array<struct<path string, type string>>")
        .select("outcome", "run_id", F.explode("fields").alias("field"))
        .groupBy("outcome", "field.path", "field.type")
        .agg(F.count("*").alias("answers"), F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    )
    # One row per outcome and run, however many answers there are.
    by_run = Window.partitionBy("outcome").orderBy("run_id")
    runs = answers.filter("run_id is not null").groupBy("outcome", "run_id").agg(F.count("*").alias("n")).select(
        "outcome", "run_id",
        (F.sum("n").over(by_run) - F.col("n")).alias("earlier_answers"),
        (F.sum("n").over(Window.partitionBy("outcome")) - F.sum("n").over(by_run)).alias("later_answers"),
    )
    first = runs.select("outcome", F.col("run_id").alias("first_run"), "earlier_answers")
    last = runs.select("outcome", F.col("run_id").alias("last_run"), "later_answers")
    return fields.join(first, ["outcome", "first_run"], "left").join(last, ["outcome", "last_run"], "left").select(
        "outcome", "path", "type", "answers", "first_run", "last_run",
        F.coalesce("earlier_answers", F.lit(0)).alias("earlier_answers"),
        F.coalesce("later_answers", F.lit(0)).alias("later_answers"),
    )
