"""Distributed metadata lookup: one request per pending title, spread over workers.

Titles are range-partitioned into ``workers`` partitions and each partition asks in title
order, one request at a time, through an injected ``fetch``. A worker stops at its first
stopped, quota or error answer (that answer is recorded, later titles stay pending for
the next run); other workers go on, so a parallel run may store hits a single worker
would not have reached. Every answer is returned as a log row; callers write it once and
read it back, because evaluating the plan twice would repeat the requests.
"""

from __future__ import annotations

import http.client
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SCHEMA = "worker int, seq int, title string, requested_at timestamp, status int, body string"

# Outcome labels, as the Spark-side classification names them.
STOP_STATUSES = {401, 403, 429}
QUOTA_PHRASES = ("limit", "too many requests")

Fetch = Callable[[dict], tuple]


def _outcome_rules():
    """Built inside a function so the rules ship to executors by value."""

    def outcome_of(status, body) -> str:
        """Outcome of one answer, with the same rules as the Spark-side classification."""
        if status in STOP_STATUSES:
            return "stopped"
        if status is None or body is None:
            return "error"
        try:
            answer = json.loads(body)
        except ValueError:
            return "error"
        if not isinstance(answer, dict):
            return "error"
        if answer.get("Response") == "True":
            return "hit"
        error = answer.get("Error")
        text = str(error if error is not None else "Unknown error").lower()
        if any(p in text for p in QUOTA_PHRASES):
            return "quota"
        return "skipped"

    return outcome_of


outcome_of = _outcome_rules()


def _ask_partition(fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        worker = TaskContext.get().partitionId()
        seq = 0
        stopped = False
        for pdf in batches:
            if stopped:
                continue
            rows = []
            for rec in pdf.to_dict("records"):
                seq += 1
                at = pd.Timestamp.now(tz="UTC")
                status, body = fetch(rec)
                rows.append((worker, seq, rec["title"], at, status, body))
                if outcome_of(status, body) in ("stopped", "quota", "error"):
                    stopped = True
                    break
            out = pd.DataFrame(rows, columns=["worker", "seq", "title", "requested_at", "status", "body"])
            out["status"] = out["status"].astype("Int32")
            yield out

    return run


def lookup_titles(titles: DataFrame, fetch: Fetch, workers: int = 4) -> DataFrame:
    """One request per row of ``titles`` (a ``title`` column plus anything ``fetch``
    needs), in title order within each of ``workers`` partitions; returns the log rows."""
    ordered = titles.repartitionByRange(workers, "title").sortWithinPartitions("title")
    return ordered.mapInPandas(_ask_partition(fetch), LOG_SCHEMA)


def http_fetch(
    base_url: str, key_env: str = "MOVIE_API_KEY", timeout: float = 10.0
) -> Fetch:
    """A fetch that GETs ``base_url`` with the API key (read from the executor's
    environment, never stored in rows), the raw title as ``t`` and ``type=movie``.

    No retry: a timeout, a failed connection or a response cut short is recorded as an answer without status,
    which stops the worker.
    """

    def fetch(rec: dict) -> tuple:
        query = urllib.parse.urlencode(
            {"apikey": os.environ.get(key_env, ""), "t": rec["title"], "type": "movie"}
        )
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            try:
                return err.code, err.read().decode("utf-8", "replace")
            except (http.client.HTTPException, OSError):
                return err.code, None
        except (http.client.HTTPException, OSError):
            return None, None

    return fetch


def with_run(log_rows: DataFrame, run_id: int, first_request_id: int = 1, workers: int = 4) -> DataFrame:
    """Log rows stamped with their run and a request id of their own, from
    ``first_request_id`` on. The id follows from the worker and its ``seq``, so no answer has
    to be moved or sorted; ids that a stopped worker didn't reach stay unused."""
    number = (F.col("seq").cast("bigint") - 1) * workers + F.col("worker")
    return log_rows.select(
        (F.lit(first_request_id) + number).cast("bigint").alias("request_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "worker", "seq", "title", "requested_at", "status", "body",
    )
