"""Secrets in whole texts: credentials, access keys, tokens and long hexadecimal strings.

One automaton made of all rules (automaton.py) reads each byte once and reports where a
rule's prefix and the first bytes of its tail end. For those few places a reversed automaton
of the rule finds the match's start, and the tail is followed to its end. Matches of a rule
don't overlap; the leftmost comes first.

A private key is found by its header line; its span goes on through the key itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .automaton import Automaton, Rule, any_of, backwards, compile_all, either_case, many, maybe, one_of, scan, seq
from .bytescan import text_blocks

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
ALNUM = DIGITS + LOWER + UPPER

RULES = (
    Rule(
        "assign",
        seq(
            any_of(*map(either_case, ("password", "passwd", "secret", "token", "apikey")), seq(either_case("api"), one_of("_"), either_case("key"))),
            maybe(one_of("\"'")), many(one_of(" ")), one_of(":="), many(one_of(" ")), maybe(one_of("\"'")),
        ),
        ALNUM + "+/_.=-",
        min_tail=6,
    ),
    Rule("access", seq(*map(one_of, "AKIA")), UPPER + DIGITS, min_length=20),
    Rule("hex", seq(), DIGITS + "abcdef", min_length=24, trigger=8),
    Rule("github", seq(one_of("g"), one_of("h"), one_of("pousr"), one_of("_")), ALNUM, min_tail=36),
    Rule("slack", seq(*map(one_of, "xox"), one_of("abprs"), one_of("-")), ALNUM + "-", min_tail=10),
    Rule("jwt", seq(*map(one_of, "eyJ")), ALNUM + "_-.", min_length=40),
    Rule("private_key", seq(*map(one_of, "-----BEGIN ")), UPPER + " -", min_tail=16),
)
#: The kinds whose spans make up the base result.
BASE_KINDS = ("assign", "access", "hex")

#: A private key from its header on. Between the lines there may be indents, quotation marks and
#: escaped line breaks, as in mails, source code and JSON. Without an END line the key goes on as
#: long as full lines follow, and through one shorter last line.
PRIVATE_KEY = re.compile(
    rb"""
    -----BEGIN\ [A-Z0-9\ ]*?PRIVATE\ KEY[A-Z\ ]*+-----
    (?: (?:\\[nr]|[\r\n])++ [\ \t>]*+ [A-Za-z][A-Za-z0-9-]*+:\ (?:[^\r\n\\]|\\[^nr])*+ )*+   # such as DEK-Info
    (?:
        (?: \\[nrt] | [\s"'`,>|\\] | [A-Za-z0-9+/=] )*+ -----END\ [A-Z0-9\ ]*+-----
      | (?: (?:\\[nrt]|[\s"'`,>|\\])++ [A-Za-z0-9+/=]{20,}+ )++
        (?: (?:\\[nr]|[\r\n])++ [\ \t>]*+ [A-Za-z0-9+/=]++ (?=[\s"'\\]|\Z) )?+
    )?+
    """,
    re.VERBOSE,
)


@cache
def _compiled():
    tails = [one_of(rule.tail) for rule in RULES]
    joint = compile_all([seq(r.prefix, *[t] * r.trigger) for r, t in zip(RULES, tails)], anywhere=True)
    reverse = [compile_all([backwards(seq(r.prefix, *[t] * r.trigger))], anywhere=False) for r, t in zip(RULES, tails)]
    inside = np.zeros((len(RULES), 256), dtype=bool)
    for k, rule in enumerate(RULES):
        inside[k, list(rule.tail.encode())] = True
    return joint, reverse, inside


def _start(reverse: Automaton, data: np.ndarray, first: int, at: int) -> int | None:
    """The leftmost start, not before ``first``, of a match whose trigger ends at ``at``."""
    state, best = 0, None
    for p in range(at, first - 1, -1):
        state = int(reverse.table[state + reverse.byte_class[data[p]]])
        if state == reverse.dead:
            break
        if reverse.accepts[state // reverse.classes]:
            best = p
    return best


def _run_end(inside: np.ndarray, data: np.ndarray, at: int, last: int) -> int:
    """Where the run of tail bytes that covers ``at`` ends."""
    step = 64
    while at < last:
        outside = np.flatnonzero(~inside[data[at : min(at + step, last)]])
        if len(outside):
            return at + int(outside[0])
        at, step = at + step, step * 4
    return last


def secret_spans(data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Per text the (start, rule number, end) of its secrets, in code points, sorted."""
    joint, reverse, inside = _compiled()
    places, bits = scan(joint, data, offsets)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
    text = np.searchsorted(offsets, places, side="right") - 1
    for k, rule in enumerate(RULES):
        of_rule = (bits >> k & 1).astype(bool)
        done = -1
        for at, t in zip(places[of_rule].tolist(), text[of_rule].tolist()):
            if at < done:
                continue
            start = _start(reverse[k], data, max(int(offsets[t]), done), at)
            if start is None:
                continue
            done = end = _run_end(inside[k], data, at, int(offsets[t + 1]))
            tail = end - at + rule.trigger - 1
            if rule.name == "private_key" and (key := PRIVATE_KEY.match(data, start, int(offsets[t + 1]))):
                done = end = max(end, key.end())
            if tail >= rule.min_tail and end - start >= rule.min_length:
                out[t].append((start, k, end))
    for t, spans in enumerate(out):
        if spans:
            # Continuation bytes (10xxxxxx) aren't code points of their own.
            points = np.concatenate([[0], np.cumsum((data[offsets[t] : offsets[t + 1]] & 0xC0) != 0x80)])
            out[t] = sorted((int(points[s - offsets[t]]), k, int(points[e - offsets[t]])) for s, k, e in spans)
    return out


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            found = [[{"kind": RULES[k].name, "start": s, "end": e} for s, k, e in spans] for spans in secret_spans(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch["id"].slice(row, len(found)), pa.array(found, kind)], names=["id", "secrets"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, secrets) for every row of ``docs``: kind, start and end (exclusive, code points).

    Null and empty texts have no secrets; repeated rows and ids each keep their row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_listed, "id long, secrets array<struct<kind: string, start: long, end: long>>")
    return found.withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all other values stay."""

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(text_col)
            changed: dict[int, str] = {}
            for row, data, offsets in text_blocks(batch.column(column)):
                for i, spans in enumerate(secret_spans(data, offsets)):
                    if spans:
                        changed[row + i] = _masked(data[offsets[i] : offsets[i + 1]].tobytes().decode(), spans, mask)
            if changed:
                texts = batch.column(column)
                where = np.zeros(len(texts), dtype=bool)
                where[list(changed)] = True
                fresh = pa.array([changed[i] for i in sorted(changed)], texts.type)
                texts = pc.replace_with_mask(texts, pa.array(where), fresh)
                batch = batch.set_column(column, batch.schema.field(column), texts)
            yield batch

    return docs.mapInArrow(masked, docs.schema)


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])



def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for spans in batch["secrets"].to_pylist():
            joined = lambda kinds: ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans if s["kind"] in kinds)
            counts = [sum(s["kind"] == kind for s in spans) for kind in BASE_KINDS]
            rows.append([*counts, hashlib.sha256(joined(BASE_KINDS).encode()).hexdigest(), joined([r.name for r in RULES])])
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of base secrets of each kind, a digest of their spans and all spans."""
    return find_secrets(docs).mapInArrow(
        _digests, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
