"""Fields of lookup answers over the runs, on answers made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from reelhouse.plans.answer_fields import INVALID, answer_fields_over_time, body_fields


@pytest.mark.parametrize("body", [None, "", "<html>", '{"a": 1', "NaN", '{"a": Infinity}', '{"a": 1} x', "[" * 200_000])
def test_damaged_bodies_are_invalid(body):
    assert body_fields(body) == INVALID


def test_paths_and_types():
    body = '{"A": [1, 2.5, {"b": null, "b": "x"}], "a": true, "c.d": {}, "n": ' + "9" * 5000 + ', "\\ud800": []}'
    assert body_fields(body) == sorted([
        ("$", "object"), ("$.A", "array"), ("$.A[]", "number"), ("$.A[]", "object"), ("$.A[].b", "null"),
        ("$.A[].b", "string"), ("$.a", "boolean"), ("$.c.d", "object"), ("$.n", "number"), ("$.?", "array"),
    ])
    assert body_fields(" 7 ") == [("$", "number")]


def test_a_renamed_field_shows_its_runs(spark):
    at = datetime(2024, 1, 1)
    old, new = '{"Response": "True", "Year": "1999"}', '{"Response": "True", "Year": 1999}'
    rows = [(i, run, 0, i, "t", at, 200, body) for i, (run, body) in enumerate([(1, old), (1, old), (2, old), (3, new), (None, new)])]
    rows += [rows[0], (9, 2, 1, 1, "t", at, 500, "<html>")]
    log = spark.createDataFrame(
        rows, "request_id bigint, run_id bigint, worker int, seq int, title string, requested_at timestamp, status int, body string"
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in answer_fields_over_time(log).collect()}
    assert found["hit", "$.Year", "string"] == (3, 1, 2, 0, 1)
    assert found["hit", "$.Year", "number"] == (2, 3, 3, 3, 0)
    assert found["error", "$", "invalid"] == (1, 2, 2, 0, 0)
    assert sum(v[0] for (_, path, _), v in found.items() if path == "$") == 6
