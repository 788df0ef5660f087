"""Estimates from daily summaries against exact figures of the same days."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest

from reelhouse import jobs
from reelhouse.plans import daily_summaries


def assert_within_bounds(estimates, rows):
    for e in estimates:
        inside = [(title, revenue) for day, title, revenue in rows if e.first_date <= day <= e.last_date]
        titles, values = len({t for t, _ in inside}), sorted(v for _, v in inside)
        assert e.records == len(inside)
        assert abs(e.approx_titles - titles) <= 0.1 * titles
        for p, value in ((0.5, e.approx_p50), (0.9, e.approx_p90)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            off = min(max(ranks[0] - math.ceil(p * len(values)), math.ceil(p * len(values)) - ranks[-1], 0), len(values))
            assert off <= max(1, 0.02 * len(values))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_span_of_months(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in jobs.star(spark, path).silver_revenue.select("revenue_date", "title_jk", "revenue").collect()]
    months = len({(d.year, d.month) for d, _, _ in rows})
    got = jobs.estimates_for_any_period(spark, path).collect()
    assert len(got) == months * (months + 1) // 2
    assert_within_bounds(got, rows)


def test_later_rows_only_add_summaries_of_their_dates(spark):
    """Many titles and values, so that the sketches must estimate. All rows are made up."""
    draw = random.Random(4)
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(20)]
    schema = "revenue_date date, title_jk string, revenue long"
    first = [(draw.choice(days), f"t{draw.randrange(9000)}", int(draw.lognormvariate(9, 2))) for _ in range(40000)]
    late = [(days[3], f"t{draw.randrange(20000)}", 10**17 - i) for i in range(3000)]
    parts = [daily_summaries.summaries(spark.createDataFrame(rows, schema)) for rows in (first, late)]
    assert [r.revenue_date for r in parts[1].collect()] == [days[3]]
    spans = spark.createDataFrame([(days[i], days[j]) for i, j in ((0, 19), (3, 3), (2, 9), (4, 18), (0, 0))], "first_date date, last_date date")
    got = daily_summaries.estimates(parts[0].unionByName(parts[1]), spans).collect()
    assert len(got) == 5
    assert_within_bounds(got, first + late)
