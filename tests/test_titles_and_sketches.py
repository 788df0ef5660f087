"""Title grouping checked against brute force; sketches checked against exact answers."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import approx, reports_sql

from .compare import assert_same_rows


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def norm(t):
    bare = "".join(c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c))
    return " ".join(bare.lower().split()) if bare.strip() else bare.lower().strip(" ")


def test_alias_groups_match_brute_force(spark, small):
    s = jobs.star(spark, small)
    got = {r.title: (r.group_title, r.group_size, r.imdb_ids) for r in jobs.title_alias_groups(spark, small).collect()}
    raw = {r.title for r in s.bronze_revenue.select("title").distinct().collect() if r.title is not None}
    links = {(r.title_jk, r.imdb_id) for r in s.silver_movies.select("title_jk", "imdb_id").collect() if r.imdb_id}
    key = {t: t.strip(" ").upper() for t in raw}
    # Title nodes sort before movie-id nodes, so a component's root is its smallest title.
    nodes = {"0" + t for t in raw} | {"1" + i for _, i in links}
    by_key = defaultdict(list)
    for t in raw:
        by_key[key[t]].append("0" + t)
    pairs = [(ts[0], t) for ts in by_key.values() for t in ts[1:]]
    pairs += [(by_key[k][0], "1" + i) for k, i in links if k in by_key]
    root = components(nodes, pairs)
    parent = {t: root["0" + t] for t in raw}
    groups = defaultdict(list)
    for t in raw:
        groups[parent[t]].append(t)
    assert set(got) == raw
    for members in groups.values():
        ids = {i for k, i in links if any(key[m] == k for m in members)}
        for m in members:
            assert got[m] == (min(members), len(members), len(ids)), m


def test_corrected_revenue_matches_sql(spark, odd):
    assert_same_rows(jobs.corrected_movie_revenue(spark, odd), odd, reports_sql.CORRECTED_MOVIE_REVENUE_SQL)


def test_approx_distinct_within_error(spark, odd):
    rev = jobs.star(spark, odd).silver_revenue
    exact = {r.distributor: r.n for r in rev.groupBy("distributor").agg(F.count_distinct("title_jk").alias("n")).collect()}
    est = {r.distributor: r.approx_titles for r in approx.approx_distinct_titles(rev).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= max(0.1 * n, 0 if n >= 100 else 2), (d, n, est[d])


def test_approx_quantiles_within_rank_error(spark, small):
    s = jobs.star(spark, small)
    f = s.fact_daily_revenue.join(s.dim_movie.select("movie_key", "imdb_id"), "movie_key")
    values = defaultdict(list)
    for r in f.select("imdb_id", "revenue").collect():
        values[r.imdb_id].append(r.revenue)
    for r in approx.approx_revenue_quantiles(s.fact_daily_revenue, s.dim_movie).collect():
        v = sorted(values[r.imdb_id])
        n = len(v)
        assert r.facts == n
        for p, got in ((0.5, r.approx_p50), (0.9, r.approx_p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(spark, odd):
    bronze = jobs.load_revenue_files(spark, odd)
    exact = Counter(
        r.title.strip(" ").upper() for r in bronze.select("title").collect() if r.title is not None
    )
    n = sum(exact.values())
    got = {r.title_key: r.est_records for r in approx.heavy_hitter_titles(bronze).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


@pytest.mark.parametrize("seed", [1, 7])
def test_sample_is_reproducible_sub_multiset(spark, small, seed):
    bronze = jobs.load_revenue_files(spark, small)
    a = approx.sample_feed_records(bronze, 0.05, seed).collect()
    b = approx.sample_feed_records(bronze, 0.05, seed).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    full = Counter(map(tuple, bronze.collect()))
    assert not Counter(map(tuple, a)) - full
    n = sum(full.values())
    assert abs(len(a) - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)
