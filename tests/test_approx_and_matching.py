"""Approximate counts against exact DuckDB counts; title matching against brute force in Python."""

import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest

from feedmerge.plans import approx as A
from feedmerge.plans.feed_reports_sql import KEYED_ROWS_SQL
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def keyed(odd):
    con = duck_for(odd)
    return con.execute(f"select feed, unified_title, year from ({KEYED_ROWS_SQL}) k").fetchall()


def _complete(keyed):
    return [(f, t, y) for f, t, y in keyed if t is not None and y is not None]


def test_distinct_films_within_two_percent(spark, odd, keyed):
    exact = len({(t, y) for _, t, y in _complete(keyed)})
    (est,) = A.approx_distinct_films(spark, odd).first()
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_titles_per_year(spark, odd, keyed):
    exact = defaultdict(set)
    for _, t, y in keyed:
        if t is not None and y is not None and y >= 1888:
            exact[y].add(t)
    got = dict(A.approx_distinct_titles_per_year(spark, odd).collect())
    assert set(got) == set(exact)
    for y, titles in exact.items():
        n = len(titles)
        assert abs(got[y] - n) <= (2 if n < 40 else 0.05 * n)


def test_feed_overlap(spark, odd, keyed):
    sets = defaultdict(set)
    for f, t, y in _complete(keyed):
        sets[f].add((t, y))
    rows = A.approx_feed_overlap(spark, odd).collect()
    assert len(rows) == 10
    for a, b, j in rows:
        assert a < b
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(j - exact) <= 0.02


def test_heavy_keys(spark, odd):
    con = duck_for(odd)
    from feedmerge.functions.keys import TITLE_KEY_SQL, YEAR_KEY_SQL

    counts = con.execute(
        f"select {TITLE_KEY_SQL.format(x='title')}, {YEAR_KEY_SQL.format(x='year')}, count(*) from audience_feed group by all"
    ).fetchall()
    total = sum(c for _, _, c in counts)
    exact = {(t, y): c for t, y, c in counts}
    got = {(t, y): n for t, y, n in A.approx_heavy_keys(spark, odd).collect()}
    for k, c in exact.items():
        if c >= 0.01 * total:
            assert k in got
        if c < 0.005 * total:
            assert k not in got
    for k, n in got.items():
        assert abs(n - exact[k]) <= 0.001 * total
    assert any(t == "starfall over kestrel bay" for t, _ in got)


def _loose(t):
    s = "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn")
    return " ".join(p for p in s.split(" ") if p)


def _grams(k):
    s = k.replace(" ", "")
    return {s} if len(s) < 3 else {s[i : i + 3] for i in range(len(s) - 2)}
