"""Provenance, search, register, phases, skyline and silent feeds against brute force."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmerge.operators.skyline import skyline
from feedmerge.plans import provenance_sql as Q
from feedmerge.plans.audience_phases import audience_change_points, phase_starts
from feedmerge.plans.film_reports import film_roi, film_skyline
from feedmerge.plans.provenance import film_figure_sources, score_when_gross_came
from feedmerge.plans.ranked_search import build_title_index, search_titles
from feedmerge.plans.register import film_register
from feedmerge.plans.unified import current_unified_view
from feedmerge.sources.feeds import  read_published, table_path
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for


@pytest.mark.parametrize("job, sql", [(film_figure_sources, Q.FILM_FIGURE_SOURCES_SQL), (score_when_gross_came, Q.SCORE_WHEN_GROSS_CAME_SQL)])
def test_provenance_matches_sql(spark, sf001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck_for(sf001), sql))


def unbeaten(rows):
    return [a for a in rows if not any(all(y >= x for x, y in zip(a, b)) and a != b for b in rows)]


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_skyline_matches_brute_force(spark, block_rows):
    random = np.random.default_rng(2)
    rows = [(int(a), float(b), int(c)) for a, b, c in random.integers(0, 12, (300, 3))] + [(i, float(-i), 20) for i in range(40)] * 2
    found = skyline(spark.createDataFrame(rows, "a long, b double, c int").repartition(5), ["a", "b", "c"], block_rows)
    assert sorted(map(tuple, found.collect())) == sorted(unbeaten(rows))
    assert skyline(found.where("a is null"), ["a", "b", "c"]).count() == 0


def test_film_skyline(spark, odd):
    scores = {(r.unified_title, r.year): (r.critic_score_pct, r.audience_avg_score) for r in current_unified_view(spark, odd).collect()}
    films = {(r.unified_title, r.year): (r.profit, *scores[r.unified_title, r.year]) for r in film_roi(spark, odd).collect()}
    films = {k: v for k, v in films.items() if None not in v and math.isfinite(v[2])}
    best = set(unbeaten(list(films.values())))
    assert {(r[0], r[1]): tuple(r[2:]) for r in film_skyline(spark, odd).collect()} == {k: v for k, v in films.items() if v in best}


def test_ranked_search_matches_brute_force(spark, odd, tmp_path):
    published = read_published(spark, table_path(odd, "published_films"))
    build_title_index(published, str(tmp_path))
    films = {(r.unified_title, r.year): [w for w in r.unified_title.split(" ") if w] for r in published.collect() if r.unified_title is not None}
    common = [w for w, _ in Counter(w for words in films.values() for w in words).most_common(4)]
    mean = sum(map(len, films.values())) / len(films)
    for query in (" ".join(common), f"  {common[2].upper()}! {common[0]}, {common[0]} nosuchword", "?!", "nosuchword"):
        scores = defaultdict(float)
        for word in {w.strip("!,").lower() for w in query.split()} - {"?"}:
            having = {film: words.count(word) for film, words in films.items() if word in words}
            for film, f in having.items():
                scores[film] += math.log(1 + (len(films) - len(having) + 0.5) / (len(having) + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(films[film]) / mean)
        want = sorted((-round(s, 6), *film) for film, s in scores.items())[:20]
        got = [tuple(r) for r in search_titles(spark, str(tmp_path), query).collect()]
        assert [(r, t, y) for r, t, y, _ in got] == [(i, t, y) for i, (_, t, y) in enumerate(want, 1)]
        assert all(abs(a[3] + b[0]) < 1e-5 for a, b in zip(got, want, strict=True))


def cheapest(growth):
    """The best phases by trying all."""
    n = len(growth)
    price = 1.5 * np.mean(np.diff(growth) ** 2) * math.log(n) if n > 1 else 0
    tried = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        phases = np.split(growth, cuts)
        tried.append((round(sum(((p - p.mean()) ** 2).sum() for p in phases) + price * len(cuts), 6), len(cuts), cuts))
    return [0, *min(tried)[2]]


def test_phases_match_trying_all(spark, odd):
    random = np.random.default_rng(4)
    for n in range(1, 10):
        for _ in range(20):
            growth = np.repeat(random.integers(0, 30, n), 3)[: n].astype(float) + random.integers(0, 3, n)
            assert phase_starts(growth) == cheapest(growth) == phase_starts(growth / 1000)
    found = audience_change_points(spark, odd).collect()
    films = defaultdict(list)
    for r in found:
        films[r.unified_title, r.year].append(r)
    for phases in films.values():
        phases.sort(key=lambda r: r.phase)
        assert [p.phase for p in phases] == list(range(1, len(phases) + 1)) and all(a.to_date == b.from_date for a, b in zip(phases, phases[1:]))
    assert len(films) > 10 and max(map(len, films.values())) > 1
