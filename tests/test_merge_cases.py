"""Merge semantics on small made-up feeds: unmatched, NULL, duplicate and empty keys, precedence and rules."""

from pyspark.sql import functions as F

from feedmerge.operators.merge import _dealt, _large_keys, outer_merge
from feedmerge.plans.unified import conformed, unified
from feedmerge.schemas import UNIFIED_COLUMNS
from feedmerge.sources.feeds import AUDIENCE, BUDGET, CRITIC, DOMESTIC, INTERNATIONAL
from tests.compare import assert_same_rows, rows_of_spark


def feeds(spark, critic=(), audience=(), domestic=(), international=(), budget=()):
    def make(feed, rows):
        return spark.createDataFrame(list(rows), feed.provider_schema)

    return {
        "critic": make(CRITIC, critic),
        "audience": make(AUDIENCE, audience),
        "domestic": make(DOMESTIC, domestic),
        "international": make(INTERNATIONAL, international),
        "budget": make(BUDGET, budget),
    }


def test_three_films_in_every_feed(spark):
    # Made-up films for the test; the two domestic grosses of the first differ.
    f = feeds(
        spark,
        critic=[("Copper Lantern", "1997", "41", "5.5", "37"), ("Salt & Thunder", "2003", "66", "6.1", "92"), ("Nine Quiet Bells", "2022", "78", "7.4", "118")],
        audience=[("copper lantern", "1997", 6.3, 20411, 7100345), ("Salt & Thunder", "2003", 7.2, 88120, 31000777), ("Nine quiet bells", "2022", 8.1, 5120, 990)],
        domestic=[("Copper Lantern!", "1997", 7000001), ("Salt & Thunder", "2003", 31000777), ("Nine Quiet Bells", "2022", 990)],
        international=[("Copper Lantern", "1997", 1200), ("Salt & Thunder", "2003", 45000123), ("Nine Quiet Bells", "2022", 64000)],
        budget=[("Copper Lantern", "1997", 3300000, 410000), ("Salt & Thunder", "2003", 27000000, 9000001), ("Nine Quiet Bells", "2022", 0, 15)],
    )
    want = [
        ("copper lantern", 1997, 41, 5.5, 37, 6.3, 20411, 7000001, 1200, 3300000, 410000),
        ("salt thunder", 2003, 66, 6.1, 92, 7.2, 88120, 31000777, 45000123, 27000000, 9000001),
        ("nine quiet bells", 2022, 78, 7.4, 118, 8.1, 5120, 990, 64000, 0, 15),
    ]
    out = unified(f)
    assert out.columns == UNIFIED_COLUMNS
    assert_same_rows(rows_of_spark(out), want)


def _one(spark, **kw):
    return rows_of_spark(unified(feeds(spark, **kw)))


def test_film_in_one_feed_only(spark):
    assert _one(spark, budget=[("Solo", "2000", 5, 6)]) == [("solo", 2000) + (None,) * 7 + (5, 6)]
    assert _one(spark, domestic=[("Solo", "2000", 7)]) == [("solo", 2000) + (None,) * 5 + (7, None, None, None)]


def test_same_title_two_years_and_loose_spellings(spark):
    rows = _one(spark, critic=[("Red Fox", "2000", "1", "1", "1"), ("Red Fox", "2001", "1", "1", "1")],
                audience=[("RED FOX!", "2000", 1.0, 1, 1), ("Red Fox !", "2000", 2.0, 2, 2)])
    assert sorted((r[0], r[1]) for r in rows) == [("red fox", 2000), ("red fox", 2001), ("red fox ", 2000)]


def test_gross_precedence_null_and_zero(spark):
    rows = _one(spark, audience=[("A", "2000", 1.0, 1, 5), ("B", "2000", 1.0, 1, 5)],
                domestic=[("A", "2000", None), ("B", "2000", 0)])
    assert {r[0]: r[7] for r in rows} == {"a": 5, "b": 0}


def test_year_floor_and_budget_rule(spark):
    rows = _one(spark, critic=[("Y1", "1887", "1", "1", "1"), ("Y2", "1888", "1", "1", "1"), ("Y3", "n/a", "1", "1", "1"),
                               ("B1", "2000", "1", "1", "1"), ("B2", "2000", "1", "1", "1"), ("B3", "2000", "1", "1", "1")],
                budget=[("B1", "2000", -1, 1), ("B2", "2000", 0, -5), ("B3", "2000", None, 1)])
    assert sorted(r[0] for r in rows) == ["b2", "b3", "y2"]


def test_null_and_empty_keys(spark):
    rows = _one(spark, critic=[(None, "2000", "1", "1", "1"), ("?!", "2000", "1", "1", "1")],
                audience=[(None, "2000", 1.0, 1, 1), ("...", "2000", 2.0, 2, 2)])
    assert sorted(("<null>" if r[0] is None else r[0], r[2] or 0, r[5] or 0.0) for r in rows) == [
        ("", 1, 2.0), ("<null>", 0, 1.0), ("<null>", 1, 0.0)
    ]


def test_duplicate_keys_multiply(spark):
    rows = _one(spark, critic=[("D", "2000", "1", "1", "1"), ("D", "2000", "2", "1", "1")],
                audience=[("D", "2000", 1.0, 1, 1), ("D", "2000", 2.0, 2, 2)])
    assert len(rows) == 4


def joined_rows(frames):
    """The merge as a chain of full outer joins."""
    from functools import reduce

    return rows_of_spark(reduce(lambda a, b: a.join(b, ["unified_title", "year"], "full_outer"), frames))


def test_split_keys_give_the_rows_of_plain_joins(spark):
    # One made-up film is large in two feeds, with repeated rows; NULL keys stay single.
    large = [("Hot", "2020", float(i % 7), i % 50, i % 50) for i in range(120)]
    f = feeds(spark, critic=[("Hot", "2020", "1", "1", "1"), ("Cold", "2020", "2", "2", "2"), (None, "2020", "3", "3", "3"), (None, "2020", "3", "3", "3")],
              audience=large + [("Cold", "2020", 1.0, 1, 1), (None, "2020", 1.0, 1, 1)],
              domestic=[("Hot", "2020", i % 9) for i in range(40)], budget=[("Hot", "2020", 1, 1)])
    parts = conformed(f)
    frames = [parts[n] for n in ("critic", "audience", "domestic", "international", "budget")]
    plain = joined_rows(frames)
    for group_rows in (3, 25, 10**9):
        merged = outer_merge(frames, group_rows=group_rows)
        assert_same_rows(rows_of_spark(merged), plain)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") <= 3 and plan.count("Join") <= 5
    assert_same_rows(rows_of_spark(outer_merge(frames, group_rows=None)), plain)


def test_equal_rows_of_one_film_are_dealt_evenly(spark):
    # Made-up film whose one audience row was loaded 5,000 times, beside a few other rows.
    f = feeds(spark, audience=[("Hot", "2020", 7.0, 70, 700)] * 5000 + [("Hot", "2020", 1.0, i, 1) for i in range(300)],
              critic=[("Hot", "2020", "1", "1", "1")] * 2, budget=[("Cold", "2020", 1, 1)])
    frames = [f for _, f in sorted(conformed(f).items())]
    merged = outer_merge(frames, group_rows=500)
    assert merged.count() == 2 * 5300 + 1 and merged.where("audience_avg_score = 7 and critic_score_pct = 1").count() == 10_000
    counted = frames[0].select("unified_title", "year", F.lit(0).alias("__frame"), F.struct("audience_avg_score", "total_audience_ratings").alias("__r0"))
    counted = counted.groupBy("unified_title", "year", "__frame", "__r0").agg(F.count("*").alias("__copies"))
    dealt = _dealt(counted, _large_keys(counted, ["unified_title", "year"], 1, 500), ["unified_title", "year"], 500)
    groups = [r[1] for r in dealt.groupBy("__group").agg(F.sum("__copies")).collect()]
    assert len(groups) == 11 and sum(groups) == 5300 and max(groups) <= 600


def test_no_python_in_the_unified_plan(spark, odd):
    from feedmerge.plans.unified import unified_view

    plan = unified_view(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_views_shuffle_once(spark, odd):
    from feedmerge.plans.unified import current_unified_view, unified_view

    for view in (unified_view(spark, odd), current_unified_view(spark, odd)):
        plan = view._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, plan
