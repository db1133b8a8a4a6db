"""DuckDB statements of the unified view and its stages, over tables named as the feeds.

Each constant states what the Spark job of the same name returns; tests
compare the two. They are checks, not a second implementation path.
"""

from feedmerge.functions.keys import LENIENT_DOUBLE_SQL, LENIENT_INT_SQL, TITLE_KEY_SQL, YEAR_KEY_SQL


def _tk(x: str) -> str:
    return TITLE_KEY_SQL.format(x=x)


def _yk(x: str) -> str:
    return YEAR_KEY_SQL.format(x=x)


CONFORMED_FEEDS_TEMPLATE = f"""
c as (select {_tk('movie_title')} as unified_title, {_yk('release_year')} as year,
        {LENIENT_INT_SQL.format(x='critic_score_percentage')} as critic_score_pct,
        {LENIENT_DOUBLE_SQL.format(x='top_critic_score')} as top_critic_score,
        {LENIENT_INT_SQL.format(x='total_critic_reviews_counted')} as total_critic_reviews,
        feed_date, delivered_at, source_file, record_no from @critic_feed@),
a as (select {_tk('title')} as unified_title, {_yk('year')} as year, audience_avg as audience_avg_score,
        audience_count as total_audience_ratings, domestic_gross as domestic_gross_p2,
        feed_date, delivered_at, source_file, record_no from @audience_feed@),
d as (select {_tk('title')} as unified_title, {_yk('year')} as year, box_office_gross_usd as domestic_gross_p3,
        feed_date, delivered_at, source_file, record_no from @domestic_gross_feed@),
i as (select {_tk('title')} as unified_title, {_yk('year')} as year, box_office_gross_usd as international_gross,
        feed_date, delivered_at, source_file, record_no from @international_gross_feed@),
b as (select {_tk('title')} as unified_title, {_yk('year')} as year, budget as production_budget,
        marketing as marketing_spend, feed_date, delivered_at, source_file, record_no from @budget_feed@)
"""

_TABLES = ["critic_feed", "audience_feed", "domestic_gross_feed", "international_gross_feed", "budget_feed"]


def conformed_feeds_sql(where: str = "") -> str:
    """The conformed-feed CTEs, each feed restricted by ``where`` (a condition on feed columns)."""
    sql = CONFORMED_FEEDS_TEMPLATE
    for t in _TABLES:
        sql = sql.replace(f"@{t}@", f"(select * from {t} where {where}) {t}" if where else t)
    return sql


CONFORMED_FEEDS_SQL = conformed_feeds_sql()

_MERGE = """
m as (select unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews,
        audience_avg_score, total_audience_ratings, domestic_gross_p2, domestic_gross_p3,
        international_gross, production_budget, marketing_spend
      from {c} full outer join {a} using (unified_title, year)
        full outer join {d} using (unified_title, year)
        full outer join {i} using (unified_title, year)
        full outer join {b} using (unified_title, year)),
g as (select unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews,
        audience_avg_score, total_audience_ratings, coalesce(domestic_gross_p3, domestic_gross_p2) as domestic_gross,
        international_gross, production_budget, marketing_spend from m)
"""

_SELECT_C = "(select * exclude (feed_date, delivered_at, source_file, record_no) from {t})"


def _latest(t: str) -> str:
    return (
        f"(select * exclude (feed_date, delivered_at, source_file, record_no, rn) from (select *, row_number() over ("
        f"partition by case when unified_title is not null and year is not null then unified_title end,"
        f" case when unified_title is not null and year is not null then year end,"
        f" case when unified_title is null or year is null then source_file end,"
        f" case when unified_title is null or year is null then record_no end"
        f" order by delivered_at desc, source_file desc, record_no desc) as rn from {t}) where rn = 1)"
    )


_VALID = " select * from g where year >= 1888 and (production_budget is null or production_budget >= 0)"
MERGED_SQL = "with " + CONFORMED_FEEDS_SQL + "," + _MERGE.format(
    **{t: _SELECT_C.format(t=t) for t in "cadib"}
)
CURRENT_MERGED_SQL = "with " + CONFORMED_FEEDS_SQL + "," + _MERGE.format(**{t: _latest(t) for t in "cadib"})

PROVIDER_MERGE_SQL = MERGED_SQL + " select * from m"
GROSS_PRECEDENCE_SQL = MERGED_SQL + " select * from g"
YEAR_FLOOR_SQL = MERGED_SQL + " select * from g where year >= 1888"
BUDGET_RULE_SQL = MERGED_SQL + " select * from g where production_budget is null or production_budget >= 0"
UNIFIED_VIEW_SQL = MERGED_SQL + _VALID
CURRENT_UNIFIED_VIEW_SQL = CURRENT_MERGED_SQL + _VALID


def unified_view_sql(where: str = "") -> str:
    """The unified view of feed rows satisfying ``where``."""
    return "with " + conformed_feeds_sql(where) + "," + _MERGE.format(
        **{t: _SELECT_C.format(t=t) for t in "cadib"}
    ) + _VALID


def current_unified_view_sql(where: str = "") -> str:
    """The latest-record unified view of feed rows satisfying ``where``."""
    return "with " + conformed_feeds_sql(where) + "," + _MERGE.format(**{t: _latest(t) for t in "cadib"}) + _VALID


_LATEST_FEED_DATE = (
    "(select max(feed_date) from (select feed_date from critic_feed union all select feed_date from audience_feed"
    " union all select feed_date from domestic_gross_feed union all select feed_date from international_gross_feed"
    " union all select feed_date from budget_feed))"
)
DAILY_UNIFIED_VIEW_SQL = unified_view_sql(f"feed_date = {_LATEST_FEED_DATE}")
POINT_IN_TIME_UNIFIED_SQL = current_unified_view_sql("delivered_at <= timestamptz '2025-01-01 00:00:00+00'")
