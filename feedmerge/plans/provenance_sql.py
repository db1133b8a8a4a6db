"""DuckDB statements of what the jobs in ``provenance`` return, computed record by record."""

from feedmerge.plans.unified_sql import CONFORMED_FEEDS_SQL, CURRENT_UNIFIED_VIEW_SQL

_SOURCES = {
    "critic_score_pct": "c", "top_critic_score": "c", "total_critic_reviews": "c", "audience_avg_score": "a", "total_audience_ratings": "a",
    "domestic_gross": "d", "international_gross": "i", "production_budget": "b", "marketing_spend": "b",
}
_TABLES = {"c": "critic_feed", "a": "audience_feed", "d": "domestic_gross_feed", "i": "international_gross_feed", "b": "budget_feed"}
_LAST = ", ".join(
    f"last_{t} as (select *, '{name}' as feed from {t} where unified_title is not null and year is not null qualify row_number() over "
    "(partition by unified_title, year order by delivered_at desc, source_file desc, record_no desc) = 1)"
    for t, name in _TABLES.items()
)
_FIGURE = "select v.unified_title, v.year, '{m}' as metric, {t}.feed, {t}.source_file, {t}.record_no, {t}.delivered_at from v join last_{t} {t} using (unified_title, year) where v.{m} is not null"
_FIGURES = [_FIGURE.format(m=m, t=t) + (" and d.domestic_gross_p3 is not null" if t == "d" else "") for m, t in _SOURCES.items()]
_FALLBACK = _FIGURE.format(m="domestic_gross", t="a") + " and not exists (select * from last_d d where d.unified_title = v.unified_title and d.year = v.year and d.domestic_gross_p3 is not null)"
FILM_FIGURE_SOURCES_SQL = f"with {CONFORMED_FEEDS_SQL}, v as ({CURRENT_UNIFIED_VIEW_SQL}), {_LAST} " + " union all ".join([*_FIGURES, _FALLBACK])

_KNOWN = (
    "(select max_by({value}, (s.delivered_at, s.source_file, s.record_no)) from (select * from {t} where {value} is not null) s"
    " where s.unified_title = g.unified_title and s.year = g.year and s.delivered_at <= g.delivered_at"
    " and (s.delivered_at, s.source_file, s.record_no) = (select max((x.delivered_at, x.source_file, x.record_no)) from {t} x"
    " where x.unified_title = g.unified_title and x.year = g.year and x.delivered_at <= g.delivered_at))"
)
SCORE_WHEN_GROSS_CAME_SQL = f"""
with {CONFORMED_FEEDS_SQL},
g as (select distinct 'domestic_gross_feed' as feed, source_file, record_no, delivered_at, unified_title, year, domestic_gross_p3 as gross from d
      union all select distinct 'international_gross_feed', source_file, record_no, delivered_at, unified_title, year, international_gross from i)
select *, {_KNOWN.format(t='c', value='critic_score_pct')} as critic_score_pct, {_KNOWN.format(t='a', value='audience_avg_score')} as audience_avg_score
from g where unified_title is not null and year is not null and gross is not null
"""
