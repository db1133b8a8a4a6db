"""DuckDB statement of the film history, computed the slow way: the current view rebuilt for every feed date."""

from feedmerge.plans.unified_sql import CONFORMED_FEEDS_SQL

_METRICS = ["critic_score_pct", "top_critic_score", "total_critic_reviews", "audience_avg_score",
            "total_audience_ratings", "domestic_gross", "international_gross", "production_budget", "marketing_spend"]


def _as_of(t: str) -> str:
    return (
        f"l{t} as (select * exclude (rn, feed_date, delivered_at, source_file, record_no) from ("
        f"select dt.d, {t}.*, row_number() over (partition by dt.d, unified_title, year"
        f" order by delivered_at desc, source_file desc, record_no desc) as rn"
        f" from dates dt join {t} on {t}.feed_date <= dt.d"
        f" where unified_title is not null and year is not null and year >= 1888) where rn = 1)"
    )


FILM_HISTORY_VERSIONS_SQL = f"""
with {CONFORMED_FEEDS_SQL},
dates as (select distinct feed_date as d from (select feed_date from critic_feed union all select feed_date from audience_feed
          union all select feed_date from domestic_gross_feed union all select feed_date from international_gross_feed
          union all select feed_date from budget_feed)),
{", ".join(_as_of(t) for t in "cadib")},
s as (select d, unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score,
        total_audience_ratings, coalesce(domestic_gross_p3, domestic_gross_p2) as domestic_gross, international_gross,
        production_budget, marketing_spend
      from lc full outer join la using (d, unified_title, year) full outer join ld using (d, unified_title, year)
        full outer join li using (d, unified_title, year) full outer join lb using (d, unified_title, year)),
v as (select * from s where production_budget is null or production_budget >= 0),
grid as (select k.unified_title, k.year, dates.d from (select distinct unified_title, year from s) k cross join dates),
st as (select grid.unified_title, grid.year, grid.d, {", ".join("v." + m for m in _METRICS)}, v.d is not null as present
       from grid left join v on grid.unified_title = v.unified_title and grid.year = v.year and grid.d = v.d),
ch as (select *, case when lag(present) over w is null or present <> lag(present) over w
                        or row({", ".join(_METRICS)}) is distinct from lag(row({", ".join(_METRICS)})) over w
                      then 1 else 0 end as chg
       from st window w as (partition by unified_title, year order by d)),
r as (select *, sum(chg) over (partition by unified_title, year order by d rows between unbounded preceding and current row) as run
      from ch)
select unified_title, year, {", ".join("any_value(" + m + ") as " + m for m in _METRICS)}, min(d) as valid_from,
       case when max(d) = (select max(d) from dates) then null else cast(max(d) + interval 1 day as date) end as valid_to
from r where present group by unified_title, year, run
"""
