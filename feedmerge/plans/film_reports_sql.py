"""DuckDB statements of the film analytics, over tables named as the feeds."""

from feedmerge.plans.unified_sql import CURRENT_MERGED_SQL, CURRENT_UNIFIED_VIEW_SQL, MERGED_SQL, UNIFIED_VIEW_SQL

_CU = f"({CURRENT_UNIFIED_VIEW_SQL}) cu"
_W = "coalesce(domestic_gross, 0) + coalesce(international_gross, 0)"
_HAS = "(domestic_gross is not null or international_gross is not null)"

FILMS_PER_YEAR_SQL = f"""
select year, count(*) as films, count(critic_score_pct) as with_critics,
       count(*) filter (where audience_avg_score is not null or total_audience_ratings is not null) as with_audience,
       count(*) filter (where {_HAS}) as with_box_office, count(production_budget) as with_budget
from {_CU} group by year
"""

YEARLY_GROSS_ROLLUP_SQL = f"""
with d as (select *, cast(year - year % 10 as int) as decade from {_CU})
select case grouping(decade, year) when 0 then 'year' when 1 then 'decade' else 'total' end as level,
       decade, year, count(*) as films, cast(sum(domestic_gross) as bigint) as domestic_gross,
       cast(sum(international_gross) as bigint) as international_gross,
       cast(sum(production_budget) as bigint) as production_budget,
       cast(sum(marketing_spend) as bigint) as marketing_spend
from d group by rollup (decade, year)
"""

TOP_GROSSING_PER_YEAR_SQL = f"""
with w as (select year, unified_title, {_W} as worldwide_gross from {_CU}
           where unified_title is not null and {_HAS}),
r as (select *, cast(rank() over (partition by year order by worldwide_gross desc) as int) as rank from w)
select year, rank, unified_title, worldwide_gross from r where rank <= 10
"""

FILM_ROI_SQL = f"""
select unified_title, year, domestic_gross + international_gross as revenue,
       production_budget + marketing_spend as cost,
       domestic_gross + international_gross - production_budget - marketing_spend as profit,
       (domestic_gross + international_gross - production_budget - marketing_spend)
         / (production_budget + marketing_spend) as roi
from {_CU}
where unified_title is not null and domestic_gross is not null and international_gross is not null
  and production_budget is not null and marketing_spend is not null and production_budget + marketing_spend > 0
"""

MOST_PROFITABLE_FILMS_SQL = f"""
select cast(row_number() over (order by profit desc, unified_title asc, year asc) as int) as rank,
       unified_title, year, profit, roi
from ({FILM_ROI_SQL}) r order by profit desc, unified_title asc, year asc limit 100
"""

CRITIC_AUDIENCE_GAP_SQL = f"""
select unified_title, year, critic_score_pct, audience_avg_score, critic_score_pct - 10 * audience_avg_score as gap
from {_CU} where unified_title is not null and critic_score_pct is not null and audience_avg_score is not null
"""

CRITIC_SCORE_HISTOGRAM_SQL = f"""
select cast(year - year % 10 as int) as decade,
       cast(case when critic_score_pct < 0 or critic_score_pct > 100 then -1 when critic_score_pct = 100 then 90
            else 10 * floor(critic_score_pct / 10) end as int) as bucket,
       count(*) as films
from {_CU} where critic_score_pct is not null group by all
"""

INTERNATIONAL_SHARE_BY_YEAR_SQL = f"""
select year, count(*) as films, cast(sum(domestic_gross) as bigint) as domestic_total,
       cast(sum(international_gross) as bigint) as international_total,
       case when sum(domestic_gross) + sum(international_gross) <> 0
            then sum(international_gross) / (sum(domestic_gross) + sum(international_gross)) end as international_share
from {_CU} where domestic_gross is not null and international_gross is not null group by year
"""

_COLUMNS = ["unified_title", "year", "critic_score_pct", "top_critic_score", "total_critic_reviews",
            "audience_avg_score", "total_audience_ratings", "domestic_gross", "international_gross",
            "production_budget", "marketing_spend"]

NULL_PROFILE_UNIFIED_SQL = " union all ".join(
    f"select '{c}' as column_name, count(*) as rows, count(*) filter (where {c} is null) as nulls,"
    f" case when count(*) > 0 then (count(*) filter (where {c} is null)) / count(*) end as null_share"
    f" from ({UNIFIED_VIEW_SQL}) u"
    for c in _COLUMNS
)

FEED_RECONCILIATION_SQL = f"""
select 'critics_in' as stage, count(*) as rows from critic_feed
union all select 'audience_in', count(*) from audience_feed
union all select 'domestic_in', count(*) from domestic_gross_feed
union all select 'international_in', count(*) from international_gross_feed
union all select 'budget_in', count(*) from budget_feed
union all select * from (
  {MERGED_SQL}
  select unnest([
    {{'stage': 'merged', 'rows': count(*)}},
    {{'stage': 'dropped_null_year', 'rows': count(*) filter (where year is null)}},
    {{'stage': 'dropped_before_1888', 'rows': count(*) filter (where year < 1888)}},
    {{'stage': 'dropped_negative_budget', 'rows': count(*) filter (where year >= 1888 and production_budget < 0)}},
    {{'stage': 'unified', 'rows': count(*) filter (where year >= 1888 and (production_budget is null or production_budget >= 0))}},
    {{'stage': 'gross_conflicts', 'rows': count(*) filter (where year >= 1888 and (production_budget is null or production_budget >= 0)
        and domestic_gross_p2 is not null and domestic_gross_p3 is not null and domestic_gross_p2 <> domestic_gross_p3)}},
    {{'stage': 'gross_fallbacks', 'rows': count(*) filter (where year >= 1888 and (production_budget is null or production_budget >= 0)
        and domestic_gross_p3 is null and domestic_gross_p2 is not null)}}
  ], recursive := true) from m)
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
{MERGED_SQL}
select *, list_filter([case when year is null then 'null_year' end, case when year < 1888 then 'year_before_1888' end,
                       case when production_budget < 0 then 'negative_budget' end], lambda x: x is not null) as reasons
from g where not coalesce(year >= 1888 and (production_budget is null or production_budget >= 0), false)
"""

GROSS_SOURCE_BY_YEAR_SQL = f"""
{CURRENT_MERGED_SQL}
select year, count(*) as films, count(domestic_gross_p3) as from_box_office,
       count(*) filter (where domestic_gross_p3 is null and domestic_gross_p2 is not null) as from_audience,
       count(*) filter (where domestic_gross_p3 is null and domestic_gross_p2 is null) as without_gross
from m where year >= 1888 and (production_budget is null or production_budget >= 0) group by year
"""
