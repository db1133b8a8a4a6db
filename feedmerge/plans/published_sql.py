"""DuckDB statements of the published-table jobs, over tables named as the feeds."""

from feedmerge.functions.keys import TITLE_KEY_SQL
from feedmerge.plans.unified_sql import CURRENT_UNIFIED_VIEW_SQL

_METRICS = ["critic_score_pct", "top_critic_score", "total_critic_reviews", "audience_avg_score",
            "total_audience_ratings", "domestic_gross", "international_gross", "production_budget", "marketing_spend"]

PUBLISHED_PARTITION_SIZES_SQL = """
with s as (select year, count(*) as rows from published_films group by year)
select year, rows, rows / sum(rows) over () as share, cast(rank() over (order by rows desc) as int) as rank from s
"""

PUBLISH_PARTITIONED_SQL = "select * from published_films"


def title_search_sql(query: str) -> str:
    needle = "trim(" + TITLE_KEY_SQL.format(x="'" + query.replace("'", "''") + "'") + ", ' ')"
    return (
        f"select * from published_films where {needle} <> '' and unified_title is not null"
        f" and strpos(unified_title, {needle}) > 0"
    )


TITLE_SEARCH_SQL = title_search_sql("starfall")

_DIFF = ", ".join(f"max(case when o_{c} is distinct from n_{c} then 1 else 0 end) as d_{c}" for c in _METRICS)
_COLS = ", ".join(f"case when d_{c} = 1 then '{c}' end" for c in _METRICS)

PUBLISHED_CHANGE_SET_SQL = f"""
with o as (select unified_title, year, {", ".join(f"{c} as o_{c}" for c in _METRICS)}, true as o_present
           from published_films where unified_title is not null),
n as (select unified_title, year, {", ".join(f"{c} as n_{c}" for c in _METRICS)}, true as n_present
      from ({CURRENT_UNIFIED_VIEW_SQL}) cu where unified_title is not null),
j as (select * from o full outer join n using (unified_title, year)),
k as (select unified_title, year, max(case when o_present then 1 else 0 end) as in_old,
             max(case when n_present then 1 else 0 end) as in_new, {_DIFF} from j group by 1, 2)
select unified_title, year,
       case when in_old = 0 then 'insert' when in_new = 0 then 'delete'
            when greatest({", ".join(f"d_{c}" for c in _METRICS)}) = 1 then 'update' else 'same' end as change,
       case when in_old = 1 and in_new = 1 and greatest({", ".join(f"d_{c}" for c in _METRICS)}) = 1
            then list_filter([{_COLS}], lambda x: x is not null) else []::varchar[] end as changed_columns
from k
"""

YEAR_PARTITION_REPLACE_SQL = f"""
with n as ({CURRENT_UNIFIED_VIEW_SQL})
select * from published_films where year not in (select distinct year from n)
union all select * from n
"""

PUBLISHED_UPSERT_SQL = f"""
with n as ({CURRENT_UNIFIED_VIEW_SQL})
select p.* from published_films p where p.unified_title is not null
  and not exists (select 1 from n where n.unified_title = p.unified_title and n.year = p.year)
union all select * from n
"""


def year_slice_sql(first_year: int, last_year: int) -> str:
    return f"select * from published_films where year between {int(first_year)} and {int(last_year)}"
