"""DuckDB statements of the feed reports, over tables named as the feeds.

Each constant states what the Spark report of the same name returns; tests
compare the two.
"""

from feedmerge.functions.keys import LENIENT_DOUBLE_SQL, LENIENT_INT_SQL, TITLE_KEY_SQL, YEAR_KEY_SQL

_FEEDS = [
    ("critic_feed", "movie_title", "release_year"),
    ("audience_feed", "title", "year"),
    ("domestic_gross_feed", "title", "year"),
    ("international_gross_feed", "title", "year"),
    ("budget_feed", "title", "year"),
]

KEYED_ROWS_SQL = " union all ".join(
    f"select '{t}' as feed, {TITLE_KEY_SQL.format(x=tc)} as unified_title, {YEAR_KEY_SQL.format(x=yc)} as year,"
    f" {tc} as raw_title, {yc} as raw_year, source_file, record_no, feed_date, delivered_at from {t}"
    for t, tc, yc in _FEEDS
)
_K = f"with k as ({KEYED_ROWS_SQL}), kk as (select * from k where unified_title is not null and year is not null)"

_PRESENCE = """p as (select unified_title, year,
    count(*) filter (where feed = 'critic_feed') as critics_rows,
    count(*) filter (where feed = 'audience_feed') as audience_rows,
    count(*) filter (where feed = 'domestic_gross_feed') as domestic_rows,
    count(*) filter (where feed = 'international_gross_feed') as international_rows,
    count(*) filter (where feed = 'budget_feed') as budget_rows
  from kk group by 1, 2)"""

TITLE_KEY_TABLE_SQL = (
    "select raw_title, " + TITLE_KEY_SQL.format(x="raw_title") + " as title_key from ("
    + " union ".join(f"select {tc} as raw_title from {t}" for t, tc, _ in _FEEDS)
    + ")"
)
YEAR_KEY_TABLE_SQL = (
    "select raw_year, " + YEAR_KEY_SQL.format(x="raw_year") + " as year_key from ("
    + " union ".join(f"select {yc} as raw_year from {t}" for t, _, yc in _FEEDS)
    + ")"
)
LENIENT_INT_TABLE_SQL = (
    "select raw_text, " + LENIENT_INT_SQL.format(x="raw_text") + " as value from ("
    "select critic_score_percentage as raw_text from critic_feed union "
    "select total_critic_reviews_counted from critic_feed) where raw_text is not null"
)
LENIENT_DOUBLE_TABLE_SQL = (
    "select raw_text, " + LENIENT_DOUBLE_SQL.format(x="raw_text") + " as value from ("
    "select distinct top_critic_score as raw_text from critic_feed) where raw_text is not null"
)


def _profile(table: str, col: str, conv: str, title: bool) -> str:
    lost = f"({conv} is null or {conv} = '')" if title else f"{conv} is null"
    return (
        f"select '{table}' as feed, '{col}' as column_name, count({col}) as non_null,"
        f" count(*) filter (where {col} is not null and {lost}) as failed from {table}"
    )


PARSE_FAILURE_PROFILE_SQL = (
    "select feed, column_name, non_null, failed, case when non_null > 0 then failed / non_null end as failed_share"
    " from ("
    + " union all ".join(
        [_profile(t, tc, TITLE_KEY_SQL.format(x=tc), True) for t, tc, _ in _FEEDS]
        + [_profile(t, yc, YEAR_KEY_SQL.format(x=yc), False) for t, _, yc in _FEEDS]
        + [
            _profile("critic_feed", "critic_score_percentage", LENIENT_INT_SQL.format(x="critic_score_percentage"), False),
            _profile("critic_feed", "top_critic_score", LENIENT_DOUBLE_SQL.format(x="top_critic_score"), False),
            _profile(
                "critic_feed", "total_critic_reviews_counted", LENIENT_INT_SQL.format(x="total_critic_reviews_counted"), False
            ),
        ]
    )
    + ")"
)

FEED_EXACT_DEDUP_SQL = " union all ".join(
    f"select '{t}' as feed, (select count(*) from {t}) as rows_in, (select count(*) from (select distinct * from {t})) as rows_out,"
    f" (select count(*) from {t}) - (select count(*) from (select distinct * from {t})) as copies_removed"
    for t, _, _ in _FEEDS
)

LATEST_FEED_RECORDS_SQL = f"""
with a as (select {TITLE_KEY_SQL.format(x='title')} as unified_title, {YEAR_KEY_SQL.format(x='year')} as year_key, *
           from audience_feed),
r as (select *, row_number() over (
        partition by case when unified_title is not null and year_key is not null then unified_title end,
                     case when unified_title is not null and year_key is not null then year_key end,
                     case when unified_title is null or year_key is null then source_file end,
                     case when unified_title is null or year_key is null then record_no end
        order by delivered_at desc, source_file desc, record_no desc) as rn from a)
select unified_title, year_key, title, year, audience_avg, audience_count, domestic_gross, source_file, record_no,
       feed_date, delivered_at from r where rn = 1
"""

LATE_DELIVERIES_SQL = f"""
{_K}
select feed, source_file, feed_date, delivered_at,
       cast(floor(epoch_us(delivered_at) / 86400000000.0 - (datediff('day', date '1970-01-01', feed_date) + 1)) as int) as days_late,
       count(*) as rows
from k
where epoch_us(delivered_at) >= (datediff('day', date '1970-01-01', feed_date) + 2) * 86400000000
group by feed, source_file, feed_date, delivered_at
"""

DAILY_DELIVERY_VOLUME_SQL = f"""
{_K}
select feed, feed_date, count(distinct source_file) as files, count(*) as rows,
       count(distinct (source_file, record_no)) as records,
       count(*) - count(distinct (source_file, record_no)) as retry_copies,
       count(*) filter (where raw_title is null) as null_titles
from k group by feed, feed_date
"""

DUPLICATE_KEY_REPORT_SQL = f"""
{_K}
select feed, unified_title, year, count(distinct (source_file, record_no)) as records, count(*) as rows,
       count(distinct source_file) as files, min(feed_date) as first_feed_date, max(feed_date) as last_feed_date
from kk group by feed, unified_title, year having count(distinct (source_file, record_no)) > 1
"""

JOIN_FANOUT_REPORT_SQL = f"""
{_K}, {_PRESENCE}
select *, cast(greatest(critics_rows, 1) * greatest(audience_rows, 1) * greatest(domestic_rows, 1)
       * greatest(international_rows, 1) * greatest(budget_rows, 1) as bigint) as merged_rows
from p where greatest(critics_rows, 1) * greatest(audience_rows, 1) * greatest(domestic_rows, 1)
       * greatest(international_rows, 1) * greatest(budget_rows, 1) > 1
"""

FEED_COVERAGE_MATRIX_SQL = f"""
{_K}, {_PRESENCE}
select critics_rows > 0 as in_critics, audience_rows > 0 as in_audience, domestic_rows > 0 as in_domestic,
       international_rows > 0 as in_international, budget_rows > 0 as in_budget, count(*) as films
from p where year >= 1888 group by all
"""

SINGLE_FEED_FILMS_SQL = f"""
{_K}
select unified_title, year, min(feed) as feed, count(*) as rows from kk group by 1, 2 having count(distinct feed) = 1
"""

NEGATIVE_MONEY_VALUES_SQL = " union all ".join(
    f"select '{t}' as feed, '{c}' as column_name, count(*) as rows, count(*) filter (where {c} is null) as nulls,"
    f" count(*) filter (where {c} = 0) as zeros, count(*) filter (where {c} < 0) as negatives,"
    f" count(*) filter (where {c} = -1) as sentinels from {t}"
    for t, c in [
        ("audience_feed", "domestic_gross"),
        ("domestic_gross_feed", "box_office_gross_usd"),
        ("international_gross_feed", "box_office_gross_usd"),
        ("budget_feed", "budget"),
        ("budget_feed", "marketing"),
    ]
)

HOT_KEY_REPORT_SQL = f"""
{_K},
c as (select feed, unified_title, year, count(*) as rows from k group by 1, 2, 3),
r as (select *, row_number() over (partition by feed order by rows desc, unified_title asc nulls first,
        year asc nulls first) as rank, rows / sum(rows) over (partition by feed) as share from c)
select feed, cast(rank as int) as rank, unified_title, year, rows, share from r where rank <= 10
"""

TITLE_SPELLING_VARIANTS_SQL = f"""
{_K}
select unified_title, year, list_sort(list(distinct raw_title)) as spellings,
       cast(count(distinct raw_title) as int) as spelling_count, count(*) as rows
from kk group by 1, 2
"""

YEAR_MISMATCH_PAIRS_SQL = f"""
{_K},
f as (select unified_title, year, list_sort(list(distinct feed)) as feeds from kk group by 1, 2)
select a.unified_title, a.year, a.feeds as feeds_at_year, b.feeds as feeds_at_next_year
from f a join f b on a.unified_title = b.unified_title and b.year = a.year + 1
where len(list_intersect(a.feeds, b.feeds)) = 0
"""

_LATEST_BY_KEY = """(select * from (select *, row_number() over (partition by unified_title, year
    order by delivered_at desc, source_file desc, record_no desc) as rn from {src}
    where unified_title is not null and year is not null) where rn = 1)"""

BUDGET_SENTINEL_LOSSES_SQL = f"""
{_K}, {_PRESENCE},
b as (select {TITLE_KEY_SQL.format(x='title')} as unified_title, {YEAR_KEY_SQL.format(x='year')} as year, budget,
        source_file, record_no, delivered_at from budget_feed),
l as {_LATEST_BY_KEY.format(src='b')}
select l.unified_title, l.year, l.budget, coalesce(p.critics_rows, 0) > 0 as has_critics,
       coalesce(p.audience_rows, 0) > 0 as has_audience, coalesce(p.domestic_rows, 0) > 0 as has_domestic,
       coalesce(p.international_rows, 0) > 0 as has_international
from l left join p using (unified_title, year) where l.year >= 1888 and l.budget < 0
"""

GROSS_CONFLICT_REPORT_SQL = f"""
with a0 as (select {TITLE_KEY_SQL.format(x='title')} as unified_title, {YEAR_KEY_SQL.format(x='year')} as year,
        domestic_gross as g, source_file, record_no, delivered_at from audience_feed),
d0 as (select {TITLE_KEY_SQL.format(x='title')} as unified_title, {YEAR_KEY_SQL.format(x='year')} as year,
        box_office_gross_usd as g, source_file, record_no, delivered_at from domestic_gross_feed),
a as {_LATEST_BY_KEY.format(src='a0')}, d as {_LATEST_BY_KEY.format(src='d0')}
select unified_title, year, d.g as box_office_gross, a.g as audience_gross, a.g - d.g as difference,
       case when d.g <> 0 then (a.g - d.g) / d.g end as relative_difference
from a join d using (unified_title, year)
where a.g is not null and d.g is not null and a.g <> d.g
"""

AUDIENCE_MOMENTUM_SQL = f"""
with a as (select distinct on (source_file, record_no) {TITLE_KEY_SQL.format(x='title')} as unified_title,
        {YEAR_KEY_SQL.format(x='year')} as year, source_file, record_no, delivered_at, audience_count
      from audience_feed),
m as (select *, lag(audience_count) over (partition by unified_title, year
        order by delivered_at, source_file, record_no) as previous_count
      from a where unified_title is not null and year is not null)
select unified_title, year, source_file, record_no, delivered_at, audience_count, previous_count,
       audience_count - previous_count as count_change from m
"""

AUDIENCE_COUNT_REGRESSIONS_SQL = f"select * from ({AUDIENCE_MOMENTUM_SQL}) where count_change < 0"

PROVIDER_GROSS_DRIFT_SQL = f"""
with d as (select distinct on (source_file, record_no) {TITLE_KEY_SQL.format(x='title')} as unified_title,
        {YEAR_KEY_SQL.format(x='year')} as year, source_file, record_no, delivered_at, box_office_gross_usd as g
      from domestic_gross_feed),
dd as (select * from d where unified_title is not null and year is not null)
select unified_title, year, count(*) as records,
       arg_min_null(g, (delivered_at, source_file, record_no)) as first_gross,
       arg_max_null(g, (delivered_at, source_file, record_no)) as latest_gross,
       count(distinct g) as distinct_values, max(g) - min(g) as spread
from dd group by 1, 2 having count(*) >= 2
"""

FEED_FRESHNESS_SQL = f"""
{_K},
d as (select feed, feed_date, max(delivered_at) as delivered_at from k group by 1, 2),
g as (select *, datediff('day', lag(feed_date) over (partition by feed order by feed_date), feed_date) as gap from d)
select feed, min(feed_date) as first_feed_date, max(feed_date) as last_feed_date, max(delivered_at) as last_delivered_at,
       count(*) as delivery_days, cast(arg_max_null(gap, feed_date) as int) as days_since_previous
from g group by feed
"""
