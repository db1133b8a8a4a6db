"""The unified film view and its stages.

Stages, each usable on its own:

1. conform every feed (film key, renamed metrics),
2. full outer merge on (unified_title, year),
3. domestic gross by source precedence (box office, else audience),
4. quality rules: year >= 1888 and budget NULL or >= 0, applied after the merge,
5. the 11-column output schema, checked.

``current`` variants first reduce each feed to its latest record per film
key, so re-sends and loader retries do not multiply rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.operators import conform as C
from feedmerge.operators.latest import latest_merge
from feedmerge.operators.merge import GROUP_ROWS, outer_merge, prefer
from feedmerge.operators.quality import require_schema, valid_rows, year_rule
from feedmerge.schemas import DELIVERY_FIELDS, UNIFIED_COLUMNS
from feedmerge.sources.feeds import FEEDS, read_feeds
from feedmerge.timeutil import utc_timestamp

MERGED_COLUMNS = UNIFIED_COLUMNS[:7] + ["domestic_gross_p2", "domestic_gross_p3"] + UNIFIED_COLUMNS[8:]
DELIVERY = [f.name for f in DELIVERY_FIELDS]
# Merge order: critics, audience, then the box-office provider's three feeds.
ORDER = ("critic", "audience", "domestic", "international", "budget")


def conformed(feeds: Mapping[str, DataFrame], keep=()) -> dict[str, DataFrame]:
    """Conform each raw feed; ``keep`` carries extra raw columns along."""
    by_name = {f.name: f for f in FEEDS}
    return {name: C.conform(by_name[name], df, keep) for name, df in feeds.items()}


def merge_providers(parts: Mapping[str, DataFrame], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Full outer merge of the conformed feeds present in ``parts``, in merge order."""
    merged = outer_merge([parts[n] for n in ORDER if n in parts], group_rows=group_rows)
    return merged.select(*[c for c in MERGED_COLUMNS if c in merged.columns])


def merged_feeds(feeds: Mapping[str, DataFrame], group_rows: int = GROUP_ROWS, released_only: bool = False) -> DataFrame:
    """Every row of ``feeds`` conformed and merged.

    With ``released_only`` rows failing the year rule are left out before the merge.
    """
    parts = conformed(feeds)
    return merge_providers(released(parts) if released_only else parts, group_rows)


def settle_gross(merged: DataFrame) -> DataFrame:
    """Domestic gross: the box-office figure wins; the audience figure fills only its NULLs."""
    return prefer(merged, "domestic_gross", ["domestic_gross_p3", "domestic_gross_p2"]).select(*UNIFIED_COLUMNS)


def released(parts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Conformed rows whose year passes the year rule.

    The year is part of the merge key, so a row failing the rule only merges
    with rows failing it too, and every merged row it takes part in is
    dropped later; filtering first gives the same view with less to shuffle.
    The budget rule must not move: a negative budget drops other feeds' data.
    """
    return {name: df.where(year_rule()) for name, df in parts.items()}


def finish(merged: DataFrame) -> DataFrame:
    """Settle the gross, apply the rules and check the output schema."""
    return require_schema(valid_rows(settle_gross(merged)))


def unified(feeds: Mapping[str, DataFrame], group_rows: int = GROUP_ROWS) -> DataFrame:
    """The unified view of raw feed DataFrames, every row included."""
    return finish(merged_feeds(feeds, group_rows, released_only=True))


def current_merged(feeds: Mapping[str, DataFrame], released_only: bool = True) -> DataFrame:
    """Each feed's latest record per film key, merged: one aggregation and one shuffle.

    Every feed contributes at most one row per complete key, so the merge is
    a single grouping with a partial ``max`` per feed; a hot key is reduced
    map-side like any other. Rows failing the year rule are left out first.
    """
    parts = conformed(feeds, keep=["delivered_at", "source_file", "record_no"])
    if released_only:
        parts = released(parts)
    merged = latest_merge([parts[n] for n in ORDER if n in parts])
    return merged.select(*[c for c in MERGED_COLUMNS if c in merged.columns])


def current_unified(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The unified view of each feed's latest record per film key."""
    return finish(current_merged(feeds))


def _restricted(spark: SparkSession, input_dir: str, predicate: Column) -> dict[str, DataFrame]:
    return {name: df.where(predicate) for name, df in read_feeds(spark, input_dir).items()}


# Jobs over an input location ------------------------------------------------------------


def critics_provider(spark: SparkSession, input_dir: str) -> DataFrame:
    return conformed(read_feeds(spark, input_dir))["critic"]


def audience_provider(spark: SparkSession, input_dir: str) -> DataFrame:
    return conformed(read_feeds(spark, input_dir))["audience"]


def conform_domestic(spark: SparkSession, input_dir: str) -> DataFrame:
    return conformed(read_feeds(spark, input_dir))["domestic"]


def conform_international(spark: SparkSession, input_dir: str) -> DataFrame:
    return conformed(read_feeds(spark, input_dir))["international"]


def conform_financials(spark: SparkSession, input_dir: str) -> DataFrame:
    return conformed(read_feeds(spark, input_dir))["budget"]


def box_office_provider(spark: SparkSession, input_dir: str) -> DataFrame:
    """The box-office provider's domestic, international and budget feeds merged on the film key."""
    feeds = read_feeds(spark, input_dir)
    return merged_feeds({n: feeds[n] for n in ("domestic", "international", "budget")})


def provider_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """All five feeds merged, both domestic grosses kept, nothing filtered."""
    return merged_feeds(read_feeds(spark, input_dir))


def gross_precedence(spark: SparkSession, input_dir: str) -> DataFrame:
    return settle_gross(provider_merge(spark, input_dir))


def year_floor(spark: SparkSession, input_dir: str) -> DataFrame:
    from feedmerge.operators.quality import year_floor as rule

    return rule(gross_precedence(spark, input_dir))


def budget_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    from feedmerge.operators.quality import drop_negative_budget

    return drop_negative_budget(gross_precedence(spark, input_dir))


def unified_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every feed row conformed, merged, gross settled, invalid rows dropped; 11 columns."""
    return unified(read_feeds(spark, input_dir))


def current_unified_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unified view of each provider's latest record per film key."""
    return current_unified(read_feeds(spark, input_dir))


def latest_delivery_date(spark: SparkSession, input_dir: str):
    """The most recent feed date in any feed (one scalar aggregate)."""
    dates = [df.select("feed_date") for df in read_feeds(spark, input_dir).values()]
    union = dates[0]
    for d in dates[1:]:
        union = union.unionByName(d)
    return union.agg(F.max("feed_date")).first()[0]


def daily_unified_view(spark: SparkSession, input_dir: str, feed_date=None) -> DataFrame:
    """Unified view of one feed date's deliveries only; the latest feed date by default."""
    if feed_date is None:
        feed_date = latest_delivery_date(spark, input_dir)
    return unified(_restricted(spark, input_dir, F.col("feed_date") == F.lit(feed_date).cast("date")))


# Default moment for a point-in-time rebuild: the end of the first delivery year.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def point_in_time_unified(spark: SparkSession, input_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The current unified view as it stood at ``as_of`` (UTC): only deliveries arrived by then count."""
    moment = utc_timestamp(as_of)
    return current_unified(_restricted(spark, input_dir, F.col("delivered_at") <= moment))
