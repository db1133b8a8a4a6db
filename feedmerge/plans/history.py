"""Validity-dated version history of each film's unified values across feed dates.

The state of a film on feed date d is its row of the current unified view
built from rows with feed_date <= d. Rebuilding that view for every date
would repeat the whole job hundreds of times; instead:

1. the conformed feeds are grouped once by film and feed date, keeping each
   feed's latest record delivered for that date (a partial ``max`` over a
   struct led by the ordering columns);
2. a running ``max`` over a film's dates gives each feed's latest record as
   of every date on which any feed sent the film;
3. the unified values and the quality rules are applied per date, and runs
   of equal states become versions.

Windows are partitioned by film and ordered by date, so they hold at most
one row per delivery day of that film, however many rows the feeds hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.operators.quality import budget_rule
from feedmerge.plans.unified import conformed
from feedmerge.schemas import METRIC_COLUMNS
from feedmerge.sources.feeds import read_feeds

KEY = ["unified_title", "year"]
ORDER = ["delivered_at", "source_file", "record_no"]


def film_states(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per film and date on which any feed sent it: present flag and the nine unified values."""
    records = []
    for name, df in conformed(feeds, keep=["feed_date", *ORDER]).items():
        metrics = [c for c in df.columns if c not in (*KEY, "feed_date", *ORDER)]
        valid_key = F.col("unified_title").isNotNull() & (F.col("year") >= 1888)
        records.append(df.where(valid_key).select(*KEY, "feed_date", F.struct(*ORDER, *metrics).alias(name)))
    names = list(feeds)
    per_date = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), records)
        .groupBy(*KEY, "feed_date")
        .agg(*[F.max(n).alias(n) for n in names])
    )
    so_far = Window.partitionBy(*KEY).orderBy("feed_date").rowsBetween(Window.unboundedPreceding, 0)
    carried = per_date.select(*KEY, "feed_date", *[F.max(n).over(so_far).alias(n) for n in names])
    values = {
        "critic_score_pct": F.col("critic.critic_score_pct"),
        "top_critic_score": F.col("critic.top_critic_score"),
        "total_critic_reviews": F.col("critic.total_critic_reviews"),
        "audience_avg_score": F.col("audience.audience_avg_score"),
        "total_audience_ratings": F.col("audience.total_audience_ratings"),
        "domestic_gross": F.coalesce(F.col("domestic.domestic_gross_p3"), F.col("audience.domestic_gross_p2")),
        "international_gross": F.col("international.international_gross"),
        "production_budget": F.col("budget.production_budget"),
        "marketing_spend": F.col("budget.marketing_spend"),
    }
    states = carried.select(*KEY, "feed_date", *[values[c].alias(c) for c in METRIC_COLUMNS])
    return states.withColumn("__present", F.coalesce(budget_rule(), F.lit(False)))


def versions(states: DataFrame, dates: DataFrame) -> DataFrame:
    """Collapse per-date states into versions with valid_from and valid_to (NULL while current).

    ``dates`` holds every feed date of the data (one row per day), used to
    find the last date of a run that ends before the next change.
    """
    by_date = Window.partitionBy(*KEY).orderBy("feed_date")
    state = F.struct(*[F.col(c) for c in METRIC_COLUMNS])
    changed = (
        F.lag("__present").over(by_date).isNull()
        | (F.col("__present") != F.lag("__present").over(by_date))
        | ~state.eqNullSafe(F.lag(state).over(by_date))
    )
    runs = states.withColumn("__chg", changed.cast("int")).withColumn(
        "__run", F.sum("__chg").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    )
    starts = runs.where(F.col("__chg") == 1).withColumn(
        "__next", F.lead("feed_date").over(Window.partitionBy(*KEY).orderBy("__run"))
    )
    # One row per feed date of the data: small, and broadcast as such.
    previous = dates.select(
        F.col("feed_date").alias("__next"), F.lag("feed_date").over(Window.orderBy("feed_date")).alias("__last")
    )
    return (
        starts.where(F.col("__present"))
        .join(F.broadcast(previous), "__next", "left")
        .select(
            *KEY,
            *METRIC_COLUMNS,
            F.col("feed_date").alias("valid_from"),
            F.date_add(F.col("__last"), 1).alias("valid_to"),
        )
    )


def film_history_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Version history of every titled film's unified values over the feed dates of the data."""
    feeds = read_feeds(spark, input_dir)
    dates = reduce(DataFrame.unionByName, [df.select("feed_date") for df in feeds.values()]).distinct()
    return versions(film_states(feeds), dates)
