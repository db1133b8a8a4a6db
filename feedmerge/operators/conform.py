"""Conform each provider feed to the film key plus its renamed metrics.

Each function takes a feed DataFrame under its declared schema and returns
one row per input row: no filtering, NULLs pass through. ``keep`` names
extra input columns (for example delivery metadata) to carry along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.keys import lenient_double, lenient_int, title_key, year_key
from feedmerge.sources.feeds import AUDIENCE, BUDGET, CRITIC, DOMESTIC, INTERNATIONAL, Feed


def film_key(feed: Feed) -> list:
    """The two key columns of a feed's rows: title key and year key."""
    return [title_key(feed.title).alias("unified_title"), year_key(feed.year).alias("year")]


def critics_provider(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *film_key(CRITIC),
        lenient_int("critic_score_percentage").alias("critic_score_pct"),
        lenient_double("top_critic_score").alias("top_critic_score"),
        lenient_int("total_critic_reviews_counted").alias("total_critic_reviews"),
        *keep,
    )


def audience_provider(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *film_key(AUDIENCE),
        F.col("audience_avg").alias("audience_avg_score"),
        F.col("audience_count").alias("total_audience_ratings"),
        F.col("domestic_gross").alias("domestic_gross_p2"),
        *keep,
    )


def conform_domestic(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*film_key(DOMESTIC), F.col("box_office_gross_usd").alias("domestic_gross_p3"), *keep)


def conform_international(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *film_key(INTERNATIONAL), F.col("box_office_gross_usd").alias("international_gross"), *keep
    )


def conform_financials(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *film_key(BUDGET),
        F.col("budget").alias("production_budget"),
        F.col("marketing").alias("marketing_spend"),
        *keep,
    )


CONFORMERS = {
    "critic": critics_provider,
    "audience": audience_provider,
    "domestic": conform_domestic,
    "international": conform_international,
    "budget": conform_financials,
}


def conform(feed: Feed, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return CONFORMERS[feed.name](df, keep)


def keyed(feed: Feed, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Only the film key of each row, plus ``keep`` columns."""
    return df.select(*film_key(feed), *keep)
