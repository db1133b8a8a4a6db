"""Analytics over the current unified view, and stage accounting of the unified job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.operators.quality import budget_rule as budget_ok
from feedmerge.operators.quality import rejection_reasons, stamp, valid_rows, year_rule
from feedmerge.operators.skyline import skyline
from feedmerge.operators.topk import top_n_per_group
from feedmerge.plans.unified import (
    current_merged,
    current_unified_view,
    gross_precedence,
    provider_merge,
    unified_view,
)
from feedmerge.schemas import UNIFIED_COLUMNS
from feedmerge.session import fresh_location
from feedmerge.sources.feeds import FEEDS, read_feed, read_feeds

KEY = ["unified_title", "year"]


def worldwide() -> Column:
    """Domestic plus international gross, a NULL part counting 0."""
    return F.coalesce("domestic_gross", F.lit(0)) + F.coalesce("international_gross", F.lit(0))


def has_gross() -> Column:
    return F.col("domestic_gross").isNotNull() | F.col("international_gross").isNotNull()


def decade() -> Column:
    return F.col("year") - F.pmod(F.col("year"), F.lit(10))


def films_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current films per year and how many carry each provider's data."""
    return current_unified_view(spark, input_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("critic_score_pct").alias("with_critics"),
        F.count(F.when(F.col("audience_avg_score").isNotNull() | F.col("total_audience_ratings").isNotNull(), 1)).alias(
            "with_audience"
        ),
        F.count(F.when(has_gross(), 1)).alias("with_box_office"),
        F.count("production_budget").alias("with_budget"),
    )


def yearly_gross_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Money totals of current films by year, by decade and overall (one ROLLUP)."""
    money = ["domestic_gross", "international_gross", "production_budget", "marketing_spend"]
    rolled = (
        current_unified_view(spark, input_dir)
        .withColumn("decade", decade().cast("int"))
        .rollup("decade", "year")
        .agg(F.grouping_id().alias("__g"), F.count(F.lit(1)).alias("films"), *[F.sum(c).alias(c) for c in money])
    )
    level = F.when(F.col("__g") == 0, "year").when(F.col("__g") == 1, "decade").otherwise("total")
    return rolled.select(level.alias("level"), "decade", "year", "films", *money)


def top_grossing_per_year(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Each year's top ``n`` current films by worldwide gross; ties share a rank."""
    films = (
        current_unified_view(spark, input_dir)
        .where(F.col("unified_title").isNotNull() & has_gross())
        .select("year", "unified_title", worldwide().alias("worldwide_gross"))
    )
    ranked = top_n_per_group(films, ["year"], [F.col("worldwide_gross").desc()], n, with_ties=True)
    return ranked.select("year", "rank", "unified_title", "worldwide_gross")


def film_roi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue, cost, profit and return on cost of current films with all four money figures."""
    money = ["domestic_gross", "international_gross", "production_budget", "marketing_spend"]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in money])
    cost = F.col("production_budget") + F.col("marketing_spend")
    films = current_unified_view(spark, input_dir).where(F.col("unified_title").isNotNull() & complete & (cost > 0))
    revenue = F.col("domestic_gross") + F.col("international_gross")
    return films.select(
        *KEY,
        revenue.alias("revenue"),
        cost.alias("cost"),
        (revenue - cost).alias("profit"),
        ((revenue - cost) / cost).alias("roi"),
    )


def film_skyline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current films that no other film beats in profit, critics' and audience's score at once."""
    scores = current_unified_view(spark, input_dir).where("unified_title is not null and critic_score_pct is not null")
    scores = scores.where(F.abs("audience_avg_score") < float("inf")).select(*KEY, "critic_score_pct", "audience_avg_score")
    films = film_roi(spark, input_dir).select(*KEY, "profit").join(scores, KEY)
    return skyline(films, ["profit", "critic_score_pct", "audience_avg_score"])


def most_profitable_films(spark: SparkSession, input_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` current films with the largest profit, ranked (ties by title, then year)."""
    order = [F.col("profit").desc(), F.col("unified_title").asc(), F.col("year").asc()]
    top = film_roi(spark, input_dir).orderBy(*order).limit(n)
    # The window spans at most n rows, those the limit kept.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *KEY, "profit", "roi"
    )


def critic_audience_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Critic percentage minus ten times the audience average, per current film."""
    films = current_unified_view(spark, input_dir).where(
        F.col("unified_title").isNotNull() & F.col("critic_score_pct").isNotNull() & F.col("audience_avg_score").isNotNull()
    )
    return films.select(
        *KEY,
        "critic_score_pct",
        "audience_avg_score",
        (F.col("critic_score_pct") - 10 * F.col("audience_avg_score")).alias("gap"),
    )


def critic_score_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current films per decade and ten-point critic score bucket (-1 for scores outside 0-100)."""
    pct = F.col("critic_score_pct")
    bucket = (
        F.when((pct < 0) | (pct > 100), F.lit(-1)).when(pct == 100, F.lit(90)).otherwise(F.floor(pct / 10) * 10)
    )
    return (
        current_unified_view(spark, input_dir)
        .where(pct.isNotNull())
        .groupBy(decade().cast("int").alias("decade"), bucket.cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("films"))
    )


def international_share_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of worldwide gross earned outside the domestic market, per year."""
    both = current_unified_view(spark, input_dir).where(
        F.col("domestic_gross").isNotNull() & F.col("international_gross").isNotNull()
    )
    agg = both.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("domestic_gross").alias("domestic_total"),
        F.sum("international_gross").alias("international_total"),
    )
    denominator = F.col("domestic_total") + F.col("international_total")
    return agg.withColumn(
        "international_share", F.when(denominator != 0, F.col("international_total") / denominator)
    )


def approx_gross_percentiles(spark: SparkSession, input_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile worldwide gross per year, from a mergeable quantile summary."""
    films = current_unified_view(spark, input_dir).where(has_gross()).select("year", worldwide().alias("w"))
    return films.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.percentile_approx("w", [0.5, 0.9], accuracy).alias("__p"),
    ).select("year", "films", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of the row.

    Unlike ``DataFrame.sample``, the decision does not depend on partition
    layout or row order, so a recomputed task keeps the same rows.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(1 << 30)) / float(1 << 30)
    return df.where(draw < fraction)


def unified_sample(spark: SparkSession, input_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of about one percent of current films."""
    return sample_rows(current_unified_view(spark, input_dir), fraction, seed)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and their share (one aggregation)."""
    stats = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.count(F.when(F.col(c).isNull(), 1)).alias("nulls")) for c in df.columns]
    )
    agg = df.agg(F.count(F.lit(1)).alias("rows"), stats.alias("s"))
    return agg.select("rows", F.inline("s")).select(
        "column_name", "rows", "nulls", F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_share")
    )


def null_profile_unified(spark: SparkSession, input_dir: str) -> DataFrame:
    return null_profile(unified_view(spark, input_dir))


def feed_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts through each stage of the unified job, from feed rows to published rows."""
    names = {"critic": "critics_in", "audience": "audience_in", "domestic": "domestic_in",
             "international": "international_in", "budget": "budget_in"}
    inputs = [
        read_feed(spark, input_dir, f).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(names[f.name]).alias("stage"), "rows")
        for f in FEEDS
    ]
    merged = provider_merge(spark, input_dir)
    year, budget = F.col("year"), F.col("production_budget")
    p2, p3 = F.col("domestic_gross_p2"), F.col("domestic_gross_p3")
    valid = year_rule() & budget_ok()
    def stage(name, condition=None):
        n = F.count(F.lit(1)) if condition is None else F.count(F.when(condition, 1))
        return F.struct(F.lit(name).alias("stage"), n.alias("rows"))

    counts = merged.agg(
        F.array(
            stage("merged"),
            stage("dropped_null_year", year.isNull()),
            stage("dropped_before_1888", year < 1888),
            stage("dropped_negative_budget", year_rule() & (budget < 0)),
            stage("unified", valid),
            stage("gross_conflicts", valid & p2.isNotNull() & p3.isNotNull() & (p2 != p3)),
            stage("gross_fallbacks", valid & p3.isNull() & p2.isNotNull()),
        ).alias("s")
    ).select(F.inline("s"))
    return reduce(DataFrame.unionByName, inputs + [counts])


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows failing a quality rule, with the failed rules in order (year, then budget)."""
    return df.where(~F.coalesce(year_rule() & budget_ok(), F.lit(False))).withColumn("reasons", rejection_reasons())


def quarantine_rejected_rows(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the merged rows the quality rules reject, with reasons, to their own table; read it back."""
    output_dir = output_dir or fresh_location(spark, "quarantine_rejected_rows")
    rejected_rows(gross_precedence(spark, input_dir)).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir).select(*UNIFIED_COLUMNS, "reasons")


def preview(df: DataFrame, n: int = 20, show: bool = True) -> DataFrame:
    """Print up to ``n`` rows untruncated and return them as a DataFrame."""
    rows = df.limit(n)
    if show:
        rows.show(n, truncate=False)
    return rows


def preview_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Up to 20 rows of the unified view for a human check."""
    return preview(unified_view(spark, input_dir), show=False)


def ingestion_stamp(spark: SparkSession, input_dir: str, run_time=None) -> DataFrame:
    """The unified view with the run time added to every row (opt-in ``ingestion_timestamp``)."""
    return stamp(unified_view(spark, input_dir), run_time)


def gross_source_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per year of current films: where the domestic gross comes from (box office, audience fallback, none)."""
    merged = valid_rows(current_merged(read_feeds(spark, input_dir)))
    p2, p3 = F.col("domestic_gross_p2"), F.col("domestic_gross_p3")
    return merged.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.count(p3).alias("from_box_office"),
        F.count(F.when(p3.isNull() & p2.isNotNull(), 1)).alias("from_audience"),
        F.count(F.when(p3.isNull() & p2.isNull(), 1)).alias("without_gross"),
    )
