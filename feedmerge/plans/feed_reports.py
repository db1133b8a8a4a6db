"""Reports over the loaded feeds: keys, parsing losses, deliveries, duplicates, skew and history.

Every report reads whole feed tables and aggregates on the executors; hot
film keys are handled by partial aggregation, bucketed windows or the
bucketed top-n operator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions.keys import lenient_double, lenient_int, title_key, year_key
from feedmerge.operators.conform import audience_provider, conform_domestic
from feedmerge.operators.latest import latest_per_key
from feedmerge.operators.sequence import previous_value
from feedmerge.operators.topk import top_n_per_group
from feedmerge.session import fresh_location
from feedmerge.sources.feeds import AUDIENCE, BUDGET, CRITIC, DOMESTIC, FEEDS, INTERNATIONAL, read_feed
from feedmerge.timeutil import MICROS_PER_DAY, day_start_micros

KEY = ["unified_title", "year"]
DELIVERY = ["source_file", "record_no", "feed_date", "delivered_at"]


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _both(cols=KEY) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def keyed_rows(spark: SparkSession, input_dir: str, feeds=FEEDS, keep=()) -> DataFrame:
    """All rows of the feeds as (feed, unified_title, year, raw_title, raw_year, *keep)."""
    return _union(
        [
            read_feed(spark, input_dir, f).select(
                F.lit(f.table).alias("feed"),
                title_key(f.title).alias("unified_title"),
                year_key(f.year).alias("year"),
                F.col(f.title).alias("raw_title"),
                F.col(f.year).alias("raw_year"),
                *keep,
            )
            for f in feeds
        ]
    )


def key_presence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per complete film key in each feed: KEY + critics_rows .. budget_rows (0 if none)."""
    rows = keyed_rows(spark, input_dir).where(_both())
    names = {CRITIC.table: "critics_rows", AUDIENCE.table: "audience_rows", DOMESTIC.table: "domestic_rows",
             INTERNATIONAL.table: "international_rows", BUDGET.table: "budget_rows"}
    return rows.groupBy(*KEY).agg(
        *[F.count(F.when(F.col("feed") == t, 1)).alias(n) for t, n in names.items()]
    )


PRESENCE_COLUMNS = ["critics_rows", "audience_rows", "domestic_rows", "international_rows", "budget_rows"]


# Key derivation tables -------------------------------------------------------------------


def title_key_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct raw title spelling (NULL once) with its title key."""
    raw = _union([read_feed(spark, input_dir, f).select(F.col(f.title).alias("raw_title")) for f in FEEDS])
    return raw.distinct().select("raw_title", title_key("raw_title").alias("title_key"))


def year_key_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct raw year text (NULL once) with its year key."""
    raw = _union([read_feed(spark, input_dir, f).select(F.col(f.year).alias("raw_year")) for f in FEEDS])
    return raw.distinct().select("raw_year", year_key("raw_year").alias("year_key"))


def lenient_int_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct critic percentage and review-count texts with their lenient int value."""
    critics = read_feed(spark, input_dir, CRITIC)
    raw = critics.select(F.col("critic_score_percentage").alias("raw_text")).unionByName(
        critics.select(F.col("total_critic_reviews_counted").alias("raw_text"))
    )
    return raw.where(F.col("raw_text").isNotNull()).distinct().select("raw_text", lenient_int("raw_text").alias("value"))


def lenient_double_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct top-critic score texts with their double value."""
    raw = read_feed(spark, input_dir, CRITIC).select(F.col("top_critic_score").alias("raw_text"))
    return raw.where(F.col("raw_text").isNotNull()).distinct().select(
        "raw_text", lenient_double("raw_text").alias("value")
    )


def parse_failure_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per feed and raw column: non-NULL values and how many the key or number conversion loses."""
    parts = []
    for f in FEEDS:
        checks = [
            (f.title, title_key(f.title), True),
            (f.year, year_key(f.year), False),
        ]
        if f is CRITIC:
            checks += [
                ("critic_score_percentage", lenient_int("critic_score_percentage"), False),
                ("top_critic_score", lenient_double("top_critic_score"), False),
                ("total_critic_reviews_counted", lenient_int("total_critic_reviews_counted"), False),
            ]
        aggs = []
        for raw, converted, empty_fails in checks:
            lost = converted.isNull() | (converted == "") if empty_fails else converted.isNull()
            aggs.append(
                F.struct(
                    F.lit(raw).alias("column_name"),
                    F.count(F.col(raw)).alias("non_null"),
                    F.count(F.when(F.col(raw).isNotNull() & lost, 1)).alias("failed"),
                )
            )
        row = read_feed(spark, input_dir, f).agg(F.array(*aggs).alias("c"))
        parts.append(row.select(F.lit(f.table).alias("feed"), F.inline("c")))
    return _union(parts).select(
        "feed",
        "column_name",
        "non_null",
        "failed",
        F.when(F.col("non_null") > 0, F.col("failed") / F.col("non_null")).alias("failed_share"),
    )


# Loader retries and latest records -------------------------------------------------------


def exact_dedup(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once."""
    return df.distinct()


def feed_exact_dedup(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each feed without its loader-retry copies to ``output_dir``; report rows in and out.

    Without ``output_dir`` the feeds go to a new folder under the session's checkpoint folder.
    """
    output_dir = output_dir or fresh_location(spark, "feed_exact_dedup")
    parts = []
    for f in FEEDS:
        source = read_feed(spark, input_dir, f)
        target = f"{output_dir.rstrip('/')}/{f.table}.parquet"
        exact_dedup(source).write.mode("overwrite").parquet(target)
        written = spark.read.schema(f.schema).parquet(target)
        rows_in = source.groupBy(F.lit(f.table).alias("feed")).agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = written.groupBy(F.lit(f.table).alias("feed")).agg(F.count(F.lit(1)).alias("rows_out"))
        parts.append(rows_in.join(rows_out, "feed", "full_outer"))
    return _union(parts).select(
        "feed",
        F.coalesce("rows_in", F.lit(0)).alias("rows_in"),
        F.coalesce("rows_out", F.lit(0)).alias("rows_out"),
        (F.coalesce("rows_in", F.lit(0)) - F.coalesce("rows_out", F.lit(0))).alias("copies_removed"),
    )


def latest_feed_records(spark: SparkSession, input_dir: str, feed=AUDIENCE) -> DataFrame:
    """The latest row per film key of one feed (default: audience), raw columns plus the key."""
    raw = read_feed(spark, input_dir, feed)
    keyed = raw.select(
        title_key(feed.title).alias("unified_title"), year_key(feed.year).alias("year_key"), *raw.columns
    )
    return latest_per_key(keyed, keys=["unified_title", "year_key"])


# Deliveries ------------------------------------------------------------------------------


def _delivery_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return _union(
        [
            read_feed(spark, input_dir, f).select(
                F.lit(f.table).alias("feed"), F.col(f.title).alias("raw_title"), *DELIVERY
            )
            for f in FEEDS
        ]
    )


def late_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Files delivered at or after 00:00 UTC two days after their feed date."""
    files = _delivery_rows(spark, input_dir).groupBy("feed", "source_file", "feed_date", "delivered_at").agg(
        F.count(F.lit(1)).alias("rows")
    )
    late = F.unix_micros("delivered_at") >= day_start_micros(F.col("feed_date"), 2)
    days = F.floor((F.unix_micros("delivered_at") - day_start_micros(F.col("feed_date"), 1)) / MICROS_PER_DAY)
    return files.where(late).select(
        "feed", "source_file", "feed_date", "delivered_at", days.cast("int").alias("days_late"), "rows"
    )


def daily_delivery_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per feed and feed date: files, rows, distinct records, retry copies and NULL titles."""
    records = _delivery_rows(spark, input_dir).groupBy("feed", "feed_date", "source_file", "record_no").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("raw_title").isNull(), 1)).alias("nt")
    )
    return records.groupBy("feed", "feed_date").agg(
        F.countDistinct("source_file").alias("files"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).alias("retry_copies"),
        F.sum("nt").alias("null_titles"),
    )


# Duplicates, fan-out, coverage and skew --------------------------------------------------


def duplicate_key_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per feed, complete film keys carried by more than one distinct record."""
    rows = keyed_rows(spark, input_dir, keep=["source_file", "record_no", "feed_date"]).where(_both())
    records = rows.groupBy("feed", *KEY, "source_file", "record_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("feed_date").alias("feed_date")
    )
    return (
        records.groupBy("feed", *KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("n").alias("rows"),
            F.countDistinct("source_file").alias("files"),
            F.min("feed_date").alias("first_feed_date"),
            F.max("feed_date").alias("last_feed_date"),
        )
        .where(F.col("records") > 1)
    )


def join_fanout_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per complete key, rows in each feed and the merged rows their product gives, when above 1.

    A product beyond a bigint is NULL, and its key stays in the report.
    """
    counts = key_presence(spark, input_dir)
    product = reduce(
        F.try_multiply, [F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(1)) for c in PRESENCE_COLUMNS]
    )
    return counts.withColumn("merged_rows", product.cast("bigint")).where(F.coalesce(F.col("merged_rows") > 1, F.lit(True)))


def feed_coverage_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Films (complete keys, year >= 1888) per combination of feeds that know them."""
    counts = key_presence(spark, input_dir).where(F.col("year") >= 1888)
    flags = [
        (F.col(c) > 0).alias(n)
        for c, n in zip(PRESENCE_COLUMNS, ["in_critics", "in_audience", "in_domestic", "in_international", "in_budget"])
    ]
    return counts.select(*flags).groupBy("in_critics", "in_audience", "in_domestic", "in_international", "in_budget").agg(
        F.count(F.lit(1)).alias("films")
    )


def single_feed_films(spark: SparkSession, input_dir: str) -> DataFrame:
    """Complete keys found in exactly one feed, with that feed and its rows."""
    rows = keyed_rows(spark, input_dir).where(_both())
    per_feed = rows.groupBy(*KEY, "feed").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_feed.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("feeds"), F.first("feed").alias("feed"), F.first("rows").alias("rows"))
        .where(F.col("feeds") == 1)
        .select(*KEY, "feed", "rows")
    )


def negative_money_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per money column: rows, NULLs, zeros, negatives and -1 sentinels."""
    columns = [
        (AUDIENCE, "domestic_gross"),
        (DOMESTIC, "box_office_gross_usd"),
        (INTERNATIONAL, "box_office_gross_usd"),
        (BUDGET, "budget"),
        (BUDGET, "marketing"),
    ]
    parts = []
    for f, c in columns:
        v = F.col(c)
        parts.append(
            read_feed(spark, input_dir, f).agg(
                F.lit(f.table).alias("feed"),
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(v.isNull(), 1)).alias("nulls"),
                F.count(F.when(v == 0, 1)).alias("zeros"),
                F.count(F.when(v < 0, 1)).alias("negatives"),
                F.count(F.when(v == -1, 1)).alias("sentinels"),
            )
        )
    return _union(parts)


def hot_key_report(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` film keys with most rows in each feed (NULL parts grouped as they are)."""
    counts = keyed_rows(spark, input_dir).groupBy("feed", *KEY).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("feed").agg(F.sum("rows").alias("__total"))
    order = [F.col("rows").desc(), F.col("unified_title").asc_nulls_first(), F.col("year").asc_nulls_first()]
    top = top_n_per_group(counts, ["feed"], order, n)
    # One total per feed: a five-row table.
    return top.join(F.broadcast(totals), "feed").select(
        "feed", "rank", *KEY, "rows", (F.col("rows") / F.col("__total")).alias("share")
    )


def title_spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per complete key, its distinct raw spellings (code point order), their number and its rows."""
    spellings = (
        keyed_rows(spark, input_dir)
        .where(_both())
        .groupBy(*KEY, "raw_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return spellings.groupBy(*KEY).agg(
        F.array_sort(F.collect_list("raw_title")).alias("spellings"),
        F.count(F.lit(1)).cast("int").alias("spelling_count"),
        F.sum("n").alias("rows"),
    )


def year_mismatch_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Title keys filed under adjacent years (y, y + 1) by disjoint sets of feeds."""
    keys = (
        keyed_rows(spark, input_dir)
        .where(_both())
        .select(*KEY, "feed")
        .distinct()
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_list("feed")).alias("feeds"))
    )
    nxt = keys.select(
        F.col("unified_title"), (F.col("year") - 1).alias("year"), F.col("feeds").alias("feeds_at_next_year")
    )
    return (
        keys.withColumnRenamed("feeds", "feeds_at_year")
        .join(nxt, KEY, "inner")
        .where(F.size(F.array_intersect("feeds_at_year", "feeds_at_next_year")) == 0)
        .select(*KEY, "feeds_at_year", "feeds_at_next_year")
    )


def budget_sentinel_losses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Films whose latest budget record is negative, with which other feeds know them."""
    budgets = read_feed(spark, input_dir, BUDGET)
    keyed = budgets.select(
        title_key("title").alias("unified_title"), year_key("year").alias("year"), "budget", *DELIVERY
    )
    latest = latest_per_key(keyed).where(_both() & (F.col("year") >= 1888) & (F.col("budget") < 0))
    presence = key_presence(spark, input_dir)
    return latest.join(presence, KEY, "left").select(
        *KEY,
        "budget",
        (F.coalesce("critics_rows", F.lit(0)) > 0).alias("has_critics"),
        (F.coalesce("audience_rows", F.lit(0)) > 0).alias("has_audience"),
        (F.coalesce("domestic_rows", F.lit(0)) > 0).alias("has_domestic"),
        (F.coalesce("international_rows", F.lit(0)) > 0).alias("has_international"),
    )


def gross_conflict_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Films whose latest audience and box-office domestic grosses are both known and differ."""
    audience = latest_per_key(audience_provider(read_feed(spark, input_dir, AUDIENCE), keep=DELIVERY)).where(_both())
    domestic = latest_per_key(conform_domestic(read_feed(spark, input_dir, DOMESTIC), keep=DELIVERY)).where(_both())
    both = audience.select(*KEY, F.col("domestic_gross_p2").alias("audience_gross")).join(
        domestic.select(*KEY, F.col("domestic_gross_p3").alias("box_office_gross")), KEY
    )
    diff = F.col("audience_gross") - F.col("box_office_gross")
    return both.where(
        F.col("audience_gross").isNotNull()
        & F.col("box_office_gross").isNotNull()
        & (F.col("audience_gross") != F.col("box_office_gross"))
    ).select(
        *KEY,
        "box_office_gross",
        "audience_gross",
        diff.alias("difference"),
        F.when(F.col("box_office_gross") != 0, diff / F.col("box_office_gross")).alias("relative_difference"),
    )


# Film histories across re-sends ----------------------------------------------------------


def _distinct_records(df: DataFrame) -> DataFrame:
    """One row per (source_file, record_no): loader-retry copies are identical."""
    return df.dropDuplicates(["source_file", "record_no"])


def audience_momentum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each audience record with the film's previous rating count and the change."""
    rows = read_feed(spark, input_dir, AUDIENCE).select(
        title_key("title").alias("unified_title"),
        year_key("year").alias("year"),
        "source_file",
        "record_no",
        "delivered_at",
        "audience_count",
    )
    # One shuffle by film and delivered file serves the removal of copies and the lookups within a file.
    delivered = [*KEY, "delivered_at", "source_file"]
    records = rows.where(_both()).repartition(*delivered).dropDuplicates([*delivered, "record_no"])
    with_prev = previous_value(records, KEY, "audience_count", "previous_count")
    return with_prev.select(
        *KEY,
        "source_file",
        "record_no",
        "delivered_at",
        "audience_count",
        "previous_count",
        (F.col("audience_count") - F.col("previous_count")).alias("count_change"),
    )


def audience_count_regressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audience records whose rating count fell since the film's previous record."""
    return audience_momentum(spark, input_dir).where(F.col("count_change") < 0)


def provider_gross_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per film re-sent by the domestic feed: first and latest gross, distinct values and spread."""
    rows = read_feed(spark, input_dir, DOMESTIC).select(
        title_key("title").alias("unified_title"),
        year_key("year").alias("year"),
        "source_file",
        "record_no",
        "delivered_at",
        F.col("box_office_gross_usd").alias("gross"),
    )
    records = _distinct_records(rows.where(_both()))
    at = F.struct("delivered_at", "source_file", "record_no", "gross")
    return (
        records.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min(at).alias("__first"),
            F.max(at).alias("__last"),
            F.countDistinct("gross").alias("distinct_values"),
            (F.max("gross") - F.min("gross")).alias("spread"),
        )
        .where(F.col("records") >= 2)
        .select(
            *KEY,
            "records",
            F.col("__first.gross").alias("first_gross"),
            F.col("__last.gross").alias("latest_gross"),
            "distinct_values",
            "spread",
        )
    )


def feed_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per feed: first and last feed date, last delivery, delivery days, and the gap before the last one.

    A provider that stopped delivering shows an old ``last_feed_date`` next to
    the others; ``days_since_previous`` is the gap between its last two feed
    dates. The window spans one row per feed and delivery day.
    """
    days = _delivery_rows(spark, input_dir).groupBy("feed", "feed_date").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    gap = F.datediff(F.col("feed_date"), F.lag("feed_date").over(Window.partitionBy("feed").orderBy("feed_date")))
    return (
        days.withColumn("__gap", gap)
        .groupBy("feed")
        .agg(
            F.min("feed_date").alias("first_feed_date"),
            F.max("feed_date").alias("last_feed_date"),
            F.max("delivered_at").alias("last_delivered_at"),
            F.count(F.lit(1)).alias("delivery_days"),
            F.max_by("__gap", "feed_date").alias("days_since_previous"),
        )
    )
