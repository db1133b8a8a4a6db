"""Where the film table's figures come from, and what was known when one arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions.keys import title_key, year_key
from feedmerge.operators.latest import latest_records
from feedmerge.plans.unified import DELIVERY, ORDER, conformed, released
from feedmerge.schemas import KEY, METRIC_COLUMNS
from feedmerge.sources.feeds import AUDIENCE, CRITIC, DOMESTIC, FEEDS_BY_NAME, INTERNATIONAL, read_feeds

RECORD = ["source_file", "record_no", "delivered_at"]
# Figures whose conformed name tells two sources apart, in order of precedence.
SETTLED = {"domestic_gross": ["domestic_gross_p3", "domestic_gross_p2"]}


def film_figure_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """The delivered record behind every figure of the current film table: one row per film and metric.

    A film's latest record of each feed is found in one aggregation, and each
    metric is traced in that row, so the figures are not joined back to the feeds.
    """
    parts = released(conformed(read_feeds(spark, input_dir), keep=["delivered_at", "source_file", "record_no"]))
    films = latest_records([parts[name] for name in ORDER]).where("unified_title is not null")
    films = films.where(F.coalesce(F.col(f"__r{ORDER.index('budget')}.production_budget") >= 0, F.lit(True)))

    def source(column: str):
        i = next(i for i, name in enumerate(ORDER) if column in parts[name].columns)
        record = [F.col(f"__r{i}.{c}").alias(c) for c in RECORD]
        return F.when(F.col(f"__r{i}.{column}").isNotNull(), F.struct(F.lit(FEEDS_BY_NAME[ORDER[i]].table).alias("feed"), *record))

    found = [F.struct(F.lit(m).alias("metric"), F.coalesce(*map(source, SETTLED.get(m, [m]))).alias("at")) for m in METRIC_COLUMNS]
    traced = films.select(*KEY, F.explode(F.array(*found)).alias("figure")).where("figure.at is not null")
    return traced.select(*KEY, "figure.metric", "figure.at.*")


def _keyed(feeds: dict[str, DataFrame], feed) -> DataFrame:
    rows = feeds[feed.name].select(title_key(feed.title).alias("unified_title"), year_key(feed.year).alias("year"), "*")
    # A feed's own columns may be called year, too.
    rows = rows.toDF("unified_title", "film_year", *feeds[feed.name].columns)
    return rows.where(F.col("unified_title").isNotNull() & F.col("film_year").isNotNull())


def score_when_gross_came(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each box-office record with the critics' and the audience's score known when it arrived.

    Records of all feeds are first reduced to one row per film and delivery time,
    which keeps a film that is re-sent all the time small; a running maximum over
    those gives the latest score as of each, and the gross records look theirs up.
    """
    feeds = read_feeds(spark, input_dir)
    feeds["critic"] = conformed({"critic": feeds["critic"]}, keep=DELIVERY)["critic"]
    critics = feeds["critic"].withColumnRenamed("year", "film_year").where("unified_title is not null and film_year is not null")
    scores = {CRITIC.name: (critics, "critic_score_pct"), AUDIENCE.name: (_keyed(feeds, AUDIENCE), "audience_avg")}
    record = ["delivered_at", "source_file", "record_no"]
    events = [df.select("unified_title", "film_year", "delivered_at", F.struct(*record, score).alias(name)) for name, (df, score) in scores.items()]
    gross = reduce(
        DataFrame.unionByName,
        [_keyed(feeds, f).where("box_office_gross_usd is not null").select(F.lit(f.table).alias("feed"), *record, "unified_title", "film_year", "box_office_gross_usd") for f in (DOMESTIC, INTERNATIONAL)],
    ).dropDuplicates(["feed", "source_file", "record_no"])
    events.append(gross.select("unified_title", "film_year", "delivered_at", F.lit(True).alias("gross")))
    moments = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).groupBy("unified_title", "film_year", "delivered_at")
    moments = moments.agg(*(F.max(c).alias(c) for c in (CRITIC.name, AUDIENCE.name, "gross")))
    so_far = Window.partitionBy("unified_title", "film_year").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, 0)
    known = moments.select("unified_title", "film_year", "delivered_at", "gross", *(F.max(c).over(so_far).alias(c) for c in (CRITIC.name, AUDIENCE.name)))
    found = gross.join(known.where("gross").drop("gross"), ["unified_title", "film_year", "delivered_at"])
    return found.select(
        "feed",
        "source_file",
        "record_no",
        "delivered_at",
        "unified_title",
        F.col("film_year").alias("year"),
        F.col("box_office_gross_usd").alias("gross"),
        "critic.critic_score_pct",
        F.col("audience.audience_avg").alias("audience_avg_score"),
    )
