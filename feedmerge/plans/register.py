"""A lasting number for every film, although providers send none.

Film keys are numbered in the order of their first delivery. The register keeps
those numbers: a run only adds the keys that it doesn't hold yet, after the last
one given out. A film's number is the smallest among the keys that probably
name it, so it lasts when another spelling turns up.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions.keys import title_key, year_key
from feedmerge.plans.title_matching import KEY, with_clusters
from feedmerge.session import fresh_location
from feedmerge.sinks.publish import committed
from feedmerge.sources.feeds import FEEDS, read_feeds

REGISTER = "unified_title string, year int, first_delivered_at timestamp, key_id bigint"


def first_deliveries(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every film key of 1888 or later with the time of its first delivery."""
    rows = [feeds[f.name].select(title_key(f.title).alias("unified_title"), year_key(f.year).alias("year"), "delivered_at") for f in FEEDS]
    keyed = reduce(DataFrame.unionByName, rows).where("unified_title is not null and year >= 1888")
    return keyed.groupBy(*KEY).agg(F.min("delivered_at").alias("first_delivered_at"))


def numbered(df: DataFrame, order: list[str], out: str, after: int = 0) -> DataFrame:
    """``df`` with its rows' places in ``order``, counted from ``after`` + 1 without gaps.

    Rows are dealt by range and sorted within each range, then written, so that
    ranges stay as they are; only one count per range is gathered.
    """
    location = fresh_location(df.sparkSession, "numbered")
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id counts a range's rows from its number times 2**33.
    ranges.select("*", F.monotonically_increasing_id().alias("__place")).write.parquet(location)
    rows = df.sparkSession.read.parquet(location).withColumn("__range", F.shiftright("__place", 33))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("__range").agg(F.count("*").alias("n")).select("__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    place = F.col("__place").bitwiseAND((1 << 33) - 1) + F.col("__start") + 1 + after
    return rows.join(F.broadcast(starts), "__range").select(*df.columns, place.alias(out))


def extend_register(spark: SparkSession, feeds: dict[str, DataFrame], register: str) -> DataFrame:
    """Add the film keys that ``register`` lacks, and return it whole. A stopped run has added nothing."""
    def known() -> DataFrame:
        done = committed(spark, register)
        return spark.read.schema(REGISTER).parquet(*done) if done else spark.createDataFrame([], REGISTER)

    last = known().agg(F.max("key_id")).first()[0] or 0
    new = first_deliveries(feeds).join(known(), KEY, "left_anti")
    numbered(new, ["first_delivered_at", *KEY], "key_id", after=last).write.parquet(f"{register.rstrip('/')}/{uuid.uuid4().hex}")
    return known()


def film_register(spark: SparkSession, input_dir: str, register: str | None = None) -> DataFrame:
    """Every film key with its number and that of its film.

    ``register`` is the folder that keeps the numbers; pass the same one each run.
    """
    keys = with_clusters(extend_register(spark, read_feeds(spark, input_dir), register or fresh_location(spark, "film_register")))
    film = F.min("key_id").over(Window.partitionBy("cluster_title", "cluster_year"))
    return keys.select(*KEY, "first_delivered_at", "key_id", film.alias("film_id"))
