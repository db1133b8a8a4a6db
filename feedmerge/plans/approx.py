"""Approximate film counts from mergeable sketches: one pass, bounded memory per group.

Distinct counts use HyperLogLog (``approx_count_distinct`` and DataSketches
HLL sketches, which also merge across feeds for overlap estimates). Heavy
keys are found with Spark's frequent-items summary, whose candidate list is
bounded by 1 / support, and only those candidates are then counted exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.keys import title_key, year_key
from feedmerge.plans.feed_reports import keyed_rows
from feedmerge.sources.feeds import AUDIENCE, FEEDS, read_feed

KEY = ["unified_title", "year"]
# Relative standard deviation of the HyperLogLog++ counts.
RSD = 0.01
# log2 of the HLL sketch size used for overlap estimates (about 0.4% error per count).
LG_K = 16


def _complete_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return keyed_rows(spark, input_dir).where(F.col("unified_title").isNotNull() & F.col("year").isNotNull())


def _key_hash():
    return F.xxhash64(F.col("unified_title"), F.col("year"))


def approx_distinct_films(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated number of distinct complete film keys over all five feeds."""
    return _complete_keys(spark, input_dir).agg(F.approx_count_distinct(_key_hash(), RSD / 2).alias("films"))


def approx_distinct_titles_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct title keys per year key (years from 1888 on)."""
    rows = keyed_rows(spark, input_dir).where(F.col("unified_title").isNotNull() & (F.col("year") >= 1888))
    return rows.groupBy("year").agg(F.approx_count_distinct("unified_title", RSD).alias("distinct_titles"))


def approx_feed_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated Jaccard overlap of the key sets of every pair of feeds, from merged HLL sketches."""
    tables = sorted(f.table for f in FEEDS)
    sketches = _complete_keys(spark, input_dir).agg(
        *[F.hll_sketch_agg(F.when(F.col("feed") == t, _key_hash()), LG_K).alias(t) for t in tables]
    )
    pairs = []
    for a, b in combinations(tables, 2):
        ea, eb = F.hll_sketch_estimate(F.col(a)), F.hll_sketch_estimate(F.col(b))
        union = F.hll_sketch_estimate(F.hll_union(F.col(a), F.col(b), True))
        inter = F.greatest(ea + eb - union, F.lit(0))
        jaccard = F.when(union > 0, inter / union).otherwise(F.lit(0.0))
        pairs.append(F.struct(F.lit(a).alias("feed_a"), F.lit(b).alias("feed_b"), jaccard.cast("double").alias("jaccard")))
    return sketches.select(F.inline(F.array(*pairs)))


def heavy_keys(df: DataFrame, keys, share: float, support: float) -> DataFrame:
    """Keys (NULL parts grouped as they are) holding at least ``share`` of the rows of ``df``.

    Candidates come from Spark's frequent-items summary at ``support`` <=
    ``share``: every key above ``support`` is among them and there are at
    most 1 / ``support``, so the list is small by construction. Only those
    candidates are counted, exactly, through a broadcast semi-join.
    """
    packed = df.select(F.struct(*[F.col(k) for k in keys]).alias("__k"))
    found = packed.stat.freqItems(["__k"], support).first()[0] or []
    schema = packed.schema["__k"].dataType
    candidates = df.sparkSession.createDataFrame([tuple(r) for r in found], schema)
    total = df.count()
    match = None
    for k in keys:
        c = df[k].eqNullSafe(candidates[k])
        match = c if match is None else match & c
    counted = df.join(F.broadcast(candidates), match, "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") >= share * total)


def approx_heavy_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Film keys of the audience feed with about one percent of its rows or more (the skew to plan for)."""
    rows = read_feed(spark, input_dir, AUDIENCE).select(
        title_key("title").alias("unified_title"), year_key("year").alias("year")
    )
    return heavy_keys(rows, KEY, share=0.0075, support=0.005)
