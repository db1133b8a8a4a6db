"""Find published films by several words, rare ones counting more.

The index is a table with one row per word and film, sorted by word, so a
search reads only the parts of it that can hold its words. It is built once for
a published table and serves any number of searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.functions.keys import title_key
from feedmerge.session import fresh_location
from feedmerge.sources.feeds import read_published, table_path

K1, B = 1.2, 0.75  # how soon repeated words stop counting, and how much long titles lose


def _words(title) -> F.Column:
    return F.array_remove(F.split(title, " "), "")


def build_title_index(published: DataFrame, location: str) -> None:
    """Write the index of ``published`` (``unified_title``, ``year``) into the new folder ``location``."""
    films = published.where("unified_title is not null").select("unified_title", "year").distinct()
    films = films.withColumn("words", _words("unified_title")).withColumn("length", F.size("words"))
    postings = films.select("unified_title", "year", "length", F.explode("words").alias("word"))
    postings = postings.groupBy("word", "unified_title", "year", "length").agg(F.count("*").alias("times"))
    postings.repartitionByRange("word", "unified_title").sortWithinPartitions("word").write.parquet(f"{location}/words")
    films.agg(F.count("*").alias("films"), F.avg("length").alias("mean_length")).write.parquet(f"{location}/totals")


def search_titles(spark: SparkSession, index: str, query: str, n: int = 20) -> DataFrame:
    """The ``n`` films of an index that best match the words of ``query``, in any order (BM25).

    Equal scores go by title, then year. Words that no film has change nothing.
    """
    words = spark.range(1).select(F.array_distinct(_words(title_key(F.lit(query)))).alias("w")).first().w
    found = spark.read.parquet(f"{index}/words").where(F.col("word").isin(words))
    films_with = found.groupBy("word").agg(F.count("*").alias("with_word"))
    rows = found.join(F.broadcast(films_with), "word")  # one row per typed word
    totals = spark.read.parquet(f"{index}/totals").first()
    rarity = F.log(1 + (totals.films - F.col("with_word") + 0.5) / (F.col("with_word") + 0.5))
    length = 1 - B + B * F.col("length") / (totals.mean_length or 1)
    weight = rarity * (K1 + 1) * F.col("times") / (F.col("times") + K1 * length)
    scores = rows.groupBy("unified_title", "year").agg(F.round(F.sum(weight), 6).alias("score"))
    order = [F.desc("score"), "unified_title", "year"]
    best = scores.orderBy(*order).limit(n)
    # The window spans at most n rows, those the limit kept.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "unified_title", "year", "score")


def ranked_title_search(spark: SparkSession, input_dir: str, query: str = "bay of the red fox", index: str | None = None) -> DataFrame:
    """The 20 published films that best match ``query``; builds the index unless ``index`` names one."""
    if index is None:
        index = fresh_location(spark, "title_index")
        build_title_index(read_published(spark, table_path(input_dir, "published_films")), index)
    return search_titles(spark, index, query)
