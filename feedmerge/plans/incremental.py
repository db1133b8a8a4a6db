"""The next daily run: load the waiting delivered files and republish the film table.

Rows of newly delivered files are kept beside the feed tables, in a folder of
loads. One write per run holds all five feeds' new rows and counts only once
Spark has marked it complete, so a run that stops midway has loaded nothing and
its repetition loads every file once.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.plans.unified import current_unified
from feedmerge.session import fresh_location
from feedmerge.sinks.publish import committed, read_table, write_snapshot
from feedmerge.sources.feeds import FEEDS, read_feeds, read_landing
from feedmerge.sources.landing import loaded_rows

# The columns of all feeds in one table, partitioned by feed.
LOAD_SCHEMA = T.StructType(
    list({field.name: field for feed in FEEDS for field in feed.schema.fields}.values()) + [T.StructField("feed", T.StringType())]
)


def extended_feeds(spark: SparkSession, input_dir: str, loads: str) -> dict[str, DataFrame]:
    """The feed tables of ``input_dir`` together with the rows loaded into ``loads`` so far."""
    feeds, done = read_feeds(spark, input_dir), committed(spark, loads)
    if not done:
        return feeds
    rows = spark.read.schema(LOAD_SCHEMA).parquet(*done)
    return {name: df.unionByName(rows.where(F.col("feed") == name).select(*df.columns)) for name, df in feeds.items()}


def waiting_files(files: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Delivered files of which the feed of their kind holds no row yet."""
    sources = [df.select(F.lit(name).alias("feed"), F.col("source_file").alias("path")) for name, df in feeds.items()]
    return files.join(reduce(DataFrame.unionByName, sources).distinct(), ["feed", "path"], "left_anti")


def load_files(spark: SparkSession, files: DataFrame, feeds: dict[str, DataFrame], loads: str) -> None:
    """Add the rows of the waiting ones among ``files`` to ``loads``; a broken file adds what parses."""
    parsed = loaded_rows(waiting_files(files, feeds))
    rows = [df.withColumn("feed", F.lit(name)) for name, df in parsed.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    together.write.partitionBy("feed").parquet(f"{loads.rstrip('/')}/{uuid.uuid4().hex}")


def incremental_refresh(
    spark: SparkSession, input_dir: str, loads: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Load the files waiting in ``input_dir`` and publish the current unified view of old and new deliveries.

    ``loads`` keeps the loaded rows from run to run; ``output_dir`` is replaced
    by a snapshot with one folder per year. Running it again changes nothing.
    Returns the published table read back.
    """
    loads = loads or fresh_location(spark, "loads")
    output_dir = output_dir or fresh_location(spark, "incremental_refresh")
    load_files(spark, read_landing(spark, input_dir), extended_feeds(spark, input_dir, loads), loads)
    write_snapshot(current_unified(extended_feeds(spark, input_dir, loads)), output_dir, balanced=True)
    return read_table(spark, output_dir)
