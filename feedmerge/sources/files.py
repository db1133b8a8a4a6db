"""Read the five feeds from a folder of delivered files, as providers ship them.

Lines and fields follow the rules of ``landing``: CSV files skip their header
whatever its names and bind columns by position to the declared schema, the
audience file is one JSON array read whole with fields bound by name. Nothing
is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.sources.feeds import AUDIENCE, BUDGET, CRITIC, CSV_FEEDS, DOMESTIC, INTERNATIONAL, Feed
from feedmerge.sources.landing import csv_row, json_feed_scan

# File names of the five feeds inside an input folder.
FEED_FILES = {
    CRITIC.name: "critics.csv",
    AUDIENCE.name: "audience/audience.json",
    DOMESTIC.name: "box_domestic.csv",
    INTERNATIONAL.name: "box_international.csv",
    BUDGET.name: "financials.csv",
}

# Control characters in an order that no delivered text has.
NO_SEPARATOR = "\x01\x02\x03"


def read_csv_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """A delivered CSV file (or folder of files) bound by position to the feed's provider schema.

    Spark's reader splits large files, skips each one's header and drops blank lines.
    It takes a line as one column, which leaves the fields to the rule for all deliveries.
    """
    lines = spark.read.schema("line string").options(header=True, enforceSchema=True, sep=NO_SEPARATOR, quote="", lineSep="\n")
    line = F.regexp_replace("line", r"\r\z", "")
    return lines.csv(path).select(*csv_row(line, feed))


def read_json_feed(spark: SparkSession, path: str) -> DataFrame:
    """The delivered audience file (or folder of them), parsed as ``landing.json_feed_scan`` does."""
    files = spark.read.text(path, wholetext=True).select(
        F.lit(path).alias("path"), F.lit(AUDIENCE.name).alias("feed"), F.col("value").alias("body")
    )
    return json_feed_scan(files).select(*AUDIENCE.column_names)


def read_feed_files(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The five feeds from an input folder of delivered files, keyed by feed name."""
    paths = {name: f"{input_dir.rstrip('/')}/{file}" for name, file in FEED_FILES.items()}
    csv = {feed.name: read_csv_feed(spark, paths[feed.name], feed) for feed in CSV_FEEDS}
    return csv | {AUDIENCE.name: read_json_feed(spark, paths[AUDIENCE.name])}
