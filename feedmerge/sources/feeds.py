"""The five provider feeds: where they live, their declared schemas and how to read them.

A loaded feed is a table with one row per delivered record: the provider's own
columns followed by the delivery metadata (source_file, record_no, feed_date,
delivered_at). Tables are read under their declared schema, never inferred,
so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedmerge import schemas as S


@dataclass(frozen=True)
class Feed:
    """One provider feed: its table name, its kind in the landing area and its columns."""

    name: str  # short name, also the `feed` value of delivered files
    table: str  # loaded table name
    title: str  # raw title column
    year: str  # raw year column
    fields: tuple  # provider StructFields, in delivered (positional) order

    @property
    def schema(self) -> T.StructType:
        return T.StructType(list(self.fields) + S.DELIVERY_FIELDS)

    @property
    def provider_schema(self) -> T.StructType:
        return T.StructType(list(self.fields))

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.fields]


CRITIC = Feed("critic", "critic_feed", "movie_title", "release_year", tuple(S.CRITIC_FIELDS))
AUDIENCE = Feed("audience", "audience_feed", "title", "year", tuple(S.AUDIENCE_FIELDS))
DOMESTIC = Feed("domestic", "domestic_gross_feed", "title", "year", tuple(S.GROSS_FIELDS))
INTERNATIONAL = Feed("international", "international_gross_feed", "title", "year", tuple(S.GROSS_FIELDS))
BUDGET = Feed("budget", "budget_feed", "title", "year", tuple(S.BUDGET_FIELDS))

FEEDS = (CRITIC, AUDIENCE, DOMESTIC, INTERNATIONAL, BUDGET)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}
CSV_FEEDS = (CRITIC, DOMESTIC, INTERNATIONAL, BUDGET)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("feed_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(input_dir: str, table: str) -> str:
    return f"{input_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read a loaded feed table under its declared schema."""
    return spark.read.schema(feed.schema).parquet(table_path(input_dir, feed.table))


def read_feeds(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """All five loaded feeds, keyed by short feed name."""
    return {f.name: read_feed(spark, input_dir, f) for f in FEEDS}


def read_landing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered but not yet loaded files, one row per file with its whole text."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(input_dir, "landing_files"))


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """A published unified table: a Parquet file or a year-partitioned Parquet folder."""
    return spark.read.schema(S.UNIFIED_SCHEMA).parquet(location).select(*S.UNIFIED_COLUMNS)
