"""Jobs over delivered files that are not loaded yet (``landing_files``: one row per file with its text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.plans.unified import unified
from feedmerge.session import fresh_location
from feedmerge.sinks.publish import read_table, write_snapshot
from feedmerge.sources import landing as L
from feedmerge.sources.feeds import AUDIENCE, read_landing


def csv_feed_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows of every delivered CSV file, bound by position to the feed's declared schema."""
    return L.csv_feed_scan(read_landing(spark, input_dir)).select(*L.SCAN_COLUMNS)


def json_feed_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows of every delivered audience file, fields bound by name."""
    return L.json_feed_scan(read_landing(spark, input_dir)).select("path", *AUDIENCE.column_names)


def audience_file_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every whole record of the delivered audience files, damaged ones included, numbered within its file."""
    return L.json_feed_scan(read_landing(spark, input_dir), recover=True).select("path", "record_no", *AUDIENCE.column_names)


def header_mismatch_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return L.header_mismatch_report(read_landing(spark, input_dir))


def malformed_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return L.malformed_csv_lines(read_landing(spark, input_dir))


def broken_json_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return L.broken_json_files(read_landing(spark, input_dir))


def landing_unified(spark: SparkSession, input_dir: str, feed_date=None) -> DataFrame:
    """Unified view of the delivered files of one feed date (the latest one by default)."""
    files = read_landing(spark, input_dir)
    if feed_date is None:
        feed_date = files.agg(F.max("feed_date")).first()[0]
    day = files.where(F.col("feed_date") == F.lit(feed_date).cast("date"))
    return unified(L.feeds_from_files(day))


def landing_refresh(spark: SparkSession, input_dir: str, feed_date=None, output_dir: str | None = None) -> DataFrame:
    """Parse one feed date's delivered files, publish their unified view by year, return it read back."""
    output_dir = output_dir or fresh_location(spark, "landing_refresh")
    write_snapshot(landing_unified(spark, input_dir, feed_date), output_dir, balanced=True)
    return read_table(spark, output_dir)
