"""Write film tables as Parquet folders by year.

``write_snapshot`` replaces the whole target (stale years disappear);
``replace_years`` overwrites only the year folders present in the new rows;
``publish_version`` writes a complete new version beside the old ones so a
stopped run never leaves a mix (readers take the newest committed version).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedmerge.schemas import UNIFIED_COLUMNS, UNIFIED_SCHEMA


def cluster_by_year(df: DataFrame, balanced: bool = False) -> DataFrame:
    """Shuffle so that each year's rows are written together by one task.

    With ``balanced`` a skewed year may be split over several writers
    (adaptive rebalance), trading one file per year for even task sizes.
    """
    return df.hint("rebalance", "year") if balanced else df.repartition("year")


def write_snapshot(df: DataFrame, location: str, balanced: bool = False) -> None:
    """Replace everything at ``location`` with ``df``, one folder per year."""
    cluster_by_year(df, balanced).write.mode("overwrite").partitionBy("year").parquet(location)


def replace_years(df: DataFrame, location: str) -> None:
    """Overwrite only the year folders that ``df`` has rows for; other years stay as they were.

    Rows are rebalanced by year, so a very large year may be written by several tasks.
    """
    (
        cluster_by_year(df, balanced=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(location)
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """A year-partitioned film table under the unified schema (an empty target reads as empty)."""
    return spark.read.schema(UNIFIED_SCHEMA).parquet(location).select(*UNIFIED_COLUMNS)


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def subfolders(spark: SparkSession, location: str) -> list[str]:
    """Paths of the folders directly under ``location`` in order of their names; none if it doesn't exist."""
    fs, root, _ = _fs(spark, location)
    if not fs.exists(root):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())
    return [f"{location.rstrip('/')}/{name}" for name in names]


def delete_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the running job has written itself."""
    fs, path, _ = _fs(spark, location)
    fs.delete(path, True)


def committed(spark: SparkSession, base: str) -> list[str]:
    """The folders directly under ``base`` whose write committed (they hold ``_SUCCESS``), by name."""
    fs, _, jvm = _fs(spark, base)
    return [f for f in subfolders(spark, base) if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{f}/_SUCCESS"))]


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version folder under ``base``."""
    versions = [f for f in committed(spark, base) if f.rpartition("/")[2].startswith("v")]
    return versions[-1] if versions else None


def publish_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new complete version under ``base``; it becomes current when committed.

    A very large year may be written by several tasks.
    """
    name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    location = f"{base.rstrip('/')}/{name}"
    write_snapshot(df, location, balanced=True)
    return location


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    location = current_version(spark, base)
    if location is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return read_table(spark, location)
