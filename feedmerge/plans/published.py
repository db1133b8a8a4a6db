"""Jobs on the published film table: publishing, refreshing, upserting and reading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.keys import title_key
from feedmerge.operators.quality import schema_report
from feedmerge.plans.film_reports import preview
from feedmerge.plans.unified import current_unified_view, unified, unified_view
from feedmerge.schemas import METRIC_COLUMNS, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from feedmerge.session import fresh_location
from feedmerge.sinks.publish import publish_version, read_current, read_table, replace_years, write_snapshot
from feedmerge.sources.feeds import read_published, table_path
from feedmerge.sources.files import read_feed_files

KEY = ["unified_title", "year"]


def published_films(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_published(spark, table_path(input_dir, "published_films"))


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    show: bool = True,
    delivered_files: bool = False,
) -> DataFrame:
    """The daily job: unified view of ``input_dir`` published to ``output_dir`` as a year-partitioned snapshot.

    ``input_dir`` holds the feed tables, or with ``delivered_files`` the five
    delivered files (``critics.csv``, ``audience/audience.json``,
    ``box_domestic.csv``, ``box_international.csv``, ``financials.csv``).
    The snapshot replaces whatever ``output_dir`` held; rerunning on the same
    input gives the same table, and a rerun after a stopped run completes it.
    The preview is read from the written table, so the view is computed once.
    Returns the published table read back.
    """
    output_dir = output_dir or fresh_location(spark, "full_refresh")
    view = unified(read_feed_files(spark, input_dir)) if delivered_files else unified_view(spark, input_dir)
    # One folder per year; adaptive rebalancing may split a very large year over several writers.
    write_snapshot(view, output_dir, balanced=True)
    published = read_table(spark, output_dir)
    preview(published, show=show)
    return published


def publish_partitioned(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Publish ``published_films`` to ``target`` by year, replacing its content; return it read back."""
    target = target or fresh_location(spark, "publish_partitioned")
    write_snapshot(published_films(spark, input_dir), target)
    return read_table(spark, target)


def year_slice(spark: SparkSession, location: str, first_year: int, last_year: int) -> DataFrame:
    """Rows of the year-partitioned table at ``location`` with first_year <= year <= last_year.

    The filter is on the partition column, so only those year folders are listed and read.
    """
    return read_table(spark, location).where(F.col("year").between(first_year, last_year))


def replace_published_years(spark: SparkSession, input_dir: str, target: str) -> DataFrame:
    """Replace the year folders of ``target`` that the current view has rows for; keep the others."""
    replace_years(current_unified_view(spark, input_dir), target)
    return read_table(spark, target)


def upserted(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old`` with every titled key that ``new`` has replaced by the new rows.

    Old rows with a NULL title cannot be matched and are dropped; new
    NULL-title rows are added. Applying the same ``new`` twice changes nothing.
    """
    kept = old.where(F.col("unified_title").isNotNull()).join(
        new.where(F.col("unified_title").isNotNull()).select(*KEY).distinct(), KEY, "left_anti"
    )
    return kept.select(*UNIFIED_COLUMNS).unionByName(new.select(*UNIFIED_COLUMNS))


def upsert_published(spark: SparkSession, input_dir: str, base: str) -> DataFrame:
    """Upsert the current view into the versioned table at ``base`` and return the new version.

    The merged table is written as a new version; until that write commits,
    readers see the previous version, so a stopped run never leaves a mix.
    The view is needed twice, so it is computed once and kept as a file.
    """
    current = fresh_location(spark, "upsert_published")
    current_unified_view(spark, input_dir).write.parquet(current)
    merged = upserted(read_current(spark, base), spark.read.schema(UNIFIED_SCHEMA).parquet(current))
    return read_table(spark, publish_version(merged, base))


def change_set(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per titled key in either table: insert, delete, same or update, and the metric columns that change."""
    o = old.where(F.col("unified_title").isNotNull()).select(
        *KEY, *[F.col(c).alias(f"o_{c}") for c in METRIC_COLUMNS], F.lit(True).alias("o_present")
    )
    n = new.where(F.col("unified_title").isNotNull()).select(
        *KEY, *[F.col(c).alias(f"n_{c}") for c in METRIC_COLUMNS], F.lit(True).alias("n_present")
    )
    joined = o.join(n, KEY, "full_outer")
    differs = [F.max((~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))).cast("int")).alias(f"d_{c}") for c in METRIC_COLUMNS]
    per_key = joined.groupBy(*KEY).agg(
        F.max(F.col("o_present").isNotNull().cast("int")).alias("in_old"),
        F.max(F.col("n_present").isNotNull().cast("int")).alias("in_new"),
        *differs,
    )
    any_diff = F.greatest(*[F.col(f"d_{c}") for c in METRIC_COLUMNS]) == 1
    change = (
        F.when(F.col("in_old") == 0, "insert")
        .when(F.col("in_new") == 0, "delete")
        .when(any_diff, "update")
        .otherwise("same")
    )
    columns = F.filter(
        F.array(*[F.when(F.col(f"d_{c}") == 1, F.lit(c)) for c in METRIC_COLUMNS]), lambda x: x.isNotNull()
    )
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return per_key.select(
        *KEY, change.alias("change"), F.when(change == "update", columns).otherwise(empty).alias("changed_columns")
    )


def published_change_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """What the current feeds would insert, update, leave alone or delete in the published table."""
    return change_set(published_films(spark, input_dir), current_unified_view(spark, input_dir))


def published_partition_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, share and size rank of each year of the published table."""
    sizes = published_films(spark, input_dir).groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct year: the windows below span a small table.
    every = Window.partitionBy()
    by_size = Window.orderBy(F.col("rows").desc())
    return sizes.select(
        "year",
        "rows",
        (F.col("rows") / F.sum("rows").over(every)).alias("share"),
        F.rank().over(by_size).cast("int").alias("rank"),
    )


def title_search(spark: SparkSession, input_dir: str, query: str = "starfall") -> DataFrame:
    """Published films whose title key contains the key of ``query`` (case and punctuation ignored)."""
    needle = F.btrim(title_key(F.lit(query)), F.lit(" "))
    return published_films(spark, input_dir).where(
        (needle != "") & F.col("unified_title").isNotNull() & (F.instr(F.col("unified_title"), needle) > 0)
    )


def unified_schema_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the published table's schema with the unified schema, one row per column."""
    schema = spark.read.parquet(table_path(input_dir, "published_films")).schema
    return spark.createDataFrame(
        schema_report(schema), "column_name string, expected_type string, found_type string, ok boolean"
    )
