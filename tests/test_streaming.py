"""Streaming jobs fed from files staged by the test in two arrivals, with a stop and restart between."""

import os

import pytest
from pyspark.sql import functions as F
from feedmerge.plans.unified_sql import CURRENT_UNIFIED_VIEW_SQL
from feedmerge.sinks.publish import subfolders
from feedmerge.streaming import buckets as B
from feedmerge.streaming.buckets import BucketTable, RecordLog
from tests.compare import assert_same_rows, rows_of_spark


def _halves(df, order="delivered_at"):
    mid = df.agg(F.percentile_approx(F.unix_micros(order), 0.5)).first()[0]
    return df.where(F.unix_micros(order) <= mid), df.where(F.unix_micros(order) > mid)


def _stream(spark, folder, schema, per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(folder)


def test_bucket_table_empties_buckets_and_deletes_only_its_own_unused_folders(spark, tmp_location):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "x string, bucket int")

    first = BucketTable(spark, tmp_location)
    first.rewrite(rows(("a", 0), ("b", 1)), [0, 1])
    kept = subfolders(spark, f"{tmp_location}/index")
    second = BucketTable(spark, tmp_location)
    for text in ("c", "d", "e", "f"):
        second.rewrite(rows((text, 0)), [0, 1])
    assert rows_of_spark(second.read(rows().schema)) == [("f", 0)]
    indexes = subfolders(spark, f"{tmp_location}/index")
    assert set(kept) < set(indexes) and len(indexes) == 3
    second.rewrite(rows(), [0])
    assert second.read(rows().schema).count() == 0


@pytest.mark.parametrize("log_files", [1, 16])
def test_records_are_gathered_without_moving_earlier_ones(spark, tmp_location, monkeypatch, log_files):
    monkeypatch.setattr(B, "LOG_FILES", log_files)
    log = RecordLog(spark, tmp_location, ["film", "year"], lambda df: df.groupBy("film", "year", "bucket").agg(F.max("day").alias("day")))
    want = {}
    for day in range(4):
        rows = [(f"film {i}" if i else None, 2000 + i % 3, day) for i in range(day, 400, day + 1)]
        want |= {row[:2]: day for row in rows}
        with log.added(spark.createDataFrame(rows + rows, "film string, year int, day int"), 4) as (found, touched):
            assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
            assert_same_rows(rows_of_spark(found.select("film", "year", "day")), [(*key, latest) for key, latest in want.items()])
            assert found.select("bucket", F.spark_partition_id()).distinct().count() == len(touched) == 4
    assert len(subfolders(spark, tmp_location)) == 1
    assert spark.catalog.listTables() == []
