import os

import pytest
from pyspark.sql import functions as F

from feedmerge.plans import published as P
from feedmerge.plans import published_sql as Q
from feedmerge.plans.unified_sql import UNIFIED_VIEW_SQL
from feedmerge.schemas import UNIFIED_COLUMNS, UNIFIED_SCHEMA
from feedmerge.sinks.publish import publish_version, read_current, read_table, write_snapshot
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for


def _rows(df):
    return rows_of_spark(df.select(*UNIFIED_COLUMNS))


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.published_partition_sizes, Q.PUBLISHED_PARTITION_SIZES_SQL),
        (P.title_search, Q.TITLE_SEARCH_SQL),
        (P.published_change_set, Q.PUBLISHED_CHANGE_SET_SQL),
    ],
    ids=["partition_sizes", "title_search", "change_set"],
)
def test_matches_sql(spark, odd, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(duck_for(odd), sql))


def test_title_search_ignores_case_and_punctuation(spark, odd):
    a = rows_of_spark(P.title_search(spark, odd, "STAR-FALL!"))
    b = rows_of_spark(P.title_search(spark, odd, "starfall"))
    assert a == b or sorted(a, key=str) == sorted(b, key=str)
    assert P.title_search(spark, odd, "?!").count() == 0


def test_schema_check(spark, odd):
    rows = P.unified_schema_check(spark, odd).collect()
    assert len(rows) == 11 and all(r.ok for r in rows)
    from feedmerge.operators.quality import schema_report
    from pyspark.sql import types as T

    wrong = T.StructType([T.StructField(f.name, T.LongType() if f.name == "year" else f.dataType) for f in UNIFIED_SCHEMA])
    report = {r[0]: r[3] for r in schema_report(wrong)}
    assert report["year"] is False and sum(report.values()) == 10


def test_full_refresh_round_trip_rerun_and_stale_years(spark, odd, tmp_location):
    out = os.path.join(tmp_location, "films")
    stale = spark.createDataFrame([("old film", 1700) + (None,) * 9], UNIFIED_SCHEMA)
    write_snapshot(stale, out)
    first = _rows(P.full_refresh(spark, odd, out, show=False))
    assert_same_rows(first, rows_of_duck(duck_for(odd), UNIFIED_VIEW_SQL))
    assert not [r for r in first if r[1] == 1700]
    again = _rows(P.full_refresh(spark, odd, out, show=False))
    assert_same_rows(again, first)
    years = {d for d in os.listdir(out) if d.startswith("year=")}
    assert years == {f"year={y}" for y in {r[1] for r in first}}


def test_partition_pruning_reads_only_requested_years(spark, odd, tmp_location):
    write_snapshot(P.published_films(spark, odd), tmp_location)
    sliced = P.year_slice(spark, tmp_location, 2000, 2009)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert_same_rows(_rows(sliced), rows_of_duck(duck_for(odd), Q.year_slice_sql(2000, 2009)))


def test_empty_publish_is_readable(spark, tmp_location):
    write_snapshot(spark.createDataFrame([], UNIFIED_SCHEMA), tmp_location)
    assert read_table(spark, tmp_location).count() == 0


def test_year_replace_keeps_other_years_and_is_idempotent(spark, odd, tmp_location):
    write_snapshot(P.published_films(spark, odd), tmp_location)
    once = _rows(P.replace_published_years(spark, odd, tmp_location))
    assert_same_rows(once, rows_of_duck(duck_for(odd), Q.YEAR_PARTITION_REPLACE_SQL))
    twice = _rows(P.replace_published_years(spark, odd, tmp_location))
    assert_same_rows(twice, once)


def test_upsert_versions(spark, odd, tmp_location):
    publish_version(P.published_films(spark, odd), tmp_location)
    once = _rows(P.upsert_published(spark, odd, tmp_location))
    assert_same_rows(once, rows_of_duck(duck_for(odd), Q.PUBLISHED_UPSERT_SQL))
    twice = _rows(P.upsert_published(spark, odd, tmp_location))
    assert_same_rows(twice, once)
    # A version whose write never committed is ignored by readers.
    os.makedirs(os.path.join(tmp_location, "v99999999999999999999-partial"))
    assert_same_rows(_rows(read_current(spark, tmp_location)), once)


def test_publish_partitioned_one_writer_per_year(spark, odd, tmp_location):
    out = P.publish_partitioned(spark, odd, tmp_location)
    assert_same_rows(_rows(out), rows_of_duck(duck_for(odd), Q.PUBLISH_PARTITIONED_SQL))
    for d in os.listdir(tmp_location):
        if d.startswith("year="):
            files = [f for f in os.listdir(os.path.join(tmp_location, d)) if f.endswith(".parquet")]
            assert len(files) == 1
    assert out.where(F.col("unified_title").isNull()).count() == P.published_films(spark, odd).where(
        F.col("unified_title").isNull()
    ).count()
