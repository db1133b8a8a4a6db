import pytest

from feedmerge.plans import unified as U
from feedmerge.plans import unified_sql as Q
from feedmerge.schemas import UNIFIED_SCHEMA
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

STAGES = [
    ("provider_merge", Q.PROVIDER_MERGE_SQL),
    ("gross_precedence", Q.GROSS_PRECEDENCE_SQL),
    ("year_floor", Q.YEAR_FLOOR_SQL),
    ("budget_rule", Q.BUDGET_RULE_SQL),
    ("unified_view", Q.UNIFIED_VIEW_SQL),
    ("current_unified_view", Q.CURRENT_UNIFIED_VIEW_SQL),
    ("daily_unified_view", Q.DAILY_UNIFIED_VIEW_SQL),
    ("point_in_time_unified", Q.POINT_IN_TIME_UNIFIED_SQL),
]


@pytest.mark.parametrize("name,sql", STAGES)
def test_stage_matches_sql(spark, odd, name, sql):
    actual = rows_of_spark(getattr(U, name)(spark, odd))
    assert_same_rows(actual, rows_of_duck(duck_for(odd), sql))


def test_unified_schema_is_exact(spark, sf001):
    assert U.unified_view(spark, sf001).schema == UNIFIED_SCHEMA


def test_current_view_keys_unique(spark, sf001):
    df = U.current_unified_view(spark, sf001).where("unified_title is not null")
    assert df.count() == df.select("unified_title", "year").distinct().count()


def test_point_in_time_limits(spark, odd):
    late = U.point_in_time_unified(spark, odd, as_of="2030-01-01 00:00:00")
    assert_same_rows(rows_of_spark(late), rows_of_duck(duck_for(odd), Q.CURRENT_UNIFIED_VIEW_SQL))
    assert U.point_in_time_unified(spark, odd, as_of="2000-01-01 00:00:00").count() == 0


def test_daily_view_of_a_given_date(spark, odd):
    sql = Q.unified_view_sql("feed_date = date '2025-03-01'")
    assert_same_rows(rows_of_spark(U.daily_unified_view(spark, odd, "2025-03-01")), rows_of_duck(duck_for(odd), sql))
