import pytest

from feedmerge.plans import feed_reports as R
from feedmerge.plans import feed_reports_sql as Q
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

PAIRS = [
    (R.title_key_table, Q.TITLE_KEY_TABLE_SQL),
    (R.year_key_table, Q.YEAR_KEY_TABLE_SQL),
    (R.lenient_int_table, Q.LENIENT_INT_TABLE_SQL),
    (R.lenient_double_table, Q.LENIENT_DOUBLE_TABLE_SQL),
    (R.parse_failure_profile, Q.PARSE_FAILURE_PROFILE_SQL),
    (R.latest_feed_records, Q.LATEST_FEED_RECORDS_SQL),
    (R.late_deliveries, Q.LATE_DELIVERIES_SQL),
    (R.daily_delivery_volume, Q.DAILY_DELIVERY_VOLUME_SQL),
    (R.duplicate_key_report, Q.DUPLICATE_KEY_REPORT_SQL),
    (R.join_fanout_report, Q.JOIN_FANOUT_REPORT_SQL),
    (R.feed_coverage_matrix, Q.FEED_COVERAGE_MATRIX_SQL),
    (R.single_feed_films, Q.SINGLE_FEED_FILMS_SQL),
    (R.negative_money_values, Q.NEGATIVE_MONEY_VALUES_SQL),
    (R.hot_key_report, Q.HOT_KEY_REPORT_SQL),
    (R.title_spelling_variants, Q.TITLE_SPELLING_VARIANTS_SQL),
    (R.year_mismatch_pairs, Q.YEAR_MISMATCH_PAIRS_SQL),
    (R.budget_sentinel_losses, Q.BUDGET_SENTINEL_LOSSES_SQL),
    (R.gross_conflict_report, Q.GROSS_CONFLICT_REPORT_SQL),
    (R.audience_momentum, Q.AUDIENCE_MOMENTUM_SQL),
    (R.audience_count_regressions, Q.AUDIENCE_COUNT_REGRESSIONS_SQL),
    (R.provider_gross_drift, Q.PROVIDER_GROSS_DRIFT_SQL),
    (R.feed_freshness, Q.FEED_FRESHNESS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(spark, odd, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(duck_for(odd), sql))


def test_exact_dedup_writes_and_counts(spark, odd, tmp_location):
    actual = rows_of_spark(R.feed_exact_dedup(spark, odd, tmp_location))
    assert_same_rows(actual, rows_of_duck(duck_for(odd), Q.FEED_EXACT_DEDUP_SQL))
    written = spark.read.parquet(f"{tmp_location}/audience_feed.parquet")
    assert written.count() == written.distinct().count()
