import math

import pytest

from feedmerge.plans import film_reports as R
from feedmerge.plans import film_reports_sql as Q
from feedmerge.plans import unified as U
from feedmerge.plans.unified_sql import CURRENT_UNIFIED_VIEW_SQL, UNIFIED_VIEW_SQL
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

PAIRS = [
    (R.films_per_year, Q.FILMS_PER_YEAR_SQL),
    (R.yearly_gross_rollup, Q.YEARLY_GROSS_ROLLUP_SQL),
    (R.top_grossing_per_year, Q.TOP_GROSSING_PER_YEAR_SQL),
    (R.film_roi, Q.FILM_ROI_SQL),
    (R.most_profitable_films, Q.MOST_PROFITABLE_FILMS_SQL),
    (R.critic_audience_gap, Q.CRITIC_AUDIENCE_GAP_SQL),
    (R.critic_score_histogram, Q.CRITIC_SCORE_HISTOGRAM_SQL),
    (R.international_share_by_year, Q.INTERNATIONAL_SHARE_BY_YEAR_SQL),
    (R.null_profile_unified, Q.NULL_PROFILE_UNIFIED_SQL),
    (R.feed_reconciliation, Q.FEED_RECONCILIATION_SQL),
    (R.quarantine_rejected_rows, Q.QUARANTINE_REJECTED_ROWS_SQL),
    (R.gross_source_by_year, Q.GROSS_SOURCE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(spark, odd, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(duck_for(odd), sql))


def test_reconciliation_law(spark, odd):
    stages = dict(R.feed_reconciliation(spark, odd).collect())
    dropped = stages["dropped_null_year"] + stages["dropped_before_1888"] + stages["dropped_negative_budget"]
    assert stages["merged"] == stages["unified"] + dropped


def test_quarantine_and_view_partition_the_merge(spark, odd):
    rejected = R.quarantine_rejected_rows(spark, odd).drop("reasons")
    together = rejected.unionByName(U.unified_view(spark, odd))
    assert_same_rows(rows_of_spark(together), rows_of_spark(U.gross_precedence(spark, odd)))


def test_percentiles_within_rank_error(spark, odd):
    con = duck_for(odd)
    values = {}
    for year, w in con.execute(
        f"select year, coalesce(domestic_gross,0)+coalesce(international_gross,0) from ({CURRENT_UNIFIED_VIEW_SQL}) u "
        "where domestic_gross is not null or international_gross is not null"
    ).fetchall():
        values.setdefault(year, []).append(w)
    for year, films, p50, p90 in R.approx_gross_percentiles(spark, odd).collect():
        vals = sorted(values[year])
        assert films == len(vals)
        tol = max(1, 0.01 * films)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * films)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_sample_is_reproducible_and_sized(spark, odd):
    first = R.unified_sample(spark, odd, seed=7)
    again = R.unified_sample(spark, odd, seed=7)
    assert_same_rows(rows_of_spark(first), rows_of_spark(again))
    n = U.current_unified_view(spark, odd).count()
    k = first.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    full = rows_of_spark(U.current_unified_view(spark, odd))
    from collections import Counter

    assert not (Counter(rows_of_spark(first)) - Counter(full))


def test_preview_is_bounded_subset(spark, odd):
    rows = rows_of_spark(R.preview_rows(spark, odd))
    assert len(rows) == 20
    from collections import Counter

    assert not (Counter(rows) - Counter(rows_of_duck(duck_for(odd), UNIFIED_VIEW_SQL)))


def test_stamp_is_one_value(spark, sf001):
    df = R.ingestion_stamp(spark, sf001, run_time="2026-01-02 03:04:05")
    assert df.columns[-1] == "ingestion_timestamp"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # a time without a zone is UTC in any session
    try:
        micros = R.ingestion_stamp(spark, sf001, run_time="2026-01-02 03:04:05").selectExpr("unix_micros(ingestion_timestamp)").distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in micros] == [1767323045000000]
    assert "ingestion_timestamp" not in U.unified_view(spark, sf001).columns
