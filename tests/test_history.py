from feedmerge.plans import history as H
from feedmerge.plans.history_sql import FILM_HISTORY_VERSIONS_SQL
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for


def test_history_matches_per_date_rebuild(spark, odd):
    assert_same_rows(rows_of_spark(H.film_history_versions(spark, odd)), rows_of_duck(duck_for(odd), FILM_HISTORY_VERSIONS_SQL))
