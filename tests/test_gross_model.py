"""The gross model against numpy's least squares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmerge.plans import gross_model as G
from feedmerge.plans.unified import current_unified_view


def fitted(rows):
    x = np.array([[1.0, np.log(r.production_budget), np.log(r.marketing_spend), r.critic_score_pct, r.audience_avg_score] for r in rows])
    y = np.log([float(r.domestic_gross + r.international_gross) for r in rows])
    x[:, 1:] -= x[:, 1:].mean(axis=0)
    return x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_expected_gross_is_the_least_squares_fit(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    films = current_unified_view(spark, source).where(
        "unified_title is not null and critic_score_pct is not null and audience_avg_score < double('infinity')"
        " and production_budget > 0 and marketing_spend > 0 and domestic_gross + international_gross > 0"
    ).collect()
    got = {(r.unified_title, r.year): r for r in G.gross_expectation(spark, source, f"{tmp_path}/model").collect()}
    assert len(got) == len(films)
    for film, value in zip(films, fitted(films) if films else [], strict=True):
        row = got[film.unified_title, film.year]
        assert row.expected_gross == pytest.approx(np.exp(value), rel=1e-6)
        assert row.performance == pytest.approx(row.worldwide_gross / row.expected_gross, rel=1e-9)
    if films:
        assert np.mean([np.log(r.performance) for r in got.values()]) == pytest.approx(0, abs=1e-9)
        assert {r.term for r in spark.read.parquet(f"{tmp_path}/model").collect()} == {"constant", *G.PREDICTORS}


def test_dependent_and_constant_columns(spark):
    rows = spark.range(40).select(
        (F.col("id") * 1.0).alias("a"), (F.col("id") * 3.0 + 7).alias("b"), F.lit(5.0).alias("c"), (F.col("id") * 2.0 + 1).alias("y")
    )
    model = G.least_squares(rows, "y", ["a", "b", "c"])
    for r in rows.collect():
        assert model["constant"] + sum(model[k] * r[k] for k in "abc") == pytest.approx(r.y)
    assert G.least_squares(rows.where("a < 0"), "y", ["a"]) == {}
    one = G.least_squares(rows.where("a = 3"), "y", ["a"])
    assert one == {"constant": 7.0, "a": 0.0}
