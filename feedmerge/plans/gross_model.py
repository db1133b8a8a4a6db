"""How worldwide gross follows from budget, marketing, critics and audience.

The logarithm of worldwide gross is fitted by ordinary least squares. Spark
reduces the films to means, deviations and correlations, a few numbers
whatever their count, from which the coefficients follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.plans.unified import current_unified_view
from feedmerge.session import fresh_location

# Predictors of ln(worldwide gross) as SQL expressions over the unified columns.
PREDICTORS = {
    "ln_production_budget": "ln(production_budget)",
    "ln_marketing_spend": "ln(marketing_spend)",
    "critic_score_pct": "cast(critic_score_pct as double)",
    "audience_avg_score": "audience_avg_score",
}
# Directions that hold less than this share of the predictors' variance count as dependent on the others.
DEPENDENT = 1e-11


def rated_films(films: DataFrame) -> DataFrame:
    """Films of a unified view that have every figure the fit needs, with predictors and target."""
    worldwide = F.try_add("domestic_gross", "international_gross")
    score = F.col("audience_avg_score")
    complete = (
        F.col("unified_title").isNotNull()
        & F.col("critic_score_pct").isNotNull()
        & (F.abs(score) < float("inf"))
        & (F.col("production_budget") > 0)
        & (F.col("marketing_spend") > 0)
        & (F.col("worldwide_gross") > 0)
    )
    return films.withColumn("worldwide_gross", worldwide).where(complete).select(
        "unified_title", "year", "worldwide_gross", F.ln("worldwide_gross").alias("target"),
        *[F.expr(e).alias(name) for name, e in PREDICTORS.items()],
    )


def least_squares(rows: DataFrame, target: str, predictors: list[str]) -> dict[str, float]:
    """The constant and the coefficient of each predictor that fit ``target`` best; none for no rows.

    Dependent predictors share their effect (the solution of least norm). Columns
    are standardised first, so their units don't matter.
    """
    columns = [*predictors, target]
    stats = rows.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in columns]).first()
    if stats[target][0] is None:
        return {}
    mean = np.array([stats[c][0] for c in columns])
    scale = np.array([stats[c][1] for c in columns])
    # The deviation of a constant column is rounding error at most.
    scale[scale <= 1e-12 * np.abs(mean)] = 0
    z = [(F.col(c) - float(m)) / float(s) if s else F.lit(0.0) for c, m, s in zip(columns, mean, scale, strict=True)]
    n = len(columns)
    products = rows.agg(*[F.avg(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(n) for j in range(n)]).first()
    moments = np.array(list(products)).reshape(n, n)
    weights = np.linalg.pinv(moments[:-1, :-1], rcond=DEPENDENT, hermitian=True) @ moments[:-1, -1]
    slopes = np.divide(weights * scale[-1], scale[:-1], out=np.zeros(n - 1), where=scale[:-1] > 0)
    constant = mean[-1] - slopes @ mean[:-1]
    return {"constant": float(constant)} | dict(zip(predictors, slopes.tolist(), strict=True))


def gross_expectation(spark: SparkSession, input_dir: str, model_dir: str | None = None) -> DataFrame:
    """Worldwide gross of each current film, the gross its other figures lead one to expect, and their ratio.

    The constant and the coefficients are written to ``model_dir`` as Parquet
    rows (term, value), replacing what it held.
    """
    location = fresh_location(spark, "gross_expectation")
    films = rated_films(current_unified_view(spark, input_dir))
    films.write.parquet(f"{location}/films")
    films = spark.read.schema(films.schema).parquet(f"{location}/films")
    model = least_squares(films, "target", list(PREDICTORS))
    terms = spark.createDataFrame(list(model.items()), "term string, value double")
    terms.coalesce(1).write.mode("overwrite").parquet(model_dir or f"{location}/model")
    fitted = F.lit(model.get("constant", 0.0))
    for name in PREDICTORS:
        fitted = fitted + F.col(name) * F.lit(model.get(name, 0.0))
    return films.select(
        "unified_title", "year", "worldwide_gross", F.exp(fitted).alias("expected_gross"),
        F.exp(F.col("target") - fitted).alias("performance"),
    )
