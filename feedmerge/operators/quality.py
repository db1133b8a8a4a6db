"""Data-quality rules, the ingestion stamp and the unified output schema check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.schemas import UNIFIED_SCHEMA
from feedmerge.timeutil import utc_timestamp

YEAR_FLOOR = 1888  # the first year a film can have been released


def at_least(column: str, bound, allow_null: bool) -> Column:
    """Predicate ``column >= bound``; a NULL passes only when ``allow_null``."""
    c = F.col(column)
    return (c.isNull() | (c >= bound)) if allow_null else (c >= bound)


def year_rule() -> Column:
    """Released in 1888 or later; a missing year fails."""
    return at_least("year", YEAR_FLOOR, allow_null=False)


def budget_rule() -> Column:
    """Production budget missing or not negative; a negative value (the -1 sentinel too) fails."""
    return at_least("production_budget", 0, allow_null=True)


def year_floor(df: DataFrame) -> DataFrame:
    return df.where(year_rule())


def drop_negative_budget(df: DataFrame) -> DataFrame:
    return df.where(budget_rule())


def valid_rows(df: DataFrame) -> DataFrame:
    """Both rules as one conjunction, as applied after the merge."""
    return df.where(year_rule() & budget_rule())


def rejection_reasons() -> Column:
    """Array of failed rules in order year then budget: null_year, year_before_1888, negative_budget."""
    year, budget = F.col("year"), F.col("production_budget")
    return F.filter(
        F.array(
            F.when(year.isNull(), F.lit("null_year")),
            F.when(year < YEAR_FLOOR, F.lit("year_before_1888")),
            F.when(budget < 0, F.lit("negative_budget")),
        ),
        lambda r: r.isNotNull(),
    )


def stamp(df: DataFrame, run_time=None, column: str = "ingestion_timestamp") -> DataFrame:
    """Add the run time (UTC) to every row; ``run_time`` defaults to the query's current timestamp."""
    value = F.current_timestamp() if run_time is None else utc_timestamp(run_time)
    return df.withColumn(column, value)


def schema_report(schema: T.StructType, expected: T.StructType = UNIFIED_SCHEMA) -> list[tuple]:
    """Rows (column_name, expected_type, found_type, ok) comparing a schema with the expected one.

    Names compare exactly; types by their simple names; ``ok`` also needs the
    same position. Expected columns come first in their order, then extras.
    """
    found = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(schema.fields)}
    rows = []
    for i, f in enumerate(expected.fields):
        exp = f.dataType.simpleString()
        pos, got = found.get(f.name, (None, None))
        rows.append((f.name, exp, got, got == exp and pos == i))
    names = set(expected.fieldNames())
    rows += [(f.name, None, f.dataType.simpleString(), False) for f in schema.fields if f.name not in names]
    return rows


class SchemaMismatch(ValueError):
    pass


def require_schema(df: DataFrame, expected: T.StructType = UNIFIED_SCHEMA) -> DataFrame:
    """Select the expected columns in order and fail unless names, order and types match exactly."""
    bad = [r for r in schema_report(df.select(*[c for c in expected.fieldNames() if c in df.columns]).schema, expected) if not r[3]]
    if bad:
        raise SchemaMismatch(f"columns not matching the expected schema: {bad}")
    return df.select(*expected.fieldNames())
