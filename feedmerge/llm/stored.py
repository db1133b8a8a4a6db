"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmerge.session import fresh_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps see one fixed table, whatever is lost meanwhile."""
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
