"""Rows that no other row beats in several figures at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.session import fresh_location

# Functions sent to Python workers travel by value, so executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 10_000


def _beaten(rows: pa.Table | pa.RecordBatch, others: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Which rows another one equals or exceeds in all columns, and exceeds in one."""
    own, other = ([t[c].to_numpy(zero_copy_only=False) if isinstance(t, pa.RecordBatch) else t[c].to_numpy() for c in columns] for t in (rows, others))
    out = np.zeros(len(rows), bool)
    strongest = np.argsort(-sum(np.argsort(np.argsort(c)) for c in other), kind="stable")
    for start in range(0, len(strongest), 500):  # few rows outlive the strongest ones
        left, some = np.flatnonzero(~out), strongest[start : start + 500]
        pairs = [(a[left][:, None], b[some]) for a, b in zip(own, other, strict=True)]
        at_least = np.logical_and.reduce([b >= a for a, b in pairs])
        out[left] = (at_least & np.logical_or.reduce([b > a for a, b in pairs])).any(axis=1)
    return out


def skyline(df: DataFrame, columns: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``df`` that no row beats: at least as high in every column and higher in one.

    ``columns`` hold no NULLs or NaNs; rows equal in all of them stay or go together.
    Each batch of rows first drops what it beats itself, which leaves few. The
    rest is written once and compared block by block, so no task holds more than
    two blocks, however many rows are unbeaten.
    """
    columns, spark = list(columns), df.sparkSession

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_beaten(batch, batch, columns)))

    location = fresh_location(spark, "skyline")
    df.mapInArrow(local, df.schema).write.parquet(location)
    rows = spark.read.schema(df.schema).parquet(location)
    blocks = 1 + rows.count() // block_rows
    block = F.pmod(F.xxhash64(*columns), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    points = rows.select(*columns).distinct().withColumn("__block", block)
    tiles = points.withColumn("__other", every).groupBy("__block", "__other")
    others = points.withColumnRenamed("__block", "__other").withColumn("__block", every).groupBy("__block", "__other")

    def compare(own: pa.Table, other: pa.Table) -> pa.Table:
        return own.select(columns).filter(pa.array(_beaten(own, other, columns)))

    beaten = tiles.cogroup(others).applyInArrow(compare, points.select(*columns).schema)
    return rows.join(beaten.distinct(), columns, "left_anti").select(*df.columns)
