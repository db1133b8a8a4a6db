"""Embedding rows for searches: usable vectors, blocks of queries, and the best matches of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH = "query_id long, copy long, vec_id long, score double"


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` of doubles and its ``size``, without rows that are NULL or hold NULL, infinite or no components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.size("embedding").alias("size"))


def chosen_queries(vectors: DataFrame, every: int) -> DataFrame:
    """Rows whose id is divisible by ``every``; rows repeated in full ask once, ``copy`` tells others with one id apart."""
    chosen = vectors.where(F.col("vec_id") % every == 0).select("vec_id", "vector", "size")
    return chosen.withColumn("copy", F.xxhash64("vector")).dropDuplicates(["vec_id", "copy"])


def matrix(column) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def matches(rows: list[tuple]) -> pa.Table:
    """Rows (query id, copy, ids, scores) with one query's matches each, as a table of ``MATCH``."""
    counts = [len(r[2]) for r in rows]
    join = lambda i, kind: np.concatenate([np.empty(0, kind), *(r[i] for r in rows)])
    repeat = lambda i: np.repeat(np.array([r[i] for r in rows], np.int64), counts)
    return pa.table({"query_id": repeat(0), "copy": repeat(1), "vec_id": join(2, np.int64), "score": join(3, np.float64)})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query's matches from all parts, with their ``rank``."""
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
