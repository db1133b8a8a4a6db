"""Approximate search for the nearest embeddings with an inverted multi-index.

Each half of the vectors gets its own centroids, and a vector is filed under the
pair of its nearest ones. For a query, pairs are visited in order of their summed
nearness, with a heap over the two sorted lists, until enough vectors lie in the
visited cells; these are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.stored import stored
from feedmerge.llm.vectors import MATCH, best_of, chosen_queries, matches, matrix, ranked, usable

SAMPLE = 8192
CENTROIDS = 32
SHELVES = 8
SHELF = 16_384
TOGETHER = 256
ROUNDING = 1e-9


def centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spread starts."""
    k = min(k, len(vectors))
    found = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(vectors, found)
        for c in range(k):
            if (near == c).any():
                found[c] = vectors[near == c].mean(0)
    return found


def nearest(vectors: np.ndarray, found: np.ndarray) -> np.ndarray:
    return ((found**2).sum(1) - 2 * vectors @ found.T).argmin(1)


def least_sum(first: np.ndarray, second: np.ndarray, filled: np.ndarray, enough: int) -> float:
    """Visits centroid pairs by falling sum of their scores until their cells hold ``enough`` vectors; the last pair's sum."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    filled, first, second = filled[np.ix_(a, b)].tolist(), (-first[a]).tolist(), (-second[b]).tolist()
    heap, held, last = [(first[0] + second[0], 0, 0)], 0, 0.0
    while heap and held < enough:
        last, i, j = heapq.heappop(heap)
        held += filled[i][j]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return -last


def cell_products(queries: np.ndarray, rows: np.ndarray, cells: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """Inner products of each query with the rows in the cells it visits, -inf for all others. Rows are in order of their cells."""
    products = np.full((len(queries), len(rows)), -np.inf)
    filled, starts = np.unique(cells, return_index=True)
    for cell, start, end in zip(filled, starts, [*starts[1:], len(cells)], strict=True):
        asking = np.flatnonzero(visited[:, cell])
        if len(asking):
            products[asking, start:end] = queries[asking] @ rows[start:end].T
    return products


def nearest_vectors(vectors: DataFrame, every: int, k: int = 20, share: float = 0.6, sample: int = SAMPLE) -> DataFrame:
    """For each query about k nearest rows by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id``, ``vector`` and ``size``. Queries are the rows whose
    id is divisible by ``every``; rows of the same size with another id are
    candidates. Centroids are fitted on at most ``sample`` vectors of each size,
    all are indexed, and a query reads the cells nearest to it until they hold
    ``share`` of them, and at least 50 k. Ties go to the smaller id.
    """
    sizes = [r["size"] for r in vectors.select("size").distinct().collect()]
    found = None
    for size in sizes:
        part = _search(vectors.where(F.col("size") == size), every, k, share, sample)
        found = part if found is None else found.union(part)
    return ranked(found if found is not None else vectors.sparkSession.createDataFrame([], MATCH), k)


def _search(vectors: DataFrame, every: int, k: int, share: float, sample: int) -> DataFrame:
    order = F.xxhash64("vec_id", "vector")
    fitted = np.array([r.vector for r in vectors.select("vector", order.alias("turn")).orderBy("turn").limit(sample).collect()])
    half = max(1, fitted.shape[1] // 2)
    books = [centroids(part, CENTROIDS) for part in (fitted[:, :half], fitted[:, half:])]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = matrix(batch["vector"])
                cells = [nearest(part, book) for part, book in zip((rows[:, :half], rows[:, half:]), books, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], *map(pa.array, cells)], names=["vec_id", "vector", "one", "two"])

    filed = stored(vectors.select("vec_id", "vector").mapInArrow(file, "vec_id long, vector array<double>, one long, two long"), "filed")
    filled = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in filed.groupBy("one", "two").count().collect():
        filled[row.one, row.two] = row["count"]
    enough = max(50 * k, int(share * filled.sum()))
    # Cells stand on shelves by their first centroid; a full shelf goes on, and queries that visit it go to all its parts.
    shelves = [int(filled[shelf::SHELVES].sum()) // SHELF + 1 for shelf in range(SHELVES)]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = matrix(batch["vector"]) if len(batch) else np.empty((0, fitted.shape[1]))
            least, visited = [], []
            for q in queries:
                first, second = books[0] @ q[:half], books[1] @ q[half:]
                least.append(least_sum(first, second, filled, enough))
                open_ = (first[:, None] + second >= least[-1] - ROUNDING) & (filled > 0)
                visited.append(np.unique(np.flatnonzero(open_.any(1)) % SHELVES))
            columns = [batch["vec_id"], batch["copy"], batch["vector"], pa.array(least, pa.float64()), pa.array(visited, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "copy", "vector", "least", "shelves"])

    def rank(entries: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(entries) or not len(asked):
            return matches([])
        cells = entries["one"].to_numpy() * len(books[1]) + entries["two"].to_numpy()
        order = np.argsort(cells, kind="stable")
        rows, ids, cells = matrix(entries["vector"])[order], entries["vec_id"].to_numpy()[order], cells[order]
        queries, own, copies, least = matrix(asked["vector"]), *(asked[c].to_numpy() for c in ("vec_id", "copy", "least"))
        out = []
        for start in range(0, len(queries), TOGETHER):
            some = slice(start, start + TOGETHER)
            sums = (queries[some, :half] @ books[0].T)[:, :, None] + (queries[some, half:] @ books[1].T)[:, None]
            near = cell_products(queries[some], rows, cells, sums.reshape(len(sums), -1) >= least[some, None] - ROUNDING)
            near[ids == own[some, None]] = -np.inf
            floor = np.partition(near, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(near), -np.inf)
            for i, scores in enumerate(near):
                # Products of whole matrices round differently by place, so what may be among the best is computed anew.
                maybe = np.flatnonzero((scores >= floor[i] - ROUNDING) & (scores > -np.inf))
                exact = np.einsum("ij,j->i", rows[maybe], queries[start + i])
                best = best_of(exact, ids[maybe], k)
                out.append((own[start + i], copies[start + i], ids[maybe][best], exact[best]))
        return matches(out)

    shelf = F.pmod("one", F.lit(SHELVES))
    parts = lambda number: F.element_at(F.array(*map(F.lit, shelves)), number.cast("int") + 1).cast("long")
    entries = filed.withColumn("shelf", shelf).withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), parts(F.col("shelf"))))
    queries = chosen_queries(vectors, every).mapInArrow(ask, "vec_id long, copy long, vector array<double>, least double, shelves array<long>")
    queries = queries.withColumn("shelf", F.explode("shelves")).drop("shelves")
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts(F.col("shelf")) - 1)))
    return entries.groupBy("shelf", "part").cogroup(queries.groupBy("shelf", "part")).applyInArrow(rank, MATCH)


def near_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """About the 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = usable(spark.read.parquet(f"{input_dir}/embeddings.parquet"))
    return nearest_vectors(vectors.where(F.exists("vector", lambda x: x != 0)), every=20)
