"""Exact search for the highest inner products with metric trees.

Vectors are dealt into parts of bounded size, and each part becomes an M-tree:
pages of entries around a routing vector, with the covering radius of the page
below and the distance to the parent. One more coordinate brings all vectors of a
tree to the same length; the highest inner product is then the smallest
distance, and the triangle inequality holds. A search opens the page with the
smallest possible distance first and stops when none can beat the k-th match.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm.vectors import MATCH, chosen_queries, matches, matrix, ranked, usable

PART = 16_384
PAGE = 256
QUERIES = 4096
SLACK = 1e-7  # distances are rounded by a small part of the vectors' length, scores aren't


class MetricTree:
    """An M-tree over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, page: int = PAGE):
        self.vectors, self.ids, self.page = vectors, ids, page
        squares = (vectors**2).sum(1)
        self.length = float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.length - squares)])
        self.by_place, self.places = np.unique(ids, return_inverse=True)
        self.nodes: list[tuple] = []  # a leaf: rows, parent distances; an inner node: centres, radii, parent distances, children
        self.root = self._build(np.arange(len(ids)), None)

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - point) ** 2).sum(1))

    def _build(self, rows: np.ndarray, parent: np.ndarray | None) -> int:
        far = self._distances(rows, parent) if parent is not None else np.zeros(len(rows))
        if len(rows) <= self.page:
            order = np.argsort(far, kind="stable")
            self.nodes.append((rows[order], far[order]))
            return len(self.nodes) - 1
        fan = min(32, -(-2 * len(rows) // self.page))
        centres = self.points[rows[np.linspace(0, len(rows) - 1, fan).astype(int)]]
        near = ((centres**2).sum(1) - 2 * self.points[rows] @ centres.T).argmin(1)
        if np.bincount(near, minlength=fan).max() == len(rows):  # all alike: nothing tells them apart
            near = np.arange(len(rows)) % fan
        used = [c for c in range(fan) if (near == c).any()]
        children = [self._build(rows[near == c], centres[c]) for c in used]
        radii = np.array([self._distances(rows[near == c], centres[c]).max() for c in used])
        to_parent = np.sqrt(((centres[used] - parent) ** 2).sum(1)) if parent is not None else np.zeros(len(used))
        self.nodes.append((centres[used], radii, to_parent, children))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and exact scores of the k best rows whose id isn't its own.

        In every round each query takes the most promising of its open pages, and
        those that take the same page read it together.
        """
        count = len(queries)
        points, whole = np.column_stack([queries, np.zeros(count)]), (queries**2).sum(1) + self.length
        slack = SLACK * np.sqrt(whole.max(initial=1))
        # The best scores so far, highest first, and the places of their ids in the order of ids.
        best, places, reach = np.full((count, k), -np.inf), np.full((count, k), len(self.ids)), np.full(count, np.inf)
        pages = [[(0.0, self.root, 0.0)] for _ in range(count)]  # least distance, node, distance to its routing vector
        while True:
            meeting: dict[int, list[tuple[int, float]]] = {}
            for q, heap in enumerate(pages):
                if heap and heap[0][0] <= reach[q]:
                    _, node, far = heapq.heappop(heap)
                    meeting.setdefault(node, []).append((q, far))
            if not meeting:
                break
            for node, readers in meeting.items():
                some = np.array([q for q, _ in readers])
                far, near = np.array([f for _, f in readers]), reach[some] + slack
                if len(self.nodes[node]) == 2:
                    rows, kept = self.nodes[node]
                    if node != self.root:  # entries are sorted by the distance kept with them
                        rows = rows[np.searchsorted(kept, (far - near).min()) : np.searchsorted(kept, (far + near).max(), "right")]
                    found = queries[some] @ self.vectors[rows].T
                    found[own[some][:, None] == self.ids[rows]] = -np.inf
                    good = (found >= best[some, -1:]).any(0)
                    found = np.concatenate([best[some], found[:, good]], axis=1)
                    place = np.concatenate([places[some], np.broadcast_to(self.places[rows[good]], (len(some), good.sum()))], axis=1)
                    order = np.lexsort((place, -found))[:, :k]
                    best[some], places[some] = np.take_along_axis(found, order, 1), np.take_along_axis(place, order, 1)
                    least = best[some, -1]
                    near = np.sqrt(np.maximum(0, whole[some] - 2 * np.where(np.isfinite(least), least, 0))) + slack
                    reach[some] = np.where(np.isfinite(least), near, np.inf)
                    continue
                centres, radii, to_parent, children = self.nodes[node]
                maybe = np.abs(far[:, None] - to_parent) - radii <= near[:, None] if node != self.root else np.ones((len(some), len(children)), bool)
                open_ = np.flatnonzero(maybe.any(0))
                squares = (points[some] ** 2).sum(1)[:, None] + (centres[open_] ** 2).sum(1) - 2 * points[some] @ centres[open_].T
                distances = np.sqrt(np.maximum(0, squares))
                least = np.maximum(0, distances - radii[open_] - slack)
                for i, j in zip(*np.nonzero(maybe[:, open_] & (least <= near[:, None])), strict=True):
                    heapq.heappush(pages[some[i]], (least[i, j], children[open_[j]], distances[i, j]))
        found = np.isfinite(best)
        return [(self.by_place[p[f]], b[f]) for p, b, f in zip(places, best, found, strict=True)]


def top_inner_products(vectors: DataFrame, every: int, k: int = 20, part: int = PART) -> DataFrame:
    """For each query the k rows with the highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id``, ``vector`` and ``size``, of whole numbers small
    enough for exact sums. Queries are the rows whose id is divisible by ``every``;
    every other row of the same size is a candidate, but none with the query's own
    id. Ties go to the smaller id. Rows repeated in full ask once but are found each,
    NULL vectors must be left out before, and an empty table gives an empty result.
    A query asks every tree, in blocks.
    """
    parts = int(vectors.count() // part) + 1
    trees = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)))
    queries = chosen_queries(vectors, every)
    blocks = int(queries.count() // QUERIES) + 1
    queries = queries.withColumn("block", F.pmod("copy", F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("part", F.col("part").cast("long"))
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("block", F.col("block").cast("long"))

    def search(entries: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(entries) or not len(asked):
            return matches([])
        tree = MetricTree(matrix(entries["vector"]), entries["vec_id"].to_numpy())
        own = asked["vec_id"].to_numpy()
        found = tree.search(matrix(asked["vector"]), own, k)
        return matches([(a, b, *f) for a, b, f in zip(own, asked["copy"].to_numpy(), found, strict=True)])

    keys = ["size", "part", "block"]
    return ranked(trees.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, MATCH), k)


def exact_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding, in steps of 1/64."""
    vectors = usable(spark.read.parquet(f"{input_dir}/embeddings.parquet"))
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    return top_inner_products(whole, every=20).withColumn("score", F.col("score").cast("long"))
